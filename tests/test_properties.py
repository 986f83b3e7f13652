"""Expressions agree with their plain-Python definitions on generated inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweave.functions.text import decode_text, is_well_formed
from logweave.functions.time import instant_text, timestamp_text, with_elapsed_parts

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# Generated byte strings lean on UTF-8 lead and continuation bytes, so most are
# malformed in some way (made up for the test).
_utf8_bytes = st.lists(
    st.one_of(st.integers(0, 255), st.sampled_from([0x80, 0xBF, 0xC0, 0xC2, 0xE0, 0xED, 0xF0, 0xF4, 0xF5])),
    max_size=12,
).map(bytes)


@SETTINGS
@given(values=st.lists(_utf8_bytes, min_size=1, max_size=40))
def test_decode_matches_python_replace(spark, values):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, b binary").select(
        "i", decode_text("b").alias("t"), is_well_formed("b").alias("ok")
    ).collect()
    for r in rows:
        raw = values[r.i]
        assert r.t == raw.decode("utf-8", "replace")
        try:
            raw.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        assert r.ok == valid


def _parts(u: int) -> tuple[int, int, int, int]:
    s = u // 1_000_000  # floor

    def tdiv(a, b):
        q = abs(a) // abs(b)
        return q if (a >= 0) == (b > 0) else -q

    def tmod(a, b):
        return a - b * tdiv(a, b)

    return tdiv(s, 86400), tmod(tdiv(s, 3600), 24), tmod(tdiv(s, 60), 60), tmod(s, 60)


@SETTINGS
@given(micros=st.lists(st.integers(-(10 ** 14), 10 ** 14), min_size=1, max_size=40))
def test_elapsed_parts_match_definition(spark, micros):
    df = spark.createDataFrame([(i, u) for i, u in enumerate(micros)], "i int, u long")
    out = with_elapsed_parts(df, F.col("u")).collect()
    for r in out:
        assert (r.days, r.hours, r.minutes, r.seconds) == _parts(micros[r.i])


def _local_date_time_text(t: dt.datetime) -> str:
    """ISO local date-time in its shortest exact form: seconds omitted when
    zero with no fraction, else the fraction in groups of three digits."""
    text = t.strftime("%Y-%m-%dT%H:%M")
    if t.second or t.microsecond:
        text += f":{t.second:02d}"
        if t.microsecond:
            frac = f"{t.microsecond:06d}"
            text += "." + (frac[:3] if frac.endswith("000") else frac)
    return text


@SETTINGS
@given(stamps=st.lists(st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 1, 1)),
                       min_size=1, max_size=40))
def test_timestamp_text_matches_python(spark, stamps):
    utc = [s.replace(tzinfo=dt.timezone.utc) for s in stamps]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(utc)], "i int, ts timestamp")
    for r in df.select("i", timestamp_text("ts").alias("x")).collect():
        t = utc[r.i]
        assert r.x == instant_text(t)
        assert r.x == _local_date_time_text(t)
