"""Golden values of the text and time expressions on handmade rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logweave.functions.text import decode_text, header_text, is_well_formed, record_text
from logweave.functions.time import instant_text, progress_line, timestamp_text, with_elapsed_parts
from logweave.operators import decode
from tests.helpers import log_frame

UTC = dt.timezone.utc


# Made-up byte strings for the test, several deliberately malformed UTF-8.
@pytest.mark.parametrize(
    "raw, text",
    [
        (b"hello", "hello"),
        (b"", ""),
        (b"\xf0\x9f\x98\x80", "\U0001F600"),
        (b"a\xffb", "a�b"),
        (b"\xe2\x82", "�"),
        (b"\xed\xa0\x80", "���"),
        (b"\xc0\xaf", "��"),
        (b"it's 100%s", "it's 100%s"),
        (b"e\xcc\x81", "e\u0301"),
    ],
)
def test_decode_follows_maximal_subpart(spark, raw, text):
    row = spark.createDataFrame([(raw,)], "b binary").select(
        decode_text("b").alias("t"), is_well_formed("b").alias("ok")
    ).first()
    assert row.t == text
    assert row.t == raw.decode("utf-8", "replace")
    assert row.ok == (text == raw.decode("utf-8", "ignore") and "�" not in text)


def test_decode_keeps_null(spark):
    row = spark.createDataFrame([(None,)], "b binary").select(decode_text("b").alias("t")).first()
    assert row.t is None


def test_header_text_cases(spark):
    # made-up headers for the test; the last value is deliberately malformed
    df = log_frame(
        spark,
        [
            {"offset": 1, "headers": [("a", b"1"), ("a", b"2")]},
            {"offset": 2, "headers": None},
            {"offset": 3, "headers": []},
            {"offset": 4, "headers": [("a", None)]},
            {"offset": 5, "headers": [("k", b"\xff")]},
        ],
    )
    got = dict(df.select("offset", header_text("headers").alias("h")).collect())
    assert got == {1: "[a=1, a=2]", 2: "[]", 3: "[]", 4: "[a=null]", 5: "[k=�]"}


def test_record_text_prints_null_and_escapes_nothing(spark):
    df = log_frame(spark, [{"key": None, "value": b"it's {100%s}\n", "partition": 0, "offset": 7,
                            "headers": [("event_type", b"error")]}])
    rec = decode.decode_value_only(df)
    text = rec.select(record_text(header_text("headers"), F.col("key"), F.col("value"))).first()[0]
    assert text == ("KafkaInput{headers=[event_type=error], key='null', "
                    "value='it's {100%s}\n', partition=0, offset=7}")


def test_timestamp_text_of_null_is_null(spark):
    got = spark.createDataFrame([(None,)], "ts timestamp").select(timestamp_text("ts")).first()[0]
    assert got is None


@pytest.mark.parametrize(
    "when, text",
    [
        (dt.datetime(2024, 1, 1, 10, 15, 0, tzinfo=UTC), "2024-01-01T10:15"),
        (dt.datetime(2024, 1, 1, 10, 15, 30, tzinfo=UTC), "2024-01-01T10:15:30"),
        (dt.datetime(2024, 1, 1, 10, 15, 30, 120000, tzinfo=UTC), "2024-01-01T10:15:30.120"),
        (dt.datetime(2024, 1, 1, 10, 15, 0, 120, tzinfo=UTC), "2024-01-01T10:15:00.000120"),
    ],
)
def test_timestamp_text(spark, when, text):
    got = spark.createDataFrame([(when,)], "ts timestamp").select(timestamp_text("ts")).first()[0]
    assert got == text
    assert instant_text(when) == text


@pytest.mark.parametrize(
    "seconds, parts",
    [
        (0, (0, 0, 0, 0)),
        (0.000001, (0, 0, 0, -1)),
        (1, (0, 0, 0, -1)),
        (59.5, (0, 0, -1, 0)),
        (3725, (0, -1, -2, -5)),
        (3725.25, (0, -1, -2, -6)),
        (90061, (-1, -1, -1, -1)),
    ],
)
def test_elapsed_parts_of_reversed_durations(spark, seconds, parts):
    micros = -round(seconds * 1_000_000)
    df = with_elapsed_parts(spark.range(1).select(F.lit(micros).alias("u")), F.col("u"))
    row = df.select("days", "hours", "minutes", "seconds").first()
    assert tuple(row) == parts


def test_progress_line_golden(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    clock = dt.datetime(2024, 1, 1, 0, 0, 7, 179575, tzinfo=UTC)
    from logweave.operators.progress import with_elapsed

    base = spark.createDataFrame([(1, clock)], "running_count long, timestamp timestamp")
    for reverse, expected in ((False, "0 hours, 0 minutes, 7 seconds."),
                              (True, "0 hours, 0 minutes, -8 seconds.")):
        df = with_elapsed(base, start, reversed_elapsed=reverse)
        line = df.select(progress_line(F.col("running_count"), F.lit(instant_text(start)),
                                       timestamp_text("timestamp"), F.col("hours"),
                                       F.col("minutes"), F.col("seconds"))).first()[0]
        assert line == ("Count : 1 StartTime : 2024-01-01T00:00, EndTime: "
                        "2024-01-01T00:00:07.179575 TimeTaken :" + expected)


def test_fail_policy_names_partition_and_offset(spark):
    df = log_frame(spark, [{"partition": 3, "offset": 42, "key": b"k", "value": None}])
    with pytest.raises(Exception, match="partition 3, offset 42"):
        decode.decode_value_only(df, on_null="fail").collect()
    with pytest.raises(Exception, match="partition 3, offset 42"):
        decode.decode_keyed(df, on_null="fail").collect()
    assert decode.decode_keyed(df, on_null="keep").first().value is None


def test_null_key_fails_only_the_keyed_decoder(spark):
    df = log_frame(spark, [{"partition": 1, "offset": 5, "key": None, "value": b"v"}])
    assert decode.decode_value_only(df, on_null="fail").first().value == "v"
    with pytest.raises(Exception, match="NULL key"):
        decode.decode_keyed(df, on_null="fail").collect()


def test_empty_input_keeps_schema(spark):
    df = log_frame(spark, [])
    out = decode.decode_keyed(df)
    assert out.count() == 0
    assert out.columns == ["headers", "key", "value", "partition", "offset"]
