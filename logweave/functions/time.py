"""Time expressions: ISO timestamp text, signed elapsed-time parts, progress lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ELAPSED_PARTS = ("days", "hours", "minutes", "seconds")

_MICROS = 1_000_000


def timestamp_text(c: Column | str) -> Column:
    """ISO local date-time text in the session time zone, shortest exact form.

    Seconds are left out when they and the fraction are zero; the fraction is
    printed in three digits when the microseconds are whole milliseconds,
    else in six: ``10:15:00`` gives ``…T10:15``, ``10:15:30.12`` gives
    ``…T10:15:30.120``, ``10:15:00.00012`` gives ``…T10:15:00.000120``.
    Built from branches rather than a regular expression, so it stays cheap
    in whole-stage code.  Jobs pin the session zone to UTC.
    """
    ts = F.col(c) if isinstance(c, str) else c
    minutes = F.date_format(ts, "yyyy-MM-dd'T'HH:mm")
    seconds = F.second(ts)
    with_seconds = F.concat(minutes, F.lit(":"), F.lpad(seconds.cast("string"), 2, "0"))
    micros = F.pmod(F.unix_micros(ts), F.lit(_MICROS))
    millis = F.lpad((micros / 1000).cast("long").cast("string"), 3, "0")
    return (
        F.when(ts.isNull(), F.lit(None).cast("string"))
        .when((micros == 0) & (seconds == 0), minutes)
        .when(micros == 0, with_seconds)
        .when(micros % 1000 == 0, F.concat(with_seconds, F.lit("."), millis))
        .otherwise(F.concat(with_seconds, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    )


def _as_utc(instant: dt.datetime) -> dt.datetime:
    if instant.tzinfo is None:
        return instant.replace(tzinfo=dt.timezone.utc)
    return instant.astimezone(dt.timezone.utc)


def instant_text(instant: dt.datetime) -> str:
    """The same shortest ISO text for a Python instant, rendered in UTC."""
    t = _as_utc(instant)
    text = t.strftime("%Y-%m-%dT%H:%M:%S.%f")
    for suffix in (":00.000000", ".000000", "000"):
        if text.endswith(suffix):
            return text[: -len(suffix)]
    return text


def instant_micros(instant: dt.datetime) -> int:
    """Microseconds since the epoch of an instant (naive means UTC)."""
    delta = _as_utc(instant) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * _MICROS + delta.microseconds


def micros_between(start: dt.datetime, clock: Column | str) -> Column:
    """Signed microseconds from the instant ``start`` to the timestamp column."""
    col = F.col(clock) if isinstance(clock, str) else clock
    return F.unix_micros(col) - F.lit(instant_micros(start))


def with_elapsed_parts(
    df: DataFrame, micros: Column, prefix: str = ""
) -> DataFrame:
    """Add days, hours, minutes and seconds of a signed duration in microseconds.

    The duration is first floored to whole seconds (toward minus infinity); the
    parts then divide and take remainders truncating toward zero, so a negative
    duration gives parts of zero or below: -3,725.25 s is 0 d, -1 h, -2 min, -6 s.
    """
    u = f"{prefix}_elapsed_us"
    s = f"{prefix}_elapsed_s"
    out = df.withColumn(u, micros.cast("long"))
    out = out.withColumn(s, F.expr(f"({u} - pmod({u}, {_MICROS})) div {_MICROS}"))
    out = out.withColumns(
        {
            f"{prefix}days": F.expr(f"{s} div 86400"),
            f"{prefix}hours": F.expr(f"({s} div 3600) % 24"),
            f"{prefix}minutes": F.expr(f"({s} div 60) % 60"),
            f"{prefix}seconds": F.expr(f"{s} % 60"),
        }
    )
    return out.drop(u, s)


def progress_line(
    count: Column, start_text: Column, end_text: Column,
    hours: Column, minutes: Column, seconds: Column,
) -> Column:
    """``Count : N StartTime : S, EndTime: E TimeTaken :H hours, M minutes, X seconds.``"""
    return F.concat(
        F.lit("Count : "), count.cast("string"),
        F.lit(" StartTime : "), start_text,
        F.lit(", EndTime: "), end_text,
        F.lit(" TimeTaken :"), hours.cast("string"),
        F.lit(" hours, "), minutes.cast("string"),
        F.lit(" minutes, "), seconds.cast("string"),
        F.lit(" seconds."),
    )
