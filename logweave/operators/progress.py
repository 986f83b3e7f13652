"""Metered enrichment rows: running count, API response, elapsed time, progress line."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import header_text, record_text
from logweave.functions.time import (
    instant_text,
    micros_between,
    progress_line,
    timestamp_text,
    with_elapsed_parts,
)
from logweave.operators.stages import EnrichmentClient, enrich

# Default start instant of the elapsed-time measure.
DEFAULT_START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

PROGRESS_COLUMNS = [
    "partition", "offset", "running_count", "days", "hours", "minutes", "seconds",
    "api_response", "line",
]


def with_record_text(records: DataFrame, output: str = "record_text") -> DataFrame:
    """Add the one-line text of each decoded record."""
    return records.withColumn(
        output, record_text(header_text("headers"), F.col("key"), F.col("value"))
    )


def with_elapsed(
    df: DataFrame, start: dt.datetime, clock: str = "timestamp", reversed_elapsed: bool = False
) -> DataFrame:
    """Add days, hours, minutes, seconds from ``start`` to ``clock``.

    ``reversed_elapsed`` measures from the clock back to the start, which gives
    zero or negative parts for messages after the start.
    """
    u = micros_between(start, clock)
    return with_elapsed_parts(df, -u if reversed_elapsed else u)


def metered_progress(
    records: DataFrame,
    start: dt.datetime = DEFAULT_START,
    clock: str = "timestamp",
    reversed_elapsed: bool = False,
    client_factory: Callable[[], EnrichmentClient] | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Progress rows of decoded records that carry ``running_count`` and the clock.

    Every record gets its API response (built in, or from the client), the
    elapsed-time parts and the progress line
    ``Count : N StartTime : S, EndTime: E TimeTaken :H hours, M minutes, X seconds.``
    """
    # Only the record text and the columns still needed cross into a client's
    # Python worker; headers and payload bytes stay in the JVM.
    texted = with_record_text(records).select(
        *dict.fromkeys(["partition", "offset", "running_count", clock, "record_text", *keep])
    )
    enriched = enrich(texted, "record_text", "api_response", client_factory)
    timed = with_elapsed(enriched, start, clock, reversed_elapsed)
    line = progress_line(
        F.col("running_count"), F.lit(instant_text(start)), timestamp_text(clock),
        F.col("hours"), F.col("minutes"), F.col("seconds"),
    )
    return timed.withColumn("line", line).select(*PROGRESS_COLUMNS, *keep)
