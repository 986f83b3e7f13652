"""Progress jobs: running counts, elapsed time, progress lines and the metered
enrichment's batch backfill."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import decode_text
from logweave.functions.time import timestamp_text as timestamp_text_expr
from logweave.operators import decode, metrics
from logweave.operators.ordering import DEFAULT_BUCKET_WIDTH, running_counts
from logweave.operators.progress import (
    DEFAULT_START,
    metered_progress,
    with_elapsed,
    with_record_text,
)
from logweave.operators.stages import EnrichmentClient, enrich
from logweave.plans.common import METERED_TOPIC, messages
from logweave.plans.records import write_lines
from logweave.schema import MESSAGE_KEY
from logweave.session import new_output_dir, next_version, run_dir, shared_dir, use_utc
from logweave.sources.log import read_log

PARTS = ["days", "hours", "minutes", "seconds"]


def log(spark: SparkSession, tables_dir: str, topics: list[str] | None = None) -> DataFrame:
    """The raw log rows (copies included) of some or all topics."""
    use_utc(spark)
    return read_log(spark, tables_dir, topics)


def running_count(
    spark: SparkSession, tables_dir: str, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Each message's 1-based rank by offset within its (topic, partition)."""
    return running_counts(log(spark, tables_dir), bucket_width=bucket_width).select(
        *MESSAGE_KEY, "running_count"
    )


def elapsed_parts(
    spark: SparkSession, tables_dir: str, start: dt.datetime = DEFAULT_START
) -> DataFrame:
    """Signed days, hours, minutes, seconds from ``start`` to each message timestamp."""
    msgs = messages(spark, tables_dir, ["timestamp"])
    return with_elapsed(msgs, start).select(*MESSAGE_KEY, *PARTS)


def partition_progress(
    spark: SparkSession, tables_dir: str, start: dt.datetime = DEFAULT_START,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """For each message: how many its partition has delivered so far, and how
    long after ``start`` it arrived."""
    counted = running_counts(log(spark, tables_dir), ["timestamp"], bucket_width=bucket_width)
    return with_elapsed(counted, start).select(*MESSAGE_KEY, "running_count", *PARTS)


def timestamp_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message timestamp as shortest exact ISO text in UTC."""
    msgs = messages(spark, tables_dir, ["timestamp"])
    return msgs.select(*MESSAGE_KEY, timestamp_text_expr("timestamp").alias("ts_text"))


def metered_rows(
    spark: SparkSession,
    tables_dir: str,
    topic: str = METERED_TOPIC,
    start: dt.datetime = DEFAULT_START,
    reversed_elapsed: bool = False,
    on_null: str = "keep",
    client_factory: Callable[[], EnrichmentClient] | None = None,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """The metered enrichment's progress rows over the whole topic, as one batch.

    Counts come from the narrow offset path; the payload columns are
    deduplicated on the message key and joined to them, so wide rows are
    shuffled once.
    """
    topic_log = log(spark, tables_dir, [topic])
    counts = running_counts(topic_log, bucket_width=bucket_width)
    payloads = topic_log.select(*MESSAGE_KEY, "headers", "value", "timestamp").dropDuplicates(
        MESSAGE_KEY
    )
    counted = payloads.join(counts, MESSAGE_KEY)
    records = decode.decode_value_only(counted, on_null, keep=["timestamp", "running_count"])
    return metered_progress(records, start, "timestamp", reversed_elapsed, client_factory)


def progress_line_rows(
    spark: SparkSession, tables_dir: str, reversed_elapsed: bool = False
) -> DataFrame:
    """The progress line of every metered message."""
    return metered_rows(spark, tables_dir, reversed_elapsed=reversed_elapsed).select(
        "partition", "offset", "line"
    )


def progress_lines(
    spark: SparkSession, tables_dir: str, reversed_elapsed: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """The progress line of every metered message, written to a text folder as
    the print sink writes it; returns the lines with their positions."""
    out = new_output_dir(spark, "progress_lines", out_dir)
    progress_line_rows(spark, tables_dir, reversed_elapsed).write.parquet(
        f"{out}/rows"
    )
    written = spark.read.parquet(f"{out}/rows")
    write_lines(written, f"{out}/print")
    return written


def reference_progress_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Progress lines with elapsed time measured from the message back to the start,
    which prints zero or negative parts."""
    return progress_line_rows(spark, tables_dir, reversed_elapsed=True)


def api_enrich(
    spark: SparkSession, tables_dir: str, topic: str = METERED_TOPIC,
    client_factory: Callable[[], EnrichmentClient] | None = None,
) -> DataFrame:
    """Each metered message's enrichment response beside its position.

    A client's responses are written once and read back, so it sees each message
    once however many sinks read the result.
    """
    msgs = messages(spark, tables_dir, ["headers", "value"], [topic])
    records = with_record_text(decode.decode_value_only(msgs)).select(
        "partition", "offset", "record_text"
    )
    responses = enrich(records, "record_text", "api_response", client_factory).select(
        "partition", "offset", "api_response"
    )
    if client_factory is None:
        return responses
    out = run_dir(spark, "api_enrich")
    responses.write.parquet(out)
    return spark.read.parquet(out)


def metered_enrichment_backfill(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, table: str | None = None, **options
) -> DataFrame:
    """Batch backfill of the metered enrichment over the whole topic.

    Writes the progress rows as Parquet and their lines as a text folder (the
    print sink), into the new folder ``out_dir`` or as the next version of
    ``table``: its ``rows`` and ``print`` then hold one complete version per run,
    and readers take the newest.  Returns the rows as written.
    """
    if out_dir:
        out = new_output_dir(spark, "metered_enrichment_backfill", out_dir)
        rows, lines = f"{out}/rows", f"{out}/print"
    else:
        table = table or f"{shared_dir(spark)}/metered_enrichment_backfill"
        rows = next_version(f"{table}/rows")
        lines = f"{table}/print/{rows.rsplit('/', 1)[1]}"
    metered_rows(spark, tables_dir, **options).write.parquet(rows)
    written = spark.read.parquet(rows)
    write_lines(written, lines)
    return written


def record_counter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic, a durable total beside the job's records metric.

    The total is also published as the observed metric ``records`` of the
    query that runs it (visible to query listeners); counting distinct
    messages, a rerun publishes the same number instead of adding to it.
    """
    counts = metrics.record_counter(messages(spark, tables_dir))
    return counts.observe("records", F.sum("records").alias("records"))


def records_gauge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages each partition has delivered so far (the records-seen gauge)."""
    return metrics.records_gauge(messages(spark, tables_dir))


def decoded_values(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """One row per message of ``topic`` with its decoded value."""
    msgs = messages(spark, tables_dir, ["value"], [topic])
    return msgs.select(*MESSAGE_KEY, decode_text("value").alias("value"))



# Reference SQL (DuckDB dialect, tables as views) stating what the queries return.

_ELAPSED_CTE = """
e AS (SELECT *, epoch_us("timestamp") - epoch_us(TIMESTAMPTZ '2024-01-01 00:00:00+00') AS us FROM m),
s AS (SELECT *, (us - ((us % 1000000) + 1000000) % 1000000) // 1000000 AS sec FROM e)"""

_PARTS_SQL = """(sec - sec % 86400) // 86400 AS days,
       ((sec - sec % 3600) // 3600) % 24 AS hours,
       ((sec - sec % 60) // 60) % 60 AS minutes,
       sec % 60 AS seconds"""

RUNNING_COUNT_SQL = """
SELECT topic, "partition", "offset",
       row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS running_count
FROM (SELECT DISTINCT topic, "partition", "offset" FROM topic_log)
"""

ELAPSED_PARTS_SQL = f"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_log),{_ELAPSED_CTE}
SELECT topic, "partition", "offset", {_PARTS_SQL}
FROM s
"""

PARTITION_PROGRESS_SQL = f"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_log),{_ELAPSED_CTE}
SELECT topic, "partition", "offset",
       row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS running_count,
       {_PARTS_SQL}
FROM s
"""

_TS_TEXT_SQL = """regexp_replace(strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f'),
                      '(:00\\.000000|\\.000000|000)$', '')"""

TIMESTAMP_TEXT_SQL = f"""
SELECT DISTINCT topic, "partition", "offset", {_TS_TEXT_SQL} AS ts_text
FROM topic_log
"""


def _progress_lines_sql(reversed_elapsed: bool) -> str:
    sign = "-" if reversed_elapsed else ""
    return f"""
WITH m AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM topic_log
           WHERE topic = 'test-topic'),
e AS (SELECT *, {sign}(epoch_us("timestamp") - epoch_us(TIMESTAMPTZ '2024-01-01 00:00:00+00')) AS us,
             row_number() OVER (PARTITION BY "partition" ORDER BY "offset") AS n FROM m),
s AS (SELECT *, (us - ((us % 1000000) + 1000000) % 1000000) // 1000000 AS sec FROM e)
SELECT "partition", "offset",
       'Count : ' || n || ' StartTime : 2024-01-01T00:00, EndTime: ' || {_TS_TEXT_SQL}
       || ' TimeTaken :' || (((sec - sec % 3600) // 3600) % 24) || ' hours, '
       || (((sec - sec % 60) // 60) % 60) || ' minutes, ' || (sec % 60) || ' seconds.' AS line
FROM s
"""


PROGRESS_LINES_SQL = _progress_lines_sql(False)
REFERENCE_PROGRESS_LINES_SQL = _progress_lines_sql(True)

RECORD_COUNTER_SQL = """
SELECT topic, count(*) AS records
FROM (SELECT DISTINCT topic, "partition", "offset" FROM topic_log)
GROUP BY topic
"""

RECORDS_GAUGE_SQL = """
SELECT topic, "partition", count(*) AS records_seen
FROM (SELECT DISTINCT topic, "partition", "offset" FROM topic_log)
GROUP BY topic, "partition"
"""
