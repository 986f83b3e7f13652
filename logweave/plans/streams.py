"""Streaming jobs over a table folder, and the scans that feed them.

Each job reads the log folder as a file stream (one micro-batch per new file),
runs until every file present at start is processed (``availableNow``), and
returns what its sinks wrote, read back as a batch DataFrame.  In production
the same jobs run on a Kafka stream with a processing-time trigger.

A stream job owns its run folder (checkpoint, progress, outputs): passing the
``run`` folder of an earlier start resumes that job where it stopped, and a
replayed micro-batch rewrites only its own batch folders there.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable, Sequence

from pyspark import cloudpickle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import decode
from logweave.operators import offsets as offsets_ops
from logweave.operators.messages import distinct_messages
from logweave.operators.progress import DEFAULT_START
from logweave.operators.stages import (
    AcknowledgingClient,
    DeliveryClient,
    EnrichmentClient,
    process_records,
)
from logweave.operators.temporal import sessions
from logweave.plans.common import INGEST_GROUP, INGEST_TASKS, INGEST_TOPIC, METERED_TOPIC
from logweave.plans.positions import resume_positions, resume_starting_offsets
from logweave.plans.records import identity
from logweave.schema import LOG_COLUMNS
from logweave.session import new_output_dir, run_dir, use_utc
from logweave.sources.kafka import MAX_OFFSETS_PER_TRIGGER, group_scan_options, kafka_options, read_kafka
from logweave.sources.log import MAX_BYTES_PER_TRIGGER, read_log, read_log_stream
from logweave.streaming import jobs, sinks

LOG_FILES = "topic_log*.parquet"

# The example per-record function below runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def log_stream(
    spark: SparkSession, tables_dir: str, topics: Sequence[str] | None = None,
    max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """The log folder as a stream of log rows, oldest file first."""
    use_utc(spark)
    return read_log_stream(
        spark, tables_dir, topics, file_glob=LOG_FILES, max_files_per_trigger=max_files_per_trigger,
        max_bytes_per_trigger=max_bytes_per_trigger,
    )


def source_stream(
    spark: SparkSession,
    tables_dir: str,
    topics: Sequence[str] | None,
    max_files_per_trigger: int | None = None,
    kafka: dict[str, str] | None = None,
    max_bytes_per_trigger: int | None = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """The job's input: Kafka when ``kafka`` options are given (see
    ``sources.kafka``), else the Parquet replay in ``tables_dir``."""
    if kafka:
        use_utc(spark)
        return read_kafka(spark, kafka, streaming=True)
    return log_stream(spark, tables_dir, topics, max_files_per_trigger, max_bytes_per_trigger)


def _settings(name: str, kafka: dict[str, str] | None = None, **overrides) -> jobs.StreamSettings:
    """A replay folder is drained to its end (``availableNow``); a live Kafka
    topic runs on a 5-second processing-time trigger until stopped, under the
    job's name as its query name."""
    live = kafka is not None
    base = {"available_now": not live, "query_name": name if live else None,
            "restart_delay_seconds": 0.0}
    base.update(overrides)
    return jobs.StreamSettings(**base)


def run_metered_enrichment(
    spark: SparkSession,
    tables_dir: str,
    run: str | None = None,
    topic: str = METERED_TOPIC,
    on_null: str = "keep",
    client_factory: Callable[[], EnrichmentClient] | None = None,
    record_sink: Callable[[], sinks.RecordSink] | None = None,
    reversed_elapsed: bool = False,
    max_files_per_trigger: int | None = None,
    restart_delay_seconds: float = 5.0,
    kafka: dict[str, str] | None = None,
    bootstrap_servers: str | None = None,
    start: dt.datetime | None = DEFAULT_START,
    clock: str | None = "timestamp",
    max_bytes_per_trigger: int | None = MAX_BYTES_PER_TRIGGER,
    max_offsets_per_trigger: int | None = MAX_OFFSETS_PER_TRIGGER,
    record_schema: str | None = None,
) -> str:
    """Run the metered enrichment stream to the end of its input; return its run folder.

    With ``bootstrap_servers`` (or full ``kafka`` options from
    ``sources.kafka.kafka_options``) it reads the live topic, unauthenticated,
    from the earliest offsets, instead of the replay folder.  Elapsed time runs
    from ``start`` (if None, the time when the run first started) to the log column
    ``clock`` (if None, the time of handling).
    A micro-batch holds at most ``max_offsets_per_trigger`` messages of a topic, or
    ``max_bytes_per_trigger`` bytes of replay files.
    """
    if bootstrap_servers and kafka is None:
        kafka = kafka_options(bootstrap_servers, topic, max_offsets_per_trigger=max_offsets_per_trigger)
    run = run or run_dir(spark, "metered_enrichment")
    start = start or jobs.run_start(spark, run)
    job = jobs.MeteredEnrichment(
        run, on_null=on_null, client_factory=client_factory, record_sink=record_sink, record_schema=record_schema,
        reversed_elapsed=reversed_elapsed, start=start, clock=clock,
    )
    jobs.run_stream(
        lambda: source_stream(spark, tables_dir, [topic], max_files_per_trigger, kafka, max_bytes_per_trigger), job, run,
        _settings("metered_enrichment", kafka, restart_delay_seconds=restart_delay_seconds),
    )
    return run


def metered_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the metered topic: running count, API response, elapsed time and
    progress line per message, fed to a print sink and a discard sink."""
    run = run_metered_enrichment(spark, tables_dir)
    return sinks.read_batches(spark, f"{run}/rows")


def processing_delay(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """How long each message had waited when the stream handled it.

    The run's start and the times of handling are those in the progress lines
    that the same stream prints.
    """
    run = run_metered_enrichment(spark, tables_dir, run=run, start=None, clock=None)
    started = F.lit(jobs.run_start(spark, run)).cast("timestamp")
    return sinks.read_batches(spark, f"{run}/rows").select(
        "partition", "offset", "timestamp", started.alias("started_at"), "handled_at",
        (F.unix_micros("handled_at") - F.unix_micros("timestamp")).alias("delay_us"))


def fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements each of the two sinks received from one enriched stream."""
    run = run_metered_enrichment(spark, tables_dir)
    return sinks.sink_totals(spark, f"{run}/sink_counts")


def custom_record_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Progress lines as received by a per-record callback sink.

    The callback records each element it is handed; a line handed again by a
    replayed batch replaces its earlier record.
    """
    run = run_metered_enrichment(
        spark, tables_dir, record_sink=lambda: sinks.FieldRecorder(("partition", "offset", "line")),
        record_schema="partition int, offset long, line string",
    )
    return sinks.read_batches(spark, f"{run}/received")


def run_staged_ingest(
    spark: SparkSession,
    tables_dir: str,
    run: str | None = None,
    topic: str = INGEST_TOPIC,
    on_null: str = "keep",
    tasks: int = INGEST_TASKS,
    client_factory: Callable[[], DeliveryClient] | None = None,
    max_files_per_trigger: int | None = None,
    restart_delay_seconds: float = 30.0,
    kafka: dict[str, str] | None = None,
    transform: Callable[[Column], Column] = identity,
    bootstrap_servers: str | None = None,
    username: str = "",
    password: str = "",
    group_id: str = INGEST_GROUP,
    max_bytes_per_trigger: int | None = MAX_BYTES_PER_TRIGGER,
    max_offsets_per_trigger: int | None = MAX_OFFSETS_PER_TRIGGER,
) -> str:
    """Run the staged ingest stream to the end of its input; return its run folder.

    ``transform`` is the transformation stage applied to each decoded payload
    (the identity by default).  With ``bootstrap_servers`` it reads the live
    topic as consumer group ``group_id`` over SASL_PLAINTEXT / PLAIN with the
    given credentials (or pass full ``kafka`` options from
    ``sources.kafka.group_scan_options``) instead of the replay folder.  A live
    topic needs a ``client_factory``; a replay acknowledges payloads without one.
    Micro-batches are bounded as in ``run_metered_enrichment``.
    """
    if client_factory is None:
        if kafka or bootstrap_servers:
            raise ValueError("name a client_factory to deliver the payloads of a live topic")
        client_factory = AcknowledgingClient
    if bootstrap_servers and kafka is None:
        kafka = group_scan_options(
            bootstrap_servers, topic, group_id, username, password, max_offsets_per_trigger=max_offsets_per_trigger)
    run = run or run_dir(spark, "staged_ingest")
    job = jobs.StagedIngest(run, on_null=on_null, tasks=tasks, client_factory=client_factory,
                            transform=transform)
    jobs.run_stream(
        lambda: source_stream(spark, tables_dir, [topic], max_files_per_trigger, kafka, max_bytes_per_trigger), job, run,
        _settings("staged_ingest", kafka, restart_delay_seconds=restart_delay_seconds),
    )
    return run


def staged_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the ingest topic: save each record, transform and deliver its payload,
    and report one delivery status per message."""
    run = run_staged_ingest(spark, tables_dir)
    return sinks.read_batches(spark, f"{run}/status").select(
        "partition", "offset", "value", "status"
    )


def staged_ingest_backfill(
    spark: SparkSession, tables_dir: str, run: str | None = None, topic: str = INGEST_TOPIC,
    client_factory: Callable[[], DeliveryClient] = AcknowledgingClient,
    transform: Callable[[Column], Column] = identity,
    tasks: int | None = None,
) -> DataFrame:
    """The staged ingest over the whole replay as one batch.

    Runs the streaming job's batch handler once on the static log, so save,
    audit lines and delivery are the same code.  ``run`` must be a new folder.
    The width of every step follows the data; ``tasks`` fixes that of the
    delivery, for a service that takes only so many connections.
    """
    use_utc(spark)
    run = new_output_dir(spark, "staged_ingest_backfill", run)
    job = jobs.StagedIngest(run, tasks=tasks, client_factory=client_factory, transform=transform)
    job(read_log(spark, tables_dir, [topic]), 0)
    return sinks.read_batches(spark, f"{run}/status").select(
        "partition", "offset", "value", "status"
    )


def raw_log_archive(
    spark: SparkSession, tables_dir: str, run: str | None = None,
    kafka: dict[str, str] | None = None,
) -> DataFrame:
    """Copy every message of every topic once, unchanged, into a Parquet folder
    (laid out by topic) that reads back as the log."""
    run = run or run_dir(spark, "raw_log_archive")
    jobs.run_stream(
        lambda: source_stream(spark, tables_dir, None, kafka=kafka), jobs.RawArchive(run), run,
        _settings("raw_log_archive", kafka),
    )
    return sinks.read_batches(spark, f"{run}/archive").select(*LOG_COLUMNS)


def running_count_stream(
    spark: SparkSession, tables_dir: str, run: str | None = None,
    kafka: dict[str, str] | None = None,
) -> DataFrame:
    """Checkpointed running count per partition over the log read as a stream."""
    run = run or run_dir(spark, "running_count_stream")
    jobs.run_stream(
        lambda: source_stream(spark, tables_dir, None, kafka=kafka), jobs.RunningCounts(run), run,
        _settings("running_count_stream", kafka),
    )
    return sinks.read_batches(spark, f"{run}/counts")


def resume_stream(
    spark: SparkSession, tables_dir: str, group_id: str = INGEST_GROUP, topic: str = INGEST_TOPIC,
    bootstrap_servers: str | None = None, username: str = "", password: str = "",
) -> DataFrame:
    """The topic as a stream that starts where a stopped group resumes.

    With ``bootstrap_servers`` the resume positions become the Kafka source's
    ``startingOffsets``; on a replay folder the stream is joined to them (one
    row per partition of the topic, broadcast), so each partition starts at
    its last commit, or at its earliest message where the group never committed.
    """
    if bootstrap_servers:
        return group_scan(
            spark, tables_dir, topic, group_id, bootstrap_servers, username, password,
            streaming=True,
            starting_offsets=resume_starting_offsets(spark, tables_dir, group_id, topic),
        )
    positions = resume_positions(spark, tables_dir, group_id, topic)
    return offsets_ops.resume_backlog(log_stream(spark, tables_dir, [topic]), positions)


def activity_sessions(
    spark: SparkSession, tables_dir: str, run: str | None = None, topic: str = METERED_TOPIC,
    gap: dt.timedelta = dt.timedelta(minutes=30), max_files_per_trigger: int | None = None,
    kafka: dict[str, str] | None = None,
) -> DataFrame:
    """Sessions of activity per key: messages at most ``gap`` apart, over all partitions.

    The stream may be stopped and resumed with the same ``run``; late messages
    extend or join sessions as if they had come in time.
    """
    run, gap_micros = run or run_dir(spark, "activity_sessions"), gap // dt.timedelta(microseconds=1)
    jobs.run_stream(
        lambda: source_stream(spark, tables_dir, [topic], max_files_per_trigger, kafka), jobs.ActivitySessions(run, gap_micros), run,
        _settings("activity_sessions", kafka),
    )
    return sessions(sinks.read_batches(spark, f"{run}/spells"), gap_micros)


def records_gauge_stream(
    spark: SparkSession, tables_dir: str, run: str | None = None
) -> DataFrame:
    """Records seen per partition, updated by every micro-batch of a counting stream."""
    run = run or run_dir(spark, "records_gauge_stream")
    jobs.run_stream(
        lambda: log_stream(spark, tables_dir), jobs.RunningCounts(run), run,
        _settings("records_gauge_stream"),
    )
    return jobs.gauge(spark, run)


def topic_scan(
    spark: SparkSession, tables_dir: str, topic: str = METERED_TOPIC,
    bootstrap_servers: str | None = None, streaming: bool = False,
) -> DataFrame:
    """One topic's raw log rows from the earliest offsets, unauthenticated.

    With ``bootstrap_servers`` it reads Kafka; otherwise the Parquet replay in
    ``tables_dir``.  A batch read returns one row per message.
    """
    use_utc(spark)
    if bootstrap_servers:
        return read_kafka(spark, kafka_options(bootstrap_servers, topic), streaming)
    if streaming:
        return log_stream(spark, tables_dir, [topic])
    return distinct_messages(read_log(spark, tables_dir, [topic]), LOG_COLUMNS).select(*LOG_COLUMNS)


def group_scan(
    spark: SparkSession, tables_dir: str, topic: str = INGEST_TOPIC, group_id: str = INGEST_GROUP,
    bootstrap_servers: str | None = None, username: str = "", password: str = "",
    extra: dict[str, str] | None = None, streaming: bool = False,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """The ingest topic read as an authenticated consumer group from the earliest offsets.

    With ``bootstrap_servers`` it reads Kafka over SASL_PLAINTEXT / PLAIN with
    the caller's credentials; otherwise the Parquet replay in ``tables_dir``.
    ``starting_offsets`` may be the JSON of ``plans.positions.resume_starting_offsets``
    to resume where a stopped group left off.
    """
    use_utc(spark)
    if bootstrap_servers:
        options = group_scan_options(
            bootstrap_servers, topic, group_id, username, password,
            starting_offsets=starting_offsets, extra=extra,
        )
        return read_kafka(spark, options, streaming)
    if streaming:
        return log_stream(spark, tables_dir, [topic])
    return distinct_messages(read_log(spark, tables_dir, [topic]), LOG_COLUMNS).select(*LOG_COLUMNS)


def metric_pairs(record: dict, emit: Callable[[dict], None]) -> None:
    """Example per-record code: one output per ``name=value`` token of a metrics text."""
    text = record["value"]
    if not text:
        return
    for token in text.split():
        name, sep, value = token.partition("=")
        if sep and name:
            emit({"partition": record["partition"], "offset": record["offset"],
                  "name": name, "value": value})


METRIC_PAIRS_SCHEMA = "partition int, offset long, name string, value string"


def process_function(
    spark: SparkSession, tables_dir: str, topic: str = "metrics-topic",
    fn: Callable[[dict, Callable[[dict], None]], None] = metric_pairs,
    schema: str = METRIC_PAIRS_SCHEMA,
) -> DataFrame:
    """Run per-record code with a collector over a topic's decoded records.

    By default it splits each metrics text into one row per ``name=value``
    pair, so a record yields zero, one or many outputs.
    """
    msgs = distinct_messages(read_log(spark, tables_dir, [topic]), ["headers", "key", "value"])
    records = decode.decode_keyed(msgs).select("partition", "offset", "key", "value")
    return process_records(records, fn, schema)


# Reference SQL (DuckDB dialect, tables as views) stating what the queries return.

RAW_LOG_ARCHIVE_SQL = """
SELECT DISTINCT "key", "value", topic, "partition", "offset", "timestamp", "timestampType", headers
FROM topic_log
"""

ACTIVITY_SESSIONS_SQL = """
WITH m AS (SELECT DISTINCT "partition", "offset", "key", "timestamp" FROM topic_log
           WHERE topic = 'test-topic' AND "key" IS NOT NULL),
p AS (SELECT *, lag("timestamp") OVER (PARTITION BY "key" ORDER BY "timestamp", "partition", "offset") AS before FROM m),
s AS (SELECT *, sum(CASE WHEN "timestamp" - before <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END) OVER (
          PARTITION BY "key" ORDER BY "timestamp", "partition", "offset" ROWS UNBOUNDED PRECEDING) AS session FROM p)
SELECT "key", min("timestamp") AS started_at, max("timestamp") AS ended_at, count(*) AS messages
FROM s GROUP BY "key", session
"""

TOPIC_SCAN_SQL = RAW_LOG_ARCHIVE_SQL.rstrip() + "\nWHERE topic = 'test-topic'\n"

GROUP_SCAN_SQL = RAW_LOG_ARCHIVE_SQL.rstrip() + "\nWHERE topic = 'input-topic'\n"

FAN_OUT_SQL = """
WITH m AS (SELECT count(*) AS n FROM (SELECT DISTINCT "partition", "offset" FROM topic_log
                                      WHERE topic = 'test-topic'))
SELECT 'discard' AS sink, n AS "rows" FROM m
UNION ALL
SELECT 'print' AS sink, n AS "rows" FROM m
"""
