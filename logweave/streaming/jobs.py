"""Streaming jobs: metered enrichment, staged ingest, raw archive, running counts.

A job is a ``foreachBatch`` handler plus a folder layout below one run folder:

    <run>/checkpoint          Spark's offsets and commits
    <run>/progress/slot-0, 1  per-partition progress after the last two batches
    <run>/progress-ranges     offsets that each batch wrote, per partition
    <run>/<output>/batch=N    the job's outputs of batch N

``run_stream`` starts the query and waits for it under the restart policy.
The same handler code runs when a batch backfill calls it on a static
DataFrame with batch id 0.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.functions.text import audit_lines, idempotency_key
from logweave.operators import decode
from logweave.operators.ordering import DEFAULT_BUCKET_WIDTH
from logweave.operators.progress import DEFAULT_START, metered_progress, with_record_text
from logweave.operators.stages import (
    AcknowledgingClient,
    DeliveryClient,
    EnrichmentClient,
    deliver,
    spread,
)
from logweave.operators.temporal import sessions
from logweave.schema import LOG_COLUMNS, MESSAGE_KEY
from logweave.streaming import sinks
from logweave.streaming.recovery import run_with_restarts
from logweave.streaming.sequencer import PROGRESS_SCHEMA, PartitionProgress, advance, written_keys


@dataclass
class StreamSettings:
    """How a streaming job is triggered and restarted."""

    available_now: bool = False
    processing_time: str = "5 seconds"
    max_restarts: int = 3
    restart_delay_seconds: float = 5.0
    query_name: str | None = None


RECORDS_METRIC = "records"


def _start(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    run: str,
    settings: StreamSettings,
) -> StreamingQuery:
    # Rows read per micro-batch, published in the query's progress reports
    # (``lastProgress["observedMetrics"]``).  A rerun batch reports again; the
    # durable totals are the progress and sink-count tables.
    observed = stream.observe(RECORDS_METRIC, F.count(F.lit(1)).alias(RECORDS_METRIC))
    writer = (
        observed.writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{run}/checkpoint")
        .outputMode("append")
    )
    if settings.query_name:
        writer = writer.queryName(settings.query_name)
    if settings.available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=settings.processing_time)
    return writer.start()


def run_start(spark: SparkSession, run: str) -> dt.datetime:
    """When the job of ``run`` started first: stored with the run, so a restart keeps it."""
    path = f"{run}/started"
    spark.range(1).select(F.unix_micros(F.current_timestamp()).alias("us")).coalesce(1).write.mode("ignore").parquet(path)
    us = spark.read.parquet(path).first()["us"]
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)


def run_stream(
    stream_factory: Callable[[], DataFrame],
    handler: Callable[[DataFrame, int], None],
    run: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Run the job under its restart policy; returns once the query stops."""
    return run_with_restarts(
        lambda: _start(stream_factory(), handler, run, settings),
        settings.max_restarts,
        settings.restart_delay_seconds,
    )


# ---------------------------------------------------------------- metered enrichment


@dataclass
class MeteredEnrichment:
    """Per batch: sequence the topic's messages, enrich them once, feed the sinks.

    Outputs: ``rows`` (progress rows, the enrichment materialised once),
    ``print`` (every line as text), a discard sink, an optional per-record
    callback sink, what it returned as ``received`` rows of ``record_schema``, and
    ``sink_counts`` (elements each sink received).  ``clock`` is
    the log column that elapsed time runs to; None takes the time of handling and
    keeps it in the rows, beside the message's own ``timestamp``.
    """

    run: str
    start: dt.datetime = DEFAULT_START
    clock: str | None = "timestamp"
    reversed_elapsed: bool = False
    on_null: str = "keep"
    client_factory: Callable[[], EnrichmentClient] | None = None
    record_sink: Callable[[], sinks.RecordSink] | None = None
    record_schema: str | None = None
    bucket_width: int = DEFAULT_BUCKET_WIDTH

    def __post_init__(self) -> None:
        self.progress = PartitionProgress(f"{self.run}/progress")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh, new_progress, cached = advance(
            batch, batch_id, self.progress, ["headers", "value", self.clock or "timestamp"],
            bucket_width=self.bucket_width,
            written=written_keys(spark, f"{self.run}/rows", ["partition", "offset"]),
        )
        try:
            clock, keep = self.clock or "handled_at", ()
            if self.clock is None:
                fresh, keep = fresh.withColumn(clock, F.current_timestamp()), ("timestamp", clock)
            records = decode.decode_value_only(fresh, self.on_null, keep=[*dict.fromkeys([clock, *keep]), "running_count"])
            rows = metered_progress(
                records, self.start, clock, self.reversed_elapsed, self.client_factory, keep
            )
            sinks.write_batch(rows, f"{self.run}/rows", batch_id)
            written = spark.read.parquet(sinks.batch_path(f"{self.run}/rows", batch_id))
            printed, discarded = Observation(), Observation()
            received = F.count(F.lit(1)).alias("rows")
            sinks.print_sink(written.select("line").observe(printed, received), f"{self.run}/print", batch_id)
            sinks.discard_sink(written.observe(discarded, received))
            counts = {"print": printed.get["rows"], "discard": discarded.get["rows"]}
            if self.record_sink is not None:
                counts["callback"] = sinks.callback_sink(
                    written.select("partition", "offset", "line"), self.record_sink, batch_id,
                    f"{self.run}/received", self.record_schema)
            sinks.record_sink_counts(spark, counts, f"{self.run}/sink_counts", batch_id)
            self.progress.write(new_progress, batch_id)
        finally:
            cached.unpersist()


# ---------------------------------------------------------------- staged ingest


@dataclass
class StagedIngest:
    """Per batch: decode, save, transform, deliver, in that order.

    The save writes the batch's records (keyed by topic, partition, offset)
    before anything is delivered, and delivery reads the saved records, spread
    over ``tasks`` tasks (as many as the saved files give if None).  A
    replayed batch overwrites its own saved and status folders.
    """

    run: str
    on_null: str = "keep"
    tasks: int | None = 16
    transform: Callable[[Column], Column] = field(default=lambda v: v)
    client_factory: Callable[[], DeliveryClient] = AcknowledgingClient
    bucket_width: int = DEFAULT_BUCKET_WIDTH

    def __post_init__(self) -> None:
        self.progress = PartitionProgress(f"{self.run}/progress")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh, new_progress, cached = advance(
            batch, batch_id, self.progress, ["headers", "key", "value"], count=False,
            bucket_width=self.bucket_width,
            written=written_keys(spark, f"{self.run}/saved"),
        )
        try:
            records = decode.decode_keyed(fresh, self.on_null, keep=["topic"])
            sinks.write_batch(records, f"{self.run}/saved", batch_id)
            saved = spark.read.parquet(sinks.batch_path(f"{self.run}/saved", batch_id))
            audit = with_record_text(saved).select(
                "partition", "offset",
                F.inline(audit_lines(F.col("record_text"), self.transform(F.col("value")))),
            )
            sinks.write_batch(audit.select("line"), f"{self.run}/audit", batch_id, "text")
            payloads = saved.select(
                "partition", "offset",
                idempotency_key().alias("idempotency_key"),
                self.transform(F.col("value")).alias("value"),
            )
            if self.tasks:
                payloads = spread(payloads, self.tasks)
            status = deliver(payloads, client_factory=self.client_factory)
            sinks.write_batch(status, f"{self.run}/status", batch_id)
            self.progress.write(new_progress, batch_id)
        finally:
            cached.unpersist()


# ---------------------------------------------------------------- archive and counts


@dataclass
class RawArchive:
    """Per batch: append the batch's new messages, all eight columns unchanged.

    The archive is laid out by topic, so a replay of one topic reads only its
    folders.
    """

    run: str

    def __post_init__(self) -> None:
        self.progress = PartitionProgress(f"{self.run}/progress")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fresh, new_progress, cached = advance(
            batch, batch_id, self.progress, LOG_COLUMNS, count=False,
            written=written_keys(batch.sparkSession, f"{self.run}/archive"),
        )
        try:
            sinks.write_batch(
                fresh.select(*LOG_COLUMNS), f"{self.run}/archive", batch_id, partition_by=("topic",)
            )
            self.progress.write(new_progress, batch_id)
        finally:
            cached.unpersist()


@dataclass
class RunningCounts:
    """Per batch: the running count of every new message, continuing stored counts."""

    run: str
    bucket_width: int = DEFAULT_BUCKET_WIDTH

    def __post_init__(self) -> None:
        self.progress = PartitionProgress(f"{self.run}/progress")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fresh, new_progress, cached = advance(
            batch, batch_id, self.progress, [], bucket_width=self.bucket_width,
            written=written_keys(batch.sparkSession, f"{self.run}/counts"),
        )
        try:
            sinks.write_batch(
                fresh.select(*MESSAGE_KEY, "running_count"), f"{self.run}/counts", batch_id
            )
            self.progress.write(new_progress, batch_id)
        finally:
            cached.unpersist()


@dataclass
class ActivitySessions:
    """Per batch: the spells of activity that its new messages form per key.

    Spells merge in any order (``operators.temporal.sessions``), so no batch has to
    read or rewrite the sessions of earlier ones, and late messages need no
    special treatment.
    """

    run: str
    gap_micros: int

    def __post_init__(self) -> None:
        self.progress = PartitionProgress(f"{self.run}/progress")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fresh, new_progress, cached = advance(
            batch, batch_id, self.progress, ["key", "timestamp"], count=False,
            written=written_keys(batch.sparkSession, f"{self.run}/seen"),
        )
        try:
            sinks.write_batch(fresh.select(*MESSAGE_KEY), f"{self.run}/seen", batch_id)
            spells = fresh.filter("key is not null").select(
                "key", F.col("timestamp").alias("started_at"), F.col("timestamp").alias("ended_at"), F.lit(1).cast("long").alias("messages"))
            sinks.write_batch(sessions(spells, self.gap_micros), f"{self.run}/spells", batch_id)
            self.progress.write(new_progress, batch_id)
        finally:
            cached.unpersist()


def gauge(spark: SparkSession, run: str) -> DataFrame:
    """Records seen per partition after the last batch written under ``run``."""
    versions = spark.read.schema(PROGRESS_SCHEMA).parquet(f"{run}/progress/slot-*")
    last = versions.agg(F.max("batch")).first()[0]
    if last is None:
        return versions.select("topic", "partition", "records_seen").limit(0)
    return versions.filter(F.col("batch") == last).select("topic", "partition", "records_seen")
