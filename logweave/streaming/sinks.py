"""Sinks: batch-id-keyed tables, a text print sink, a discard sink, a
per-record callback sink, and fan-out of one batch to several sinks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Callback sinks run in Python workers; ship this module by value so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SINK_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("sink", T.StringType(), True),
        T.StructField("rows", T.LongType(), True),
    ]
)


def batch_path(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch={int(batch_id)}"


def write_batch(
    df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet",
    partition_by: tuple[str, ...] = (),
) -> None:
    """Write one micro-batch into its own folder, replacing it if the batch reruns.

    ``partition_by`` lays the batch out in sub-folders (for example by topic)
    so that later reads of one value prune the others.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(batch_path(folder, batch_id))


def read_batches(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """All batches written by ``write_batch``, without the batch column."""
    return spark.read.format(fmt).load(folder).drop("batch")


def print_sink(lines: DataFrame, folder: str, batch_id: int) -> None:
    """Print sink: every line of the batch as text, one line per element.

    Unlike the console sink, which shows a few rows on the driver, this keeps
    every line, written in parallel by the executors.
    """
    write_batch(lines.select(F.col("line").cast("string")), folder, batch_id, "text")


def discard_sink(df: DataFrame) -> None:
    """Discard sink: runs the batch's plan and keeps nothing."""
    df.write.format("noop").mode("overwrite").save()


class RecordSink(Protocol):
    """A per-record callback, opened once per task and closed at its end.

    ``process`` may return a dict to have it recorded.
    """

    def open(self, partition_id: int, batch_id: int) -> None: ...

    def process(self, row: Row) -> dict | None: ...

    def close(self, error: BaseException | None) -> None: ...


def callback_sink(
    df: DataFrame, factory: Callable[[], RecordSink], batch_id: int,
    folder: str | None = None, schema: str | None = None,
) -> int:
    """Hand every row of the batch to a callback, one per task; returns the rows handed over.

    What the callbacks return is written by Spark as rows of ``schema`` into the
    batch's own folder below ``folder``: only tasks that succeed add records, and
    a repeated batch replaces its own.
    """
    kept = df.sparkSession.createDataFrame([], schema or "nothing boolean").toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sink = factory()
        sink.open(TaskContext.get().partitionId(), batch_id)
        error: BaseException | None = None
        try:
            for batch in batches:
                records = [sink.process(Row(**values)) for values in batch.to_pylist()]
                yield pa.RecordBatch.from_pylist([r for r in records if r is not None] if schema else [], schema=kept)
        except BaseException as exc:
            error = exc
            raise
        finally:
            sink.close(error)

    received = Observation()
    records = df.observe(received, F.count(F.lit(1)).alias("rows")).mapInArrow(run, schema or "nothing boolean")
    if folder and schema:
        write_batch(records, folder, batch_id)
    else:
        discard_sink(records)
    return received.get["rows"]


def start_callback_stream(
    stream: DataFrame, factory: Callable[[], RecordSink], checkpoint: str,
    available_now: bool = False, processing_time: str = "5 seconds",
    folder: str | None = None, schema: str | None = None,
):
    """End any append-mode stream in a per-record callback sink (see ``callback_sink``)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        callback_sink(batch, factory, batch_id, folder, schema)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time
    )
    return writer.start()


class FieldRecorder:
    """A callback sink that records some fields of every row it is handed."""

    def __init__(self, fields: tuple[str, ...]):
        self.fields = fields

    def open(self, partition_id: int, batch_id: int) -> None:
        pass

    def process(self, row: Row) -> dict:
        return {f: row[f] for f in self.fields}

    def close(self, error: BaseException | None) -> None:
        pass


def record_sink_counts(
    spark: SparkSession, counts: dict[str, int], folder: str, batch_id: int
) -> None:
    """Store how many elements each sink received in this batch."""
    df = spark.createDataFrame(list(counts.items()), SINK_COUNTS_SCHEMA)
    write_batch(df.coalesce(1), folder, batch_id)


def sink_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Elements received per sink over all batches (a rerun batch counts once)."""
    return (
        spark.read.schema(SINK_COUNTS_SCHEMA).parquet(folder)
        .groupBy("sink").agg(F.sum("rows").cast("long").alias("rows"))
    )
