"""Per-partition progress across micro-batches: dropping replayed copies and
continuing running counts.

A log delivers each partition in offset order; an at-least-once copy of a
message can show up again in a later batch.  The progress of a partition is
two numbers: how many messages it has delivered and its highest offset.  A
message above the highest offset is new.  One at or below it is looked up in
what the job has written: a copy is dropped, a message that only arrives late is
kept, or refused where the job numbers messages.  The lookup opens only batches
that wrote offsets in question (``written_ranges``), so a batch without such
messages reads no earlier output.  New messages are ranked within the batch
(skew-safe, see ``operators.ordering``) and their counts continue from the
stored total.

Progress is stored as a small table, one row per partition, in two folders that
take turns: batch ``n`` reads what batch ``n - 1`` wrote and overwrites what batch
``n - 2`` wrote, so a replayed batch sees exactly what it saw the first time and a
restart continues the counts.  A new run folder starts them again at 1.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.operators.ordering import DEFAULT_BUCKET_WIDTH, with_running_count
from logweave.schema import MESSAGE_KEY, PARTITION_KEY
from logweave.streaming.sinks import batch_path
from logweave.streaming.written_ranges import LATE_RANGES, WrittenRanges, offset_ranges

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("records_seen", T.LongType(), True),
        T.StructField("high_offset", T.LongType(), True),
        T.StructField("batch", T.IntegerType(), True),
        # What the batch itself wrote.
        T.StructField("low", T.LongType(), True),
        T.StructField("high", T.LongType(), True),
    ]
)
PROGRESS = ["topic", "partition", "records_seen", "high_offset"]


class PartitionProgress:
    """Per-partition progress after the last two batches, in two folders below ``path``.

    Spark commits batch ``n`` before it plans ``n + 1``, so the progress of batch
    ``n - 2`` is no longer read when batch ``n`` overwrites it.  All files are read
    and written by Spark, on any storage that it opens.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.ranges = WrittenRanges(f"{self.path}-ranges")

    def slot_path(self, batch_id: int) -> str:
        return f"{self.path}/slot-{int(batch_id) % 2}"

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Progress as of the end of the batch preceding ``batch_id``."""
        if batch_id <= 0:
            return spark.createDataFrame([], PROGRESS_SCHEMA).select(PROGRESS)
        path = self.slot_path(batch_id - 1)
        missing = (
            f"progress of batch {batch_id - 1} is missing at {path}; the run folder "
            "does not belong to this checkpoint, so start the job in a new run folder"
        )
        try:
            stored = spark.read.schema(PROGRESS_SCHEMA).parquet(path)
        except AnalysisException as exc:
            raise RuntimeError(missing) from exc
        if not stored.filter(F.col("batch") != batch_id - 1).isEmpty():
            raise RuntimeError(missing)
        return stored.select(PROGRESS)

    def latest(self, spark: SparkSession, last_batch_id: int) -> DataFrame:
        """Progress after batch ``last_batch_id`` (the records-seen gauge)."""
        return self.before(spark, last_batch_id + 1)

    def write(self, progress: DataFrame, batch_id: int) -> None:
        progress.withColumn("batch", F.lit(int(batch_id))).select(*PROGRESS_SCHEMA.fieldNames()) \
            .coalesce(1).write.mode("overwrite").parquet(self.slot_path(batch_id))
        written = progress.sparkSession.read.schema(PROGRESS_SCHEMA).parquet(self.slot_path(batch_id))
        self.ranges.write(written.filter("low is not null"), batch_id)


def written_keys(
    spark: SparkSession, folder: str, keys: list[str] = MESSAGE_KEY
) -> Callable[[list[int]], DataFrame]:
    """A function that reads the keys of the messages which given batches wrote into ``folder``."""
    kinds = {"topic": "string", "partition": "int", "offset": "long"}
    schema = ", ".join(f"`{k}` {kinds[k]}" for k in keys)

    def read(batches: list[int]) -> DataFrame:
        paths = [batch_path(folder, b) for b in batches]
        return spark.read.schema(schema).option("basePath", folder).parquet(*paths).select(*keys)

    return read


def advance(
    batch: DataFrame,
    batch_id: int,
    progress: PartitionProgress,
    columns: list[str],
    count: bool = True,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    written: Callable[[list[int]], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New messages of one micro-batch, and the progress after it.

    Returns ``(fresh, new_progress, cached)``: ``fresh`` holds one row per message not
    seen before, with ``columns`` and (when ``count``) its ``running_count``;
    ``new_progress`` is the table to store for this batch.  Both read
    ``cached``, the batch's messages, so that the source is read once; call
    ``cached.unpersist()`` when done.

    ``written`` reads the keys of the messages that earlier batches wrote.  With it,
    unseen messages below the highest offset count as new; with ``count`` they
    raise, because later messages already have their numbers.
    """
    spark = batch.sparkSession
    before = progress.before(spark, batch_id)
    # One row per topic partition: bounded by the topics' configuration, not by
    # the data, so it is always broadcast and the batch is never shuffled for it.
    known = F.broadcast(before)
    cols = MESSAGE_KEY + [c for c in columns if c not in MESSAGE_KEY]
    messages = batch.select(*cols).distinct().join(known, PARTITION_KEY, "left").persist()
    fresh = messages.filter(F.col("high_offset").isNull() | (F.col("offset") > F.col("high_offset")))
    late = messages.filter(F.col("offset") <= F.col("high_offset"))
    # One row per partition with such messages, so usually none.
    late_ranges = offset_ranges(late).collect() if written is not None and batch_id > 0 else []
    if late_ranges:
        batches = progress.ranges.batches_with(spark.createDataFrame(late_ranges, LATE_RANGES), batch_id)
        if batches:
            seen = written(batches)
            late = late.join(seen, seen.columns, "left_anti")
        if not count:
            fresh = fresh.unionByName(late)
        elif first := late.select(*MESSAGE_KEY).first():
            messages.unpersist()
            raise RuntimeError(
                f"message {first['topic']}:{first['partition']}:{first['offset']} arrived after "
                "later messages were numbered; replay the log in offset order in a new run folder"
            )
    added = fresh.groupBy(*PARTITION_KEY).agg(
        F.count(F.lit(1)).alias("_added"), F.min("offset").alias("low"), F.max("offset").alias("high")
    )
    new_progress = before.join(added, PARTITION_KEY, "full_outer").select(
        *PARTITION_KEY,
        (F.coalesce("records_seen", F.lit(0)) + F.coalesce("_added", F.lit(0)))
        .cast("long").alias("records_seen"),
        F.greatest("high_offset", "high").alias("high_offset"), "low", "high",
    )
    if count:
        fresh = with_running_count(fresh, "_batch_rank", bucket_width=bucket_width).withColumn(
            "running_count",
            (F.coalesce(F.col("records_seen"), F.lit(0)) + F.col("_batch_rank")).cast("long"),
        ).drop("_batch_rank")
    return fresh.drop("records_seen", "high_offset"), new_progress, messages
