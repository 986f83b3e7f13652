"""Which batches of a stream wrote which offsets, so that a lookup opens only those.

Batch ``n`` stores one row per partition: the lowest and highest offset it wrote.
Files are merged like the digits of a counter: the file of batch ``n`` also
covers the batches before it, as many as the largest power of two that divides
``n + 1`` allows.  All earlier batches are then covered by at most one file per
binary digit of their number, and writing a file reads one earlier file on
average, however long the stream runs.  A batch that Spark repeats overwrites its
own file with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.schema import PARTITION_KEY

LATE_RANGES = "topic string, `partition` int, low bigint, high bigint"
RANGES = LATE_RANGES + ", batch int"


class WrittenRanges:
    """Offset ranges per batch and partition, in small files below ``path``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def file(self, batch_id: int) -> str:
        return f"{self.path}/upto-{int(batch_id)}"

    def write(self, ranges: DataFrame, batch_id: int) -> None:
        """Store what ``batch_id`` wrote, as rows (topic, partition, low, high)."""
        spark = ranges.sparkSession
        rows = ranges.select(*PARTITION_KEY, "low", "high", F.lit(int(batch_id)).alias("batch"))
        merged, step = [], 1
        while (batch_id + 1) % (2 * step) == 0:
            merged.append(self.file(batch_id - step))
            step *= 2
        if merged:
            rows = rows.unionByName(spark.read.schema(RANGES).parquet(*merged))
        rows.coalesce(1).write.mode("overwrite").parquet(self.file(batch_id))

    def files_before(self, batch_id: int) -> list[str]:
        """The files that together cover every batch before ``batch_id``, each once."""
        files, left = [], int(batch_id)
        while left > 0:
            files.append(self.file(left - 1))
            left -= left & -left
        return files

    def batches_with(self, wanted: DataFrame, batch_id: int) -> list[int]:
        """Batches before ``batch_id`` whose ranges meet those of ``wanted`` (topic, partition, low, high).

        ``wanted`` has one row per partition, as many as the topics' configuration sets.
        """
        if batch_id <= 0:
            return []
        ranges = wanted.sparkSession.read.schema(RANGES).parquet(*self.files_before(batch_id)).alias("r")
        asked = F.broadcast(wanted).alias("w")
        meet = (F.col("r.low") <= F.col("w.high")) & (F.col("r.high") >= F.col("w.low"))
        for key in PARTITION_KEY:
            meet = meet & (F.col(f"r.{key}") == F.col(f"w.{key}"))
        return sorted(r["batch"] for r in ranges.join(asked, meet, "left_semi").select("batch").distinct().collect())


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Lowest and highest offset of each partition in ``messages``."""
    return messages.groupBy(*PARTITION_KEY).agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
