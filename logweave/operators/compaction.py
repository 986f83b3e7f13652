"""Compacted-topic view: the latest value per key, tombstones removing keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import decode_text
from logweave.operators.joins import broadcast_if_small
from logweave.schema import PARTITION_KEY


def compacted_view(log: DataFrame, partitions: DataFrame) -> DataFrame:
    """Per (topic, partition, key) of compacted partitions, the latest message.

    The latest is the highest offset; copies of a message are equal, so no
    deduplication is needed.  Keys compare as exact bytes and NULL keys are
    ignored.  A key whose latest value is NULL (a tombstone) is removed.  The
    per-key maximum is aggregated before the shuffle, so a hot key costs one
    row per map task.
    """
    compact = partitions.filter(F.col("cleanup_policy") == "compact").select(*PARTITION_KEY).distinct()
    scoped = log.filter(F.col("key").isNotNull()).join(
        broadcast_if_small(compact), PARTITION_KEY, "left_semi"
    )
    latest = scoped.groupBy(*PARTITION_KEY, "key").agg(
        F.max(F.struct("offset", "value", "timestamp")).alias("_m")
    )
    return latest.filter(F.col("_m.value").isNotNull()).select(
        *PARTITION_KEY,
        "key",
        decode_text(F.col("_m.value")).alias("value"),
        F.col("_m.offset").alias("offset"),
        F.col("_m.timestamp").alias("timestamp"),
    )
