"""Log cleanup by each partition's policy: retention for some, compaction for others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.joins import broadcast_if_small
from logweave.operators.messages import messages_by_key
from logweave.schema import LOG_COLUMNS, MESSAGE_KEY, PARTITION_KEY

DEFAULT_RETENTION_MS = 7 * 24 * 3600 * 1000


def cleaned(log: DataFrame, partitions: DataFrame, now: str) -> DataFrame:
    """The messages of ``log`` that its partitions' cleanup policies keep at the time ``now``.

    A ``delete`` partition starts at its first message that is not older than
    ``retention_ms`` (NULL: seven days, negative: no limit); later ones stay
    however old they are.  A ``compact`` partition keeps the last message of each
    key, tombstones too, and all without a key.  Others lose nothing.

    Both policies come down to offsets: one per partition, and one per key.  The
    messages to keep are found by message key, so a hot key is never joined on.
    """
    policies = broadcast_if_small(partitions.select(*PARTITION_KEY, "cleanup_policy", "retention_ms").distinct())
    governed = log.select(*MESSAGE_KEY, "timestamp", "key").join(policies, PARTITION_KEY)
    retention = F.coalesce("retention_ms", F.lit(DEFAULT_RETENTION_MS)).cast("decimal(20,0)")
    age = F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros("timestamp")
    starts = governed.filter(F.col("cleanup_policy") == "delete").groupBy(*PARTITION_KEY).agg(
        F.min(F.when((retention < 0) | (age <= retention * 1000), F.col("offset"))).alias("_start"))
    latest = governed.filter((F.col("cleanup_policy") == "compact") & F.col("key").isNotNull()) \
        .groupBy(*PARTITION_KEY, "key").agg(F.max("offset").alias("offset")).select(*MESSAGE_KEY, F.lit(True).alias("_latest"))

    policy = F.coalesce("cleanup_policy", F.lit(""))
    stays = F.when(policy == "delete", F.coalesce(F.col("offset") >= F.col("_start"), F.lit(False))) \
        .when((policy == "compact") & F.col("key").isNotNull(), F.col("_latest").isNotNull()).otherwise(True)
    return (
        messages_by_key(log, LOG_COLUMNS)
        .join(latest, MESSAGE_KEY, "left")
        .join(policies.drop("retention_ms"), PARTITION_KEY, "left")
        .join(broadcast_if_small(starts), PARTITION_KEY, "left")
        .filter(stays).select(*LOG_COLUMNS)
    )
