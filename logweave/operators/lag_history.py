"""How far behind a consumer group was at each of its commits.

A partition grows at its end only, so a message is present once neither its own
timestamp nor that of any earlier message lies ahead.  Along a partition's
offsets both the offset and this time of presence rise, which turns the lag at a
commit into a difference of two counts: messages present by then, less messages
below the committed offset.

Both counts place each commit into one offset bucket (see ``operators.ordering``)
and count within it there, so neither a long partition nor one with many
commits lands whole in a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.offsets import COMMIT_BUCKET_MICROS, GROUP_PARTITION
from logweave.operators.ordering import BUCKET, DEFAULT_BUCKET_WIDTH, bucketed_messages
from logweave.schema import PARTITION_KEY


def with_presence(log: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """One row per message of ``log`` with its bucket and ``present_us``, when its partition held it."""
    messages = bucketed_messages(log, ["timestamp"], PARTITION_KEY, "offset", bucket_width).select(
        *PARTITION_KEY, BUCKET, "offset", F.unix_micros("timestamp").alias("_us"))
    upto = Window.partitionBy(*PARTITION_KEY, BUCKET).orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*PARTITION_KEY).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prior = messages.groupBy(*PARTITION_KEY, BUCKET).agg(F.max("_us").alias("_newest")) \
        .withColumn("_prior", F.max("_newest").over(earlier)).drop("_newest")
    return messages.withColumn("_local", F.max("_us").over(upto)).join(prior, [*PARTITION_KEY, BUCKET]).select(
        *PARTITION_KEY, BUCKET, "offset", F.greatest("_local", "_prior").alias("present_us"))


def count_up_to(
    messages: DataFrame, probes: DataFrame, value: str, limit: str, output: str, span: int,
    keys: Sequence[str] = PARTITION_KEY,
) -> DataFrame:
    """For each probe, count its partition's messages whose ``value`` is at most the probe's ``limit``.

    ``messages`` holds one row per message with its bucket; ``value`` must not fall
    from one bucket to the next.  A probe belongs to the last bucket that starts
    at or below its limit.  To find it, probes and bucket starts are sorted
    together within ranges of ``span``, and a table of one row per range says what
    the ranges before hold.
    """
    keys = list(keys)
    columns = [c for c in probes.columns if c not in keys]
    buckets = messages.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_n"), F.min(value).alias("_at"))
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.select(
        *keys, "_at", F.struct(F.col(BUCKET).alias("bucket"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("base")).alias("_start"))
    asked = probes.select(*keys, F.col(limit).alias("_at"), F.struct(*columns).alias("_probe"))
    both = starts.unionByName(asked, allowMissingColumns=True).withColumn("_range", F.floor(F.col("_at") / span))

    # At equal values a bucket's start comes before the probes, which include it.
    upto = Window.partitionBy(*keys, "_range").orderBy("_at", F.col("_probe").isNotNull(), "_start").rowsBetween(Window.unboundedPreceding, 0)
    ranges = both.groupBy(*keys, "_range").agg(F.max("_start").alias("_last")).withColumn(
        "_before", F.last("_last", ignorenulls=True).over(
            Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).drop("_last")
    placed = both.withColumn("_here", F.last("_start", ignorenulls=True).over(upto)).where("_probe is not null") \
        .join(ranges, [*keys, "_range"]).withColumn("_start", F.coalesce("_here", "_before"))

    found = placed.where("_start is not null").select(*keys, F.col("_start.bucket").alias(BUCKET), "_at", "_probe", "_start.base")
    rows = messages.select(*keys, BUCKET, F.col(value).alias("_at")).unionByName(found, allowMissingColumns=True)
    within = Window.partitionBy(*keys, BUCKET).orderBy("_at", F.col("_probe").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    counted = rows.withColumn("_count", F.count(F.when(F.col("_probe").isNull(), 1)).over(within)).where("_probe is not null") \
        .select(*keys, "_probe", (F.col("base") + F.col("_count")).alias(output))
    ahead = placed.where("_start is null").select(*keys, "_probe", F.lit(0).cast("long").alias(output))
    return counted.union(ahead).select(*keys, *(F.col(f"_probe.{c}").alias(c) for c in columns), output)


def consumer_lag_history(commits: DataFrame, log: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """One row per commit with ``lag_messages``, what the group had yet to read at that moment.

    A commit is a distinct (group, topic, partition, committed_at, committed_offset).
    ``log`` holds log rows; copies of a message count once.
    """
    messages = with_presence(log, bucket_width)
    distinct = commits.select(*GROUP_PARTITION, "committed_at", "committed_offset").distinct() \
        .withColumn("_last_read", F.col("committed_offset") - 1).withColumn("_us", F.unix_micros("committed_at"))
    read = count_up_to(messages, distinct, "offset", "_last_read", "_read", bucket_width)
    held = count_up_to(messages, read, "present_us", "_us", "_held", COMMIT_BUCKET_MICROS)
    return held.select(
        *GROUP_PARTITION, "committed_at", "committed_offset",
        F.greatest(F.col("_held") - F.col("_read"), F.lit(0)).cast("long").alias("lag_messages"))
