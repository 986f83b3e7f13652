"""Per-partition ordered computations that stay parallel under skew.

A Kafka partition is ordered by offset, and several questions are prefix
questions over that order: a message's rank (its running count), the newest
timestamp seen before it, or how many messages lie below a committed offset.
Partitioning a window by (topic, partition) alone would put a whole partition,
possibly a third of the log, in one task.  Instead each partition's offsets are
cut into fixed-width ranges ("offset buckets"):

1. group the log rows by (topic, partition, bucket), collecting the set of
   messages.  The set is built partially before the shuffle, so at-least-once
   copies collapse map-side, and a bucket holds at most ``bucket_width``
   messages, so every task is bounded whatever the skew.  Exploding the sets
   gives one row per message, already clustered by bucket: any window within
   a bucket needs no further shuffle;
2. aggregate each bucket to one row and take the prefix over buckets, a small
   table of about ``messages / bucket_width`` rows per partition;
3. join the bucket prefix back on (topic, partition, bucket).  Adaptive
   execution broadcasts it when its measured size is under the broadcast
   threshold and sort-merge joins it otherwise.

Only narrow columns (offsets, timestamps) belong in the collected sets; wide
payloads are joined back on the message key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.schema import PARTITION_KEY

# Offsets per bucket.  Bounds the rows of one task; at this width a partition of
# 10^10 messages has about 150,000 buckets.
DEFAULT_BUCKET_WIDTH = 1 << 16

BUCKET = "_offset_bucket"


def offset_bucket(offset: str = "offset", width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    """Floor of offset / width, exact for any long offset."""
    return F.expr(f"(`{offset}` - pmod(`{offset}`, {int(width)})) div {int(width)}")


def _earlier_buckets(keys: Sequence[str]) -> Window:
    return (
        Window.partitionBy(*keys).orderBy(BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def bucket_sets(
    log: DataFrame,
    carry: Sequence[str] = (),
    partition_key: Sequence[str] = PARTITION_KEY,
    order: str = "offset",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """One row per (partition, bucket) with the set ``_items`` of its messages.

    Items are structs of ``order`` and ``carry``; rows equal in these columns
    (copies of a message) are one item.
    """
    keys = list(partition_key)
    # The explicit not-NULL filter keeps every consumer of the sets on the same
    # plan, so Spark reuses one shuffle for all of them.
    not_null = F.col(order).isNotNull()
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (
        log.filter(not_null)
        .groupBy(*keys, offset_bucket(order, bucket_width).alias(BUCKET))
        .agg(F.collect_set(F.struct(order, *carry)).alias("_items"))
        .filter(F.col(BUCKET).isNotNull())
    )


def bucketed_messages(
    log: DataFrame,
    carry: Sequence[str] = (),
    partition_key: Sequence[str] = PARTITION_KEY,
    order: str = "offset",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """One row per message with its bucket, clustered by (partition, bucket)."""
    keys = list(partition_key)
    sets = bucket_sets(log, carry, keys, order, bucket_width)
    return sets.select(*keys, BUCKET, F.explode("_items").alias("_m")).select(
        *keys, BUCKET, *[F.col(f"_m.{c}").alias(c) for c in [order, *carry]]
    )


def running_counts(
    log: DataFrame,
    carry: Sequence[str] = (),
    output: str = "running_count",
    partition_key: Sequence[str] = PARTITION_KEY,
    order: str = "offset",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """One row per message of ``log`` (copies collapse) with its 1-based rank by
    ``order`` within its partition, and the narrow ``carry`` columns.

    Offsets have gaps, so this is a rank and never an offset difference:
    offsets 5, 9, 4294967296 give 1, 2, 3.
    """
    keys = list(partition_key)
    messages = bucketed_messages(log, carry, keys, order, bucket_width)
    return _ranked(messages, keys, order, output)


def _ranked(bucketed: DataFrame, keys: list[str], order: str, output: str) -> DataFrame:
    in_bucket = Window.partitionBy(*keys, BUCKET).orderBy(order)
    ranked = bucketed.withColumn("_rank_in_bucket", F.row_number().over(in_bucket))
    bases = (
        bucketed.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_bucket_rows"))
        .withColumn("_base", F.coalesce(F.sum("_bucket_rows").over(_earlier_buckets(keys)), F.lit(0)))
        .drop("_bucket_rows")
    )
    return (
        ranked.join(bases, [*keys, BUCKET])
        .withColumn(output, (F.col("_base") + F.col("_rank_in_bucket")).cast("long"))
        .drop(BUCKET, "_base", "_rank_in_bucket")
    )


def with_running_count(
    messages: DataFrame,
    output: str = "running_count",
    partition_key: Sequence[str] = PARTITION_KEY,
    order: str = "offset",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add the running count to rows that are already one per message.

    For inputs with wide columns (payloads), which must not be collected into
    bucket sets: ranks within (partition, bucket) windows, then adds the bucket
    prefix.
    """
    keys = list(partition_key)
    # Explicit not-NULL filters keep both branches of the ranking on one plan,
    # so Spark computes the input once and reuses its shuffle.
    not_null = F.col(order).isNotNull() & F.col(BUCKET).isNotNull()
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    bucketed = messages.withColumn(BUCKET, offset_bucket(order, bucket_width)).filter(not_null)
    return _ranked(bucketed, keys, order, output)


def newest_before(
    log: DataFrame,
    value: str = "timestamp",
    output: str = "newest_before",
    partition_key: Sequence[str] = PARTITION_KEY,
    order: str = "offset",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """One row per message with ``value`` and the greatest ``value`` among the
    earlier messages (lower ``order``) of its partition; NULL for the first."""
    keys = list(partition_key)
    messages = bucketed_messages(log, [value], keys, order, bucket_width)
    before_in_bucket = (
        Window.partitionBy(*keys, BUCKET).orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = messages.withColumn("_local_max", F.max(value).over(before_in_bucket))
    prior = (
        messages.groupBy(*keys, BUCKET).agg(F.max(value).alias("_bucket_max"))
        .withColumn("_prior_max", F.max("_bucket_max").over(_earlier_buckets(keys)))
        .drop("_bucket_max")
    )
    return (
        local.join(prior, [*keys, BUCKET])
        .withColumn(output, F.greatest("_local_max", "_prior_max"))
        .drop(BUCKET, "_local_max", "_prior_max")
    )


def count_below(
    log: DataFrame,
    probes: DataFrame,
    position: str,
    output: str = "messages_below",
    partition_key: Sequence[str] = PARTITION_KEY,
    order: str = "offset",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """For each probe row, count its partition's messages with ``order`` < ``position``.

    ``log`` holds log rows (copies collapse); ``probes`` holds the partition key
    and ``position`` and may carry other columns, which are kept.  A probe is
    never paired with individual messages: it is joined to its own bucket's
    set of offsets (counting those below it), and the messages of all earlier
    buckets come from a running sum over a table of one row per bucket, with
    the probes sorted in among the buckets.
    """
    keys = list(partition_key)
    sets = bucket_sets(log, [], keys, order, bucket_width).select(
        *keys, BUCKET, F.transform("_items", lambda m: m[order]).alias("_offsets")
    )
    probe_cols = [c for c in probes.columns if c not in keys]
    tagged = probes.withColumn(BUCKET, offset_bucket(position, bucket_width))
    probe_rows = tagged.join(sets, [*keys, BUCKET], "left").select(
        *keys, BUCKET,
        F.struct(*probe_cols).alias("_probe"),
        F.coalesce(F.size(F.filter("_offsets", lambda o: o < F.col(position))), F.lit(0))
        .alias("_local"),
        F.lit(0).alias("_kind"),
        F.lit(0).cast("long").alias("_n"),
    )
    bucket_rows = sets.select(
        *keys, BUCKET,
        F.lit(None).cast(probe_rows.schema["_probe"].dataType).alias("_probe"),
        F.lit(0).alias("_local"),
        F.lit(1).alias("_kind"),
        F.size("_offsets").cast("long").alias("_n"),
    )
    # Probes sort ahead of their own bucket's row: only earlier buckets are summed.
    before = (
        Window.partitionBy(*keys).orderBy(BUCKET, "_kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        probe_rows.unionByName(bucket_rows)
        .withColumn("_earlier", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .filter(F.col("_kind") == 0)
        .select(
            *keys,
            *[F.col(f"_probe.{c}").alias(c) for c in probe_cols],
            (F.col("_earlier") + F.col("_local")).cast("long").alias(output),
        )
    )
