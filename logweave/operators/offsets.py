"""Partition positions: log end offsets, consumer-group commits, lag and backlog."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.joins import broadcast_if_small
from logweave.operators.ordering import DEFAULT_BUCKET_WIDTH, bucket_sets, count_below
from logweave.schema import PARTITION_KEY

GROUP_PARTITION = ["group_id", "topic", "partition"]

# Commits of one group and partition are ordered within buckets of this many
# microseconds of commit time (one hour).
COMMIT_BUCKET_MICROS = 3_600_000_000


def partition_extent(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): messages, earliest offset and end offset (greatest + 1).

    ``messages`` holds one row per message.  A plain aggregation, partial
    before the shuffle, so a large partition costs one row per map task.
    """
    return messages.groupBy(*PARTITION_KEY).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("earliest_offset"),
        (F.max("offset") + 1).alias("end_offset"),
    )


def log_extent(log: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """``partition_extent`` of raw log rows (copies count once), from the same
    offset-bucket sets the ordering operators build, so a job that also ranks
    or counts below offsets shuffles the log only once."""
    sets = bucket_sets(log, [], PARTITION_KEY, "offset", bucket_width)
    offsets = F.transform("_items", lambda m: m["offset"])
    per_bucket = sets.select(
        *PARTITION_KEY, F.size("_items").alias("_n"),
        F.array_min(offsets).alias("_lo"), F.array_max(offsets).alias("_hi"),
    )
    return per_bucket.groupBy(*PARTITION_KEY).agg(
        F.sum("_n").cast("long").alias("messages"),
        F.min("_lo").alias("earliest_offset"),
        (F.max("_hi") + 1).alias("end_offset"),
    )


def log_end_offsets(partitions: DataFrame, log: DataFrame) -> DataFrame:
    """Every listed partition with its message count, offsets and unused offsets.

    ``log`` holds log rows; copies count once.
    """
    listed = partitions.select(*PARTITION_KEY).distinct()
    extent = log_extent(log)
    return (
        listed.join(extent, PARTITION_KEY, "left")
        .select(
            *PARTITION_KEY,
            F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
            "earliest_offset",
            "end_offset",
            (F.col("end_offset") - F.col("earliest_offset") - F.col("messages"))
            .alias("unused_offsets"),
        )
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """Latest commit of each (group, topic, partition): greatest committed_at,
    ties broken by the greatest committed_offset."""
    latest = commits.groupBy(*GROUP_PARTITION).agg(
        F.max(F.struct("committed_at", "committed_offset")).alias("_c")
    )
    return latest.select(
        *GROUP_PARTITION,
        F.col("_c.committed_offset").alias("committed_offset"),
        F.col("_c.committed_at").alias("committed_at"),
    )


def consumer_lag(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Per group and partition: latest commit, log end and lag in messages.

    The lag counts messages at or above the committed offset, which differs
    from ``end_offset - committed_offset`` wherever offsets have gaps.
    ``log`` holds log rows; copies count once.
    """
    latest = latest_commits(commits)
    extent = log_extent(log).select(*PARTITION_KEY, "messages", "end_offset")
    below = count_below(log, latest, position="committed_offset")
    return (
        below.join(extent, PARTITION_KEY, "left")
        .select(
            "group_id", *PARTITION_KEY, "committed_offset", "committed_at", "end_offset",
            (F.coalesce("messages", F.lit(0)) - F.col("messages_below"))
            .cast("long").alias("lag_messages"),
        )
    )


def resume_positions(
    partitions: DataFrame, commits: DataFrame, group_id: str, topic: str
) -> DataFrame:
    """Where ``group_id`` resumes in each partition of ``topic``.

    The latest commit's offset, even when it went backwards; NULL where the
    group never committed, meaning the earliest message.
    """
    listed = partitions.filter(F.col("topic") == topic).select("partition").distinct()
    latest = latest_commits(
        commits.filter((F.col("group_id") == group_id) & (F.col("topic") == topic))
    ).select("partition", F.col("committed_offset").alias("resume_offset"))
    return listed.join(latest, "partition", "left")


def resume_backlog(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or above their partition's resume position.

    ``positions`` has one row per partition of one topic, so it is broadcast
    after a size check and the log is never shuffled for this join.
    """
    return messages.join(broadcast_if_small(positions), "partition").filter(
        F.col("resume_offset").isNull() | (F.col("offset") >= F.col("resume_offset"))
    ).drop("resume_offset")


def starting_offsets_json(positions: DataFrame, topic: str) -> str:
    """Kafka ``startingOffsets`` JSON for the resume positions (-2 = earliest).

    Collects one row per partition of the topic: a metadata-sized result.
    """
    rows = positions.select("partition", "resume_offset").collect()
    spec = {
        str(r["partition"]): (-2 if r["resume_offset"] is None else int(r["resume_offset"]))
        for r in sorted(rows, key=lambda r: r["partition"])
    }
    return json.dumps({topic: spec})


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: str,
    output: str,
) -> DataFrame:
    """Add the ``value`` of the previous row by ``order`` within ``keys``.

    ``bucket`` is a column non-decreasing in ``order``.  Rows are ordered within
    (keys, bucket), and the first row of a bucket takes the last value of the
    nearest earlier bucket, found on a table of one row per bucket, so one busy
    key never lands whole in one task.
    """
    keys = list(keys)
    in_bucket = Window.partitionBy(*keys, bucket).orderBy(*order)
    local = df.withColumn("_prev_local", F.lag(value).over(in_bucket))
    lasts = (
        df.groupBy(*keys, bucket)
        .agg(F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                            F.col(value).alias("_v"))).alias("_last"))
        .withColumn(
            "_prev_bucket",
            F.lag(F.col("_last._v")).over(Window.partitionBy(*keys).orderBy(bucket)),
        )
        .drop("_last")
    )
    return (
        local.join(lasts, [*keys, bucket])
        .withColumn(output, F.coalesce("_prev_local", "_prev_bucket"))
        .drop("_prev_local", "_prev_bucket")
    )


def commit_regressions(
    commits: DataFrame, bucket_micros: int = COMMIT_BUCKET_MICROS
) -> DataFrame:
    """Commits whose offset is below the previous commit's, per group and partition.

    A commit is a distinct (group, topic, partition, committed_at,
    committed_offset); repeats and rows differing only in epoch or metadata are
    one commit.  Equal offsets are not a regression.
    """
    distinct = commits.select(*GROUP_PARTITION, "committed_at", "committed_offset").distinct()
    bucketed = distinct.withColumn(
        "_bucket", F.expr(f"unix_micros(committed_at) div {int(bucket_micros)}")
    )
    with_prev = with_previous(
        bucketed, GROUP_PARTITION, ["committed_at", "committed_offset"],
        "committed_offset", "_bucket", "previous_offset",
    )
    return with_prev.filter(F.col("committed_offset") < F.col("previous_offset")).select(
        *GROUP_PARTITION, "committed_at", "committed_offset", "previous_offset"
    )
