"""Position jobs: log end offsets, consumer lag, resume backlog, commit resets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import lag_history, offsets
from logweave.plans.common import INGEST_GROUP, INGEST_TOPIC
from logweave.session import use_utc
from logweave.sources.log import read_log, read_table


def log_end_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed partition: messages, earliest and end offset, unused offsets."""
    use_utc(spark)
    partitions = read_table(spark, tables_dir, "topic_partitions")
    return offsets.log_end_offsets(partitions, read_log(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and partition, messages between the latest commit and the log end."""
    use_utc(spark)
    commits = read_table(spark, tables_dir, "group_commits")
    return offsets.consumer_lag(commits, read_log(spark, tables_dir))


def consumer_lag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At every commit, how many messages its group had yet to read in the partition."""
    use_utc(spark)
    return lag_history.consumer_lag_history(read_table(spark, tables_dir, "group_commits"), read_log(spark, tables_dir))


def resume_positions(
    spark: SparkSession, tables_dir: str, group_id: str = INGEST_GROUP, topic: str = INGEST_TOPIC
) -> DataFrame:
    """Where a stopped group resumes in each partition of a topic (NULL = earliest)."""
    use_utc(spark)
    return offsets.resume_positions(
        read_table(spark, tables_dir, "topic_partitions"),
        read_table(spark, tables_dir, "group_commits"),
        group_id, topic,
    )


def resume_starting_offsets(
    spark: SparkSession, tables_dir: str, group_id: str = INGEST_GROUP, topic: str = INGEST_TOPIC
) -> str:
    """The resume positions as a Kafka ``startingOffsets`` option value."""
    return offsets.starting_offsets_json(resume_positions(spark, tables_dir, group_id, topic), topic)


def resume_backlog(
    spark: SparkSession, tables_dir: str, group_id: str = INGEST_GROUP, topic: str = INGEST_TOPIC
) -> DataFrame:
    """The messages a stopped group reads again when it resumes from its last commits."""
    positions = resume_positions(spark, tables_dir, group_id, topic)
    backlog = offsets.resume_backlog(read_log(spark, tables_dir, [topic]), positions)
    return backlog.select("partition", "offset", "timestamp").distinct()


def commit_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a group's position in a partition backwards."""
    use_utc(spark)
    return offsets.commit_regressions(read_table(spark, tables_dir, "group_commits"))


# Reference SQL (DuckDB dialect, tables as views) stating what the queries return.

LOG_END_OFFSETS_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log),
x AS (SELECT topic, "partition", count(*) AS n, min("offset") AS lo, max("offset") + 1 AS hi
      FROM m GROUP BY topic, "partition"),
p AS (SELECT DISTINCT topic, "partition" FROM topic_partitions)
SELECT p.topic, p."partition", coalesce(x.n, 0) AS messages, x.lo AS earliest_offset,
       x.hi AS end_offset, x.hi - x.lo - x.n AS unused_offsets
FROM p LEFT JOIN x ON x.topic = p.topic AND x."partition" = p."partition"
"""

_LATEST_COMMITS_SQL = """
SELECT * FROM (
  SELECT group_id, topic, "partition", committed_offset, committed_at,
         row_number() OVER (PARTITION BY group_id, topic, "partition"
                            ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM group_commits) WHERE rn = 1"""

CONSUMER_LAG_SQL = f"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log),
l AS ({_LATEST_COMMITS_SQL}),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM m GROUP BY topic, "partition")
SELECT l.group_id, l.topic, l."partition", l.committed_offset, l.committed_at, e.end_offset,
       (SELECT count(*) FROM m WHERE m.topic = l.topic AND m."partition" = l."partition"
                                 AND m."offset" >= l.committed_offset) AS lag_messages
FROM l LEFT JOIN e ON e.topic = l.topic AND e."partition" = l."partition"
"""

CONSUMER_LAG_HISTORY_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_log),
p AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS present FROM m),
c AS (SELECT DISTINCT group_id, topic, "partition", committed_at, committed_offset FROM group_commits)
SELECT c.group_id, c.topic, c."partition", c.committed_at, c.committed_offset, count(p."offset") AS lag_messages
FROM c LEFT JOIN p ON p.topic = c.topic AND p."partition" = c."partition"
                  AND p.present <= c.committed_at AND p."offset" >= c.committed_offset
GROUP BY ALL
"""

RESUME_BACKLOG_SQL = f"""
WITH m AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM topic_log WHERE topic = 'input-topic'),
p AS (SELECT DISTINCT "partition" FROM topic_partitions WHERE topic = 'input-topic'),
l AS ({_LATEST_COMMITS_SQL}),
pos AS (SELECT p."partition", l.committed_offset FROM p
        LEFT JOIN l ON l."partition" = p."partition" AND l.group_id = 'my-group' AND l.topic = 'input-topic')
SELECT m."partition", m."offset", m."timestamp"
FROM m JOIN pos ON pos."partition" = m."partition"
WHERE pos.committed_offset IS NULL OR m."offset" >= pos.committed_offset
"""

COMMIT_REGRESSIONS_SQL = """
WITH d AS (SELECT DISTINCT group_id, topic, "partition", committed_at, committed_offset FROM group_commits),
w AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                           ORDER BY committed_at, committed_offset) AS previous_offset
      FROM d)
SELECT group_id, topic, "partition", committed_at, committed_offset, previous_offset
FROM w WHERE committed_offset < previous_offset
"""
