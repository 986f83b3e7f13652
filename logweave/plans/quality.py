"""Log health jobs: skew, rejects, invalid text, late arrivals, copies, compaction, cleanup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import cleanup, compaction, quality
from logweave.plans.common import INGEST_TOPIC, METERED_TOPIC
from logweave.session import new_output_dir, use_utc
from logweave.sources.log import read_log, read_table


def partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: messages, distinct keys and the busiest key's share."""
    use_utc(spark)
    return quality.partition_skew(read_log(spark, tables_dir))


def decode_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that stop the two jobs under the fail policy."""
    use_utc(spark)
    log = read_log(spark, tables_dir, [METERED_TOPIC, INGEST_TOPIC])
    return quality.decode_rejects(log, keyed_topics=(INGEST_TOPIC,))


def invalid_text_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose key or value is not well-formed UTF-8."""
    use_utc(spark)
    return quality.invalid_text_records(read_log(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages older than an earlier message of their partition."""
    use_utc(spark)
    return quality.late_arrivals(read_log(spark, tables_dir))


def repeated_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the log holds more than once, and whether the copies differ."""
    use_utc(spark)
    return quality.repeated_messages(read_log(spark, tables_dir))


def partition_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, keyed messages, tombstones and payload bytes per partition and
    hour, to size consumers and spot bursts."""
    use_utc(spark)
    return quality.partition_throughput(read_log(spark, tables_dir))


def compacted_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest value per key of compacted partitions, tombstones removing keys."""
    use_utc(spark)
    return compaction.compacted_view(
        read_log(spark, tables_dir), read_table(spark, tables_dir, "topic_partitions")
    )


def log_cleanup(
    spark: SparkSession, tables_dir: str, now: str = "2024-02-01T00:00:00Z", out_dir: str | None = None
) -> DataFrame:
    """Write the log without what each partition's cleanup policy drops at the time ``now``.

    The output folder holds the rest as ``topic_log``, so every job can read it as its log.
    """
    use_utc(spark)
    out = new_output_dir(spark, "log_cleanup", out_dir)
    kept = cleanup.cleaned(read_log(spark, tables_dir), read_table(spark, tables_dir, "topic_partitions"), now)
    kept.write.parquet(f"{out}/topic_log.parquet")
    return read_log(spark, out)


# Reference SQL (DuckDB dialect, tables as views) stating what the queries return.

PARTITION_SKEW_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "key" FROM topic_log),
t AS (SELECT topic, "partition", count(*) AS messages FROM m GROUP BY topic, "partition"),
k AS (SELECT topic, "partition", "key", count(*) AS n FROM m WHERE "key" IS NOT NULL
      GROUP BY topic, "partition", "key"),
r AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY n DESC, "key") AS rn FROM k),
a AS (SELECT topic, "partition", CAST(sum(n) AS BIGINT) AS keyed, count(*) AS distinct_keys
      FROM k GROUP BY topic, "partition")
SELECT t.topic, t."partition", t.messages, coalesce(a.keyed, 0) AS keyed,
       coalesce(a.distinct_keys, 0) AS distinct_keys, r."key" AS top_key,
       coalesce(r.n, 0) AS top_messages, CAST(coalesce(r.n, 0) AS DOUBLE) / t.messages AS top_share
FROM t
LEFT JOIN a ON a.topic = t.topic AND a."partition" = t."partition"
LEFT JOIN r ON r.topic = t.topic AND r."partition" = t."partition" AND r.rn = 1
"""

DECODE_REJECTS_SQL = """
SELECT DISTINCT topic, "partition", "offset",
       (topic = 'input-topic' AND "key" IS NULL) AS null_key, "value" IS NULL AS null_value
FROM topic_log
WHERE topic IN ('test-topic', 'input-topic')
  AND ((topic = 'input-topic' AND "key" IS NULL) OR "value" IS NULL)
"""

LATE_ARRIVALS_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_log),
w AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before FROM m)
SELECT topic, "partition", "offset", "timestamp", newest_before,
       epoch_us(newest_before) - epoch_us("timestamp") AS behind_us
FROM w WHERE "timestamp" < newest_before
"""

REPEATED_MESSAGES_SQL = """
WITH v AS (SELECT topic, "partition", "offset", count(*) AS c FROM topic_log
           GROUP BY "key", "value", topic, "partition", "offset", "timestamp", "timestampType", headers)
SELECT topic, "partition", "offset", CAST(sum(c) AS BIGINT) AS copies, count(*) > 1 AS differing
FROM v GROUP BY topic, "partition", "offset" HAVING sum(c) > 1
"""

PARTITION_THROUGHPUT_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset",
                  date_trunc('hour', "timestamp") AS hour,
                  "key" IS NOT NULL AS keyed, "value" IS NULL AS tombstone,
                  coalesce(octet_length("value"), 0) AS bytes
           FROM topic_log)
SELECT topic, "partition", hour, count(*) AS messages,
       CAST(sum(CAST(keyed AS BIGINT)) AS BIGINT) AS keyed,
       CAST(sum(CAST(tombstone AS BIGINT)) AS BIGINT) AS tombstones,
       CAST(sum(bytes) AS BIGINT) AS value_bytes
FROM m GROUP BY topic, "partition", hour
"""

LOG_CLEANUP_SQL = """
WITH m AS (SELECT * FROM topic_log
           QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1),
p AS (SELECT DISTINCT topic, "partition", cleanup_policy, coalesce(retention_ms, 604800000) AS retention FROM topic_partitions),
w AS (SELECT m.*, cleanup_policy AS policy,
             coalesce(bool_or(retention < 0 OR CAST(epoch_us(TIMESTAMPTZ '2024-02-01 00:00:00+00') - epoch_us("timestamp") AS HUGEINT)
                                               <= CAST(retention AS HUGEINT) * 1000)
                      OVER (PARTITION BY m.topic, m."partition" ORDER BY "offset"), false) AS started,
             max("offset") OVER (PARTITION BY m.topic, m."partition", "key") AS last_of_key
      FROM m LEFT JOIN p ON p.topic = m.topic AND p."partition" = m."partition")
SELECT "key", "value", topic, "partition", "offset", "timestamp", "timestampType", headers FROM w
WHERE CASE policy WHEN 'delete' THEN started
                  WHEN 'compact' THEN "key" IS NULL OR "offset" = last_of_key ELSE true END
"""
