"""Delivery jobs: the REST delivery stage and reports on delivery attempts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import idempotency_key
from logweave.operators import delivery as delivery_ops
from logweave.operators.stages import AcknowledgingClient, DeliveryClient, deliver
from logweave.plans.common import INGEST_TOPIC
from logweave.plans.progress import decoded_values
from logweave.schema import MESSAGE_KEY
from logweave.session import new_output_dir, use_utc
from logweave.sources.log import read_log, read_table


def _attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "delivery_attempts")


def delivery_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message: attempts, delivered or not, last outcome, first delivery time."""
    return delivery_ops.delivery_status(_attempts(spark, tables_dir))


def delivery_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the service received successfully more than once."""
    return delivery_ops.delivery_duplicates(_attempts(spark, tables_dir))


def delivery_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 response time per partition."""
    return delivery_ops.delivery_latency_quantiles(_attempts(spark, tables_dir))


def delivery_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts and distinct messages per UTC day and normalised status."""
    return delivery_ops.delivery_daily_summary(_attempts(spark, tables_dir))


def delivery_retry_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message and delivery run: its statuses in order, its start and the time to delivery."""
    return delivery_ops.retry_chains(_attempts(spark, tables_dir)).select(
        *MESSAGE_KEY, "run", "statuses", "started_at", "delivery_us")


def stale_keys(spark: SparkSession, tables_dir: str, topic: str = INGEST_TOPIC) -> DataFrame:
    """Keys whose newest message is not the one the downstream service holds."""
    attempts = _attempts(spark, tables_dir).filter(F.col("topic") == topic)
    return delivery_ops.stale_keys(read_log(spark, tables_dir, [topic]), attempts)


def redelivery_queue(
    spark: SparkSession, tables_dir: str, topic: str = INGEST_TOPIC, out_dir: str | None = None
) -> DataFrame:
    """Write the messages to send again (in range, never delivered) as a table."""
    out = new_output_dir(spark, "redelivery_queue", out_dir)
    use_utc(spark)
    queue = delivery_ops.redelivery_queue(read_log(spark, tables_dir, [topic]), _attempts(spark, tables_dir))
    queue.write.parquet(out)
    return spark.read.parquet(out)


def delivery_rows(
    records: DataFrame,
    client_factory: Callable[[], DeliveryClient] = AcknowledgingClient,
    tasks: int | None = None,
) -> DataFrame:
    """Status rows of delivering each record's value under its idempotency key."""
    keyed = records.select(
        "partition", "offset", idempotency_key().alias("idempotency_key"), "value"
    )
    if tasks:
        keyed = keyed.repartition(tasks)
    return deliver(keyed, client_factory=client_factory)


def rest_delivery(
    spark: SparkSession,
    tables_dir: str,
    topic: str = INGEST_TOPIC,
    client_factory: Callable[[], DeliveryClient] = AcknowledgingClient,
    out_dir: str | None = None,
) -> DataFrame:
    """Deliver every payload of the topic once it is saved; write the status rows.

    The records are first written as the saved table; delivery reads that
    table, so nothing is delivered before it is saved.
    """
    out = new_output_dir(spark, "rest_delivery", out_dir)
    decoded_values(spark, tables_dir, topic).write.parquet(f"{out}/saved")
    saved = spark.read.parquet(f"{out}/saved")
    delivery_rows(saved, client_factory).write.parquet(f"{out}/status")
    return spark.read.parquet(f"{out}/status").select(
        "partition", "offset", "idempotency_key", "value", F.col("status")
    )


# Reference SQL (DuckDB dialect, tables as views) stating what the queries return.

DELIVERY_STATUS_SQL = """
WITH a AS (SELECT *, lower(trim(status)) AS s FROM delivery_attempts),
r AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset"
                                   ORDER BY attempted_at DESC, attempt_id DESC) AS rn FROM a)
SELECT topic, "partition", "offset", count(*) AS attempts, bool_or(s = 'delivered') AS delivered,
       max(CASE WHEN rn = 1 THEN s END) AS final_status,
       max(CASE WHEN rn = 1 THEN attempted_at END) AS last_attempt_at,
       min(CASE WHEN s = 'delivered' THEN attempted_at END) AS first_delivered_at
FROM r GROUP BY topic, "partition", "offset"
"""

DELIVERY_DUPLICATES_SQL = """
SELECT topic, "partition", "offset", count(*) AS deliveries,
       min(attempted_at) AS first_at, max(attempted_at) AS last_at
FROM delivery_attempts WHERE lower(trim(status)) = 'delivered'
GROUP BY topic, "partition", "offset" HAVING count(*) >= 2
"""

DELIVERY_DAILY_SUMMARY_SQL = """
SELECT CAST(attempted_at AT TIME ZONE 'UTC' AS DATE) AS day, lower(trim(status)) AS status,
       count(*) AS attempts, count(DISTINCT (topic, "partition", "offset")) AS messages
FROM delivery_attempts GROUP BY 1, 2
"""

DELIVERY_RETRY_CHAINS_SQL = """
WITH a AS (SELECT *, lower(trim(status)) AS s, lag(attempt) OVER w AS previous FROM delivery_attempts
           WINDOW w AS (PARTITION BY topic, "partition", "offset" ORDER BY attempted_at, attempt, attempt_id)),
r AS (SELECT *, 1 + sum(CASE WHEN attempt <= previous THEN 1 ELSE 0 END) OVER (
          PARTITION BY topic, "partition", "offset" ORDER BY attempted_at, attempt, attempt_id) AS run FROM a)
SELECT topic, "partition", "offset", CAST(run AS BIGINT) AS run,
       list(s ORDER BY attempted_at, attempt, attempt_id) AS statuses, min(attempted_at) AS started_at,
       epoch_us(min(CASE WHEN s = 'delivered' THEN attempted_at END)) - epoch_us(min(attempted_at)) AS delivery_us
FROM r GROUP BY topic, "partition", "offset", run
"""

STALE_KEYS_SQL = """
WITH a AS (SELECT * FROM delivery_attempts WHERE topic = 'input-topic'),
t AS (SELECT "partition", max("offset") AS top FROM a GROUP BY "partition"),
d AS (SELECT "partition", "offset", min(attempted_at) AS received FROM a
      WHERE lower(trim(status)) = 'delivered' GROUP BY "partition", "offset"),
m AS (SELECT DISTINCT l."partition", l."offset", l."key" FROM topic_log l JOIN t ON t."partition" = l."partition"
      WHERE l.topic = 'input-topic' AND l."key" IS NOT NULL AND l."offset" <= t.top),
r AS (SELECT m.*, d.received, row_number() OVER (PARTITION BY m."partition", m."key"
          ORDER BY d.received DESC NULLS LAST, m."offset" DESC) AS place
      FROM m LEFT JOIN d ON d."partition" = m."partition" AND d."offset" = m."offset"),
k AS (SELECT "partition", "key", max("offset") AS newest_offset,
             max(CASE WHEN place = 1 AND received IS NOT NULL THEN "offset" END) AS held_offset
      FROM r GROUP BY "partition", "key")
SELECT * FROM k WHERE held_offset IS DISTINCT FROM newest_offset
"""
