"""Delivery attempts: per-message status, duplicates, latency and daily counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.text import decode_text, idempotency_key, normalized_status
from logweave.operators.messages import messages_by_key
from logweave.schema import MESSAGE_KEY, PARTITION_KEY

DELIVERED = "delivered"

# Relative rank error of the latency sketch is 1 / accuracy.
LATENCY_ACCURACY = 10_000


def _is_delivered() -> F.Column:
    return normalized_status("status") == F.lit(DELIVERED)


def delivery_status(attempts: DataFrame) -> DataFrame:
    """Per message: attempts, whether any delivered, last outcome, first delivery."""
    norm = normalized_status("status")
    return attempts.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.bool_or(norm == DELIVERED).alias("delivered"),
        F.max(F.struct("attempted_at", "attempt_id", norm.alias("s"))).alias("_last"),
        F.min(F.when(norm == DELIVERED, F.col("attempted_at"))).alias("first_delivered_at"),
    ).select(
        *MESSAGE_KEY,
        "attempts",
        "delivered",
        F.col("_last.s").alias("final_status"),
        F.col("_last.attempted_at").alias("last_attempt_at"),
        "first_delivered_at",
    )


def delivery_duplicates(attempts: DataFrame) -> DataFrame:
    """Messages the service accepted more than once."""
    return (
        attempts.filter(_is_delivered())
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("attempted_at").alias("first_at"),
            F.max("attempted_at").alias("last_at"),
        )
        .filter(F.col("deliveries") >= 2)
    )


def delivery_latency_quantiles(
    attempts: DataFrame, quantiles: Sequence[float] = (0.5, 0.95, 0.99),
    accuracy: int = LATENCY_ACCURACY,
) -> DataFrame:
    """Per partition: timed calls and approximate response-time quantiles.

    A mergeable quantile sketch per partition, built before the shuffle, so a
    partition with most of the calls still aggregates in parallel.  Each result
    is a response time whose rank is within ``timed / accuracy`` of the exact one.
    """
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    timed = attempts.filter(F.col("response_ms").isNotNull())
    agg = timed.groupBy(*PARTITION_KEY).agg(
        F.count(F.lit(1)).alias("timed"),
        F.percentile_approx("response_ms", list(quantiles), accuracy).alias("_q"),
    )
    return agg.select(
        *PARTITION_KEY, "timed",
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)],
    )


def delivery_daily_summary(attempts: DataFrame) -> DataFrame:
    """Attempts and distinct messages per UTC day and normalised status.

    Distinct messages are counted in two steps, per (day, status, message) and
    then per (day, status), so the busiest day and status never gather all
    their messages in one task.
    """
    per_message = attempts.groupBy(
        F.to_date("attempted_at").alias("day"),
        normalized_status("status").alias("status"),
        *MESSAGE_KEY,
    ).agg(F.count(F.lit(1)).alias("_n"))
    return per_message.groupBy("day", "status").agg(
        F.sum("_n").cast("long").alias("attempts"),
        F.count(F.lit(1)).alias("messages"),
    )


def redelivery_queue(log: DataFrame, attempts: DataFrame) -> DataFrame:
    """Messages in the delivered range that no attempt delivered.

    ``log`` holds raw log rows.  The range of a partition is offsets up to its
    greatest attempted offset; partitions without attempts have none.  Only rows in
    range are deduplicated.  The ranges have one row per partition, so they are broadcast.
    """
    ranges = attempts.groupBy(*PARTITION_KEY).agg(F.max("offset").alias("_max_attempted"))
    per_message = attempts.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("_attempts"), F.bool_or(_is_delivered()).alias("_delivered")
    )
    in_range = log.join(F.broadcast(ranges), PARTITION_KEY).filter(
        F.col("offset") <= F.col("_max_attempted")
    )
    return (
        messages_by_key(in_range, ["value"]).join(per_message, MESSAGE_KEY, "left")
        .filter(~F.coalesce("_delivered", F.lit(False)))
        .select(
            "partition", "offset",
            idempotency_key().alias("idempotency_key"),
            decode_text("value").alias("value"),
            F.coalesce("_attempts", F.lit(0)).cast("long").alias("attempts"),
        )
    )


def retry_chains(attempts: DataFrame) -> DataFrame:
    """Per message and delivery run: the statuses in order, and the time until it was delivered.

    A run's attempts are numbered upwards; a number that does not rise means that
    a replay started to deliver the message anew.  One shuffle on the message key
    serves both the numbering and the grouping.
    """
    order = ["attempted_at", "attempt", "attempt_id"]
    by_message = Window.partitionBy(*MESSAGE_KEY).orderBy(*order)
    again = F.coalesce(F.col("attempt") <= F.lag("attempt").over(by_message), F.lit(False)).cast("long")
    runs = attempts.select(*MESSAGE_KEY, *order, normalized_status("status").alias("status"), again.alias("_again")).withColumn(
        "run", F.lit(1) + F.sum("_again").over(by_message.rowsBetween(Window.unboundedPreceding, 0)))
    delivered_at = F.min(F.when(F.col("status") == DELIVERED, F.col("attempted_at")))
    return runs.groupBy(*MESSAGE_KEY, "run").agg(
        F.sort_array(F.collect_list(F.struct(*order, "status")))["status"].alias("statuses"),
        F.min("attempted_at").alias("started_at"),
        (F.unix_micros(delivered_at) - F.unix_micros(F.min("attempted_at"))).alias("delivery_us"),
    )


def stale_keys(log: DataFrame, attempts: DataFrame) -> DataFrame:
    """Keys for which the service received another message last than the newest one.

    ``log`` and ``attempts`` are of one topic.  Messages beyond the greatest offset
    attempted in their partition do not count yet.  Only maxima are taken per key,
    so copies in the log change nothing and a frequent key is reduced before the
    shuffle.
    """
    ranges = attempts.groupBy("partition").agg(F.max("offset").alias("_max_attempted"))
    received = attempts.filter(_is_delivered()).groupBy("partition", "offset").agg(F.min("attempted_at").alias("_received"))
    messages = log.filter("key is not null").select("partition", "offset", "key").join(F.broadcast(ranges), "partition") \
        .filter(F.col("offset") <= F.col("_max_attempted")).join(received, ["partition", "offset"], "left")
    last = F.max(F.when(F.col("_received").isNotNull(), F.struct("_received", "offset")))
    return messages.groupBy("partition", "key").agg(F.max("offset").alias("newest_offset"), last["offset"].alias("held_offset")) \
        .filter(~F.col("held_offset").eqNullSafe(F.col("newest_offset")))
