"""Checks on the log's contents: skew, undecodable and late messages, copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import decode_text, is_well_formed
from logweave.operators.messages import distinct_messages
from logweave.operators.ordering import DEFAULT_BUCKET_WIDTH, newest_before
from logweave.schema import MESSAGE_KEY, PARTITION_KEY


def partition_skew(log: DataFrame) -> DataFrame:
    """Per partition: messages, keyed messages, distinct keys and the busiest key.

    Keys compare as bytes; NULL is not a key.  Counting is two-level: messages
    per (partition, key), NULL key included as its own group, aggregated before
    the shuffle so that a key holding a third of the log sends one row per map
    task; then one row per partition from those counts.  The busiest key is the
    greatest count, ties to the smallest bytes.
    """
    messages = distinct_messages(log, ["key"])
    per_key = messages.groupBy(*PARTITION_KEY, "key").agg(F.count(F.lit(1)).alias("n"))
    keyed = F.col("key").isNotNull()
    stats = per_key.groupBy(*PARTITION_KEY).agg(
        F.sum("n").alias("messages"),
        F.sum(F.when(keyed, F.col("n")).otherwise(F.lit(0))).alias("keyed"),
        F.count("key").alias("distinct_keys"),
        F.min(F.when(keyed, F.struct((-F.col("n")).alias("neg_n"), F.col("key")))).alias("_top"),
    )
    top_messages = F.coalesce(-F.col("_top.neg_n"), F.lit(0)).cast("long")
    return stats.select(
        *PARTITION_KEY,
        F.col("messages").cast("long").alias("messages"),
        F.col("keyed").cast("long").alias("keyed"),
        F.col("distinct_keys").cast("long").alias("distinct_keys"),
        F.col("_top.key").alias("top_key"),
        top_messages.alias("top_messages"),
        (top_messages / F.col("messages")).cast("double").alias("top_share"),
    )


def decode_rejects(log: DataFrame, keyed_topics: tuple[str, ...] = ("input-topic",)) -> DataFrame:
    """Messages a fail-on-NULL decoder stops on: NULL values anywhere, NULL keys
    in topics whose job decodes keys.  Only rejects reach the shuffle."""
    flagged = log.select(
        *MESSAGE_KEY,
        (F.col("topic").isin(list(keyed_topics)) & F.col("key").isNull()).alias("null_key"),
        F.col("value").isNull().alias("null_value"),
    ).filter(F.col("null_key") | F.col("null_value"))
    return flagged.distinct()


def invalid_text_records(log: DataFrame) -> DataFrame:
    """Messages whose key or value bytes are not well-formed UTF-8.

    NULL is never flagged and empty bytes are well-formed.  The value is shown
    as the decoder repairs it.  The check runs before the shuffle, so only the
    flagged messages are deduplicated.
    """
    flagged = log.select(
        *MESSAGE_KEY,
        F.coalesce(~is_well_formed("key"), F.lit(False)).alias("bad_key"),
        F.coalesce(~is_well_formed("value"), F.lit(False)).alias("bad_value"),
        "value",
    ).filter(F.col("bad_key") | F.col("bad_value"))
    return flagged.distinct().select(
        *MESSAGE_KEY, "bad_key", "bad_value", decode_text("value").alias("value_text")
    )


def late_arrivals(log: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Messages older than some earlier message of their partition.

    ``newest_before`` is the greatest timestamp at a lower offset; ties do not
    count.  Late messages are reported here and never dropped elsewhere.
    """
    with_prior = newest_before(log, bucket_width=bucket_width)
    return with_prior.filter(F.col("timestamp") < F.col("newest_before")).select(
        *MESSAGE_KEY,
        "timestamp",
        "newest_before",
        (F.unix_micros("newest_before") - F.unix_micros("timestamp")).alias("behind_us"),
    )


def repeated_messages(log: DataFrame) -> DataFrame:
    """Messages held in more than one row, and whether the copies differ.

    Rows are compared by a SHA-256 digest of the other columns (NULLs equal, headers
    element by element), so no payload is shuffled and a message with millions of
    copies costs one row per map task.
    """

    def part(value) -> F.Column:
        return F.coalesce(F.sha2(value, 256), F.lit("null"))

    headers = F.transform("headers", lambda h: F.concat_ws(":", part(F.encode(h["key"], "UTF-8")), part(h["value"])))
    digest = F.sha2(F.concat_ws(
        ",", part(F.col("key")), part(F.col("value")),
        F.coalesce(F.unix_micros("timestamp").cast("string"), F.lit("null")),
        F.coalesce(F.col("timestampType").cast("string"), F.lit("null")),
        F.coalesce(F.array_join(headers, ";"), F.lit("null")),
    ), 256)
    return (
        log.select(*MESSAGE_KEY, digest.alias("_digest")).groupBy(*MESSAGE_KEY)
        .agg(F.count(F.lit(1)).alias("copies"), (F.min("_digest") != F.max("_digest")).alias("differing"))
        .filter(F.col("copies") > 1)
    )


def partition_throughput(log: DataFrame) -> DataFrame:
    """Per partition and UTC hour of the message timestamp: messages, keyed
    messages, tombstones and payload bytes.

    The per-message facts are computed on the raw rows, so the deduplicating
    shuffle carries a few numbers per message instead of the payload; the
    hourly counts are then aggregated before a second, small shuffle.
    """
    facts = log.select(
        *MESSAGE_KEY,
        F.date_trunc("hour", "timestamp").alias("hour"),
        F.col("key").isNotNull().alias("_keyed"),
        F.col("value").isNull().alias("_tombstone"),
        F.coalesce(F.octet_length("value"), F.lit(0)).cast("long").alias("_bytes"),
    ).distinct()
    return facts.groupBy(*PARTITION_KEY, "hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("_keyed").cast("long")).alias("keyed"),
        F.sum(F.col("_tombstone").cast("long")).alias("tombstones"),
        F.sum("_bytes").alias("value_bytes"),
    )
