"""Record jobs: decoding, record text, header text, transformation, audit lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import audit_lines as audit_line_array
from logweave.functions.text import decode_text
from logweave.functions.text import header_text as header_text_expr
from logweave.operators import decode
from logweave.operators.orders import with_orders
from logweave.operators.progress import with_record_text
from logweave.operators.repartitioning import repartitioned
from logweave.operators.temporal import with_context
from logweave.plans.common import INGEST_TOPIC, METERED_TOPIC, messages
from logweave.schema import MESSAGE_KEY, RECORD_COLUMNS
from logweave.session import new_output_dir, next_version, shared_dir, use_utc
from logweave.sources.log import read_log

RECORD_SOURCE_COLUMNS = ["headers", "key", "value"]


def decode_value_only(
    spark: SparkSession, tables_dir: str, topic: str = METERED_TOPIC, on_null: str = "keep"
) -> DataFrame:
    """The metered topic's records: headers, NULL key, text value, partition, offset."""
    msgs = messages(spark, tables_dir, ["headers", "value"], [topic])
    return decode.decode_value_only(msgs, on_null)


def decoded_keyed(
    spark: SparkSession, tables_dir: str, topic: str | None = INGEST_TOPIC,
    on_null: str = "keep",
) -> DataFrame:
    """Keyed records of one topic (or all with ``topic=None``), keeping ``topic``."""
    msgs = messages(spark, tables_dir, RECORD_SOURCE_COLUMNS, None if topic is None else [topic])
    return decode.decode_keyed(msgs, on_null, keep=["topic"])


def decode_keyed(
    spark: SparkSession, tables_dir: str, topic: str = INGEST_TOPIC, on_null: str = "keep"
) -> DataFrame:
    """The ingest topic's records: headers, text key, text value, partition, offset."""
    return decoded_keyed(spark, tables_dir, topic, on_null).select(*RECORD_COLUMNS)


def render_records(spark: SparkSession, tables_dir: str, topic: str = INGEST_TOPIC) -> DataFrame:
    """Each keyed record's one-line text, as the save stage prints it."""
    records = decoded_keyed(spark, tables_dir, topic)
    return with_record_text(records, "text").select("partition", "offset", "text")


def header_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's headers as one ``[k=v, ...]`` text."""
    msgs = messages(spark, tables_dir, ["headers"])
    return msgs.select(*MESSAGE_KEY, header_text_expr("headers").alias("header_text"))


def identity(value: Column) -> Column:
    """The default transformation: the payload unchanged."""
    return value


def transform_stage(
    spark: SparkSession, tables_dir: str, topic: str = INGEST_TOPIC,
    transform: Callable[[Column], Column] = identity,
) -> DataFrame:
    """Each decoded payload after the transformation stage (the identity by default)."""
    msgs = messages(spark, tables_dir, ["value"], [topic])
    return msgs.select("partition", "offset", transform(decode_text("value")).alias("value"))


def audit_rows(records: DataFrame) -> DataFrame:
    """Three (stage, line) rows per keyed record: save, transformation, REST call."""
    texted = with_record_text(records)
    return texted.select(
        "partition", "offset",
        F.inline(audit_line_array(F.col("record_text"), F.col("value"))),
    )


def write_lines(df: DataFrame, path: str) -> None:
    """Write the ``line`` column as a text folder, replacing what was there."""
    df.select("line").write.text(path)


def audit_lines(spark: SparkSession, tables_dir: str, topic: str = INGEST_TOPIC) -> DataFrame:
    """The staged ingest's audit lines, written once per message to a text folder."""
    out = new_output_dir(spark, "audit_lines")
    rows = audit_rows(decoded_keyed(spark, tables_dir, topic))
    rows.write.parquet(f"{out}/rows")
    written = spark.read.parquet(f"{out}/rows")
    write_lines(written, f"{out}/text")
    return written


def decode_backfill(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Decode every message of every topic and write the records as a table.

    Each run writes a complete new version of ``table``, which replaces the one
    before for readers (``session.latest_version``).  The table is laid out by
    topic, so readers of one topic prune the rest.
    """
    out = next_version(table or f"{shared_dir(spark)}/decode_backfill")
    records = decoded_keyed(spark, tables_dir, None).select("topic", *RECORD_COLUMNS)
    records.write.partitionBy("topic").parquet(out)
    return spark.read.parquet(out).select("topic", *RECORD_COLUMNS)


def temporal_enrichment(
    spark: SparkSession, tables_dir: str, topic: str = METERED_TOPIC, context_topic: str = INGEST_TOPIC
) -> DataFrame:
    """Each message with the payload that was current for its key in another topic at that moment.

    Only keys and times are compared; payloads join the result by position.
    """
    places = ["key", "timestamp"]
    found = with_context(messages(spark, tables_dir, places, [topic]), messages(spark, tables_dir, places, [context_topic]))
    payloads = messages(spark, tables_dir, ["value"], [context_topic]).filter("value is not null").select(
        F.col("partition").alias("context_partition"), F.col("offset").alias("context_offset"), decode_text("value").alias("context_value"))
    named = found.join(payloads, ["context_partition", "context_offset"], "left")
    held = F.col("context_value").isNotNull()
    return named.select(
        "partition", "offset", *(F.when(held, F.col(c)).alias(c) for c in ("context_partition", "context_offset", "context_at")), "context_value")


def typed_orders(
    spark: SparkSession, tables_dir: str, topic: str = INGEST_TOPIC, out_dir: str | None = None
) -> DataFrame:
    """Write every order among the payloads as a typed row, and all other messages to quarantine.

    ``orders`` and ``quarantine`` below the output folder hold each message once
    between them; quarantined payloads keep their bytes.  Returns the orders.
    """
    out = new_output_dir(spark, "typed_orders", out_dir)
    parsed = with_orders(messages(spark, tables_dir, ["value"], [topic])).persist()
    try:
        parsed.filter("order is not null").select("partition", "offset", "order.*").write.parquet(f"{out}/orders")
        parsed.filter("order is null").select("topic", "partition", "offset", "value").write.parquet(f"{out}/quarantine")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out}/orders")


def repartition_topic(
    spark: SparkSession, tables_dir: str, topic: str = INGEST_TOPIC, partitions: int = 24, out_dir: str | None = None
) -> DataFrame:
    """Write a topic anew for ``partitions`` partitions, so that more tasks can read it.

    Each key's messages stay together and in order.  The output folder holds the
    new topic as ``topic_log``, so every job can read it as its log.
    """
    use_utc(spark)
    out = new_output_dir(spark, "repartition_topic", out_dir)
    repartitioned(read_log(spark, tables_dir, [topic]), partitions).write.parquet(f"{out}/topic_log.parquet")
    return spark.read.parquet(f"{out}/topic_log.parquet").drop("topic")
