"""Saved-table jobs: dedupe, reconcile with the log, and upsert from the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.functions.text import decode_text
from logweave.operators import saved as saved_ops
from logweave.operators.messages import messages_by_key
from logweave.plans.common import INGEST_TOPIC
from logweave.schema import MESSAGE_KEY
from logweave.session import new_output_dir, use_utc
from logweave.sources.log import read_log, read_table


def saved_dedupe(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the saved table keeping each message's first save only."""
    use_utc(spark)
    out = new_output_dir(spark, "saved_dedupe", out_dir)
    kept = saved_ops.saved_dedupe(read_table(spark, tables_dir, "saved_records"))
    kept.write.parquet(out)
    return spark.read.parquet(out)


def save_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages missing from the saved table, orphaned saves and differing text."""
    use_utc(spark)
    saved = read_table(spark, tables_dir, "saved_records")
    return saved_ops.save_reconcile(read_log(spark, tables_dir), saved)


def save_stage_upsert(
    spark: SparkSession, tables_dir: str, topic: str = INGEST_TOPIC, out_dir: str | None = None
) -> DataFrame:
    """Merge the topic's decoded records into the saved table, one row per message.

    The merged table is written to a new folder (the saved table being read is
    never overwritten in place); merging again gives the same table.
    """
    out = new_output_dir(spark, "save_stage_upsert", out_dir)
    use_utc(spark)
    msgs = messages_by_key(read_log(spark, tables_dir, [topic]), ["key", "value"])
    records = msgs.select(
        *MESSAGE_KEY, decode_text("key").alias("key"), decode_text("value").alias("value")
    )
    merged = saved_ops.save_stage_upsert(records, read_table(spark, tables_dir, "saved_records"))
    merged.write.parquet(out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB dialect, tables as views) stating what the query returns.

SAVED_DEDUPE_SQL = """
SELECT save_id, topic, "partition", "offset", "key", "value", batch_id, saved_at FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset"
                               ORDER BY saved_at, save_id) AS rn
  FROM saved_records) WHERE rn = 1
"""
