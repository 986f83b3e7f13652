"""Defaults shared by the jobs: topic names, the start instant, read helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logweave.operators.messages import distinct_messages
from logweave.session import use_utc
from logweave.sources.log import read_log

# Topic read by the metered enrichment (value only) and by the staged ingest
# (key and value), and the consumer group of the staged ingest.
METERED_TOPIC = "test-topic"
INGEST_TOPIC = "input-topic"
INGEST_GROUP = "my-group"

# Width of the staged ingest's delivery stage.
INGEST_TASKS = 16


def messages(
    spark: SparkSession, tables_dir: str, columns: Sequence[str] = (),
    topics: Sequence[str] | None = None,
) -> DataFrame:
    """One row per message of the log with the key and ``columns``."""
    use_utc(spark)
    return distinct_messages(read_log(spark, tables_dir, topics), columns)
