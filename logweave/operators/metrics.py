"""Job metrics kept as durable totals: a records counter and a records-seen gauge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.schema import PARTITION_KEY


def record_counter(messages: DataFrame) -> DataFrame:
    """Messages per topic; ``messages`` holds one row per message."""
    return messages.groupBy("topic").agg(F.count(F.lit(1)).alias("records"))


def records_gauge(messages: DataFrame) -> DataFrame:
    """Messages per partition so far, which equals its last running count."""
    return messages.groupBy(*PARTITION_KEY).agg(F.count(F.lit(1)).alias("records_seen"))
