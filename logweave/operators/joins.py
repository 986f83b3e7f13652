"""Join helpers that broadcast only sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a metadata side (partitions, positions) may hold and still be broadcast.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows.

    Counts the rows first (one small job), so it is meant for metadata-sized
    inputs such as a topic's partition list.  Beyond the limit the join is left
    to the planner, which shuffles both sides.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
