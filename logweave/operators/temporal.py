"""Questions about what was current for a key at a moment, and for how long keys were active.

Both order a key's messages by time.  One key can hold a large part of a log, so a
key's time is cut into spans: rows are ordered within (key, span) only, and a
small table of one row per key and span carries what the spans before hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# One hour: a task orders the messages that one key has within it.
SPAN_MICROS = 3_600_000_000


def with_context(events: DataFrame, changes: DataFrame, span_micros: int = SPAN_MICROS) -> DataFrame:
    """``events`` with ``context_partition``, ``context_offset`` and ``context_at`` of the change then current.

    Both hold messages (partition, offset, key, timestamp), each once.  A key's
    current change is its latest at or before the event; of equal times the one
    with the highest offset, then the highest partition, counts.  Events without a
    key have no context.  Every event stays.
    """
    change = F.struct(F.col("timestamp").alias("at"), F.col("offset").alias("offset"), F.col("partition").alias("partition"))
    at = [F.col("key"), F.floor(F.unix_micros("timestamp") / span_micros).alias("_span"), F.col("timestamp").alias("_at")]
    known = changes.filter("key is not null").select(*at, change.alias("_change"))
    asked = events.filter("key is not null").select(*at, F.struct("partition", "offset").alias("_event"))
    both = known.unionByName(asked, allowMissingColumns=True)

    # At equal times changes come first: an event sees those made at its own moment.
    upto = Window.partitionBy("key", "_span").orderBy("_at", F.col("_event").isNotNull(), "_change").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("key").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = both.groupBy("key", "_span").agg(F.max("_change").alias("_last")) \
        .withColumn("_before", F.last("_last", ignorenulls=True).over(earlier)).drop("_last")
    found = both.withColumn("_here", F.last("_change", ignorenulls=True).over(upto)).filter("_event is not null") \
        .join(spans, ["key", "_span"]).select("_event", F.coalesce("_here", "_before").alias("_current"))
    without_key = events.filter("key is null").select(F.struct("partition", "offset").alias("_event"))
    return found.unionByName(without_key, allowMissingColumns=True).select(
        "_event.partition", "_event.offset", F.col("_current.partition").alias("context_partition"),
        F.col("_current.offset").alias("context_offset"), F.col("_current.at").alias("context_at"))


def sessions(spells: DataFrame, gap_micros: int, span_micros: int = SPAN_MICROS) -> DataFrame:
    """Merge spells of activity (key, started_at, ended_at, messages) that lie at most a gap apart.

    A single message is a spell that starts and ends at once, so sessions can be
    merged with new messages, or with other sessions, in any order and grouping.
    First the spells of each span of time are merged, which leaves a key few rows
    per span; then those rows are merged along the key.
    """

    def merged(rows: DataFrame, keys: list[str]) -> DataFrame:
        in_order = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
        before = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        starts = F.coalesce(F.unix_micros("started_at") - F.unix_micros(before) > gap_micros, F.lit(True)).cast("int")
        numbered = rows.withColumn("_starts", starts).withColumn(
            "_session", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        return numbered.groupBy(*keys, "_session").agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("messages").alias("messages")).drop("_session")

    span = F.floor(F.unix_micros("started_at") / span_micros)
    local = merged(spells.withColumn("_span", span), ["key", "_span"]).drop("_span")
    return merged(local, ["key"]).select("key", "started_at", "ended_at", F.col("messages").cast("long").alias("messages"))
