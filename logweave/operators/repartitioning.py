"""Spread a topic over another number of partitions, as a producer would have done."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.ordering import DEFAULT_BUCKET_WIDTH

# MurmurHash2 as Kafka producers use it: its multiplier and their seed.
MULTIPLIER = 0x5BD1E995
SEED = 0x9747B28C
LOW_32 = 0xFFFFFFFF

WORD_BYTES = 4


def _times(x: Column) -> Column:
    """``x`` (32 bits) times the multiplier (31 bits) fits a long; its low 32 bits count."""
    return (x * F.lit(MULTIPLIER)).bitwiseAND(F.lit(LOW_32))


def _folded(x: Column, bits: int) -> Column:
    return x.bitwiseXOR(F.shiftright(x, bits))


def key_hash(key: Column) -> Column:
    """The 32-bit MurmurHash2 of a key's bytes, as an unsigned number in a long."""
    digits, size = F.hex(key), F.octet_length(key)
    words = F.floor(size / WORD_BYTES).cast("int")

    def word(i: Column) -> Column:
        """Bytes 4i to 4i+3 as a little-endian number; missing ones are zero."""
        shown = F.rpad(F.substr(digits, i * 8 + 1, F.lit(8)), 8, "0")
        return F.conv(F.concat(*(F.substring(shown, at, 2) for at in (7, 5, 3, 1))), 16, 10).cast("long")

    start = F.lit(SEED).cast("long").bitwiseXOR(size.cast("long"))
    whole = F.transform(F.sequence(F.lit(0), F.greatest(words - 1, F.lit(0))), lambda i: _times(word(i)))
    mixed = F.when(words > 0, F.aggregate(
        whole, start, lambda h, k: _times(h).bitwiseXOR(_times(_folded(k, 24))))).otherwise(start)
    # One pass each over these one-element arrays, so that no step is computed twice.
    steps = F.array(F.when(size % WORD_BYTES > 0, _times(mixed.bitwiseXOR(word(words)))).otherwise(mixed))
    steps = F.transform(steps, lambda h: _times(_folded(h, 13)))
    return F.get(F.transform(steps, lambda h: _folded(h, 15)), F.lit(0))


def producer_partition(key: Column, partitions: int) -> Column:
    """The partition that Kafka's default partitioner picks for a key that is not NULL."""
    return F.pmod(key_hash(key).bitwiseAND(F.lit(0x7FFFFFFF)), F.lit(partitions)).cast("int")


def repartitioned(log: DataFrame, partitions: int, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The messages of one topic's ``log`` at their places in a topic of ``partitions`` partitions.

    Keyed messages go where a producer sends them, others to their old partition
    number modulo the new width.  Offsets start at 0 without gaps, and messages
    from one old partition keep their order.  The old place stays in
    ``source_partition`` and ``source_offset``; copies of a message are dropped.

    Old partitions are taken in buckets of ``bucket_width`` offsets.  A narrow pass
    counts what each bucket sends to each new partition, which gives the offsets
    its messages start from; the messages are then numbered bucket by bucket.  So
    payloads are shuffled once, and no task holds a whole partition, however busy.
    """
    bucket = ["source_partition", "bucket"]
    old = log.withColumnsRenamed({"partition": "source_partition", "offset": "source_offset"}) \
        .withColumn("bucket", F.floor(F.col("source_offset") / bucket_width))
    target = F.coalesce(producer_partition(F.col("key"), partitions), F.pmod("source_partition", F.lit(partitions)))

    sent = old.select(*bucket, "source_offset", target.alias("partition")).distinct().groupBy(*bucket, "partition").count()
    before = Window.partitionBy("partition").orderBy("bucket", "source_partition").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("count").over(before), F.lit(0))
    starts = sent.select(*bucket, F.struct("partition", first.alias("first")).alias("start")) \
        .groupBy(*bucket).agg(F.map_from_entries(F.collect_list("start")).alias("starts"))

    # Joined on the bucket alone, so the rows are where the numbering needs them.
    placed = old.join(starts, bucket).withColumn("partition", target)
    order = Window.partitionBy(*bucket, "partition").orderBy("source_offset")
    numbered = placed.select(
        "*", (F.dense_rank().over(order) - 1).alias("place"), F.lag("source_offset").over(order).alias("previous"))
    return numbered.filter("previous is null or previous <> source_offset").select(
        "source_partition", "source_offset", "partition", (F.element_at("starts", F.col("partition")) + F.col("place")).alias("offset"),
        "key", "value", "topic", "timestamp", "timestampType", "headers")
