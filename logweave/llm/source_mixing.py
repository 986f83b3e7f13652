"""Mix documents of several sources to target word counts, dealt over shards.

Sources share the corpus's words by weight; a source gives at most
``max_repeats`` times its own words, and what it cannot give goes to the others
by weight.  Each source is cut into blocks by a hash of its documents.  Whole
passes over a source take every block; the rest of its target comes from its
blocks in permuted order, the last one only as far as the target needs.  What is
then missing is made up from the blocks not drawn, until it is less than any
document left.  A splitting tree deals the blocks: each node holds an exact
quota of blocks per source and hands its children multivariate hypergeometric
draws of it, so every shard is a fair sample of the mix.  All draws come from
hashes: reruns agree.

Documents without words are never taken.  A NULL source is a source of its own,
last in order.  Equal rows are taken together.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from logweave.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"

# Documents per block aimed at, and the most blocks a source is cut into.
BLOCK_ROWS = 512
MAX_BLOCK_BITS = 16
# Shards double from 16 on while they would hold more documents than this.
SHARD_ROWS = 1 << 17


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on ``parts`` only."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """``target`` words of each row (source, source_size) of ``sizes``.

    A target is the smaller of the source's cap and ``level * weight``; the
    level that uses all words is found by filling caps in order of cap/weight.
    """
    rank = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((rank - 1) % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * max_repeats)
    filled = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = filled.rowsBetween(W.unboundedPreceding, -1), W.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    level = left / F.sum("weight").over(filled.rowsBetween(0, W.unboundedFollowing))
    levels = ranked.withColumn("level", F.when(level * F.col("weight") <= F.col("cap"), level))
    level = F.max("level").over(everything)
    return levels.select(
        "source", "source_size",
        F.least(F.col("cap").cast("double"), F.coalesce(level * F.col("weight"), F.col("cap"))).alias("target"),
    )


def log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series at n + 8, accurate to about 1e-12."""
    x = n + 9.0
    series = (x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x * x * x)
    product = (n + 1.0) * (n + 2) * (n + 3) * (n + 4) * (n + 5) * (n + 6) * (n + 7) * (n + 8)
    return series - F.log(product)


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which Spark then computes once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def hypergeometric(total: Column, good: Column, drawn: Column, at: Column) -> Column:
    """How many of ``drawn`` out of ``total`` items are among the ``good`` ones.

    Inverts the distribution function at ``at`` in [0, 1).  Only counts within
    ten standard deviations of the mean are looked at; all others together are
    less likely than the rounding error of a double.
    """
    share = drawn / F.greatest(total, F.lit(1))
    mean = good * share
    reach = 10 * F.sqrt(mean * (1 - share)) + 10
    low = F.greatest(F.lit(0).cast("long"), drawn - (total - good), F.floor(mean - reach))
    high = F.least(good, drawn, F.ceil(mean + reach))

    def choose(n: Column, k: Column) -> Column:
        return log_factorial(n) - log_factorial(k) - log_factorial(n - k)

    def invert(odds: Column, low: Column) -> Column:
        def first_above(goal: Column) -> Column:
            start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).cast("long").alias("below"))
            return F.aggregate(
                odds, start,
                lambda acc, x: F.struct(
                    (acc["sum"] + x).alias("sum"),
                    (acc["below"] + F.when(acc["sum"] + x <= goal, 1).otherwise(0)).cast("long").alias("below")),
                lambda acc: acc["below"])

        everything = F.aggregate(odds, F.lit(0.0), lambda sum_, x: sum_ + x)
        return low + bound(at * everything, first_above)

    def draw(ends: Column) -> Column:
        low, high = ends["low"], ends["high"]
        logs = F.transform(F.sequence(low, high), lambda k: choose(good, k) + choose(total - good, drawn - k))
        odds = bound(logs, lambda found: bound(F.array_max(found), lambda top: F.transform(found, lambda x: F.exp(x - top))))
        return F.least(high, bound(odds, lambda found: invert(found, low)))

    return bound(F.struct(low.alias("low"), high.alias("high")), draw)


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal block quotas (source, quota) over ``2 ** levels`` shards.

    Returns (source, shard, quota).  At each node the left child gets half of
    all blocks: source by source, a hypergeometric draw from what is left.
    """
    nodes = quotas.select("source", F.col("quota").cast("long").alias("quota"), F.lit(0).alias("shard"))
    for depth in range(levels):
        listed = nodes.groupBy("shard").agg(F.sort_array(F.collect_list(F.struct(
            F.col("source").isNull().alias("last"), "source", "quota"))).alias("quotas"))
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda acc, q: acc + q["quota"])
        counted = listed.withColumn("total", total)
        start = F.struct(
            F.col("total").alias("rest"), F.floor(F.col("total") / 2).alias("wanted"),
            F.array().cast("array<bigint>").alias("drawn"))

        def draw(acc: Column, q: Column) -> Column:
            at = uniform(F.lit(seed), F.lit(depth), F.col("shard"), q["source"])
            return bound(hypergeometric(acc["rest"], q["quota"], acc["wanted"], at), lambda n: F.struct(
                (acc["rest"] - q["quota"]).alias("rest"), (acc["wanted"] - n).alias("wanted"),
                F.concat(acc["drawn"], F.array(n)).alias("drawn")))

        drawn = counted.select("shard", "quotas", F.aggregate("quotas", start, draw, lambda acc: acc["drawn"]).alias("drawn"))
        pairs = drawn.select("shard", F.explode(F.arrays_zip("quotas", "drawn")).alias("pair"))
        halves = F.array(
            F.struct((F.col("shard") * 2).alias("shard"), F.col("pair.drawn").alias("quota")),
            F.struct((F.col("shard") * 2 + 1).alias("shard"), (F.col("pair.quotas.quota") - F.col("pair.drawn")).alias("quota")))
        nodes = pairs.select(F.col("pair.quotas.source").alias("source"), F.explode(halves).alias("half")) \
            .select("source", "half.quota", "half.shard")
        nodes = stored(nodes, "mix-quotas")
    return nodes.select("source", "shard", "quota")


def measured(docs: DataFrame, text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` packed in ``row``, with source, size in words and hash of each row."""
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))

    def hashable(field: StructField) -> Column:
        value = F.col(f"`{field.name}`")  # Spark hashes no maps, so those count by their JSON text
        return F.to_json(F.struct(value)) if "map<" in field.dataType.simpleString() else value

    return docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(f"`{source}`").alias("source"),
        F.regexp_count(body, F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(*(hashable(f) for f in docs.schema if f.name != source)).alias("hash"),
    )


def fillers(narrow: DataFrame, block: Column, ranked: DataFrame, missing: DataFrame) -> DataFrame:
    """Documents of blocks not drawn that make up what is ``missing``, as (source, block, later).

    Size classes are powers of two, largest first; of each class the smallest
    documents are taken while they fit.  ``missing / 2 ** class`` candidates a
    class are enough for that, so what is missing in the end is less than any
    document left.  ``missing`` is less than the words of one document, hence
    so few candidates that one row holds them.
    """
    spare = ranked.where(~F.col("drawn")).select("source", "block").alias("s")
    wanted = missing.where("missing > 0").select("source", "missing").alias("w")
    free = narrow.withColumn("block", block).alias("n").join(
        wanted, F.col("n.source").eqNullSafe(F.col("w.source")) & F.col("n.size").between(1, F.col("missing"))
    ).join(spare, F.col("n.source").eqNullSafe(F.col("s.source")) & (F.col("n.block") == F.col("s.block"))) \
        .groupBy("n.source", "n.block", "hash").agg(F.sum("size").alias("size"), F.max("missing").alias("missing"))
    classed = free.where("size <= missing").withColumn("class", F.floor(F.log2("size") + 1e-9))
    place = F.row_number().over(W.partitionBy("source", "class").orderBy("size", "hash"))
    some = classed.withColumn("place", place).where(F.col("place") <= F.col("missing") / F.pow(F.lit(2.0), F.col("class")))
    listed = some.groupBy("source").agg(
        F.max("missing").alias("missing"),
        F.sort_array(F.collect_list(F.struct((-F.col("class")).alias("class"), "size", "hash", "block"))).alias("docs"))
    start = F.struct(F.col("missing").alias("missing"), F.array().cast("array<struct<block:bigint,hash:bigint>>").alias("taken"))
    taken = F.aggregate("docs", start, lambda acc, doc: F.when(
        doc["size"] <= acc["missing"],
        F.struct((acc["missing"] - doc["size"]).alias("missing"), F.concat(
            acc["taken"], F.array(F.struct(doc["block"].alias("block"), doc["hash"].alias("hash")))).alias("taken")),
    ).otherwise(acc), lambda acc: acc["taken"])
    return listed.select("source", F.explode(taken).alias("doc")).groupBy("source", F.col("doc.block").alias("block")) \
        .agg(F.collect_list("doc.hash").alias("later"))


def mix(
    rows: DataFrame, weights: Sequence[int] = (5, 2, 1), max_repeats: int = 3,
    shard_levels: int | None = None, seed: int = 17,
) -> DataFrame:
    """Deal rows (source, size, hash, ...) over shards so that sources meet their targets.

    Returns the rows with ``source_size``, ``target`` and ``shards``, the list
    of shards (of ``2 ** shard_levels``) that each hold one copy of the row;
    the list is empty for rows left out and never longer than ``max_repeats``.
    Without ``shard_levels`` the number of shards follows that of the rows.
    """
    narrow = stored(rows.select("source", "size", "hash"), "mix-sizes")
    n_rows = narrow.count()
    blocks_wanted = max(1, n_rows // BLOCK_ROWS)
    if shard_levels is None:
        shard_levels = max(4, (n_rows // SHARD_ROWS).bit_length())
    bits = min(MAX_BLOCK_BITS, blocks_wanted.bit_length())
    block = F.shiftrightunsigned("hash", 64 - bits)
    sums = narrow.groupBy("source", block.alias("block")).agg(F.sum("size").alias("words"))
    sums = stored(sums, "mix-blocks")
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)
    targets = stored(
        targets.withColumn("passes", F.floor(F.col("target") / F.greatest("source_size", F.lit(1)) + 1e-12)), "mix-targets")

    # Blocks in permuted order: rank, and how many words come before each.
    here = F.col("b.source").eqNullSafe(F.col("t.source"))
    joined = sums.alias("b").join(targets.alias("t"), here).select("b.*", "source_size", "target", "passes")
    permuted = W.partitionBy("source").orderBy(F.xxhash64("block", F.lit(seed)), "block")
    extra = F.col("target") - F.col("passes") * F.col("source_size")
    ranked = joined.select(
        "*", (F.row_number().over(permuted) - 1).alias("rank"), extra.alias("extra"),
        F.count("*").over(W.partitionBy("source")).alias("blocks"),
        (F.sum("words").over(permuted.rowsBetween(W.unboundedPreceding, 0)) - F.col("words")).alias("before"),
    ).withColumn("room", F.col("extra") - F.col("before"))
    ranked = stored(ranked.withColumn("drawn", F.col("room") > 0), "mix-ranks")

    # The last block drawn gives documents in hash order while they fit, then
    # every later one that still fits into the words missing.
    cut = ranked.where("drawn and room < words").select("source", "block", "room")
    inside = narrow.groupBy("source", block.alias("block"), "hash").agg(F.sum("size").alias("size")).alias("n").join(
        cut.alias("c"), F.col("n.source").eqNullSafe(F.col("c.source")) & (F.col("n.block") == F.col("c.block"))
    ).select("n.*", "room")
    upto = F.sum("size").over(W.partitionBy("source", "block").orderBy("hash"))
    filled = inside.withColumn("upto", upto).withColumn("fits", F.col("upto") <= F.col("room"))
    ends = filled.groupBy("source", "block").agg(
        F.max(F.when(F.col("fits"), F.col("hash"))).alias("cut"),
        (F.max("room") - F.coalesce(F.max(F.when(F.col("fits"), F.col("upto"))), F.lit(0))).alias("missing"),
        F.sort_array(F.collect_list(F.when(~F.col("fits"), F.struct("hash", "size")))).alias("rest"))
    start = F.struct(F.col("missing").alias("missing"), F.array().cast("array<bigint>").alias("hashes"))
    cuts = ends.select("source", "block", "cut", F.aggregate("rest", start, lambda acc, doc: F.when(
        (doc["size"] > 0) & (doc["size"] <= acc["missing"]),
        F.struct((acc["missing"] - doc["size"]).alias("missing"), F.concat(acc["hashes"], F.array(doc["hash"])).alias("hashes")),
    ).otherwise(acc)).alias("end")).select("source", "block", "cut", "end.missing", F.col("end.hashes").alias("later"))
    cuts = stored(cuts, "mix-cuts")
    fill = fillers(narrow, block, ranked, cuts)

    # Number the block copies of each source and deal them by the shards' quotas.
    quotas = ranked.groupBy("source").agg(
        (F.max(F.col("passes") * F.col("blocks")) + F.sum(F.col("drawn").cast("long"))).alias("quota"))
    dealt = split_quotas(quotas, shard_levels, seed)
    upto = F.sum("quota").over(W.partitionBy("source").orderBy("shard"))
    numbered = dealt.withColumn("upto", upto).where("quota > 0").select(
        "source", "shard", F.explode(F.sequence(F.col("upto") - F.col("quota"), F.col("upto") - 1)).alias("copy"))
    copies = ranked.select(
        "source", "block", "passes",
        F.explode(F.transform(
            F.filter(F.sequence(F.lit(0), F.lit(max_repeats)), lambda p: (p < F.col("passes")) | ((p == F.col("passes")) & F.col("drawn"))),
            lambda p: F.struct(p.alias("pass"), (p * F.col("blocks") + F.col("rank")).cast("long").alias("copy")))).alias("c"),
    ).select("source", "block", "passes", "c.*")
    placed = copies.alias("k").join(
        numbered.alias("n"), F.col("k.source").eqNullSafe(F.col("n.source")) & (F.col("k.copy") == F.col("n.copy"))
    ).groupBy("k.source", "k.block").agg(
        F.collect_list(F.when(F.col("pass") < F.col("passes"), F.col("shard"))).alias("whole"),
        F.max(F.when(F.col("pass") == F.col("passes"), F.col("shard"))).alias("part"))

    # What fills up a source goes to the shard of its block cut short.
    placed = stored(placed, "mix-placed")
    at_cut = cut.alias("d").join(
        placed.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.block") == F.col("p.block"))
    ).select("d.source", F.col("d.block").alias("block"), "part")
    fill = fill.alias("f").join(at_cut.alias("a"), F.col("f.source").eqNullSafe(F.col("a.source"))) \
        .select("f.source", "f.block", F.lit(None).cast("bigint").alias("cut"), "later", "part")
    cut_blocks = cuts.select("source", "block", "cut", "later", F.lit(None).cast("int").alias("part")).union(fill)

    plan = ranked.select("source", "block", "source_size", "target").alias("r").join(
        placed.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.block") == F.col("p.block")), "left"
    ).join(
        cut_blocks.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source")) & (F.col("r.block") == F.col("c.block")), "left"
    ).select("r.*", "whole", F.coalesce("p.part", "c.part").alias("part"), "cut", "later", F.col("c.block").isNotNull().alias("is_cut"))
    plan = stored(plan, "mix-plan")

    taken_again = F.col("part").isNotNull() & (~F.col("is_cut") | F.coalesce(F.col("hash") <= F.col("cut"), F.lit(False))
                                                  | F.coalesce(F.array_contains("later", F.col("hash")), F.lit(False)))
    shards = F.when(F.col("size") == 0, F.array().cast("array<int>")).otherwise(F.concat(
        F.coalesce("whole", F.array().cast("array<int>")),
        F.when(taken_again, F.array("part")).otherwise(F.array().cast("array<int>"))))
    return rows.withColumn("block", block).alias("m").join(
        plan.alias("p"), F.col("m.source").eqNullSafe(F.col("p.source")) & (F.col("m.block") == F.col("p.block"))
    ).select(*(f"m.{c}" for c in rows.columns), "source_size", "target", shards.alias("shards"))


def mixed_documents(docs: DataFrame, text: str = "text", source: str = "source", **options: object) -> DataFrame:
    """The mix itself: each document as often as it was taken, shuffled within its shard."""
    dealt = mix(measured(docs, text, source), **options)
    copies = dealt.select("row", "hash", F.posexplode("shards").alias("copy", "shard"))
    order = F.xxhash64("hash", "copy", "shard")
    return copies.withColumn("order", order).repartition("shard", F.pmod("order", F.lit(8))) \
        .sortWithinPartitions("shard", "order").select("row.*")
