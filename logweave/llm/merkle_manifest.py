"""Merkle manifest of a dataset: a digest per row, one per part and one for everything.

Rows of each part are leaves in key order.  Runs of up to eight neighbours are
hashed into a parent, level by level, until one digest of the part is left; the
parts' digests, in order of the parts, are hashed into the root the same way.
Every run is stored as a row that names its parent, so a recursive query can
climb from any leaf to the root, collect the siblings on the way and fold a
claimed digest with them: the result equals the root only if the claimed row is
the one the manifest was built from.

A NULL part is a part of its own, first in order; NULL keys come first.  Rows
with equal keys are ordered by digest.  An empty table has no root.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from logweave.llm.storage import stored

FANOUT = 8
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = """
with recursive climb (bottom, parent, slot, folded, above) as (
    select bottom, parent, slot, folded, above from {starts}
    union all
    select
        climb.bottom, runs.parent, runs.slot,
        transform(climb.folded, own -> sha2(array_join(
            transform(runs.children, (child, i) -> if(i = climb.slot, own, child)), ''), 256)),
        concat(climb.above, array_join(filter(runs.children, (child, i) -> i <> climb.slot), ''))
    from climb join {runs} as runs on runs.run = climb.parent
)
select bottom, folded, above from climb where parent is null
"""


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of ``values``, each as ``-`` if NULL, else its length in bytes, ``:`` and its text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


@dataclass
class Manifest:
    """``leaves`` (part, key, leaf, claimed, subroot, run, slot), ``runs`` in three layers and the ``root``.

    A run is named by its tree (0 above the parts), level and number; it holds its
    ``children`` digests, its ``parent`` run and its ``slot`` there.  ``bottom`` are the
    lowest runs of the parts, ``upper`` all others.
    """

    leaves: DataFrame
    bottom: DataFrame
    upper: DataFrame
    root: str | None


def run_id(tree: Column, level: int, number: Column) -> Column:
    return F.struct(tree.cast("bigint").alias("tree"), F.lit(level).alias("level"), number.cast("bigint").alias("number"))


def numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their number within the part, the part's number and its size.

    A range sort spreads even one huge part over all tasks; a small table of
    what each task holds of each part turns places into numbers.
    """
    order = [F.col(c).asc_nulls_first() for c in ("part", "key", "leaf")]
    placed = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = stored(placed, "manifest-order")
    task = F.shiftright("place", 33)
    held = placed.groupBy("part", task.alias("task")).agg(F.min("place").alias("first"), F.count("*").alias("held"))
    held = stored(held, "manifest-tasks")
    before = F.sum("held").over(W.partitionBy("part").orderBy("task").rowsBetween(W.unboundedPreceding, -1))
    parts = held.groupBy("part").agg(F.sum("held").alias("size")) \
        .withColumn("tree", F.row_number().over(W.orderBy(F.col("part").asc_nulls_first())))
    starts = held.withColumn("start", F.coalesce(before, F.lit(0)) - F.col("first")).alias("h").join(
        parts.alias("p"), F.col("h.part").eqNullSafe(F.col("p.part"))).select("h.part", "task", "start", "size", "tree")
    starts = stored(starts, "manifest-starts")
    return placed.alias("l").join(
        starts.alias("s"), F.col("l.part").eqNullSafe(F.col("s.part")) & (task == F.col("s.task"))
    ).select("l.*", "tree", "size", (F.col("place") + F.col("start")).alias("number")).drop("place")


def hashed_levels(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """All runs above ``nodes`` (tree, number, size, digest), level by level, and each tree's top digest.

    ``size`` is the number of nodes of the tree; ``largest`` the greatest of them.
    """
    levels, tops, level = [], nodes.where("size = 1"), 0
    while largest > 1:
        level += 1
        runs = nodes.where("size > 1").groupBy("tree", F.floor(F.col("number") / FANOUT).alias("number")).agg(
            F.ceil(F.max("size") / FANOUT).alias("size"),
            F.sort_array(F.collect_list(F.struct("number", "digest")))["digest"].alias("children"))
        runs = runs.withColumn("digest", F.sha2(F.array_join("children", ""), 256)).withColumn("level", F.lit(level))
        nodes = stored(runs, "manifest-runs")
        levels.append(nodes)
        tops = tops.select("tree", "digest").union(nodes.where("size = 1").select("tree", "digest"))
        largest = -(-largest // FANOUT)
    return levels, tops.select("tree", "digest")


def build(leaves: DataFrame) -> Manifest:
    """The manifest of ``leaves`` (part, key, leaf, claimed); ``claimed`` is kept for ``climbed``."""
    ordered = stored(numbered(leaves), "manifest-leaves")
    sizes = ordered.agg(F.max("size"), F.max("tree")).first()
    largest, n_parts = sizes[0] or 0, sizes[1] or 0
    inner, subroots = hashed_levels(ordered.select("tree", "number", "size", F.col("leaf").alias("digest")), largest)
    subroots = stored(subroots, "manifest-parts")
    outer, root = hashed_levels(subroots.select(
        F.lit(0).alias("tree"), (F.col("tree") - 1).alias("number"), F.lit(n_parts).cast("bigint").alias("size"), "digest"), n_parts)
    root = root.first()

    def parent(tree: Column, level: Column | int, number: Column, alone: Column) -> tuple[Column, Column]:
        """The run above a node and the node's slot there; the top of a part lies under tree 0."""
        place = F.when(alone, tree - 1).otherwise(number)
        over = F.struct(
            F.when(alone, 0).otherwise(tree).cast("bigint").alias("tree"),
            F.when(alone, 0).otherwise(level).cast("int").alias("level"),
            F.floor(place / FANOUT).alias("number"))
        is_root = alone & ((tree == 0) | F.lit(n_parts == 1))
        over = over.withField("level", over["level"] + 1)
        return F.when(~is_root, over), F.when(~is_root, F.pmod(place, F.lit(FANOUT))).cast("int")

    def linked(runs: DataFrame) -> DataFrame:
        up, slot = parent(F.col("tree"), F.col("level"), F.col("number"), F.col("size") == 1)
        name = F.struct(F.col("tree").cast("bigint").alias("tree"), F.col("level").cast("int").alias("level"), "number")
        return runs.select(name.alias("run"), "children", up.alias("parent"), slot.alias("slot"))

    none = ordered.limit(0).select(
        F.lit(0).alias("tree"), "number", "size", F.array("leaf").alias("children"), F.lit("").alias("digest"), F.lit(0).alias("level"))
    bottom, upper = linked(inner[0] if inner else none), linked(none)
    for runs in inner[1:] + outer:
        upper = upper.union(linked(runs))
    up, slot = parent(F.col("o.tree"), F.lit(0), F.col("number"), F.col("size") == 1)
    with_parts = ordered.alias("o").join(subroots.alias("s"), F.col("o.tree") == F.col("s.tree")).select(
        "part", "key", "leaf", "claimed", F.col("s.digest").alias("subroot"), up.alias("run"), slot.alias("slot"))
    return Manifest(with_parts, bottom, stored(upper, "manifest-upper"), root.digest if root else None)


def climbed(manifest: Manifest) -> DataFrame:
    """Every leaf with the digest of its siblings up to the root, and the root its claimed digest leads to.

    Returns part, key, leaf, subroot, root, proof_sha256, folded_root and verified.
    Leaves of one run share their way up, so they climb as one row that folds each of them.
    """
    spark = manifest.leaves.sparkSession
    groups = manifest.leaves.groupBy("run").agg(
        F.sort_array(F.collect_list(F.struct("slot", "key", "part", "leaf", "claimed", "subroot"))).alias("leaves"))
    runs = manifest.bottom.union(manifest.upper)
    started = groups.alias("g").join(runs.alias("r"), F.col("g.run") == F.col("r.run"), "left").select(
        F.col("g.run").alias("bottom"), "leaves", "parent", "r.slot", "children",
        F.transform("leaves", lambda own: F.when(F.col("children").isNull(), own["claimed"]).otherwise(F.sha2(F.array_join(
            F.transform("children", lambda child, i: F.when(i == own["slot"], own["claimed"]).otherwise(child)), ""), 256))).alias("folded"))
    started = stored(started, "manifest-starts")
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")  # the climb has as many rows as there are runs and levels
    try:
        tops = stored(spark.sql(
            CLIMB, starts=started.select("bottom", "parent", "slot", "folded", F.lit("").alias("above")), runs=manifest.upper), "manifest-climb")
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    each = started.alias("s").join(tops.alias("t"), F.col("s.bottom").eqNullSafe(F.col("t.bottom"))).select(
        "children", "above", "t.folded", F.posexplode("leaves").alias("place", "own"))
    beside = F.coalesce(F.array_join(F.filter("children", lambda child, i: i != F.col("own.slot")), ""), F.lit(""))
    folded, root = F.get("folded", F.col("place")), F.lit(manifest.root).cast("string")
    return each.select(
        "own.part", "own.key", "own.leaf", "own.subroot", root.alias("root"), F.sha2(F.concat(beside, F.col("above")), 256).alias("proof_sha256"),
        folded.alias("folded_root"), (folded == root).alias("verified"))
