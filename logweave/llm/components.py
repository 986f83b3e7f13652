"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``links`` (a, b); the root is its component's smallest node.

    A union-find in rounds: each node joins its smallest neighbour, the chains
    are shortened by doubling, and links within a component fall away.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    roots = None
    while not links.isEmpty():
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        parents = stored(joined.select("node", F.least("node", "least").alias("root")), "parents")
        while True:
            above = parents.select(F.col("node").alias("root"), F.col("root").alias("above"))
            raised = stored(parents.join(above, "root").select("node", "root", "above"), "parents")
            parents = raised.select("node", F.col("above").alias("root"))
            if raised.where("root <> above").isEmpty():
                break
        step = parents.select(F.col("node").alias("root"), F.col("root").alias("above"))
        roots = parents if roots is None else stored(
            roots.join(step, "root", "left").select("node", F.coalesce("above", "root").alias("root")), "roots")
        moved = links.join(parents.select(F.col("node").alias("a"), F.col("root").alias("x")), "a") \
            .join(parents.select(F.col("node").alias("b"), F.col("root").alias("y")), "b")
        links = stored(moved.where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links")
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
