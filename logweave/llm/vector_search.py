"""Exact nearest neighbours by inner product with a vector-approximation file.

Vectors are integer arrays.  Each component is quantised into one of CELLS
cells; a scan of the cells alone bounds every inner product from both sides.
The cells span what most vectors hold.  How far a vector reaches beyond
them is stored with it and widens its own bounds only, so a few outliers leave
the others' bounds tight.
Exact vectors are then read in order of their upper bounds, first the best few
of each query and after that only those whose bound reaches the k-th exact
score found: no other vector can enter the result.

Equal vectors are searched once and stand for the k + 1 smallest of their ids,
so large groups of copies cost no more than one vector.  Queries are taken in
blocks of bounded size, each block against all vectors.  Shorter vectors count
as padded with zeros; NULL ids and NULL vectors take no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from logweave.llm.storage import stored

CELLS = 128
# Share of the vectors whose least, and whose greatest, component lies within the cells.
WITHIN = 0.9
QUERY_BLOCK = 4096


def to_integers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; NULL if any is missing or not finite."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(good, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Equal-length lists of a column as rows, padded to ``width``."""
    lengths = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width), np.float64)
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return rows


def bounded_candidates(cells: DataFrame, queries: np.ndarray, ids: np.ndarray, low: float, step: float, k: int) -> DataFrame:
    """Rows (query, candidate, least, most) whose inner product may be among a query's k best.

    A cell's middle gives the estimate; the query's absolute sum times half a
    cell bounds the error, and its greatest component times what lies beyond the
    cells adds to it.
    """
    shared = cells.sparkSession.sparkContext.broadcast((queries, ids))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, names = shared.value
        within = np.abs(vectors).sum(axis=1) * (step - 1) / 2
        greatest = np.abs(vectors).max(axis=1, initial=0)
        best = np.full((len(vectors), k), -np.inf)
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                codes = np.frombuffer(b"".join(part.column(1).to_pylist()), np.uint8).reshape(part.num_rows, -1).astype(float)
                estimate = vectors @ (codes * step + (low + (step - 1) / 2)).T
                error = within[:, None] + np.outer(greatest, part.column(2).to_numpy())
                top = np.concatenate([best, estimate - error], axis=1)
                best = np.partition(top, top.shape[1] - k, axis=1)[:, -k:]
                query, found = np.nonzero(estimate + error >= best.min(axis=1)[:, None])
                values, error = estimate[query, found], error[query, found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[query]), part.column(0).take(pa.array(found)),
                     pa.array(values - error), pa.array(values + error)],
                    names=["query", "candidate", "least", "most"])

    return cells.mapInArrow(scan, "query bigint, candidate bigint, least double, most double")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k best (query_id, rank, vec_id, score) of every query row against all others.

    ``vectors`` has (vec_id, vector) with integer components; ties go to the
    smaller vec_id.
    """
    spark = vectors.sparkSession
    rows = stored(vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector"), "search-rows")
    smallest = F.row_number().over(W.partitionBy("vector").orderBy("vec_id"))
    grouped = rows.withColumn("n", smallest).where(F.col("n") <= k + 1).groupBy("vector").agg(
        F.sort_array(F.collect_list("vec_id")).alias("ids"))
    span = rows.agg(
        F.percentile_approx(F.array_min("vector"), 1 - WITHIN), F.percentile_approx(F.array_max("vector"), WITHIN), F.max(F.size("vector"))).first()
    low, high, width = min(span[0] or 0, 0), max(span[1] or 0, 0), span[2] or 0
    step = max(1, -(-(high - low + 1) // CELLS))
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    clipped = F.transform(padded, lambda x: F.greatest(F.lit(low), F.least(F.lit(high), x)))
    cell = F.transform(clipped, lambda x: F.lpad(F.hex(F.floor((x - low) / step)), 2, "0"))
    beyond = F.aggregate(
        F.zip_with(padded, clipped, lambda x, y: F.abs(x - y).cast("double")), F.lit(0.0), lambda total, x: total + x)
    classes = stored(grouped.select(
        F.monotonically_increasing_id().alias("class"), "ids", "vector", F.unhex(F.array_join(cell, "")).alias("cells"), beyond.alias("beyond")), "search-file")

    asked = rows.where(is_query).join(classes.select("class", "vector"), "vector").select(F.col("vec_id").alias("query_id"), "class")
    asked = stored(asked, "search-queries")
    wanted = stored(asked.select("class").distinct().join(classes, "class").select("class", "vector"), "search-wanted")
    blocks = max(1, -(-wanted.count() // QUERY_BLOCK))
    found = []
    for block in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("class"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if part.num_rows:
            ids = part.column("class").to_numpy()
            queries = matrix(part.column("vector").chunk(0), width)
            found.append(bounded_candidates(classes.select("class", "cells", "beyond"), queries, ids, low, step, k + 1))
    if not found:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    by_bound = W.partitionBy("query").orderBy(F.col("most").desc(), "candidate")
    candidates = stored(reduce(DataFrame.unionAll, found).withColumn("order", F.row_number().over(by_bound)), "search-bounds")

    def exact(pairs: DataFrame) -> DataFrame:
        sides = pairs.join(wanted.select(F.col("class").alias("query"), F.col("vector").alias("q")), "query").join(
            classes.select(F.col("class").alias("candidate"), F.col("vector").alias("v"), "ids"), "candidate")
        product = F.aggregate(
            F.zip_with("q", "v", lambda a, b: F.coalesce(a * b, F.lit(0))), F.lit(0).cast("long"), lambda acc, x: acc + x)
        return sides.select("query", "ids", product.alias("score"))

    first = stored(exact(candidates.where(F.col("order") <= 2 * k)), "search-first")
    nth = F.row_number().over(W.partitionBy("query").orderBy(F.col("score").desc()))
    certain = first.withColumn("n", nth).where(F.col("n") == k + 1).select("query", F.col("score").alias("reached"))
    rest = candidates.where(F.col("order") > 2 * k).join(certain, "query").where(F.col("most") >= F.col("reached"))
    scored = first.unionByName(exact(rest.select("query", "candidate"))).select("query", "score", F.explode("ids").alias("vec_id"))
    best = F.row_number().over(W.partitionBy("query").orderBy(F.col("score").desc(), "vec_id"))
    lists = scored.withColumn("n", best).where(F.col("n") <= k + 1).groupBy(F.col("query").alias("class")).agg(
        F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("best"))
    others = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("query_id")), 1, k)
    return asked.join(lists, "class").select("query_id", F.posexplode(others).alias("rank", "b")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "b.vec_id", "b.score")
