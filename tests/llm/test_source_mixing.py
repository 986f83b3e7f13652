"""Source mixing: exact draws, targets by hand-written filling, and how near the mix comes to them."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logweave.llm import source_mixing


def targets_by_filling(sizes: dict, weights=(5, 2, 1), cap=3) -> dict:
    """Share the words by weight, cut what exceeds a cap, share the rest again until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(cap * sizes[s] for s in full)
        open_ = [s for s in order if s not in full]
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > cap * sizes[s]}
        if not over:
            return share | {s: cap * sizes[s] for s in full}
        full |= over


def test_hypergeometric_matches_exact_counting(spark):
    cases = [(*c, at) for c in [(10, 3, 5), (100, 40, 50), (1000, 1, 500), (60, 60, 30), (5, 0, 2), (0, 0, 0)] for at in (0.013, 0.31, 0.77, 0.99)]
    frame = spark.createDataFrame(cases, "total long, good long, drawn long, at double")
    for total, good, drawn, at, n in frame.select("*", source_mixing.hypergeometric(*(F.col(c) for c in frame.columns))).collect():
        sums, ways = 0, math.comb(total, drawn)
        for k in range(max(0, drawn - total + good), min(good, drawn) + 1):
            sums += math.comb(good, k) * math.comb(total - good, drawn - k)
            if sums > at * ways:
                break
        assert n == k, (total, good, drawn, at)


def test_hypergeometric_of_large_quotas_is_near_its_mean(spark):
    drawn = spark.range(3).select(source_mixing.hypergeometric(
        F.lit(400_000_000), F.lit(200_000_000), F.lit(200_000_000), (F.col("id") + 1) / 4).alias("n"))
    low, middle, high = (r.n for r in drawn.collect())
    assert middle == pytest.approx(100_000_000, abs=2) and 3000 < high - middle < 4000 and 3000 < middle - low < 4000


def test_mix_comes_within_one_free_document_of_every_target(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.choice([0, 1, 7, 40, 300, 2000])), ["big", "big", "big", "big", "b", "c", "d", None][rng.randrange(8)])
            for i in range(4000)]
    rows += [(5000, "tiny source", "a"), (5001, None, "no words"), (5002, "", "no words"), (5003, "w w", "d"), (5003, "w w", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    dealt = source_mixing.mix(source_mixing.measured(docs)).select("row.doc_id", "source", "size", "source_size", "target", "shards").collect()
    assert len(dealt) == len(rows)
    by_source = defaultdict(list)
    for r in dealt:
        by_source[r.source].append(r)
    want = targets_by_filling({s: sum(r["size"] for r in group) for s, group in by_source.items()})
    for source, group in by_source.items():
        assert group[0].target == pytest.approx(want[source])
        assert all(len(r.shards) <= 3 and (r["size"] or not r.shards) for r in group)
        missing = group[0].target - sum(r["size"] * len(r.shards) for r in group)
        passes = min(len(r.shards) for r in group if r["size"]) if group[0].source_size else 0
        free = [r["size"] for r in group if r["size"] and len(r.shards) == passes < 3]
        assert -1e-6 < missing < min(free, default=1), source
    again = source_mixing.mix(source_mixing.measured(docs)).select("row.doc_id", "shards").collect()
    assert sorted((r.doc_id, r.shards) for r in again) == sorted((r.doc_id, r.shards) for r in dealt)


def test_mix_takes_empty_tables_maps_and_clashing_names(spark):
    schema = "doc_id long, text string, source string, size string, hash int, shards map<string,int>, `block` string"
    empty = spark.createDataFrame([], schema)
    assert source_mixing.mixed_documents(empty).collect() == []
    docs = spark.createDataFrame([(i, f"some words {i}", "a", "x", 1, {"k": i}, None) for i in range(20)], schema)
    mixed = source_mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and sum(len(r.text.split()) for r in mixed.collect()) == 60
