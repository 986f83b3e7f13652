"""Vectors far outside the usual range: exact results, and no more work for all others."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweave.llm import vector_search


@pytest.mark.parametrize("outliers", [0, 1, 40])
def test_outliers_leave_other_candidates_alone(spark, monkeypatch, outliers):
    counts, stored = {}, vector_search.stored

    def spy(df, name):
        table = stored(df, name)
        counts[name] = table.count()
        return table

    monkeypatch.setattr(vector_search, "stored", spy)
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(0, 20, (1500, 16))).astype(int)
    vectors[7:7 + outliers, 3] = 2_000_000 + np.arange(outliers)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>").repartition(3)
    got = vector_search.top_k(frame, F.col("vec_id") % 50 == 0).collect()
    want, scores = set(), vectors @ vectors.T
    for q in range(0, 1500, 50):
        order = sorted((i for i in range(1500) if i != q), key=lambda i: (-scores[q, i], i))[:5]
        want |= {(q, rank + 1, i, int(scores[q, i])) for rank, i in enumerate(order)}
    assert {tuple(r) for r in got} == want
    assert counts["search-bounds"] < 30 * (150 + outliers)  # of 45,000 pairs
