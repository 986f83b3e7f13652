"""The batch handlers give the same result for any split of the log into
micro-batches, with copies arriving in later batches."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logweave.schema import LOG_SCHEMA
from logweave.streaming import jobs
from logweave.streaming.sequencer import PartitionProgress


def _batches(rows, cuts, copies, seed):
    """Split rows (sorted by partition and offset) into batches that keep each
    partition's offset order, then re-send some rows in later batches."""
    rng = random.Random(seed)
    n = len(rows)
    bounds = sorted({min(max(int(c * n), 0), n) for c in cuts} | {0, n})
    by_position = sorted(range(n), key=lambda i: (rows[i]["_pos"], i))
    batches = [[rows[i] for i in by_position[a:b]] for a, b in zip(bounds, bounds[1:])]
    for _ in range(copies):
        if len(batches) > 1:
            src = rng.randrange(len(batches) - 1)
            if batches[src]:
                dst = rng.randrange(src, len(batches))
                batches[dst].append(dict(rng.choice(batches[src])))
    return batches


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cuts=st.lists(st.floats(0, 1), max_size=3), copies=st.integers(0, 20), seed=st.integers(0, 99))
def test_counts_are_one_to_n_for_any_split(spark, small_tables, tmp_path_factory, cuts, copies, seed):
    table = pq.read_table(f"{small_tables}/topic_log.parquet").to_pylist()
    log = sorted({(r["topic"], r["partition"], r["offset"]): r for r in table}.values(),
                 key=lambda r: (r["topic"], r["partition"], r["offset"]))
    rank = {}
    for r in log:
        k = (r["topic"], r["partition"])
        rank[k] = rank.get(k, 0) + 1
        r["_rank"] = rank[k]
    sizes = dict(rank)
    # Position in the replay: rank relative to the partition's size keeps every
    # partition in offset order while interleaving partitions.
    for r in log:
        r["_pos"] = r["_rank"] / sizes[(r["topic"], r["partition"])]
    run = str(tmp_path_factory.mktemp("seq"))
    job = jobs.RunningCounts(run, bucket_width=8)
    names = LOG_SCHEMA.fieldNames()
    for batch_id, rows in enumerate(_batches(log, cuts, copies, seed)):
        df = spark.createDataFrame([tuple(r[c] for c in names) for r in rows], LOG_SCHEMA)
        job(df, batch_id)
    got = spark.read.parquet(f"{run}/counts").collect()
    assert len(got) == len(log)
    assert {(r.topic, r.partition, r.offset): r.running_count for r in got} == {
        (r["topic"], r["partition"], r["offset"]): r["_rank"] for r in log
    }
    last = len(_batches(log, cuts, copies, seed)) - 1
    gauge = PartitionProgress(f"{run}/progress").latest(spark, last).collect()
    assert {(g.topic, g.partition): g.records_seen for g in gauge} == sizes


def test_missing_progress_is_a_clear_error(spark, tmp_path):
    import pytest

    progress = PartitionProgress(str(tmp_path / "progress"))
    assert progress.before(spark, 0).count() == 0
    with pytest.raises(RuntimeError, match="progress of batch 4 is missing"):
        progress.before(spark, 5)


def test_progress_keeps_the_last_two_batches(spark, small_tables, tmp_path):
    import os

    run = str(tmp_path / "run")
    job = jobs.RunningCounts(run, bucket_width=64)
    log = spark.read.parquet(f"{small_tables}/topic_log.parquet")
    cut = log.selectExpr("percentile(offset, array(0.25, 0.5, 0.75)) AS q").first()["q"]
    bounds = [None, *cut, None]
    for batch_id, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = log
        if lo is not None:
            part = part.filter(f"offset > {int(lo)}")
        if hi is not None:
            part = part.filter(f"offset <= {int(hi)}")
        job(part, batch_id)
    assert sorted(os.listdir(f"{run}/progress")) == ["slot-0", "slot-1"]
    seen = {(g.topic, g.partition): g.records_seen
            for g in PartitionProgress(f"{run}/progress").latest(spark, 3).collect()}
    want = {(r.topic, r.partition): r.n for r in
            log.select("topic", "partition", "offset").distinct()
            .groupBy("topic", "partition").count().withColumnRenamed("count", "n").collect()}
    assert seen == want
