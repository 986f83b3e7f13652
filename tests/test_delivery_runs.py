"""Retry chains, stale keys and lag at each commit, on hand-made rows."""

from __future__ import annotations

import datetime as dt
import random

from logweave.operators import delivery, lag_history
from tests.helpers import log_frame

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
ATTEMPTS = ("topic string, `partition` int, `offset` long, attempt int, attempt_id long, attempted_at timestamp, status string")


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def attempts(spark, rows):
    """Rows (offset, attempt, second, status); ids follow the order given."""
    return spark.createDataFrame([("t", 0, o, n, i, at(s), status) for i, (o, n, s, status) in enumerate(rows)], ATTEMPTS)


def test_runs_start_where_the_numbering_does_not_rise(spark):
    rows = [(1, 1, 0, "timeout"), (1, 2, 3, " Delivered"), (1, 1, 9, "rejected"), (1, 2, 9, "rejected"),
            (1, 2, 9, "delivered"), (1, 5, 11.5, "DELIVERED"), (2, 4, 1, "timeout")]
    got = delivery.retry_chains(attempts(spark, rows)).orderBy("offset", "run").select("offset", "run", "statuses", "delivery_us").collect()
    assert [tuple(r) for r in got] == [
        (1, 1, ["timeout", "delivered"], 3_000_000), (1, 2, ["rejected", "rejected"], None),
        (1, 3, ["delivered", "delivered"], 0), (2, 1, ["timeout"], None)]


def test_keys_are_stale_when_deliveries_fail_or_overtake(spark):
    keys = {1: b"a", 2: b"a", 3: b"b", 4: b"b", 5: b"", 6: None, 7: b"c", 8: b"a"}
    log = log_frame(spark, [{"partition": 0, "offset": o, "key": k} for o, k in keys.items()] * 2)
    calls = [(1, 1, 5, "delivered"), (2, 1, 3, "delivered"), (2, 1, 9, "timeout"), (3, 1, 1, "delivered"), (4, 1, 1, "delivered"),
             (5, 1, 2, "rejected"), (6, 1, 2, "rejected"), (7, 1, 2, "delivered"), (7, 2, 1, "Delivered ")]
    got = delivery.stale_keys(log, attempts(spark, calls)).collect()
    assert {(bytes(r.key), r.newest_offset, r.held_offset) for r in got} == {(b"a", 2, 1), (b"", 5, None)}


def test_lag_counts_what_the_partition_held_at_each_commit(spark):
    """Old timestamps, equal times, gaps, and commits before, within and after the log; tiny buckets."""
    rng = random.Random(4)
    log, offset = [], 5
    for i in range(150):
        offset += rng.choice([1, 1, 1, 40])
        seconds = i * 60 - (rng.choice([0, 0, 0, 9000]) if i else 0) + (20_000 if i == 70 else 0)
        log += [{"partition": i % 2, "offset": offset, "timestamp": at(seconds)}] * rng.choice([1, 2])
    commits = [("g", "t", p, at(rng.choice([-50, 60 * rng.randrange(200), 40_000])), rng.choice([0, offset + 9, rng.randrange(offset)]))
               for p in (0, 1, 2) for _ in range(60)]
    frame = spark.createDataFrame(commits, "group_id string, topic string, `partition` int, committed_at timestamp, committed_offset long")
    got = lag_history.consumer_lag_history(frame.union(frame), log_frame(spark, log), bucket_width=16)
    want = set()
    for group, topic, partition, when, committed in commits:
        newest, lag = at(-1e6), 0
        for o, t in sorted({(m["offset"], m["timestamp"]) for m in log if m["partition"] == partition}):
            newest = max(newest, t)
            lag += newest <= when and o >= committed
        want.add((partition, when.timestamp(), committed, lag))
    rows = got.selectExpr("`partition`", "unix_micros(committed_at) / 1e6", "committed_offset", "lag_messages").collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want
