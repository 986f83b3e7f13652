"""Offset-bucketed ordering operators equal their single-window definitions."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logweave.operators.offsets import commit_regressions, consumer_lag
from logweave.operators.ordering import (
    count_below,
    newest_before,
    running_counts,
    with_running_count,
)
from logweave.plans import progress
from tests.helpers import duck_rows, rows

UTC = dt.timezone.utc


def test_gaps_give_ranks(spark):
    df = spark.createDataFrame([("t", 0, 5), ("t", 0, 9), ("t", 0, 4294967296), ("t", 1, 7)],
                               "topic string, partition int, offset long")
    got = {r.offset: r.running_count for r in with_running_count(df, bucket_width=4).collect()}
    assert got == {5: 1, 9: 2, 4294967296: 3, 7: 1}
    copies = df.unionByName(df.filter("offset = 9"))
    out = running_counts(copies, bucket_width=4)
    assert sorted((r.offset, r.running_count) for r in out.collect()) == [
        (5, 1), (7, 1), (9, 2), (4294967296, 3)]


def test_small_buckets_match_sql(spark, odd_tables):
    df = progress.running_count(spark, odd_tables, bucket_width=97)
    _, expected = duck_rows(odd_tables, progress.RUNNING_COUNT_SQL)
    assert rows(df) == expected


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    offsets=st.lists(st.tuples(st.integers(0, 2), st.integers(-50, 10_000)), min_size=0, max_size=60,
                     unique=True),
    width=st.sampled_from([1, 3, 16, 1 << 16]),
)
def test_running_count_property(spark, offsets, width):
    df = spark.createDataFrame([("t", p, o) for p, o in offsets] or [],
                               "topic string, partition int, offset long")
    got = {(r.partition, r.offset): r.running_count
           for r in with_running_count(df, bucket_width=width).collect()}
    with_copies = df.unionByName(df.limit(5))
    got_sets = {(r.partition, r.offset): r.running_count
                for r in running_counts(with_copies, bucket_width=width).collect()}
    want = {}
    for p in {p for p, _ in offsets}:
        for i, o in enumerate(sorted(o for q, o in offsets if q == p), start=1):
            want[(p, o)] = i
    assert got == want
    assert got_sets == want


def test_newest_before_across_buckets(spark):
    ts = [dt.datetime(2024, 1, 1, 0, 0, s, tzinfo=UTC) for s in (10, 5, 30, 20, 25, 40)]
    data = [("t", 0, off, t) for off, t in zip([1, 2, 3, 10, 11, 12], ts)]
    df = spark.createDataFrame(data, "topic string, partition int, offset long, timestamp timestamp")
    got = {r.offset: r.newest_before for r in newest_before(df, bucket_width=2).collect()}
    assert got[1] is None
    assert got[2].second == 10
    assert got[10].second == 30 and got[11].second == 30 and got[12].second == 30


def test_count_below_puts_probe_before_equal_offset(spark):
    msgs = spark.createDataFrame([("t", 0, o) for o in (1, 2, 3, 100, 101)],
                                 "topic string, partition int, offset long")
    probes = spark.createDataFrame([("t", 0, "g1", 3), ("t", 0, "g2", 0), ("t", 0, "g3", 200),
                                    ("t", 1, "g4", 5)],
                                   "topic string, partition int, group_id string, committed_offset long")
    for width in (1, 2, 64, 1 << 16):
        out = count_below(msgs.unionByName(msgs.limit(2)), probes, "committed_offset",
                          bucket_width=width)
        got = {r.group_id: r.messages_below for r in out.collect()}
        assert got == {"g1": 2, "g2": 0, "g3": 5, "g4": 0}, width
        assert out.columns == ["topic", "partition", "group_id", "committed_offset", "messages_below"]


def test_consumer_lag_counts_messages_not_offsets(spark):
    msgs = spark.createDataFrame([("t", 0, o) for o in (10, 20, 30, 1000)],
                                 "topic string, partition int, offset long")
    commits = spark.createDataFrame(
        [("g", "t", 0, 20, None, None, dt.datetime(2024, 1, 1, tzinfo=UTC)),
         ("g", "t", 0, 30, None, None, dt.datetime(2024, 1, 2, tzinfo=UTC)),
         ("h", "t", 7, 5, None, None, dt.datetime(2024, 1, 2, tzinfo=UTC))],
        "group_id string, topic string, partition int, committed_offset long, leader_epoch int,"
        " metadata string, committed_at timestamp")
    got = {(r.group_id, r.partition): (r.committed_offset, r.end_offset, r.lag_messages)
           for r in consumer_lag(commits, msgs).collect()}
    assert got == {("g", 0): (30, 1001, 2), ("h", 7): (5, None, 0)}


def test_regressions_across_hour_buckets(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    data = [("g", "t", 0, off, None, None, base + dt.timedelta(minutes=m))
            for off, m in ((10, 0), (20, 50), (5, 70), (5, 200), (7, 201), (3, 400), (3, 400))]
    df = spark.createDataFrame(
        data, "group_id string, topic string, partition int, committed_offset long,"
              " leader_epoch int, metadata string, committed_at timestamp")
    got = sorted((r.committed_offset, r.previous_offset) for r in commit_regressions(df).collect())
    assert got == [(3, 7), (5, 20)]
