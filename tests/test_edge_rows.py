"""Hand-built tables with odd rows, checked against answers worked out by hand.

All rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from logweave.plans import delivery, positions, quality, saved
from logweave.schema import TABLE_SCHEMAS

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 2, tzinfo=UTC)


def _ts(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def _log_row(topic, partition, offset, key, value, seconds, headers=None):
    return (key, value, topic, partition, offset, _ts(seconds), 0, headers)


LOG = [
    # compacted partition: key b"k" updated then deleted; "K" and "k " differ; empty key kept
    _log_row("c", 0, 1, b"k", b"v1", 1),
    _log_row("c", 0, 2, b"K", b"V", 2),
    _log_row("c", 0, 3, b"k ", b"space", 3),
    _log_row("c", 0, 4, b"k", b"v2", 4),
    _log_row("c", 0, 5, b"k", None, 5),
    _log_row("c", 0, 6, b"", b"empty-key", 6),
    _log_row("c", 0, 7, None, b"no-key", 7),
    _log_row("c", 0, 7, None, b"no-key", 7),  # an at-least-once copy
    # delete-policy partition: ties between keys, equal and older timestamps
    _log_row("d", 0, 10, b"b", b"x", 10),
    _log_row("d", 0, 11, b"\xc3\xa9", b"y", 10),
    _log_row("d", 0, 12, b"b", b"z", 9),
    _log_row("d", 0, 13, b"\xc3\xa9", b"w", 10),
    _log_row("d", 0, 20, None, b"\xff", 8),
]

PARTITIONS = [
    ("c", 0, 1, [1], "compact", None, T0),
    ("d", 0, 1, [1], "delete", None, T0),
    ("d", 1, 1, [1], "delete", None, T0),  # listed, holds nothing
]

SAVED = [
    (1, "c", 0, 1, "k", "v1", 0, _ts(1)),
    (2, "c", 0, 5, "k", None, 0, _ts(2)),   # NULL equals the tombstone's NULL
    (3, "c", 0, 4, "k", "other", 0, _ts(3)),  # differs from the log
    (4, "c", 0, 9, "k", "x", 0, _ts(4)),     # no such message
]

ATTEMPTS = [
    (1, "d", 0, 10, 1, "d:0:10", " Delivered", 200, 5, _ts(1), None),
    (2, "d", 0, 10, 2, "d:0:10", "delivered", 200, 7, _ts(2), None),
    (3, "d", 0, 11, 1, "d:0:11", "retry", 503, 9, _ts(3), "busy"),
    (4, "d", 0, 11, 2, "d:0:11", "FAILED", 400, 3, _ts(3), "bad"),  # same time, higher id wins
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("edge")
    for name, data in (("topic_log", LOG), ("topic_partitions", PARTITIONS),
                       ("saved_records", SAVED), ("delivery_attempts", ATTEMPTS),
                       ("group_commits", [])):
        spark.createDataFrame(data, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet")
    return str(folder)


def test_compacted_view(spark, tables):
    got = {(r.topic, r.partition, bytes(r.key)): (r.offset, r.value)
           for r in quality.compacted_view(spark, tables).collect()}
    assert got == {("c", 0, b"K"): (2, "V"), ("c", 0, b"k "): (3, "space"),
                   ("c", 0, b""): (6, "empty-key")}


def test_partition_skew_ties_by_unsigned_bytes(spark, tables):
    got = {(r.topic, r.partition): (r.messages, r.keyed, r.distinct_keys, bytes(r.top_key),
                                    r.top_messages, r.top_share)
           for r in quality.partition_skew(spark, tables).collect()}
    assert got[("d", 0)] == (5, 4, 2, b"b", 2, 0.4)
    assert got[("c", 0)][:5] == (7, 6, 4, b"k", 3)


def test_late_arrivals_ignore_equal_timestamps(spark, tables):
    got = {(r.topic, r.offset): r.behind_us for r in quality.late_arrivals(spark, tables).collect()}
    assert got == {("d", 12): 1_000_000, ("d", 20): 2_000_000}


def test_log_end_offsets_include_empty_partitions(spark, tables):
    got = {(r.topic, r.partition): (r.messages, r.earliest_offset, r.end_offset, r.unused_offsets)
           for r in positions.log_end_offsets(spark, tables).collect()}
    assert got == {("c", 0): (7, 1, 8, 0), ("d", 0): (5, 10, 21, 6), ("d", 1): (0, None, None, None)}


def test_save_reconcile_null_equals_null(spark, tables):
    got = {r.offset: r.issue for r in saved.save_reconcile(spark, tables).collect()}
    assert got == {2: "missing", 3: "missing", 4: "mismatch", 6: "missing", 7: "missing", 9: "orphan"}


def test_delivery_status_normalises_and_breaks_ties(spark, tables):
    got = {r.offset: (r.attempts, r.delivered, r.final_status, r.first_delivered_at)
           for r in delivery.delivery_status(spark, tables).collect()}
    assert got[10] == (2, True, "delivered", _ts(1).replace(tzinfo=None))
    assert got[11] == (2, False, "failed", None)
    dups = delivery.delivery_duplicates(spark, tables).collect()
    assert [(r.offset, r.deliveries) for r in dups] == [(10, 2)]


def test_invalid_text_flags_only_bad_bytes(spark, tables):
    got = {(r.topic, r.offset): (r.bad_key, r.bad_value, r.value_text)
           for r in quality.invalid_text_records(spark, tables).collect()}
    assert got == {("d", 20): (False, True, "�")}


COMMITS = [
    # group g on d/0: moves forward, then backwards (a reset), repeated row
    ("g", "d", 0, 11, None, None, _ts(100)),
    ("g", "d", 0, 13, 1, "x", _ts(200)),
    ("g", "d", 0, 12, None, "", _ts(300)),
    ("g", "d", 0, 12, None, "", _ts(300)),
    # group h committed past the end of d/0, and on an empty partition
    ("h", "d", 0, 21, None, None, _ts(50)),
    ("h", "d", 1, 0, None, None, _ts(50)),
]


@pytest.fixture(scope="module")
def group_tables(spark, tmp_path_factory, tables):
    folder = tmp_path_factory.mktemp("groups")
    for name in ("topic_log", "topic_partitions", "saved_records", "delivery_attempts"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame(COMMITS, TABLE_SCHEMAS["group_commits"]).coalesce(1).write.parquet(
        f"{folder}/group_commits.parquet")
    return str(folder)


def test_consumer_lag_counts_messages_above_the_latest_commit(spark, group_tables):
    got = {(r.group_id, r.partition): (r.committed_offset, r.end_offset, r.lag_messages)
           for r in positions.consumer_lag(spark, group_tables).collect()}
    # d/0 holds offsets 10, 11, 12, 13, 20
    assert got == {("g", 0): (12, 21, 3), ("h", 0): (21, 21, 0), ("h", 1): (0, None, 0)}


def test_commit_regressions_and_resume_backlog(spark, group_tables):
    regressions = [(r.group_id, r.committed_offset, r.previous_offset)
                   for r in positions.commit_regressions(spark, group_tables).collect()]
    assert regressions == [("g", 12, 13)]
    backlog = positions.resume_backlog(spark, group_tables, group_id="g", topic="d")
    assert sorted((r.partition, r.offset) for r in backlog.collect()) == [(0, 12), (0, 13), (0, 20)]
    never = positions.resume_backlog(spark, group_tables, group_id="nobody", topic="d")
    assert sorted(r.offset for r in never.collect()) == [10, 11, 12, 13, 20]


def test_repeated_messages_reports_differing_copies(spark, tmp_path):
    rows = [
        _log_row("t", 0, 1, b"a", b"same", 1, [("h", b"1")]),
        _log_row("t", 0, 1, b"a", b"same", 1, [("h", b"1")]),
        _log_row("t", 0, 2, b"a", b"one", 2, [("h", b"1")]),
        _log_row("t", 0, 2, b"a", b"one", 2, [("h", b"2")]),  # headers differ
        _log_row("t", 0, 3, None, None, 3),
        _log_row("t", 0, 3, None, None, 3),  # NULLs equal NULLs
        _log_row("t", 0, 4, b"z", b"only", 4),
    ]
    folder = tmp_path / "rep"
    spark.createDataFrame(rows, TABLE_SCHEMAS["topic_log"]).write.parquet(
        f"{folder}/topic_log.parquet")
    got = {r.offset: (r.copies, r.differing)
           for r in quality.repeated_messages(spark, str(folder)).collect()}
    assert got == {1: (2, False), 2: (2, True), 3: (2, False)}
