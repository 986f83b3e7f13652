"""Context at a moment and sessions of activity, against plain loops over made-up messages."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from logweave.operators import temporal

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
ROWS = "`partition` int, `offset` long, key binary, timestamp timestamp"
KEYS = [b"hot", b"hot", b"hot", b"hot ", b"", "é".encode(), None]


def messages(rng: random.Random, n: int) -> list[tuple]:
    return [(rng.randrange(3), i, rng.choice(KEYS), T0 + dt.timedelta(minutes=rng.choice([0, 1, 7, 7, 300]) + rng.randrange(4000) // 7 * 7)) for i in range(n)]


@pytest.mark.parametrize("span", [temporal.SPAN_MICROS, 60_000_000 * 7])
def test_context_is_the_latest_change_of_the_key(spark, span):
    rng = random.Random(3)
    events, changes = messages(rng, 300), messages(rng, 200)
    want = set()
    for partition, offset, key, at in events:
        known = [(c[3], c[1], c[0]) for c in changes if key is not None and c[2] == key and c[3] <= at]
        best = max(known, default=(None, None, None))
        want.add((partition, offset, best[2], best[1], best[0] and int((best[0] - T0).total_seconds())))
    got = temporal.with_context(spark.createDataFrame(events, ROWS), spark.createDataFrame(changes, ROWS), span).selectExpr(
        "`partition`", "`offset`", "context_partition", "context_offset", "unix_seconds(context_at) - 1704067200").collect()
    assert len(got) == len(events) and {tuple(r) for r in got} == want


def test_sessions_do_not_depend_on_the_order_of_merging(spark):
    rng, gap = random.Random(9), 30 * 60
    rows = [m for m in messages(rng, 400) if m[2] is not None]
    want = []
    for key in {m[2] for m in rows}:
        times = sorted(m[3] for m in rows if m[2] == key)
        start = 0
        for i in range(1, len(times) + 1):
            if i == len(times) or (times[i] - times[i - 1]).total_seconds() > gap:
                want.append((key, (times[start] - T0).total_seconds(), (times[i - 1] - T0).total_seconds(), i - start))
                start = i
    spells = spark.createDataFrame([(m[2], m[3], m[3], 1) for m in rows], "key binary, started_at timestamp, ended_at timestamp, messages long")

    def result(frame):
        cut = "unix_seconds({}) - 1704067200"
        return sorted((bytes(r[0]), r[1], r[2], r[3]) for r in frame.selectExpr("key", cut.format("started_at"), cut.format("ended_at"), "messages").collect())

    whole = temporal.sessions(spells, gap * 1_000_000)
    parts = [temporal.sessions(spells.where(f"hash(started_at) % 2 {sign} 0"), gap * 1_000_000) for sign in ("=", "<>")]
    assert result(whole) == sorted(want) == result(temporal.sessions(parts[0].union(parts[1]), gap * 1_000_000))


def test_enrichment_by_time_reads_whole_topics(spark, odd_tables):
    from logweave.plans import records

    log = {(r.topic, r.partition, r.offset): r for r in spark.read.parquet(f"{odd_tables}/topic_log.parquet").collect()}
    changes = {}
    for (topic, partition, offset), r in log.items():
        if topic == "input-topic" and r.key is not None:
            changes.setdefault(bytes(r.key), []).append((r.timestamp, offset, partition, r.value))
    want = set()
    for (topic, partition, offset), r in log.items():
        if topic == "test-topic":
            known = [c for c in changes.get(bytes(r.key), []) if c[0] <= r.timestamp] if r.key is not None else []
            at, o, p, value = max(known, key=lambda c: c[:3], default=(None,) * 4)
            want.add((partition, offset) + ((None,) * 4 if value is None else (p, o, at, value.decode(errors="replace"))))
    got = records.temporal_enrichment(spark, odd_tables)
    assert got.columns == ["partition", "offset", "context_partition", "context_offset", "context_at", "context_value"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(want) and set(rows) == want
