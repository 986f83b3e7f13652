"""A topic written anew for more partitions: places, order and unchanged messages."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logweave.operators.repartitioning import key_hash, producer_partition, repartitioned
from logweave.plans import records
from logweave.sources.log import read_log
from tests.helpers import log_frame, norm


def murmur2(data: bytes) -> int:
    """The hash in plain Python, read from the bytes themselves."""
    m, low = 0x5BD1E995, 0xFFFFFFFF
    h = 0x9747B28C ^ len(data)
    whole = len(data) // 4 * 4
    for at in range(0, whole, 4):
        k = int.from_bytes(data[at:at + 4], "little") * m & low
        h = (h * m & low) ^ ((k ^ k >> 24) * m & low)
    if whole < len(data):
        h = (h ^ int.from_bytes(data[whole:], "little")) * m & low
    h = (h ^ h >> 13) * m & low
    return h ^ h >> 15


def test_key_hash(spark):
    keys = [b"", b"\x00", b"a", b"ab", b"abc", b"abcd", b"\xff" * 4, b"\xff" * 7, b"acct-004217", bytes(range(256))]
    got = spark.createDataFrame([(k,) for k in keys], "key binary").select(
        "key", key_hash(F.col("key")).alias("hash"), producer_partition(F.col("key"), 24).alias("partition")).collect()
    assert {bytes(r.key): r.hash for r in got} == {k: murmur2(k) for k in keys}
    places = {bytes(r.key): r.partition for r in got}
    assert places[b"acct-004217"] == 8 and places[b""] == 9


def check(log: list, got: list, partitions: int) -> None:
    """``got`` holds each message of ``log`` once, unchanged, at a right place."""
    columns = ("key", "value", "timestamp", "timestampType", "headers")
    want = {(r.partition, r.offset): norm([r[c] for c in columns]) for r in log}
    assert len(got) == len(want)
    assert {(r.source_partition, r.source_offset): norm([r[c] for c in columns]) for r in got} == want
    offsets, sources = defaultdict(list), defaultdict(list)
    for r in sorted(got, key=lambda r: r.offset):
        place = r.source_partition if r.key is None else murmur2(bytes(r.key)) & 0x7FFFFFFF
        assert r.partition == place % partitions
        offsets[r.partition].append(r.offset)
        sources[r.partition, r.source_partition].append(r.source_offset)
    assert all(found == list(range(len(found))) for found in offsets.values())
    assert all(found == sorted(found) for found in sources.values())


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_whole_topic(spark, request, which, tmp_path):
    tables = request.getfixturevalue(which)
    got = records.repartition_topic(spark, tables, out_dir=str(tmp_path / "wide"))
    check(read_log(spark, tables, ["input-topic"]).collect(), got.collect(), 24)
    assert records.decode_keyed(spark, str(tmp_path / "wide")).count() == got.count()


def test_small_buckets_and_copies(spark):
    rows = [{"partition": p, "offset": o, "key": None if o % 5 == 0 else b"k%d" % (o % 3), "value": b"%d" % o}
            for p in range(3) for o in range(7, 60, p + 1)]
    log = log_frame(spark, rows + rows[::4])
    check(log.collect(), repartitioned(log, 2, bucket_width=4).collect(), 2)
    assert repartitioned(log.limit(0), 2).count() == 0
