"""Earlier output is opened only where a late message or a copy may be in it."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from logweave.streaming import jobs, sinks
from logweave.streaming.written_ranges import LATE_RANGES, WrittenRanges
from tests.helpers import log_frame


def batch(spark, offsets, partition=0):
    return log_frame(spark, [{"partition": partition, "offset": o, "value": b"v", "key": b"k"} for o in offsets])


def opened(monkeypatch) -> list[list[int]]:
    """The batches that jobs look into from now on, one list per lookup."""
    looked, keys = [], jobs.written_keys

    def spy(*args):
        read = keys(*args)
        return lambda batches: (looked.append(batches), read(batches))[1]

    monkeypatch.setattr(jobs, "written_keys", spy)
    return looked


def test_only_batches_that_wrote_the_offsets_are_read(spark, tmp_path, monkeypatch):
    looked = opened(monkeypatch)
    run = jobs.RawArchive(str(tmp_path / "run"))
    for i in range(7):
        run(batch(spark, range(10 * i, 10 * i + 9)), i)
    assert looked == []  # offsets only rose
    run(batch(spark, [12, 19, 33, 80]), 7)  # copies of batches 1 and 3; 19 comes late
    run(batch(spark, [19, 90]), 8)
    run(batch(spark, [5], partition=1), 9)
    assert looked == [[1, 2, 3], [7]]
    got = sinks.read_batches(spark, f"{tmp_path}/run/archive")
    assert got.count() == got.distinct().count() == 7 * 9 + 2 + 1 + 1


@pytest.mark.parametrize("n", [1, 2, 7, 8, 13])
def test_few_files_cover_every_batch_once(spark, tmp_path, n):
    ranges = WrittenRanges(str(tmp_path))
    for i in range(n):
        ranges.write(spark.createDataFrame([("t", 0, 10 * i, 10 * i + 9), ("t", 1, 0, i)], LATE_RANGES), i)
    ranges.write(spark.createDataFrame([("t", 0, 10 * n - 10, 10 * n - 1), ("t", 1, 0, n - 1)], LATE_RANGES), n - 1)  # repeated
    files = ranges.files_before(n)
    assert len(files) == n.bit_count()
    assert sorted(r.batch for r in spark.read.parquet(*files).where("`partition` = 0").collect()) == list(range(n))
    asked = spark.createDataFrame([("t", 0, 15, 34), ("u", 1, 0, 99)], LATE_RANGES)
    assert ranges.batches_with(asked, n) == [b for b in (1, 2, 3) if b < n]


class Picky:
    """Keeps even numbers and fails on request."""

    def __init__(self, fails: bool = False):
        self.fails = fails

    def open(self, partition_id, batch_id):
        self.batch = batch_id

    def process(self, row: Row) -> dict | None:
        if self.fails and row.id == 7:
            raise ValueError("made to fail")
        return {"batch_id": self.batch, "id": row["id"]} if row.id % 2 == 0 else None

    def close(self, error):
        assert (error is not None) <= self.fails


def test_a_repeated_batch_adds_no_record(spark, tmp_path):
    folder, schema = str(tmp_path / "kept"), "batch_id long, id long"
    with pytest.raises(Exception, match="made to fail"):
        sinks.callback_sink(spark.range(10), lambda: Picky(fails=True), 0, folder, schema)
    for batch_id in (0, 0, 1):
        assert sinks.callback_sink(spark.range(10), Picky, batch_id, folder, schema) == 10
    got = sorted(tuple(r) for r in sinks.read_batches(spark, folder).collect())
    assert got == [(b, i) for b in (0, 1) for i in range(0, 10, 2)]
    assert sinks.callback_sink(spark.range(3), Picky, 2) == 3
