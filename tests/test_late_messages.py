"""Messages that arrive behind later ones are kept, or refused where messages are numbered."""

from __future__ import annotations

import os

import pytest

from logweave.sources.kafka import kafka_options
from logweave.sources.log import read_log_stream
from logweave.streaming.jobs import RawArchive, RunningCounts, StagedIngest
from logweave.streaming.sinks import read_batches
from tests.helpers import log_frame

# Offsets per batch: out of order, with copies of earlier messages.
BATCHES = [[5, 6, 9], [1, 2, 6, 9], [2, 3, 12, 5]]


def batch(spark, offsets):
    return log_frame(spark, [{"partition": 0, "offset": o, "value": b"v%d" % o, "key": b"k"} for o in offsets])


@pytest.mark.parametrize("job, folder", [(RawArchive, "archive"), (StagedIngest, "saved"), (StagedIngest, "status")])
def test_every_message_is_kept_once(spark, tmp_path, job, folder):
    run = job(str(tmp_path / "run"))
    for i, offsets in enumerate(BATCHES):
        run(batch(spark, offsets), i)
    got = sorted(r.offset for r in read_batches(spark, str(tmp_path / "run" / folder)).select("offset").collect())
    assert got == [1, 2, 3, 5, 6, 9, 12]


def test_numbered_messages_refuse_a_late_one(spark, tmp_path):
    run = RunningCounts(str(tmp_path / "run"))
    run(batch(spark, [5, 6]), 0)
    run(batch(spark, [6, 7]), 1)  # a copy is dropped
    with pytest.raises(RuntimeError, match="t:0:4"):
        run(batch(spark, [4, 8]), 2)


def test_streams_read_folder_tables_and_old_files(spark, tmp_path):
    table = tmp_path / "topic_log.parquet"
    batch(spark, range(20)).repartition(3).write.parquet(str(table))
    parts = sorted(table.glob("part-*"))
    os.utime(parts[0], (1_500_000_000, 1_500_000_000))
    stream = read_log_stream(spark, str(tmp_path), file_glob="topic_log*.parquet")
    query = stream.writeStream.format("memory").queryName("old_files").trigger(availableNow=True) \
        .option("checkpointLocation", str(tmp_path / "checkpoint")).start()
    query.awaitTermination(60)
    assert spark.table("old_files").count() == 20


def test_lost_offsets_fail_a_read_by_default():
    assert kafka_options("b:9092", "t")["failOnDataLoss"] == "true"
    assert kafka_options("b:9092", "t", fail_on_data_loss=False)["failOnDataLoss"] == "false"
