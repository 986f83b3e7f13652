"""Streaming jobs over a log replayed as three files: batch splits, copies,
stops and restarts, failures, and fan-out."""

from __future__ import annotations

import os
import shutil
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logweave.plans import progress, streams
from logweave.streaming import jobs
from logweave.streaming.recovery import StreamFailed
from tests.helpers import duck_rows, rows


def _split_log(src_tables: str, dest: str, files: int = 3, late_copies: int = 25) -> list[str]:
    """Write the log as ``files`` files of ascending offset ranges per partition.

    Each partition's messages are cut into consecutive thirds, so every file
    keeps offset order.  Copies of some first-file rows are appended to the last
    file, as an at-least-once producer might deliver them late.
    """
    table = pq.read_table(f"{src_tables}/topic_log.parquet")
    df = table.to_pandas().sort_values(["topic", "partition", "offset"], kind="stable")
    df["_rank"] = df.groupby(["topic", "partition"]).cumcount()
    df["_size"] = df.groupby(["topic", "partition"])["offset"].transform("size")
    df["_file"] = (df["_rank"] * files // df["_size"]).astype(int)
    os.makedirs(dest, exist_ok=True)
    paths = []
    now = time.time() - 100
    for k in range(files):
        part = df[df["_file"] == k]
        if k == files - 1:
            part = part._append(df[df["_file"] == 0].head(late_copies))
        out = part.drop(columns=["_rank", "_size", "_file"])
        path = f"{dest}/topic_log-{k}.parquet"
        pq.write_table(pa.Table.from_pandas(out, schema=table.schema, preserve_index=False), path)
        os.utime(path, (now + k * 10, now + k * 10))
        paths.append(path)
    return paths


@pytest.fixture()
def three_files(tmp_path, small_tables):
    folder = str(tmp_path / "log")
    _split_log(small_tables, folder)
    return folder


def test_running_counts_over_batches_equal_batch(spark, three_files, small_tables, tmp_path):
    run = str(tmp_path / "run")
    jobs.run_stream(lambda: streams.log_stream(spark, three_files, max_files_per_trigger=1),
                    jobs.RunningCounts(run, bucket_width=64), run,
                    jobs.StreamSettings(available_now=True, restart_delay_seconds=0))
    assert sorted(os.listdir(f"{run}/counts")) == ["batch=0", "batch=1", "batch=2"]
    got = spark.read.parquet(f"{run}/counts").drop("batch")
    _, expected = duck_rows(small_tables, progress.RUNNING_COUNT_SQL)
    assert rows(got) == expected


def test_resume_continues_and_new_checkpoint_restarts(spark, tmp_path, small_tables):
    folder = str(tmp_path / "log")
    staging = str(tmp_path / "staging")
    paths = _split_log(small_tables, staging)
    os.makedirs(folder)
    for p in paths[:2]:
        shutil.copy2(p, folder)
    run = str(tmp_path / "run")
    settings = jobs.StreamSettings(available_now=True, restart_delay_seconds=0)
    job = jobs.RunningCounts(run)
    jobs.run_stream(lambda: streams.log_stream(spark, folder, max_files_per_trigger=1), job, run, settings)
    first = spark.read.parquet(f"{run}/counts").count()
    shutil.copy2(paths[2], folder)
    jobs.run_stream(lambda: streams.log_stream(spark, folder, max_files_per_trigger=1), job, run, settings)
    assert sorted(os.listdir(f"{run}/counts")) == ["batch=0", "batch=1", "batch=2"]
    got = spark.read.parquet(f"{run}/counts").drop("batch")
    _, expected = duck_rows(small_tables, progress.RUNNING_COUNT_SQL)
    assert rows(got) == expected
    assert first < got.count()
    fresh = str(tmp_path / "fresh")
    jobs.run_stream(lambda: streams.log_stream(spark, folder), jobs.RunningCounts(fresh), fresh, settings)
    assert rows(spark.read.parquet(f"{fresh}/counts").drop("batch")) == expected


class _FailOnce(jobs.StagedIngest):
    """Fails batch 1 once, after its writes, as a crash before the commit would."""

    def __call__(self, batch, batch_id):
        marker = f"{self.run}/seen-{batch_id}"
        with open(f"{self.run}/batch-log", "a") as fh:
            fh.write(f"{batch_id}\n")
        super().__call__(batch, batch_id)
        if batch_id == 1 and not os.path.exists(marker):
            open(marker, "w").close()
            raise RuntimeError("injected failure after the batch's writes")


def test_failed_batch_reruns_without_duplicates(spark, three_files, small_tables, tmp_path):
    run = str(tmp_path / "run")
    os.makedirs(run)
    job = _FailOnce(run, tasks=4)
    jobs.run_stream(lambda: streams.log_stream(spark, three_files, ["input-topic"], 1), job, run,
                    jobs.StreamSettings(available_now=True, restart_delay_seconds=0))
    assert open(f"{run}/batch-log").read().split() == ["0", "1", "1", "2"]
    saved = spark.read.parquet(f"{run}/saved")
    assert saved.count() == saved.select("topic", "partition", "offset").distinct().count()
    backfill = streams.staged_ingest_backfill(spark, small_tables, run=str(tmp_path / "bf"))
    status = spark.read.parquet(f"{run}/status").select("partition", "offset", "value", "status")
    assert rows(status) == rows(backfill)
    audit = spark.read.text(f"{run}/audit")
    assert audit.count() == 3 * saved.count()


class _AlwaysFails(jobs.RawArchive):
    def __call__(self, batch, batch_id):
        with open(f"{self.run}/starts", "a") as fh:
            fh.write("x\n")
        raise ValueError("downstream unavailable")


def test_restart_limit_then_error_with_cause(spark, three_files, tmp_path):
    run = str(tmp_path / "run")
    os.makedirs(run)
    with pytest.raises(StreamFailed) as info:
        jobs.run_stream(lambda: streams.log_stream(spark, three_files), _AlwaysFails(run), run,
                        jobs.StreamSettings(available_now=True, max_restarts=3,
                                            restart_delay_seconds=0))
    assert info.value.__cause__ is not None
    assert "downstream unavailable" in str(info.value.__cause__)
    assert len(open(f"{run}/starts").read().split()) == 4


def test_metered_stream_equals_backfill(spark, three_files, small_tables, tmp_path):
    run = streams.run_metered_enrichment(spark, three_files, run=str(tmp_path / "run"),
                                         max_files_per_trigger=1, restart_delay_seconds=0)
    streamed = spark.read.parquet(f"{run}/rows").drop("batch")
    backfill = progress.metered_enrichment_backfill(spark, small_tables, out_dir=str(tmp_path / "bf"))
    assert rows(streamed) == rows(backfill)
    lines = spark.read.text(f"{run}/print").drop("batch")
    assert rows(lines) == rows(backfill.select("line"))
    totals = {r.sink: r.rows for r in spark.read.parquet(f"{run}/sink_counts")
              .groupBy("sink").sum("rows").withColumnRenamed("sum(rows)", "rows").collect()}
    assert totals["print"] == totals["discard"] == backfill.count()


class _CountingClient:
    """Enrichment client that logs one line per call to a shared folder."""

    def __init__(self, folder):
        self.folder = folder

    def open(self):
        import uuid

        self.fh = open(f"{self.folder}/{uuid.uuid4().hex}", "w")

    def enrich(self, records):
        for _ in range(len(records)):
            self.fh.write("call\n")
        return "R:" + records

    def close(self):
        self.fh.close()


def test_fan_out_calls_client_once_per_message(spark, three_files, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()
    folder = str(calls)
    run = streams.run_metered_enrichment(
        spark, three_files, run=str(tmp_path / "run"), max_files_per_trigger=1,
        client_factory=lambda: _CountingClient(folder), restart_delay_seconds=0,
    )
    n = sum(len(open(os.path.join(folder, f)).read().split()) for f in os.listdir(folder))
    produced = spark.read.parquet(f"{run}/rows")
    assert n == produced.count()
    assert produced.filter("api_response NOT LIKE 'R:KafkaInput{%'").count() == 0
    assert spark.read.text(f"{run}/print").count() == n


def test_archive_stream_copies_each_message_once(spark, three_files, small_tables, tmp_path):
    out = streams.raw_log_archive(spark, three_files, run=str(tmp_path / "run"))
    _, expected = duck_rows(small_tables, streams.RAW_LOG_ARCHIVE_SQL)
    assert rows(out) == expected


def test_fail_policy_stops_the_stream(spark, three_files, tmp_path):
    with pytest.raises(StreamFailed) as info:
        streams.run_staged_ingest(spark, three_files, run=str(tmp_path / "run"), on_null="fail",
                                  tasks=2, restart_delay_seconds=0)
    assert "partition" in str(info.value.__cause__) and "offset" in str(info.value.__cause__)


def test_stream_publishes_records_metric(spark, three_files, small_tables, tmp_path):
    run = str(tmp_path / "run")
    query = jobs.run_stream(lambda: streams.log_stream(spark, three_files, max_files_per_trigger=1),
                            jobs.RunningCounts(run), run,
                            jobs.StreamSettings(available_now=True, restart_delay_seconds=0))
    published = [p["observedMetrics"][jobs.RECORDS_METRIC][jobs.RECORDS_METRIC]
                 for p in query.recentProgress if p.get("observedMetrics")]
    raw_rows = sum(pq.read_metadata(os.path.join(three_files, f)).num_rows
                   for f in os.listdir(three_files))
    assert sum(published) == raw_rows


def _state_store_run(spark, folder, run, trigger_files=1):
    from logweave.streaming.state_store import running_counts_in_state

    query = (
        running_counts_in_state(streams.log_stream(spark, folder, max_files_per_trigger=trigger_files))
        .writeStream.format("parquet")
        .option("path", f"{run}/counts")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{run}/counts")


def test_state_store_counts_equal_batch_and_resume(spark, tmp_path, small_tables):
    staging = str(tmp_path / "staging")
    folder = str(tmp_path / "log")
    paths = _split_log(small_tables, staging)
    os.makedirs(folder)
    for p in paths[:2]:
        shutil.copy2(p, folder)
    run = str(tmp_path / "run")
    first = _state_store_run(spark, folder, run).count()
    shutil.copy2(paths[2], folder)
    got = _state_store_run(spark, folder, run)
    _, expected = duck_rows(small_tables, progress.RUNNING_COUNT_SQL)
    assert first < got.count()
    assert rows(got) == expected


def test_callback_sink_at_the_end_of_a_stream(spark, three_files, tmp_path):
    from logweave.streaming import sinks

    received = str(tmp_path / "received")
    fields = ("topic", "partition", "offset")
    stream = streams.log_stream(spark, three_files, max_files_per_trigger=1).select(*fields)
    query = sinks.start_callback_stream(
        stream, lambda: sinks.FieldRecorder(fields), str(tmp_path / "checkpoint"), available_now=True,
        folder=received, schema="topic string, partition int, offset long",
    )
    query.awaitTermination()
    sent = spark.read.parquet(three_files).select(*fields)
    assert rows(sinks.read_batches(spark, received)) == rows(sent)


def test_replay_runs_in_batches_of_bounded_size(spark, three_files):
    """One byte a batch still takes one file each time; the result is that of one batch."""
    run = streams.run_metered_enrichment(spark, three_files, max_bytes_per_trigger=1)
    whole = streams.run_metered_enrichment(spark, three_files, max_bytes_per_trigger=None)
    assert len(os.listdir(f"{run}/rows")) == 3 and len(os.listdir(f"{whole}/rows")) == 1
    assert rows(spark.read.parquet(f"{run}/rows").drop("batch")) == rows(spark.read.parquet(f"{whole}/rows").drop("batch"))


def test_resume_stream_starts_at_group_positions(spark, small_tables, tmp_path):
    from logweave.plans import positions

    stream = streams.resume_stream(spark, small_tables).select("partition", "offset", "timestamp")
    query = (stream.writeStream.format("parquet").option("path", str(tmp_path / "out"))
             .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    query.awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out"))
    backlog = positions.resume_backlog(spark, small_tables)
    # the stream keeps at-least-once copies; distinct rows equal the backlog
    assert rows(got.distinct()) == rows(backlog)


def test_sessions_continue_after_a_restart(spark, small_tables, tmp_path):
    """The last file holds copies and the newest messages; a first run has not seen it."""
    staging, folder, run = str(tmp_path / "staging"), str(tmp_path / "log"), str(tmp_path / "run")
    paths = _split_log(small_tables, staging)
    os.makedirs(folder)
    for p in paths[:2]:
        shutil.copy2(p, folder)
    before = streams.activity_sessions(spark, folder, run, max_files_per_trigger=1).count()
    shutil.copy2(paths[2], folder)
    got = streams.activity_sessions(spark, folder, run)
    _, expected = duck_rows(small_tables, streams.ACTIVITY_SESSIONS_SQL)
    assert 0 < before and rows(got) == expected
