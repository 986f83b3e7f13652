"""User stages (clients, per-record code, callback sink) and Kafka source options."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from logweave.operators.stages import AcknowledgingClient, deliver, process_records
from logweave.plans import delivery, positions, progress, streams
from logweave.sources.kafka import group_scan_options, kafka_options, plain_jaas_config, redact


def test_rest_delivery_keys_and_default_status(spark, small_tables, tmp_path):
    out = delivery.rest_delivery(spark, small_tables, out_dir=str(tmp_path / "d"))
    assert out.columns == ["partition", "offset", "idempotency_key", "value", "status"]
    bad = out.filter("idempotency_key <> concat('input-topic:', partition, ':', offset)")
    assert bad.count() == 0
    assert {r.status for r in out.select("status").distinct().collect()} == {"delivered"}
    assert os.path.isdir(tmp_path / "d" / "saved")


class _Rejecting:
    """Delivery client that refuses empty payloads."""

    def open(self):
        pass

    def send(self, keys, payloads):
        return payloads.map(lambda v: "failed" if not v else "delivered")

    def close(self):
        pass


def test_deliver_returns_client_status(spark):
    df = spark.createDataFrame([(0, 1, "t:0:1", "x"), (0, 2, "t:0:2", ""), (0, 3, "t:0:3", None)],
                               "partition int, offset long, idempotency_key string, value string")
    got = {r.offset: r.status for r in deliver(df, client_factory=_Rejecting).collect()}
    assert got == {1: "delivered", 2: "failed", 3: "failed"}


def test_process_records_emits_any_number(spark):
    df = spark.createDataFrame([(1, "a=1 b=2"), (2, ""), (3, "c=3 junk")], "offset long, value string")

    def split(rec, emit):
        for tok in (rec["value"] or "").split():
            name, sep, val = tok.partition("=")
            if sep:
                emit({"offset": rec["offset"], "name": name, "v": val})

    out = process_records(df, split, "offset long, name string, v string")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a", "1"), (1, "b", "2"), (3, "c", "3")]


def test_process_function_default_splits_metrics(spark, small_tables):
    out = streams.process_function(spark, small_tables)
    assert out.columns == ["partition", "offset", "name", "value"]
    assert {r.name for r in out.select("name").distinct().collect()} >= {"cpu", "mem", "host"}


def test_callback_sink_receives_every_line_once(spark, small_tables):
    out = streams.custom_record_sink(spark, small_tables)
    lines = streams.metered_enrichment(spark, small_tables).select("partition", "offset", "line")
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, lines.collect()))


def test_kafka_options():
    opts = kafka_options("b:9092", "test-topic", extra={"fetch.min.bytes": "1"})
    assert opts["subscribe"] == "test-topic"
    assert opts["startingOffsets"] == "earliest"
    assert opts["includeHeaders"] == "true"
    assert opts["kafka.fetch.min.bytes"] == "1"


def test_group_scan_named_arguments_win_and_credentials_are_escaped():
    # made-up credentials for the test
    opts = group_scan_options(
        "b:9092", "input-topic", "my-group", 'us"er', "p\\w",
        extra={"group.id": "test_group_id", "kafka.security.protocol": "PLAINTEXT"},
    )
    assert opts["kafka.group.id"] == "my-group"
    assert opts["kafka.security.protocol"] == "SASL_PLAINTEXT"
    assert opts["kafka.sasl.mechanism"] == "PLAIN"
    assert opts["kafka.sasl.jaas.config"] == plain_jaas_config('us"er', "p\\w")
    assert 'username="us\\"er"' in opts["kafka.sasl.jaas.config"]
    assert 'password="p\\\\w"' in opts["kafka.sasl.jaas.config"]
    assert "p\\w" not in json.dumps(redact(opts))


def test_resume_positions_as_starting_offsets(spark, small_tables):
    text = positions.resume_starting_offsets(spark, small_tables)
    spec = json.loads(text)["input-topic"]
    assert len(spec) == 16
    assert all(isinstance(v, int) for v in spec.values())


@pytest.mark.parametrize("topic", ["test-topic", "input-topic"])
def test_scans_return_only_their_topic(spark, small_tables, topic):
    df = streams.topic_scan(spark, small_tables, topic=topic)
    assert {r.topic for r in df.select("topic").distinct().collect()} == {topic}


def test_stream_jobs_read_kafka_when_given_options(spark, small_tables):
    # made-up broker address for the test; no connector is installed, so the
    # read must fail at the Kafka source, showing that path is taken
    opts = kafka_options("broker.invalid:9092", "test-topic")
    with pytest.raises(Exception, match="(?i)kafka"):
        streams.source_stream(spark, small_tables, ["test-topic"], kafka=opts)


def test_group_scan_passes_resume_positions():
    spec = '{"input-topic": {"0": 42, "1": -2}}'
    # made-up credentials for the test
    opts = group_scan_options("b:9092", "input-topic", "my-group", "u", "p", starting_offsets=spec)
    assert opts["startingOffsets"] == spec


def test_record_counter_publishes_a_metric(spark, small_tables):
    from logweave.plans import progress

    df = progress.record_counter(spark, small_tables)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "CollectMetrics" in plan and "records" in plan
    assert df.count() == 3


def test_staged_ingest_applies_the_transformation(spark, small_tables, tmp_path):
    from pyspark.sql import functions as F

    out = streams.staged_ingest_backfill(spark, small_tables, run=str(tmp_path / "t"),
                                         transform=lambda v: F.upper(v))
    bad = out.filter("value IS NOT NULL AND value <> upper(value)")
    assert bad.count() == 0 and out.count() > 0


def test_replays_drain_and_live_topics_keep_running():
    from logweave.plans.streams import _settings

    replay = _settings("staged_ingest")
    live = _settings("staged_ingest", kafka_options("b:9092", "input-topic"))
    assert replay.available_now and replay.query_name is None
    assert not live.available_now and live.processing_time == "5 seconds"
    assert live.query_name == "staged_ingest"


def test_pipelines_build_kafka_options_from_arguments(spark, small_tables, tmp_path):
    # made-up broker and credentials for the test; with no connector the
    # stream fails at the Kafka source, after the restart policy gives up
    from logweave.streaming.recovery import StreamFailed

    for run in (
        lambda: streams.run_staged_ingest(spark, small_tables, run=str(tmp_path / "a"),
                                          bootstrap_servers="broker.invalid:9092",
                                          username="u", password="p", restart_delay_seconds=0,
                                          client_factory=AcknowledgingClient),
        lambda: streams.run_metered_enrichment(spark, small_tables, run=str(tmp_path / "b"),
                                               bootstrap_servers="broker.invalid:9092",
                                               restart_delay_seconds=0),
    ):
        with pytest.raises((StreamFailed, Exception), match="(?i)kafka"):
            run()
    with pytest.raises(ValueError, match="client_factory"):
        streams.run_staged_ingest(spark, small_tables, bootstrap_servers="broker.invalid:9092")


class _CallLog:
    """Writes one line per record it is asked about."""

    def __init__(self, path):
        self.path = path

    def open(self):
        pass

    def enrich(self, records):
        with open(self.path, "a") as out:
            out.write("call\n" * len(records))
        return records

    def close(self):
        pass


def test_enrichment_client_sees_each_message_once(spark, small_tables, tmp_path):
    path = str(tmp_path / "calls")
    enriched = progress.api_enrich(spark, small_tables, client_factory=lambda: _CallLog(path))
    first, second = enriched.count(), len(enriched.collect())
    with open(path) as calls:
        assert first == second == len(calls.readlines()) > 0


def test_elapsed_time_to_the_time_of_handling(spark, small_tables, tmp_path):
    before = dt.datetime.now(dt.timezone.utc)
    run = streams.run_metered_enrichment(spark, small_tables, run=str(tmp_path / "run"), start=before, clock=None)
    rows = spark.read.parquet(f"{run}/rows")
    assert rows.count() > 0
    assert rows.filter("days <> 0 or hours <> 0 or minutes > 10 or minutes < 0").isEmpty()


class _EchoClient:
    """Enrichment client that answers with the record text reversed."""

    def open(self):
        pass

    def enrich(self, records):
        return records.map(lambda r: r[::-1])

    def close(self):
        pass


def test_api_enrich_with_a_client(spark, small_tables):
    from logweave.plans import progress

    default = {(r.partition, r.offset): r.api_response
               for r in progress.api_enrich(spark, small_tables).collect()}
    echoed = {(r.partition, r.offset): r.api_response
              for r in progress.api_enrich(spark, small_tables, client_factory=_EchoClient).collect()}
    prefix = "Mock API Response for: "
    assert echoed.keys() == default.keys()
    assert all(echoed[k][::-1] == default[k][len(prefix):] for k in default)


def test_batch_jobs_never_replace_existing_folders(spark, small_tables, tmp_path):
    from logweave.plans import saved

    target = tmp_path / "kept"
    target.mkdir()
    marker = target / "important.txt"
    marker.write_text("data the job did not write")  # made up for the test
    with pytest.raises(FileExistsError):
        saved.saved_dedupe(spark, small_tables, out_dir=str(target))
    assert marker.read_text() == "data the job did not write"
    first = saved.saved_dedupe(spark, small_tables)
    second = saved.saved_dedupe(spark, small_tables)
    assert first.inputFiles() != second.inputFiles()
    assert first.count() == second.count()


def test_processing_delay_keeps_its_start_over_a_restart(spark, small_tables, tmp_path):
    run, before = str(tmp_path / "run"), dt.datetime.now(dt.timezone.utc)
    first = streams.processing_delay(spark, small_tables, run)
    assert first.columns == ["partition", "offset", "timestamp", "started_at", "handled_at", "delay_us"]
    us = "unix_micros(started_at) AS s", "unix_micros(handled_at) AS h", "unix_micros(timestamp) AS t", "delay_us"
    rows = first.selectExpr("`partition`", "`offset`", *us).collect()
    again = streams.processing_delay(spark, small_tables, run).selectExpr("`partition`", "`offset`", *us).collect()
    assert sorted(again) == sorted(rows)  # nothing new to handle, and the start is still the first one
    log = spark.read.parquet(f"{small_tables}/topic_log.parquet").where("topic = 'test-topic'")
    assert {(r.partition, r.offset) for r in rows} == {(r.partition, r.offset) for r in log.collect()} and len(rows) == len(set(rows))
    started = {r.s for r in rows}
    assert len(started) == 1 and all(before.timestamp() * 1e6 - 1 <= r.s <= r.h and r.delay_us == r.h - r.t for r in rows)
    start = dt.datetime.fromtimestamp(started.pop() / 1e6, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M")
    assert all(f"StartTime : {start}" in r.line for r in spark.read.parquet(f"{run}/rows").select("line").collect())
