"""Queries over decoded text, checked against plain Python over the same rows."""

from __future__ import annotations

import math
import re

import pandas as pd
import pytest

from logweave.plans import delivery, progress, quality, records, saved
from tests.helpers import read_log_pandas, rows

API_PREFIX = "Mock API Response for: "


def _text(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def _headers(h):
    if h is None or len(h) == 0:
        return "[]"
    parts = [f"{e['key']}={'null' if e['value'] is None else _text(e['value'])}" for e in h]
    return "[" + ", ".join(parts) + "]"


def _record(h, k, v, p, o):
    k = "null" if k is None else k
    v = "null" if v is None else v
    return f"KafkaInput{{headers={_headers(h)}, key='{k}', value='{v}', partition={p}, offset={o}}}"


@pytest.fixture(scope="module")
def log(odd_tables):
    df = read_log_pandas(odd_tables)
    return df.drop_duplicates(subset=["topic", "partition", "offset"]).reset_index(drop=True)


def _by_key(df, key, col):
    return {tuple(r[:-1]): r[-1] for r in df.select(*key, col).collect()}


def test_render_records(spark, odd_tables, log):
    got = _by_key(records.render_records(spark, odd_tables), ["partition", "offset"], "text")
    part = log[log.topic == "input-topic"]
    want = {
        (r.partition, r.offset): _record(r.headers, _text(r.key), _text(r.value), r.partition, r.offset)
        for r in part.itertuples()
    }
    assert got == want


def test_decode_value_only_drops_key(spark, odd_tables, log):
    df = records.decode_value_only(spark, odd_tables)
    assert df.filter("key IS NOT NULL").count() == 0
    got = _by_key(df, ["partition", "offset"], "value")
    part = log[log.topic == "test-topic"]
    assert got == {(r.partition, r.offset): _text(r.value) for r in part.itertuples()}


def test_decode_keyed(spark, odd_tables, log):
    got = {(r.partition, r.offset): (r.key, r.value)
           for r in records.decode_keyed(spark, odd_tables).collect()}
    part = log[log.topic == "input-topic"]
    assert got == {(r.partition, r.offset): (_text(r.key), _text(r.value)) for r in part.itertuples()}


def test_header_text(spark, odd_tables, log):
    got = _by_key(records.header_text(spark, odd_tables), ["topic", "partition", "offset"], "header_text")
    assert got == {(r.topic, r.partition, r.offset): _headers(r.headers) for r in log.itertuples()}


def test_transform_stage_is_identity(spark, odd_tables, log):
    got = _by_key(records.transform_stage(spark, odd_tables), ["partition", "offset"], "value")
    part = log[log.topic == "input-topic"]
    assert got == {(r.partition, r.offset): _text(r.value) for r in part.itertuples()}


def test_audit_lines(spark, odd_tables, log):
    df = records.audit_lines(spark, odd_tables)
    got = sorted((r.partition, r.offset, r.line) for r in df.collect())
    part = log[log.topic == "input-topic"]
    want = []
    for r in part.itertuples():
        v = _text(r.value)
        rec = _record(r.headers, _text(r.key), v, r.partition, r.offset)
        vv = "null" if v is None else v
        want += [(r.partition, r.offset, f"Saving to database: {rec}."),
                 (r.partition, r.offset, f"Transformation: {vv}."),
                 (r.partition, r.offset, f"REST call: {vv}.")]
    assert got == sorted(want)
    assert df.select("stage").distinct().count() == 3


def test_api_enrich(spark, odd_tables, log):
    got = _by_key(progress.api_enrich(spark, odd_tables), ["partition", "offset"], "api_response")
    part = log[log.topic == "test-topic"]
    assert got == {
        (r.partition, r.offset): API_PREFIX + _record(r.headers, None, _text(r.value), r.partition, r.offset)
        for r in part.itertuples()
    }


def test_invalid_text_records(spark, odd_tables, log):
    df = quality.invalid_text_records(spark, odd_tables)
    got = {(r.topic, r.partition, r.offset): (r.bad_key, r.bad_value, r.value_text) for r in df.collect()}

    def bad(b):
        if b is None:
            return False
        try:
            bytes(b).decode("utf-8")
            return False
        except UnicodeDecodeError:
            return True

    want = {}
    for r in log.itertuples():
        bk, bv = bad(r.key), bad(r.value)
        if bk or bv:
            want[(r.topic, r.partition, r.offset)] = (bk, bv, _text(r.value))
    assert got == want
    assert want


def test_compacted_view(spark, odd_tables, log):
    import pyarrow.parquet as pq

    parts = pq.read_table(f"{odd_tables}/topic_partitions.parquet").to_pandas()
    compact = {(t, p) for t, p, c in zip(parts.topic, parts.partition, parts.cleanup_policy) if c == "compact"}
    latest = {}
    for r in log.itertuples():
        if (r.topic, r.partition) not in compact or r.key is None:
            continue
        k = (r.topic, r.partition, bytes(r.key))
        if k not in latest or r.offset > latest[k][0]:
            latest[k] = (r.offset, r.value)
    want = {k: (o, _text(v)) for k, (o, v) in latest.items() if v is not None}
    df = quality.compacted_view(spark, odd_tables)
    got = {(r.topic, r.partition, bytes(r.key)): (r.offset, r.value) for r in df.collect()}
    assert got == want


def test_save_stage_upsert_prefers_the_log(spark, odd_tables, log):
    import pyarrow.parquet as pq

    saved_df = pq.read_table(f"{odd_tables}/saved_records.parquet").to_pandas()
    saved_df = saved_df.sort_values(["saved_at", "save_id"])
    want = {}
    for r in saved_df.itertuples():
        want[(r.topic, r.partition, r.offset)] = (r.key, r.value)
    for r in log[log.topic == "input-topic"].itertuples():
        want[(r.topic, r.partition, r.offset)] = (_text(r.key), _text(r.value))
    out = saved.save_stage_upsert(spark, odd_tables)
    got = {(r.topic, r.partition, r.offset): (r.key, r.value) for r in out.collect()}
    assert got == want
    again = saved.save_stage_upsert(spark, odd_tables)
    assert again.count() == out.count()


def test_save_reconcile(spark, odd_tables, log):
    import pyarrow.parquet as pq

    s = pq.read_table(f"{odd_tables}/saved_records.parquet").to_pandas()
    texts = {(r.topic, r.partition, r.offset): (_text(r.key), _text(r.value)) for r in log.itertuples()}
    max_saved = s.groupby(["topic", "partition"])["offset"].max().to_dict()
    saved_keys = set(zip(s.topic, s.partition, s.offset))
    want = {}
    for (t, p, o) in texts:
        if (t, p) in max_saved and o <= max_saved[(t, p)] and (t, p, o) not in saved_keys:
            want[(t, p, o)] = "missing"
    for r in s.itertuples():
        k = (r.topic, r.partition, r.offset)
        if k not in texts:
            want[k] = "orphan"
        elif texts[k] != (r.key, r.value):
            want.setdefault(k, "mismatch")
    got = _by_key(saved.save_reconcile(spark, odd_tables), ["topic", "partition", "offset"], "issue")
    assert got == want


def test_redelivery_queue(spark, odd_tables, log):
    import pyarrow.parquet as pq

    a = pq.read_table(f"{odd_tables}/delivery_attempts.parquet").to_pandas()
    a["ok"] = a.status.str.strip().str.lower() == "delivered"
    rng = a.groupby(["topic", "partition"])["offset"].max().to_dict()
    per = a.groupby(["topic", "partition", "offset"]).agg(n=("ok", "size"), ok=("ok", "any"))
    per = per.to_dict("index")
    want = {}
    for r in log[log.topic == "input-topic"].itertuples():
        k = (r.topic, r.partition, r.offset)
        if (r.topic, r.partition) in rng and r.offset <= rng[(r.topic, r.partition)]:
            info = per.get(k, {"n": 0, "ok": False})
            if not info["ok"]:
                want[(r.partition, r.offset)] = (f"input-topic:{r.partition}:{r.offset}",
                                                 _text(r.value), info["n"])
    df = delivery.redelivery_queue(spark, odd_tables)
    got = {(r.partition, r.offset): (r.idempotency_key, r.value, r.attempts) for r in df.collect()}
    assert got == want


def test_latency_quantiles_within_rank_error(spark, odd_tables):
    import pyarrow.parquet as pq

    a = pq.read_table(f"{odd_tables}/delivery_attempts.parquet").to_pandas()
    a = a[a.response_ms.notna()]
    df = delivery.delivery_latency_quantiles(spark, odd_tables)
    for r in df.collect():
        vals = sorted(a[(a.topic == r.topic) & (a.partition == r.partition)].response_ms.astype(int))
        n = len(vals)
        assert r.timed == n
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            exact_rank = math.ceil(q * n)  # 1-based rank of the exact quantile
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, f"{got} is not a response time of {r.partition}"
            tol = math.ceil(0.001 * n)
            assert min(abs(x - exact_rank) for x in ranks) <= tol


def test_metered_backfill_rows(spark, odd_tables, log):
    df = progress.metered_enrichment_backfill(spark, odd_tables)
    part = log[log.topic == "test-topic"].sort_values(["partition", "offset"])
    start = pd.Timestamp("2024-01-01", tz="UTC")
    got = {(r.partition, r.offset): r for r in df.collect()}
    assert len(got) == len(part)
    for p, grp in part.groupby("partition"):
        for n, r in enumerate(grp.itertuples(), start=1):
            g = got[(p, r.offset)]
            assert g.running_count == n
            us = (r.timestamp - start) // pd.Timedelta(microseconds=1)
            s = us // 1_000_000
            assert g.days == int(s / 86400) and g.seconds == int(math.fmod(s, 60))
            assert g.api_response == API_PREFIX + _record(r.headers, None, _text(r.value), p, r.offset)
            assert g.line.startswith(f"Count : {n} StartTime : 2024-01-01T00:00, EndTime: ")




def test_decode_backfill_all_topics(spark, odd_tables, log):
    df = records.decode_backfill(spark, odd_tables)
    assert df.columns == ["topic", "headers", "key", "value", "partition", "offset"]
    got = {(r.topic, r.partition, r.offset): (r.key, r.value) for r in df.collect()}
    assert got == {(r.topic, r.partition, r.offset): (_text(r.key), _text(r.value))
                   for r in log.itertuples()}


def test_staged_ingest_backfill(spark, odd_tables, log, tmp_path):
    from logweave.plans import streams

    run = str(tmp_path / "ingest")
    df = streams.staged_ingest_backfill(spark, odd_tables, run=run)
    part = log[log.topic == "input-topic"]
    got = {(r.partition, r.offset): (r.value, r.status) for r in df.collect()}
    assert got == {(r.partition, r.offset): (_text(r.value), "delivered") for r in part.itertuples()}
    saved_rows = spark.read.parquet(f"{run}/saved").collect()
    assert {(r.topic, r.partition, r.offset): (r.key, r.value) for r in saved_rows} == {
        (r.topic, r.partition, r.offset): (_text(r.key), _text(r.value)) for r in part.itertuples()
    }
    assert len(saved_rows) == len(part)
    # Nothing is escaped, so a payload with line breaks spans several text lines.
    physical = 0
    for r in part.itertuples():
        v = _text(r.value) or "null"
        rec = _record(r.headers, _text(r.key), _text(r.value), r.partition, r.offset)
        for line in (f"Saving to database: {rec}.", f"Transformation: {v}.", f"REST call: {v}."):
            physical += len(re.split(r"\r\n|\r|\n", line))
    assert spark.read.text(f"{run}/audit").count() == physical
    with pytest.raises(FileExistsError):
        streams.staged_ingest_backfill(spark, odd_tables, run=run)
    again = streams.staged_ingest_backfill(spark, odd_tables, run=str(tmp_path / "again"))
    assert rows(again) == rows(df)


def test_rest_delivery_values(spark, odd_tables, log, tmp_path):
    df = delivery.rest_delivery(spark, odd_tables, out_dir=str(tmp_path / "d"))
    part = log[log.topic == "input-topic"]
    got = {(r.partition, r.offset): (r.idempotency_key, r.value) for r in df.collect()}
    assert got == {(r.partition, r.offset): (f"input-topic:{r.partition}:{r.offset}", _text(r.value))
                   for r in part.itertuples()}


def test_process_function_default_split(spark, odd_tables, log):
    from logweave.plans import streams

    got = sorted(tuple(r) for r in streams.process_function(spark, odd_tables).collect())
    want = []
    for r in log[log.topic == "metrics-topic"].itertuples():
        for tok in (_text(r.value) or "").split():
            name, sep, value = tok.partition("=")
            if sep and name:
                want.append((r.partition, r.offset, name, value))
    assert got == sorted(want)
