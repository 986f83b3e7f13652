"""Typed orders and their quarantine.  All payloads are made up for the tests."""

from __future__ import annotations

import pytest

from logweave.operators.orders import parse_order
from logweave.plans import records
from logweave.session import latest_version

NOTHING = {n: None for n in ("acct", "status", "lines", "total", "currency", "note", "items")}


@pytest.mark.parametrize("text", [
    None, "", "{}", "[1]", "5", '{"order_id": 1} x', '{"order_id": "1"}', '{"order_id": 1.0}', '{"order_id": 1e3}', '{"order_id": true}',
    '{"order_id": 9223372036854775808}', '{"order_id": 1, "total": NaN}', '{"order_id": 1,}', "{'order_id': 1}", '{"order_id": 01}',
    '{"order_id": 1, "note": "line\nbreak"}', '﻿{"order_id": 1}', ' {"order_id": 1}', '{"order_id": 1, "x": ' + "[" * 200_000,
    '{"order_id": 1, "order_id": null}',
])
def test_what_is_no_order(text):
    assert parse_order(text) is None


@pytest.mark.parametrize("text, members", [
    (' \t\r\n{"order_id": -0} ', {"order_id": 0}),
    ('{"order_id": 2, "order_id": 3, "lines": 2.0, "total": 7, "ORDER_ID": 9}', {"order_id": 3, "total": 7.0}),
    ('{"order_id": 1, "lines": 9223372036854775807, "total": 1.5e1, "acct": 5, "status": ""}',
     {"order_id": 1, "lines": 2**63 - 1, "total": 15.0, "status": ""}),
    ('{"order_id": 1, "note": "a\\u00e9\\ud83d\\ude00\\ud800\\n", "currency": null}', {"order_id": 1, "note": "aé😀�\n"}),
    ('{"order_id": 1, "items": [{"sku": "s", "qty": 2, "x": 1}, {"sku": 1, "qty": "2"}, 7], "total": 123456789012345678901234567890}',
     {"order_id": 1, "items": [{"sku": "s", "qty": 2}, {"sku": None, "qty": None}, None], "total": 123456789012345678901234567890.0}),
    ('{"order_id": 1, "items": {}}', {"order_id": 1}),
])
def test_orders_are_typed_strictly(text, members):
    assert parse_order(text) == NOTHING | members


def test_every_message_lands_in_one_table(spark, odd_tables, tmp_path):
    out = str(tmp_path / "orders")
    orders = records.typed_orders(spark, odd_tables, out_dir=out)
    assert orders.columns == ["partition", "offset", "order_id", "acct", "status", "lines", "total", "currency", "note", "items"]
    rest = spark.read.parquet(f"{out}/quarantine")
    sent = {(r.partition, r.offset): r.value for r in spark.read.parquet(f"{odd_tables}/topic_log.parquet").where("topic = 'input-topic'").collect()}
    typed = {(r.partition, r.offset): r for r in orders.collect()}
    kept = {(r.partition, r.offset): r.value for r in rest.collect()}
    assert len(typed) + len(kept) == orders.count() + rest.count() == len(sent) and typed and kept
    assert all(sent[k] == v and parse_order(v.decode(errors="replace") if v is not None else None) is None for k, v in kept.items())
    for k, row in typed.items():
        assert {n: v for n, v in row.asDict(recursive=True).items() if n not in ("partition", "offset")} == parse_order(sent[k].decode(errors="replace"))


def test_a_rerun_replaces_the_table_for_its_readers(spark, small_tables, tmp_path):
    table = str(tmp_path / "decoded")
    first = records.decode_backfill(spark, small_tables, table).count()
    again = records.decode_backfill(spark, small_tables, table)
    assert again.count() == first == latest_version(spark, table).count()
    assert spark.read.parquet(table).select("version").distinct().count() == 2
