"""Typed orders from message payloads that hold JSON, and nothing looser than JSON."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import decode_text

# Parsing runs in Python workers; ship this module by value so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDER = (
    "order_id bigint, acct string, status string, lines bigint, total double, currency string, note string, "
    "items array<struct<sku: string, qty: bigint>>"
)
TEXTS = ("acct", "status", "currency", "note")


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def _whole(text: str) -> int | float:
    """An integer; one too long for 64 bits becomes a plain number."""
    return int(text) if len(text) <= 20 else float(text)


def _integer(value: Any) -> int | None:
    return value if type(value) is int and -(1 << 63) <= value < 1 << 63 else None


def _text(value: Any) -> str | None:
    """A text, with halves of surrogate pairs replaced: UTF-8 cannot hold them."""
    if not isinstance(value, str):
        return None
    return value.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def _item(value: Any) -> dict | None:
    return {"sku": _text(value.get("sku")), "qty": _integer(value.get("qty"))} if isinstance(value, dict) else None


def parse_order(text: str | None) -> dict | None:
    """The order that ``text`` holds, or None if it is not one JSON object with an integer order_id.

    Members of another type than the order's become None, unknown ones are left
    out, and of a repeated name the last one counts.  JSON nested deeper than
    Python can follow is no order.
    """
    try:
        found = json.loads(text, parse_constant=_no_constant, parse_int=_whole) if text else None
    except (ValueError, RecursionError):
        return None
    if not isinstance(found, dict) or _integer(found.get("order_id")) is None:
        return None
    total, items = found.get("total"), found.get("items")
    return {
        "order_id": found["order_id"], "lines": _integer(found.get("lines")),
        "total": float(total) if type(total) in (int, float) else None,
        "items": [_item(i) for i in items] if isinstance(items, list) else None,
        **{name: _text(found.get(name)) for name in TEXTS},
    }


def with_orders(messages: DataFrame) -> DataFrame:
    """Add ``order`` to messages (value bytes): the typed order in the payload, NULL if it holds none."""

    def parse(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            orders = [parse_order(t) for t in batch]
            names = ["order_id", "acct", "status", "lines", "total", "currency", "note", "items"]
            columns = {n: pd.Series([o[n] if o else None for o in orders], dtype=object) for n in names}
            yield pd.DataFrame(columns)

    parsed = F.pandas_udf(parse, ORDER)(decode_text("value"))
    return messages.withColumn("order", parsed).withColumn("order", F.when(F.col("order.order_id").isNotNull(), F.col("order")))
