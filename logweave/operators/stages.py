"""User stages: enrichment and delivery clients, and generic per-record code.

Clients run inside ``mapInPandas``: each task opens one client, hands it Arrow
batches of records and closes it at the end, so a client can hold a connection
or a session for the whole task.  Only the columns a client needs cross into
Python; everything else stays in the JVM.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import Any, Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.text import API_RESPONSE_PREFIX

# Code in this module runs in Python workers; ship it by value so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class EnrichmentClient(Protocol):
    """Calls an external API for a batch of record texts."""

    def open(self) -> None: ...

    def enrich(self, records: pd.Series) -> pd.Series: ...

    def close(self) -> None: ...


class DeliveryClient(Protocol):
    """Sends a batch of payloads downstream under their idempotency keys."""

    def open(self) -> None: ...

    def send(self, keys: pd.Series, payloads: pd.Series) -> pd.Series: ...

    def close(self) -> None: ...


class AcknowledgingClient:
    """In-process delivery that accepts every payload and answers ``delivered``."""

    status = "delivered"

    def open(self) -> None:
        pass

    def send(self, keys: pd.Series, payloads: pd.Series) -> pd.Series:
        return pd.Series([self.status] * len(keys), index=keys.index, dtype=object)

    def close(self) -> None:
        pass


def _with_client(
    df: DataFrame,
    factory: Callable[[], Any],
    call: Callable[[Any, pd.DataFrame], pd.Series],
    output: str,
) -> DataFrame:
    schema = T.StructType(df.schema.fields + [T.StructField(output, T.StringType(), True)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = factory()
        client.open()
        try:
            for pdf in batches:
                result = call(client, pdf)
                yield pdf.assign(**{output: result.to_numpy()})
        finally:
            client.close()

    return df.mapInPandas(run, schema)


def enrich(
    df: DataFrame,
    record_col: str,
    output: str = "api_response",
    client_factory: Callable[[], EnrichmentClient] | None = None,
) -> DataFrame:
    """Add the enrichment client's response for each record.

    Without a client the built-in response is computed as a JVM expression.
    With one, each task opens a client and calls it once per record.  The
    result must be written or persisted before it feeds several sinks, or the
    client is called again per sink.
    """
    if client_factory is None:
        return df.withColumn(
            output, F.concat(F.lit(API_RESPONSE_PREFIX), F.coalesce(F.col(record_col), F.lit("null")))
        )
    return _with_client(df, client_factory, lambda c, pdf: c.enrich(pdf[record_col]), output)


def deliver(
    df: DataFrame,
    key_col: str = "idempotency_key",
    payload_col: str = "value",
    output: str = "status",
    client_factory: Callable[[], DeliveryClient] = AcknowledgingClient,
) -> DataFrame:
    """Send each payload through a delivery client; add the status it returns.

    Delivery is at least once: a retried task or replayed batch calls the
    client again with the same idempotency key, which the service uses to drop
    the repeat.
    """
    return _with_client(
        df, client_factory, lambda c, pdf: c.send(pdf[key_col], pdf[payload_col]), output
    )


def spread(df: DataFrame, tasks: int) -> DataFrame:
    """Spread records evenly over ``tasks`` tasks ahead of slow external calls."""
    return df.repartition(tasks)


Collector = Callable[[dict], None]


def process_records(
    df: DataFrame,
    fn: Callable[[dict, Collector], None],
    schema: T.StructType | str,
) -> DataFrame:
    """Run ``fn(record, emit)`` on each record; ``emit`` takes any number of outputs.

    Records arrive as dicts of the input columns; each emitted dict becomes an
    output row of ``schema``.  Work is batched per Arrow batch inside each task.
    """
    out_schema = T.DataType.fromDDL(schema) if isinstance(schema, str) else schema
    names = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows: list[dict] = []
            emit = rows.append
            for record in pdf.to_dict("records"):
                fn(record, emit)
            yield pd.DataFrame.from_records(rows, columns=names)

    return df.mapInPandas(run, out_schema)
