"""Test helpers: DuckDB over a table folder, row normalisation, handmade logs."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, SparkSession

from logweave.schema import LOG_SCHEMA

TABLES = ["topic_log", "topic_partitions", "group_commits", "saved_records", "delivery_attempts"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(df: DataFrame) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(norm(x) for x in r) for r in cur.fetchall())


def log_frame(spark: SparkSession, records: list[dict]) -> DataFrame:
    """Log rows from dicts; missing columns are NULL, timestampType defaults to 0."""
    full = []
    for r in records:
        row = {f.name: r.get(f.name) for f in LOG_SCHEMA.fields}
        if row["timestampType"] is None:
            row["timestampType"] = 0
        if row["topic"] is None:
            row["topic"] = "t"
        if row["timestamp"] is None:
            row["timestamp"] = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
        full.append(tuple(row[f.name] for f in LOG_SCHEMA.fields))
    return spark.createDataFrame(full, LOG_SCHEMA)


def read_log_pandas(tables_dir: str):
    import pyarrow.parquet as pq

    return pq.read_table(f"{tables_dir}/topic_log.parquet").to_pandas()
