"""Intermediate tables that outlive the executors which wrote them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.session import run_dir, table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later stages read the written rows, so neither a second use nor a lost
    executor repeats the work before this point.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
