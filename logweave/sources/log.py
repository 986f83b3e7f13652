"""Readers for the message log replayed from Parquet, and for its side tables.

All readers use declared schemas, so a Parquet replay and a Kafka read give
rows of the same shape, and the same transforms run on both.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.schema import LOG_SCHEMA, TABLE_SCHEMAS
from logweave.session import table_path

# A micro-batch is persisted while its outputs are written, so it has to fit the
# executors' storage.
MAX_BYTES_PER_TRIGGER = 16 << 30


def _topic_filter(df: DataFrame, topics: Iterable[str] | None) -> DataFrame:
    if topics is None:
        return df
    topics = list(topics)
    if len(topics) == 1:
        return df.filter(F.col("topic") == topics[0])
    return df.filter(F.col("topic").isin(topics))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a table folder with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_log(
    spark: SparkSession, tables_dir: str, topics: Iterable[str] | None = None
) -> DataFrame:
    """The log as a batch, optionally narrowed to some topics.

    The topic filter reaches the Parquet scan as a pushed filter, so row groups
    of other topics are skipped.
    """
    return _topic_filter(read_table(spark, tables_dir, "topic_log"), topics)


def read_log_stream(
    spark: SparkSession,
    folder: str,
    topics: Iterable[str] | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """The log as a stream of log rows from a folder of Parquet files.

    Files are picked up oldest first, so a replay keeps each partition's offset
    order when files hold ascending offset ranges.  ``file_glob`` picks the log
    out of a folder that holds other tables too; it matches single files and
    folders of part files alike.  Files of any age are read, also those that
    were written long before a resumed run finds them.  A micro-batch takes files
    of at most ``max_bytes_per_trigger`` bytes together (one file at least), or
    ``max_files_per_trigger`` files where that is given.
    """
    reader = spark.readStream.schema(LOG_SCHEMA).option("latestFirst", "false").option("maxFileAge", "36500d")
    if file_glob:
        folder = f"{folder.rstrip('/')}/{file_glob}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return _topic_filter(reader.parquet(folder), topics)
