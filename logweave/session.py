"""Session settings the jobs rely on, and where they keep their output.

Jobs write checkpoints, saved tables and sink folders below the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, so a lost executor never takes job state with it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: all timestamp text is UTC wall time."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a job must not fall back to a
    machine-local folder, which an executor on another host cannot see.
    """
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; name a shared folder for job state"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` below the shared folder."""
    return f"{shared_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one Parquet file per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def next_version(table: str) -> str:
    """A new folder for the next complete version of the table at ``table``.

    Versions are named by time.  ``latest_version`` reads the newest one, so a
    rerun replaces what readers see while nothing is removed.
    """
    return f"{table.rstrip('/')}/version={time.time_ns() // 1000}"


def latest_version(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version of a table whose versions ``next_version`` names."""
    versions = spark.read.parquet(table)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.filter(F.col("version") == newest).drop("version")


def path_exists(path: str) -> bool:
    """Whether anything exists at a local path or a file-system URI."""
    from pyarrow import fs

    if "://" in path and not path.startswith("file://"):
        filesystem, inner = fs.FileSystem.from_uri(path)
    else:
        filesystem = fs.LocalFileSystem()
        inner = path[len("file://"):] if path.startswith("file://") else path
        inner = inner[len("file:"):] if inner.startswith("file:") else inner
    return filesystem.get_file_info(inner).type != fs.FileType.NotFound


def new_output_dir(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """The folder a batch job writes its complete output into.

    Without ``out_dir``, a fresh run folder below the shared folder.  A given
    ``out_dir`` must not exist yet: jobs never remove data they did not write
    in the same run, so a rerun writes a new, complete table instead of
    replacing files in place (and never appends to an earlier one).
    """
    if out_dir is None:
        return run_dir(spark, name)
    if path_exists(out_dir):
        raise FileExistsError(
            f"{out_dir} already exists; write each run of {name} to a new folder"
        )
    return out_dir.rstrip("/")
