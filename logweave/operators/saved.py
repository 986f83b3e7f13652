"""The saved-records table: deduplication, reconciliation with the log, upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.text import decode_text
from logweave.operators.joins import broadcast_if_small
from logweave.operators.messages import messages_by_key
from logweave.schema import MESSAGE_KEY, PARTITION_KEY

SAVED_COLUMNS = ["save_id", "topic", "partition", "offset", "key", "value", "batch_id", "saved_at"]


def _one_per_message(saved: DataFrame, *order) -> DataFrame:
    # row_number() = 1 is planned with a partial group limit ahead of the
    # shuffle, so each map task sends at most one row per message.
    w = Window.partitionBy(*MESSAGE_KEY).orderBy(*order)
    return saved.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def saved_dedupe(saved: DataFrame) -> DataFrame:
    """Each message's first save: earliest saved_at, ties to the lowest save_id."""
    return _one_per_message(saved, F.col("saved_at").asc(), F.col("save_id").asc()).select(
        *SAVED_COLUMNS
    )


def latest_saves(saved: DataFrame) -> DataFrame:
    """Each message's latest save: latest saved_at, ties to the highest save_id."""
    return _one_per_message(saved, F.col("saved_at").desc(), F.col("save_id").desc())


def save_reconcile(log: DataFrame, saved: DataFrame) -> DataFrame:
    """Issues between saved rows and the log, one row per message with an issue.

    ``log`` holds raw log rows.  Within each saved partition's range (offsets
    up to its greatest saved offset): ``missing`` = a message with no saved
    row, ``orphan`` = a saved offset with no message, ``mismatch`` = some saved
    row whose key or value differs from the log's decoded text (NULL equals
    only NULL).  The range filter (one row per saved partition, broadcast)
    runs on the raw rows, so only messages in range are deduplicated and
    decoded.
    """
    ranges = saved.groupBy(*PARTITION_KEY).agg(F.max("offset").alias("_max_saved"))
    in_range = messages_by_key(
        log.join(broadcast_if_small(ranges), PARTITION_KEY)
        .filter(F.col("offset") <= F.col("_max_saved")),
        ["key", "value"],
    )
    window = in_range.select(
        *MESSAGE_KEY,
        decode_text("key").alias("_log_key"),
        decode_text("value").alias("_log_value"),
        F.lit(True).alias("_in_log"),
    )
    saves = saved.select(*MESSAGE_KEY, F.col("key").alias("_s_key"),
                         F.col("value").alias("_s_value"), F.lit(True).alias("_in_saved"))
    joined = window.join(saves, MESSAGE_KEY, "full_outer")
    differs = F.col("_in_log") & F.col("_in_saved") & ~(
        F.col("_s_key").eqNullSafe(F.col("_log_key"))
        & F.col("_s_value").eqNullSafe(F.col("_log_value"))
    )
    per_message = joined.groupBy(*MESSAGE_KEY).agg(
        F.bool_or(F.coalesce("_in_log", F.lit(False))).alias("in_log"),
        F.bool_or(F.coalesce("_in_saved", F.lit(False))).alias("in_saved"),
        F.bool_or(F.coalesce(differs, F.lit(False))).alias("mismatch"),
    )
    issue = (
        F.when(~F.col("in_saved"), F.lit("missing"))
        .when(~F.col("in_log"), F.lit("orphan"))
        .when(F.col("mismatch"), F.lit("mismatch"))
    )
    return per_message.select(*MESSAGE_KEY, issue.alias("issue")).filter(F.col("issue").isNotNull())


def save_stage_upsert(records: DataFrame, saved: DataFrame) -> DataFrame:
    """Merge log records into the saved table, one row per message.

    The log's decoded key and value replace any saved version; a message only
    in the saved table keeps its latest save.  Nothing is deleted, and merging
    the result again with the same log changes nothing.
    """
    log_side = records.select(*MESSAGE_KEY, F.col("key").alias("_lk"),
                              F.col("value").alias("_lv"), F.lit(True).alias("_in_log"))
    saved_side = latest_saves(saved).select(*MESSAGE_KEY, F.col("key").alias("_sk"),
                                            F.col("value").alias("_sv"))
    merged = log_side.join(saved_side, MESSAGE_KEY, "full_outer")
    from_log = F.coalesce(F.col("_in_log"), F.lit(False))
    return merged.select(
        *MESSAGE_KEY,
        F.when(from_log, F.col("_lk")).otherwise(F.col("_sk")).alias("key"),
        F.when(from_log, F.col("_lv")).otherwise(F.col("_sv")).alias("value"),
    )
