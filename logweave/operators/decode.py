"""Decoding log rows into records, with a policy for NULL keys and values.

``on_null="keep"`` passes NULL on.  ``on_null="fail"`` stops the job on the
first NULL, naming its partition and offset, as a consumer that cannot decode
a message would.  The check sits in a filter so that Catalyst cannot prune it
away together with an unused column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import decode_text

ON_NULL_POLICIES = ("keep", "fail")


def _check_policy(on_null: str) -> None:
    if on_null not in ON_NULL_POLICIES:
        raise ValueError(f"on_null must be one of {ON_NULL_POLICIES}, not {on_null!r}")


def fail_on_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Raise, naming partition and offset, when any of ``columns`` is NULL."""
    is_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    which = F.concat_ws(
        " and ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]
    )
    message = F.concat(
        F.lit("NULL "), which, F.lit(" in message at partition "),
        F.col("partition").cast("string"), F.lit(", offset "),
        F.col("offset").cast("string"),
    )
    return df.filter(F.when(is_null, F.raise_error(message)).otherwise(F.lit(True)))


def decode_value_only(
    log: DataFrame, on_null: str = "keep", keep: Sequence[str] = ()
) -> DataFrame:
    """Records with headers, NULL key, text value, partition and offset.

    The message key is ignored even when present.  ``keep`` names extra log
    columns to carry after the record columns (for example ``topic``).
    """
    _check_policy(on_null)
    if on_null == "fail":
        log = fail_on_null(log, ["value"])
    return log.select(
        "headers",
        F.lit(None).cast("string").alias("key"),
        decode_text("value").alias("value"),
        "partition",
        "offset",
        *keep,
    )


def decode_keyed(
    log: DataFrame, on_null: str = "keep", keep: Sequence[str] = ()
) -> DataFrame:
    """Records with headers, text key, text value, partition and offset."""
    _check_policy(on_null)
    if on_null == "fail":
        log = fail_on_null(log, ["key", "value"])
    return log.select(
        "headers",
        decode_text("key").alias("key"),
        decode_text("value").alias("value"),
        "partition",
        "offset",
        *keep,
    )
