"""Message identity: one row per (topic, partition, offset).

A replayed log holds at-least-once copies of some messages, equal in every
column.  ``distinct_messages`` keeps one row per message after projecting to
the columns a query needs.  The projection always includes the message key,
and copies agree on every other column, so a plain ``distinct`` is exact.  It
runs as a partial aggregation before the shuffle: however many copies one
message has, each map task sends at most one of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logweave.schema import MESSAGE_KEY


def distinct_messages(
    log: DataFrame, columns: Sequence[str] = (), key: Sequence[str] = MESSAGE_KEY
) -> DataFrame:
    """One row per message with the key columns and ``columns``."""
    cols = list(key) + [c for c in columns if c not in key]
    return log.select(*cols).distinct()


def messages_by_key(
    log: DataFrame, columns: Sequence[str] = (), key: Sequence[str] = MESSAGE_KEY
) -> DataFrame:
    """One row per message, hash-partitioned by the message key.

    For messages that are joined on their key next: the rows come out of the
    deduplication already partitioned for the join, so the payload is shuffled
    once instead of twice.  Copies still collapse before the shuffle.
    """
    cols = list(key) + [c for c in columns if c not in key]
    return log.select(*cols).dropDuplicates(list(key))
