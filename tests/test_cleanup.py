"""Retention and compaction on hand-made partitions, and cleaning a cleaned log."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone

from logweave.operators.cleanup import cleaned
from logweave.operators.compaction import compacted_view
from logweave.plans import quality
from logweave.schema import LOG_SCHEMA, TOPIC_PARTITIONS_SCHEMA
from logweave.sources.log import read_log, read_table
from tests.helpers import rows

NOW = datetime(2024, 2, 1, tzinfo=timezone.utc)


def test_policies(spark):
    def message(partition: int, offset: int, days: float, key: bytes | None = None, value: bytes | None = b"v") -> tuple:
        return key, value, "t", partition, offset, NOW - timedelta(days=days), 0, None

    log = [message(0, 1, 9), message(0, 5, 7), message(0, 6, 30), message(0, 6, 30),  # old after recent: stays
           message(1, 1, 9), message(2, 1, 900), message(3, 1, 900), message(7, 1, 900),
           message(4, 1, 1, b"a"), message(4, 2, 1, b""), message(4, 3, 1), message(4, 8, 1, b"a", None), message(4, 9, 1, b"")]
    policies = [(0, "delete", None), (0, "delete", None), (1, "delete", 1000), (2, "delete", -1), (3, "delete", 2**63 - 1), (4, "compact", 1)]
    partitions = spark.createDataFrame([("t", p, 0, None, policy, ms, NOW) for p, policy, ms in policies], TOPIC_PARTITIONS_SCHEMA)
    kept = cleaned(spark.createDataFrame(log, LOG_SCHEMA), partitions, "2024-02-01T00:00:00Z").collect()
    assert Counter((r.partition, r.offset) for r in kept) == Counter(
        [(0, 5), (0, 6), (2, 1), (3, 1), (7, 1), (4, 3), (4, 8), (4, 9)])


def test_cleaning_again_changes_nothing(spark, small_tables, tmp_path):
    once = quality.log_cleanup(spark, small_tables, out_dir=str(tmp_path / "cleaned"))
    partitions = read_table(spark, small_tables, "topic_partitions")
    assert 0 < once.count() < read_log(spark, small_tables).count()
    assert rows(cleaned(once, partitions, "2024-02-01T00:00:00Z")) == rows(once)
    assert rows(compacted_view(once, partitions)) == rows(quality.compacted_view(spark, small_tables))
