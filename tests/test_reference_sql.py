"""Each query with reference SQL returns exactly what DuckDB returns for that SQL."""

from __future__ import annotations

import pytest

from logweave.plans import delivery, positions, progress, quality, saved, streams
from tests.helpers import duck_rows, rows

CASES = [
    ("partition_progress", progress.partition_progress, progress.PARTITION_PROGRESS_SQL),
    ("running_count", progress.running_count, progress.RUNNING_COUNT_SQL),
    ("elapsed_parts", progress.elapsed_parts, progress.ELAPSED_PARTS_SQL),
    ("timestamp_text", progress.timestamp_text, progress.TIMESTAMP_TEXT_SQL),
    ("progress_lines", progress.progress_lines, progress.PROGRESS_LINES_SQL),
    ("reference_progress_lines", progress.reference_progress_lines,
     progress.REFERENCE_PROGRESS_LINES_SQL),
    ("record_counter", progress.record_counter, progress.RECORD_COUNTER_SQL),
    ("records_gauge", progress.records_gauge, progress.RECORDS_GAUGE_SQL),
    ("log_end_offsets", positions.log_end_offsets, positions.LOG_END_OFFSETS_SQL),
    ("consumer_lag", positions.consumer_lag, positions.CONSUMER_LAG_SQL),
    ("consumer_lag_history", positions.consumer_lag_history, positions.CONSUMER_LAG_HISTORY_SQL),
    ("resume_backlog", positions.resume_backlog, positions.RESUME_BACKLOG_SQL),
    ("commit_regressions", positions.commit_regressions, positions.COMMIT_REGRESSIONS_SQL),
    ("partition_skew", quality.partition_skew, quality.PARTITION_SKEW_SQL),
    ("decode_rejects", quality.decode_rejects, quality.DECODE_REJECTS_SQL),
    ("late_arrivals", quality.late_arrivals, quality.LATE_ARRIVALS_SQL),
    ("repeated_messages", quality.repeated_messages, quality.REPEATED_MESSAGES_SQL),
    ("partition_throughput", quality.partition_throughput, quality.PARTITION_THROUGHPUT_SQL),
    ("log_cleanup", quality.log_cleanup, quality.LOG_CLEANUP_SQL),
    ("saved_dedupe", saved.saved_dedupe, saved.SAVED_DEDUPE_SQL),
    ("delivery_status", delivery.delivery_status, delivery.DELIVERY_STATUS_SQL),
    ("delivery_duplicates", delivery.delivery_duplicates, delivery.DELIVERY_DUPLICATES_SQL),
    ("delivery_retry_chains", delivery.delivery_retry_chains, delivery.DELIVERY_RETRY_CHAINS_SQL),
    ("stale_keys", delivery.stale_keys, delivery.STALE_KEYS_SQL),
    ("delivery_daily_summary", delivery.delivery_daily_summary,
     delivery.DELIVERY_DAILY_SUMMARY_SQL),
    ("running_count_stream", streams.running_count_stream, progress.RUNNING_COUNT_SQL),
    ("raw_log_archive", streams.raw_log_archive, streams.RAW_LOG_ARCHIVE_SQL),
    ("activity_sessions", streams.activity_sessions, streams.ACTIVITY_SESSIONS_SQL),
    ("topic_scan", streams.topic_scan, streams.TOPIC_SCAN_SQL),
    ("group_scan", streams.group_scan, streams.GROUP_SCAN_SQL),
    ("fan_out", streams.fan_out, streams.FAN_OUT_SQL),
]


@pytest.mark.parametrize("name, query, sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_query_matches_reference_sql(spark, small_tables, odd_tables, which, name, query, sql):
    tables = small_tables if which == "small" else odd_tables
    df = query(spark, tables)
    cols, expected = duck_rows(tables, sql)
    assert df.columns == cols
    got = rows(df)
    assert sum(got.values()) == sum(expected.values())
    assert got == expected
