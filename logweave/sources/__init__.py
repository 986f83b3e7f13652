"""Sources: the message log (Kafka or a Parquet replay) and its side tables."""

from logweave.sources.kafka import group_scan_options, kafka_options, read_kafka
from logweave.sources.log import read_log, read_log_stream, read_table

__all__ = [
    "group_scan_options",
    "kafka_options",
    "read_kafka",
    "read_log",
    "read_log_stream",
    "read_table",
]
