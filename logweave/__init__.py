"""logweave: partitioned message-log processing on Spark DataFrames.

The library reads a Kafka topic (or a Parquet replay of one), decodes messages
into typed records, numbers them per partition, enriches and delivers them
through user-supplied clients, and reports on consumer groups, saved records and
delivery attempts.  Every transform is a ``DataFrame -> DataFrame`` function, so
the same code runs in a batch backfill and inside a Structured Streaming query.
"""

__all__ = ["schema", "session"]
