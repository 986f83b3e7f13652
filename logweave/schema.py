"""Declared schemas.  Nothing is inferred: sources read with these types."""

from pyspark.sql import types as T

HEADER_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("key", T.StringType(), True),
            T.StructField("value", T.BinaryType(), True),
        ]
    ),
    True,
)

# Row shape of Spark's Kafka source, also used for Parquet replays of a topic.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
        T.StructField("headers", HEADER_TYPE, True),
    ]
)
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

# A decoded message: headers as they came, text key and value, and position.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("headers", HEADER_TYPE, True),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

TOPIC_PARTITIONS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("leader", T.IntegerType(), True),
        T.StructField("replicas", T.ArrayType(T.IntegerType(), True), True),
        T.StructField("cleanup_policy", T.StringType(), True),
        T.StructField("retention_ms", T.LongType(), True),
        T.StructField("created_at", T.TimestampType(), True),
    ]
)

GROUP_COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("committed_offset", T.LongType(), True),
        T.StructField("leader_epoch", T.IntegerType(), True),
        T.StructField("metadata", T.StringType(), True),
        T.StructField("committed_at", T.TimestampType(), True),
    ]
)

SAVED_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("save_id", T.LongType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("saved_at", T.TimestampType(), True),
    ]
)

DELIVERY_ATTEMPTS_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("attempt", T.IntegerType(), True),
        T.StructField("idempotency_key", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("response_ms", T.IntegerType(), True),
        T.StructField("attempted_at", T.TimestampType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)

TABLE_SCHEMAS = {
    "topic_log": LOG_SCHEMA,
    "topic_partitions": TOPIC_PARTITIONS_SCHEMA,
    "group_commits": GROUP_COMMITS_SCHEMA,
    "saved_records": SAVED_RECORDS_SCHEMA,
    "delivery_attempts": DELIVERY_ATTEMPTS_SCHEMA,
}

MESSAGE_KEY = ["topic", "partition", "offset"]
PARTITION_KEY = ["topic", "partition"]
