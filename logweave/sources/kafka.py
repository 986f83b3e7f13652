"""Kafka sources: a plain topic scan and an authenticated consumer-group scan.

Both return the Kafka source's row shape (the log schema), read from the
earliest retained offset of every partition, with headers included.  Building
the option map is separate from reading so that it can be checked without a
broker.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from logweave.schema import LOG_COLUMNS

PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"

# Messages of a micro-batch unless a job says otherwise; 5 seconds of two million a second.
MAX_OFFSETS_PER_TRIGGER = 10_000_000


def _jaas_quote(text: str) -> str:
    """Quote a value for a JAAS option: backslashes and double quotes escaped."""
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'


def plain_jaas_config(username: str, password: str) -> str:
    """Login string of the SASL PLAIN mechanism for one user."""
    return (
        f"{PLAIN_LOGIN_MODULE} required username={_jaas_quote(username)} "
        f"password={_jaas_quote(password)};"
    )


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    extra: Mapping[str, str] | None = None,
    max_offsets_per_trigger: int | None = MAX_OFFSETS_PER_TRIGGER,
    fail_on_data_loss: bool = True,
) -> dict[str, str]:
    """Options of an unauthenticated scan of every partition of one topic.

    Client properties in ``extra`` are passed through with the ``kafka.``
    prefix; the named arguments win over them.  ``max_offsets_per_trigger``
    bounds a micro-batch, and with it the rows a batch handler persists.  A read
    fails when offsets it needs are gone, unless ``fail_on_data_loss`` is off.
    """
    opts: dict[str, str] = {}
    for k, v in (extra or {}).items():
        opts[k if k.startswith("kafka.") else f"kafka.{k}"] = str(v)
    opts.update(
        {
            "kafka.bootstrap.servers": bootstrap_servers,
            "subscribe": topic,
            "startingOffsets": starting_offsets,
            "includeHeaders": "true",
            "failOnDataLoss": str(fail_on_data_loss).lower(),
        }
    )
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return opts


def group_scan_options(
    bootstrap_servers: str,
    topic: str,
    group_id: str,
    username: str,
    password: str,
    security_protocol: str = "SASL_PLAINTEXT",
    mechanism: str = "PLAIN",
    starting_offsets: str = "earliest",
    extra: Mapping[str, str] | None = None,
    max_offsets_per_trigger: int | None = MAX_OFFSETS_PER_TRIGGER,
    fail_on_data_loss: bool = True,
) -> dict[str, str]:
    """Options of an authenticated consumer-group scan.

    A fresh run starts at ``starting_offsets`` whatever the group committed
    before (Spark keeps its own positions in the query checkpoint).  The
    credentials are escaped into the login string; never log the result.
    """
    opts = kafka_options(
        bootstrap_servers, topic, starting_offsets, extra, max_offsets_per_trigger, fail_on_data_loss
    )
    opts.update(
        {
            "kafka.group.id": group_id,
            "kafka.security.protocol": security_protocol,
            "kafka.sasl.mechanism": mechanism,
            "kafka.sasl.jaas.config": plain_jaas_config(username, password),
        }
    )
    return opts


def redact(options: Mapping[str, str]) -> dict[str, str]:
    """A copy of an option map safe to print: the login string is hidden."""
    return {
        k: ("<redacted>" if "jaas" in k or "password" in k else v)
        for k, v in options.items()
    }


def read_kafka(
    spark: SparkSession, options: Mapping[str, str], streaming: bool = True
) -> DataFrame:
    """Read Kafka with the given options as log rows (needs the Kafka connector)."""
    reader = spark.readStream if streaming else spark.read
    return reader.format("kafka").options(**options).load().select(*LOG_COLUMNS)
