"""Text built from messages: decoding, header lists, record text, audit lines.

The record text, API response prefix and audit line wording below are the
formats that downstream log readers parse, so they are fixed strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats of the printed record and of the stage lines.
RECORD_PREFIX = "KafkaInput{headers="
API_RESPONSE_PREFIX = "Mock API Response for: "
SAVE_LINE_PREFIX = "Saving to database: "
TRANSFORM_LINE_PREFIX = "Transformation: "
REST_LINE_PREFIX = "REST call: "

# Stage labels of the three audit lines, in the order the stages run.
AUDIT_STAGES = ("save", "transform", "deliver")

# White space removed around delivery statuses before they are compared.
STATUS_TRIM = " \t\n\r\f\u000b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_text(c: Column | str) -> Column:
    """Bytes to text as UTF-8; each malformed sequence becomes one U+FFFD.

    Follows the Unicode maximal-subpart rule (``61 FF 62`` gives ``a�b``,
    ``E2 82`` one U+FFFD, ``ED A0 80`` three).  NULL stays NULL, empty stays
    empty; nothing is trimmed or normalized.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def is_well_formed(c: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (NULL for NULL)."""
    return F.is_valid_utf8(_col(c).cast("string"))


def _or_null_text(c: Column) -> Column:
    return F.coalesce(c, F.lit("null"))


def header_text(headers: Column | str = "headers") -> Column:
    """``[k=v, k=v]`` in header order; NULL or empty headers give ``[]``.

    A repeated key gives one entry per occurrence and a NULL value prints as
    ``null``.
    """
    entries = F.transform(
        F.coalesce(_col(headers), F.array()),
        lambda h: F.concat(
            _or_null_text(h["key"]), F.lit("="), _or_null_text(decode_text(h["value"]))
        ),
    )
    return F.concat(F.lit("["), F.array_join(entries, ", "), F.lit("]"))


def record_text(
    headers_text: Column,
    key: Column,
    value: Column,
    partition: Column | str = "partition",
    offset: Column | str = "offset",
) -> Column:
    """One-line text of a decoded record; NULL key or value prints ``null``.

    Nothing is escaped: quotes, ``%`` signs, braces and newlines stay as they are.
    """
    return F.concat(
        F.lit(RECORD_PREFIX),
        headers_text,
        F.lit(", key='"),
        _or_null_text(key),
        F.lit("', value='"),
        _or_null_text(value),
        F.lit("', partition="),
        _or_null_text(_col(partition).cast("string")),
        F.lit(", offset="),
        _or_null_text(_col(offset).cast("string")),
        F.lit("}"),
    )


def api_response(record: Column) -> Column:
    """Response of the built-in enrichment: a fixed prefix and the record text."""
    return F.concat(F.lit(API_RESPONSE_PREFIX), record)


def audit_lines(record: Column, value: Column) -> Column:
    """Array of (stage, line) structs: the save, transformation and REST lines."""
    v = _or_null_text(value)
    return F.array(
        F.struct(F.lit(AUDIT_STAGES[0]).alias("stage"),
                 F.concat(F.lit(SAVE_LINE_PREFIX), record, F.lit(".")).alias("line")),
        F.struct(F.lit(AUDIT_STAGES[1]).alias("stage"),
                 F.concat(F.lit(TRANSFORM_LINE_PREFIX), v, F.lit(".")).alias("line")),
        F.struct(F.lit(AUDIT_STAGES[2]).alias("stage"),
                 F.concat(F.lit(REST_LINE_PREFIX), v, F.lit(".")).alias("line")),
    )


def idempotency_key(
    topic: Column | str = "topic",
    partition: Column | str = "partition",
    offset: Column | str = "offset",
) -> Column:
    """``topic:partition:offset`` in decimal, the key a delivery is sent under."""
    return F.concat_ws(
        ":", _col(topic), _col(partition).cast("string"), _col(offset).cast("string")
    )


def normalized_status(c: Column | str = "status") -> Column:
    """Delivery status trimmed of white space and lower-cased."""
    return F.lower(F.trim(_col(c), F.lit(STATUS_TRIM)))
