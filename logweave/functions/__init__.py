"""Column expressions for message text and time: all JVM-side, no Python UDFs."""

from logweave.functions.text import (
    api_response,
    audit_lines,
    decode_text,
    header_text,
    idempotency_key,
    is_well_formed,
    normalized_status,
    record_text,
)
from logweave.functions.time import (
    ELAPSED_PARTS,
    micros_between,
    progress_line,
    timestamp_text,
    with_elapsed_parts,
)

__all__ = [
    "ELAPSED_PARTS",
    "api_response",
    "audit_lines",
    "decode_text",
    "header_text",
    "idempotency_key",
    "is_well_formed",
    "micros_between",
    "normalized_status",
    "progress_line",
    "record_text",
    "timestamp_text",
    "with_elapsed_parts",
]
