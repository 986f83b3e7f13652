"""WARC archives of web pages: a deduplicating writer and a salvaging reader.

The writer stores each page as an HTTP response record.  Of equal payloads of at
least ``revisit_bytes`` bytes only the one with the largest page id is stored;
the others become revisit records that name it.  Archives are plain WARC/1.1
files written by Spark's text writer, whose line separator is the blank lines
that end a record.  Pages are written by size class, long pages fewer to a file, so
that every archive stays small enough to be read as one value.

The reader takes plain and gzip archives.  Where a record fails its checks
(version line, headers, length, end mark, payload digest) it searches for the
next place that holds a valid record, goes on from there and reports the bytes
in between as quarantined.  Of a damaged gzip member it keeps the records that
were complete before the error.

A NULL payload is empty; a NULL page id or URL leaves its header out.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.storage import stored

END = "\r\n\r\n"
VERSION = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
CHUNK = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n")

# Payload bytes one archive may hold, unless a single page has more, and the
# largest payload of each size class but the last.
FILE_BYTES = 1 << 28
MAX_RECORDS = 4000
SIZE_CLASSES = (1 << 16, 1 << 20, 1 << 24)
PIECE_BYTES = 1 << 16

# Classes of digests.  Tasks are sent those that hold a repeated payload, so this
# bounds the broadcast; pages of the other classes are written where they are read.
DIGEST_CLASSES = 1 << 21

PAGE_URN = "urn:page:"


def write_pages(pages: DataFrame, path: str, revisit_bytes: int = 1000, date: str = "2024-01-01T00:00:00Z",
                file_bytes: int = FILE_BYTES) -> None:
    """Write pages (page_id, url, html) as WARC archives into the new folder ``path``."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("bytes"))
    repeated = stored(repeated_payloads(rows, revisit_bytes), "repeated-payloads")
    largest = pages.agg(F.max(F.octet_length("html"))).first()[0] or 0
    mode = "errorifexists"
    for above, upto in zip((-1, *SIZE_CLASSES), (*SIZE_CLASSES, largest)):
        if above < largest:
            records = archive_records(rows.where((F.col("bytes") > above) & (F.col("bytes") <= max(upto, 1))), repeated, date)
            per_file = max(1, file_bytes // max(1, min(upto, largest)))
            records.write.mode(mode).option("lineSep", END).option("maxRecordsPerFile", min(per_file, MAX_RECORDS)).text(path)
            mode = "append"


def repeated_payloads(rows: DataFrame, revisit_bytes: int) -> DataFrame:
    """Digest and size of each payload that several pages share, and the page that stores it."""
    return rows.where(F.col("bytes") >= revisit_bytes).groupBy("digest", "bytes").agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1 and original is not null").drop("n")


def with_originals(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """``rows`` with the page that stores their payload if it is repeated.

    Only rows whose digest falls into the class of a repeated one are shuffled.
    """
    digest_class = F.pmod(F.xxhash64("digest"), F.lit(DIGEST_CLASSES))
    classes = F.broadcast(repeated.select(digest_class.alias("digest_class")).distinct())
    rows = rows.withColumn("digest_class", digest_class)
    alone = rows.join(classes, "digest_class", "left_anti").withColumn("original", F.lit(None).cast(repeated.schema["original"].dataType))
    return alone.unionByName(rows.join(classes, "digest_class", "left_semi").join(repeated, ["digest", "bytes"], "left"))


def archive_records(rows: DataFrame, repeated: DataFrame, date: str) -> DataFrame:
    """Each page as the text of its WARC record, without the blank lines that end it."""
    marked = with_originals(rows, repeated)
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit(END))
    block = F.concat(http.cast("binary"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))

    def header(name: str, value: object) -> object:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    head = F.concat(
        F.lit("WARC/1.1\r\n"), header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        header("WARC-Record-ID", F.concat(F.lit(f"<{PAGE_URN}"), F.col("page_id"), F.lit(">"))),
        header("WARC-Date", F.lit(date)),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]+", "%20")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("WARC-Refers-To", F.when(revisit, F.concat(F.lit(f"<{PAGE_URN}"), F.col("original"), F.lit(">")))),
        header("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        header("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"))
    return marked.withColumn("block", block).select(F.concat(head.cast("binary"), F.col("block")).cast("string").alias("value"))


class Record(NamedTuple):
    """A WARC record, or with ``problem`` set a quarantined range of bytes."""

    offset: int
    length: int
    headers: dict[str, str]
    payload: bytes
    problem: str | None = None


def stated_sha1(headers: dict[str, str]) -> str:
    """The payload's SHA-1 by its record, in lower hex digits also where that has base32; empty if there is none."""
    kind, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if kind.lower() != "sha1":
        return ""
    if len(digest) == 32:
        try:
            return base64.b32decode(digest, casefold=True).hex()
        except binascii.Error:
            return digest
    return digest.lower()


def unchunked(payload: bytes) -> bytes:
    """The body that a chunked HTTP payload carries."""
    body, at = [], 0
    while (head := CHUNK.match(payload, at)) and (size := int(head[1], 16)):
        body.append(payload[head.end(): head.end() + size])
        at = head.end() + size + 2
    return b"".join(body)


def has_digest(payload: bytes, digest: str, http: str) -> bool:
    """Whether the payload has this SHA-1, as sent or without its chunk marks: writers do either."""
    return hashlib.sha1(payload).hexdigest() == digest or (
        re.search(r"(?im)^transfer-encoding:.*chunked", http) is not None and hashlib.sha1(unchunked(payload)).hexdigest() == digest)


def read_record(data: bytes, at: int) -> Record:
    """The record at ``at``; raises ValueError if it fails a check."""
    if not data.startswith((b"WARC/1.0\r\n", b"WARC/1.1\r\n"), at):
        raise ValueError("no version line")
    stop = data.find(b"\r\n\r\n", at)
    if stop < 0:
        raise ValueError("headers do not end")
    lines = data[at:stop].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    start = stop + 4
    end = start + int(headers["content-length"])
    if data[end: end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    block = data[start:end]
    payload = block.partition(b"\r\n\r\n")[2] if headers.get("content-type", "").startswith("application/http") else block
    headers["http"] = block[: len(block) - len(payload)].decode("latin-1") if payload is not block else ""
    digest = stated_sha1(headers)
    if headers.get("warc-type") != "revisit" and len(digest) in (32, 40) and not has_digest(payload, digest, headers["http"]):
        raise ValueError("payload does not match its digest")
    return Record(at, end + 4 - at, headers, payload)


def decompressed(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """Content of the gzip member at ``at`` as far as it can be read, where it ends, and what is wrong with it."""
    member, inner, problem = zlib.decompressobj(31), bytearray(), None
    while at < len(data) and not member.eof and not problem:
        piece, before = data[at: at + PIECE_BYTES], member.copy()
        try:
            inner += member.decompress(piece)
            at += len(piece) - len(member.unused_data)
        except zlib.error as error:
            problem = str(error)
            try:  # byte by byte, to have all content before the error
                for i in range(len(piece)):
                    inner += before.decompress(piece[i: i + 1])
            except zlib.error:
                at += i
    return bytes(inner), at, problem or (None if member.eof else "compressed member is cut short")


def read_member(data: bytes, at: int) -> tuple[list[Record], int, str | None]:
    """Records of the gzip member at ``at``, the bytes that hold them, and what is wrong with the rest of it."""
    inner, end, problem = decompressed(data, at)
    found = list(read_archive(inner))
    if problem:
        while found and found[-1].problem:
            found.pop()
        if not found:
            raise ValueError(problem)
        whole = zlib.decompressobj(31)
        whole.decompress(data[at:end], found[-1].offset + found[-1].length)
        end -= len(whole.unconsumed_tail)
    return [r._replace(offset=at, length=end - at) for r in found], end - at, problem


def read_archive(data: bytes) -> Iterator[Record]:
    """All records of an archive that pass their checks, and the gaps between them."""
    at, gap, problem = 0, None, ""
    while at < len(data):
        found: list[Record] = []
        rest = None
        try:
            if data.startswith(b"\x1f\x8b", at):
                found, size, rest = read_member(data, at)
            else:
                found = [read_record(data, at)]
                size = found[0].length
        except ValueError as error:
            if gap is None:
                gap, problem = at, str(error)
            later = VERSION.search(data, at + 1)
            at = later.start() if later else len(data)
            continue
        if gap is not None:
            yield Record(gap, at - gap, {}, b"", problem)
            gap = None
        yield from found
        at += size
        if rest and at < len(data):
            gap, problem = at, rest
            later = VERSION.search(data, at)
            at = later.start() if later else len(data)
    if gap is not None:
        yield Record(gap, len(data) - gap, {}, b"", problem)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Records and quarantined gaps of all archives in a folder.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also for
    revisit records, which do not hold it.  Gaps have a ``problem`` and no type.
    """
    schema = ("path string, offset bigint, length bigint, record_type string, record_id string, target_uri string, "
              "refers_to string, payload_bytes bigint, payload_digest string, payload binary, problem string")

    def describe(path_: str, record: Record) -> tuple:
        head, revisit = record.headers, record.headers.get("warc-type") == "revisit"
        stated = re.search(r"(?im)^content-length:\s*(\d+)", head.get("http", ""))
        size = int(stated[1]) if revisit and stated else None if revisit else len(record.payload)
        digest = stated_sha1(head) if revisit else hashlib.sha1(record.payload).hexdigest()
        if record.problem:
            size = digest = None
        return (path_, record.offset, record.length, head.get("warc-type"), head.get("warc-record-id"), head.get("warc-target-uri"),
                head.get("warc-refers-to"), size, digest, record.payload if with_payload and not record.problem else None, record.problem)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in schema.split(", ")]
        kinds = [pa.int64() if " bigint" in p else pa.binary() if " binary" in p else pa.string() for p in schema.split(", ")]
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows = [describe(name.as_py(), record) for record in read_archive(content.as_py())]
                if rows:
                    columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
                    yield pa.RecordBatch.from_arrays(columns, names=names)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse, schema)
