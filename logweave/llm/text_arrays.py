"""Texts of an Arrow batch as NumPy arrays: byte blocks, word bounds and hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = 0x9E3779B97F4A7C15
BLOCK_BYTES = 1 << 18

# Bytes 0x20 and 0x09 to 0x0D separate words; A-Z count as a-z.
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8) + np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), 32, 0).astype(np.uint8)

_byte_values = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of BASE and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible mix of shifts and products)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHasher:
    """64-bit hashes of any spans of one buffer, each in constant time.

    The buffer holds bytes, or 64-bit hashes of longer units such as words.
    """

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        values = _byte_values[data] if data.dtype == np.uint8 else data
        np.cumsum(values * powers(len(data) + 1)[0][: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scramble((self.sums[ends] - self.sums[starts]) * powers(len(self.sums))[1][starts])


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts of a string column in blocks of about ``limit`` bytes.

    Yields the first row, the bytes and the bounds of each text within them.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1)
        yield row, data[bounds[row]: bounds[stop]], bounds[row: stop + 1] - bounds[row]
        row = stop


def word_spans(in_word: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values, cut at ``bounds``, and each run's text."""
    before = np.zeros(len(in_word) + 1, bool)
    before[1:] = in_word
    inner = bounds[:-1][bounds[:-1] < len(in_word)]
    first = in_word & ~before[:-1]
    first[inner] = in_word[inner]
    after = np.zeros(len(in_word), bool)
    after[:-1] = in_word[1:]
    after[inner[inner > 0] - 1] = False
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(in_word & ~after) + 1, np.searchsorted(bounds, starts, side="right") - 1


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """At most ``per_class`` documents (label, text) of each label 0 and 1, chosen by a hash of doc_id.

    ``labels`` has (doc_id, label); documents without a label are never chosen.
    """
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = [known.where(F.col("label") == value).orderBy(*order).limit(per_class) for value in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id") \
        .select("label", "text").limit(4 * per_class)
