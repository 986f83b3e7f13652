"""Remove long passages that occur more than once, within a document or across documents.

A byte goes if some window that covers it also starts anywhere else.  Windows
hold a fixed number of bytes, or of words whatever space is between them.  Every
window is tied to an anchor, the position of its least hashed k-gram, so equal
windows have equal anchors at equal distances.
Neighbouring windows of one anchor form a cell.  Two hashes judge a cell at
once: if the string spanning all its windows occurs elsewhere, all its windows
do; if the string they share does not, none does.  Only cells for which neither
holds are cut into smaller ones, down to single windows.

One copy of each distinct cell stands for the rest, so a passage found in a
large part of all documents costs no more than a rare one.  A fixed-size filter
of repeated shared strings, safe in that it only lets too much through, spares
most texts everything but the first scan.

A NULL text is empty; texts shorter than a window stay whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.bit_filter import filter_of, may_hold
from logweave.llm.storage import stored
from logweave.llm.text_arrays import IS_SPACE, SpanHasher, text_blocks, word_spans


class Window(NamedTuple):
    """The least passage to find: ``length`` bytes or words, with k-grams of ``gram`` of them.

    ``widths`` are the windows per cell at each level, fewer than ``length``.
    """

    length: int
    gram: int
    widths: tuple[int, int, int]
    words: bool = False


BYTES_400 = Window(400, 32, (64, 8, 1))
WORDS_51 = Window(51, 6, (16, 4, 1), words=True)

POSITION = np.uint64((1 << 31) - 1)
CELL = "window int, anchor int, first int, last int"


def units(data: np.ndarray, bounds: np.ndarray, window: Window) -> tuple[SpanHasher, np.ndarray]:
    """A hasher of spans of bytes or words, as ``window`` counts, and the bounds of the texts in them."""
    hasher = SpanHasher(data)
    if not window.words:
        return hasher, bounds
    starts, ends, texts = word_spans(~IS_SPACE[data], bounds)
    return SpanHasher(hasher(starts, ends)), np.append(0, np.cumsum(np.bincount(texts, minlength=len(bounds) - 1)))


def anchors(hasher: SpanHasher, bounds: np.ndarray, window: Window) -> tuple[np.ndarray, np.ndarray]:
    """All window starts of a block of texts, and the anchor of each."""
    size = int(bounds[-1])
    if size < window.length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(size - window.gram + 1)
    least = (hasher(at, at + window.gram) & ~POSITION) | at.astype(np.uint64)
    span, grams = 1, window.length - window.gram + 1
    while span * 2 <= grams:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < grams:
        least = np.minimum(least[: span - grams], least[grams - span:])
    inside = np.zeros(size + 1, np.int32)
    long = np.diff(bounds) >= window.length
    inside[bounds[:-1][long]] += 1
    inside[bounds[1:][long] - window.length + 1] -= 1
    starts = np.flatnonzero(np.cumsum(inside[:-1]))
    return starts, (least[starts] & POSITION).astype(np.int64)


def cells(hasher: SpanHasher, starts: np.ndarray, anchor: np.ndarray, length: int, width: int) -> dict[str, np.ndarray]:
    """Group starts of windows of ``length`` into cells: their bounds, and hashes of the shared and spanning strings."""
    if not len(starts):
        return {k: np.zeros(0, np.int64) for k in ("anchor", "first", "last", "shared", "spanning")}
    part = (anchor - starts) // width
    new = (np.diff(starts) != 1) | (np.diff(anchor) != 0) | (np.diff(part) != 0)
    head, tail = np.flatnonzero(np.append(True, new)), np.flatnonzero(np.append(new, True))
    first, last, anchor = starts[head], starts[tail], anchor[head]
    latest = anchor - part[head] * width
    return {"anchor": anchor, "first": first, "last": last,
            "shared": hasher(latest, latest - width + 1 + length).view(np.int64), "spanning": hasher(first, last + length).view(np.int64)}


def widest_cells(data: np.ndarray, bounds: np.ndarray, window: Window) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The first level's cells of a block of texts, and the bounds of the texts in the window's bytes or words."""
    hasher, bounds = units(data, bounds, window)
    return cells(hasher, *anchors(hasher, bounds, window), window.length, window.widths[0]), bounds


def repeated_filter(docs: DataFrame, windows: tuple[Window, ...]) -> np.ndarray:
    """A filter of the shared strings that occur more than once."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in text_blocks(batch.column(0)):
                for window in windows:
                    yield pa.RecordBatch.from_arrays([pa.array(widest_cells(data, bounds, window)[0]["shared"])], names=["shared"])

    shared = docs.select("text").mapInArrow(extract, "shared bigint")
    return filter_of(shared.groupBy("shared").agg(F.count("*").alias("n")).where("n > 1").select("shared"))


def scanned(docs: DataFrame, with_text: bool, windows: tuple[Window, ...]) -> DataFrame:
    """``docs`` (row, text) with an id, the cells that may repeat, and size and digest of the text.

    ``text`` is kept where there are such cells, or everywhere with ``with_text``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(repeated_filter(docs, windows))
    kind = "array<struct<shared: bigint, spanning: bigint, window: int, anchor: int, first: int, last: int>>"

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        names = ["shared", "spanning", "window", "anchor", "first", "last"]
        for batch in batches:
            for row, data, bounds in text_blocks(batch.column(2)):
                parts = []
                for number, window in enumerate(windows):
                    found, within = widest_cells(data, bounds, window)
                    maybe = may_hold(bits, found["shared"])
                    found = {k: v[maybe] for k, v in found.items()}
                    text = np.searchsorted(within, found["first"], side="right") - 1
                    for k in ("anchor", "first", "last"):
                        found[k] = (found[k] - within[text]).astype(np.int32)
                    parts.append(found | {"text": text, "window": np.full(len(text), number, np.int32)})
                found = {k: np.concatenate([part[k] for part in parts]) for k in parts[0]}
                text = found.pop("text")
                if len(windows) > 1:
                    order = np.argsort(text, kind="stable")
                    found = {k: v[order] for k, v in found.items()}
                counts = np.bincount(text, minlength=len(bounds) - 1)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(counts)), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(found[k]) for k in names], names=names))
                raw = data.tobytes()
                texts = [raw[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), batch.column(1).slice(row, len(texts)), lists,
                     pa.array([t if with_text or n else None for t, n in zip(texts, counts)], pa.binary()),
                     pa.array(np.diff(bounds), pa.int64()), pa.array([hashlib.sha256(t).hexdigest() for t in texts]),
                     pa.array(counts > 0)],
                    names=["id", "row", "cells", "text", "n_bytes", "sha256", "suspect"])

    numbered = docs.select(F.monotonically_increasing_id().alias("id"), "row", "text")
    row = docs.schema["row"].dataType.simpleString()
    return stored(numbered.mapInArrow(
        extract, f"id bigint, row {row}, cells {kind}, text binary, n_bytes bigint, sha256 string, suspect boolean"), "passage-texts")


def listed_blocks(texts: pa.Array, lists: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, dict[str, np.ndarray]]]:
    """Blocks of whole texts (first row, bytes, bounds) with the structs listed for them, as arrays.

    ``text`` is the text within the block that a struct was listed for.
    """
    flat = lists.flatten()
    fields = {f.name: flat.field(f.name).to_numpy(zero_copy_only=False).astype(np.int64) for f in flat.type}
    ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)))
    for row, data, bounds in text_blocks(texts.cast(pa.large_string(), safe=False)):
        part = ends[row: row + len(bounds)]
        listed = {k: v[part[0]: part[-1]] for k, v in fields.items()}
        yield row, data, bounds, listed | {"text": np.repeat(np.arange(len(bounds) - 1), np.diff(part))}


def cells_within(batch: pa.RecordBatch, windows: tuple[Window, ...], level: int) -> Iterator[pa.RecordBatch]:
    """The cells of a level within the wider ones listed in a batch (id, text, spans)."""
    for row, data, bounds, listed in listed_blocks(batch.column(1), batch.column(2)):
        for number, window in enumerate(windows):
            chosen = listed["window"] == number
            if not chosen.any():
                continue
            hasher, within = units(data, bounds, window)
            offset = within[listed["text"][chosen]]
            first, last, anchor = (listed[k][chosen] + offset for k in ("first", "last", "anchor"))
            order = np.argsort(first)
            first, counts = first[order], (last - first + 1)[order]
            starts = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
            found = cells(hasher, starts, np.repeat(anchor[order], counts), window.length, window.widths[level])
            text = np.searchsorted(within, found["first"], side="right") - 1
            columns = [batch.column(0).take(pa.array(row + text)), pa.array(found["shared"]), pa.array(found["spanning"]),
                       pa.array(np.full(len(text), number, np.int32))]
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array((found[k] - within[text]).astype(np.int32)) for k in ("anchor", "first", "last")],
                names=["id", "shared", "spanning", "window", "anchor", "first", "last"])


def smaller_cells(texts: DataFrame, wanted: DataFrame, windows: tuple[Window, ...], level: int) -> DataFrame:
    """The cells (id, shared, spanning, window, anchor, first, last) of a level within ``wanted`` ones."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from cells_within(batch, windows, level)

    listed = wanted.groupBy("id").agg(F.collect_list(F.struct("window", "anchor", "first", "last")).alias("spans"))
    return texts.join(listed, "id").select("id", "text", "spans").mapInArrow(
        extract, f"id bigint, shared bigint, spanning bigint, {CELL}")


def repeated_windows(rows: DataFrame, windows: tuple[Window, ...]) -> DataFrame:
    """(id, window, first, last): ranges of window starts whose windows occur elsewhere too."""
    texts = rows.where("suspect").select("id", "text")
    level = rows.where("suspect").select("id", F.explode("cells").alias("cell")).select("id", "cell.*")
    covered = None
    for narrower in (1, 2, None):
        kinds = stored(level.groupBy("shared", "spanning").agg(
            F.count("*").alias("n"), F.min(F.struct("id", "window", "anchor", "first", "last")).alias("one")), "passage-kinds")
        again = level.join(kinds.where("n > 1").select("shared", "spanning"), ["shared", "spanning"]).select("id", "window", "first", "last")
        covered = again if covered is None else covered.unionAll(again)
        if narrower is None:
            return covered
        open_ = kinds.groupBy("shared").agg(F.count("*").alias("kinds"), F.min("n").alias("fewest")).where("kinds > 1 and fewest = 1")
        wanted = kinds.join(open_.select("shared"), "shared").select("one.*")
        level = stored(smaller_cells(texts, wanted, windows, narrower), "passage-cells")
    return covered


def without_ranges(batch: pa.RecordBatch, with_text: bool, windows: tuple[Window, ...]) -> Iterator[pa.RecordBatch]:
    """What stays of the texts of a batch (row, text, ranges) once the windows in their ranges are gone."""
    for row, data, bounds, listed in listed_blocks(batch.column(1), batch.column(2)):
        edges = np.zeros(len(data) + 1, np.int64)
        for number, window in enumerate(windows):
            chosen = listed["window"] == number
            if not chosen.any():
                continue
            text, first, last = (listed[k][chosen] for k in ("text", "first", "last"))
            if window.words:
                starts, ends, texts = word_spans(~IS_SPACE[data], bounds)
                before = np.append(0, np.cumsum(np.bincount(texts, minlength=len(bounds) - 1)))[text]
                first, last = starts[before + first], ends[before + last + window.length - 1]
            else:
                first, last = bounds[text] + first, bounds[text] + last + window.length
            edges += np.bincount(first, minlength=len(edges)) - np.bincount(last, minlength=len(edges))
        gone = np.cumsum(edges[:-1]) > 0
        heads = gone & ~np.append(False, gone[:-1])[: len(gone)]
        inner = bounds[:-1][bounds[:-1] < len(data)]
        heads[inner] = gone[inner]
        removed, spans = (np.append(0, np.cumsum(flags))[bounds] for flags in (gone, heads))
        raw, stay = data[~gone].tobytes(), (bounds - removed).tolist()
        kept = [raw[a:b] for a, b in zip(stay[:-1], stay[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).slice(row, len(kept)), pa.array(np.diff(bounds), pa.int64()), pa.array(np.diff(removed), pa.int64()),
             pa.array(np.diff(spans), pa.int64()), pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
             pa.array([k.decode(errors="ignore") if with_text else None for k in kept], pa.string())],
            names=["row", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def without_repeats(docs: DataFrame, with_text: bool = True, windows: tuple[Window, ...] = (BYTES_400,)) -> DataFrame:
    """(row, n_bytes, n_removed, n_spans, kept_sha256, kept) of documents (row, text).

    A passage goes if it repeats by any of ``windows``.
    ``kept`` is the text that stays, without the rest of characters cut in two;
    only with ``with_text``.  The digest covers all bytes that stay.
    """
    rows = scanned(docs, with_text, windows)
    ranges = repeated_windows(rows, windows).groupBy("id").agg(F.collect_list(F.struct("window", "first", "last")).alias("ranges"))
    suspect = rows.where("suspect").join(ranges, "id", "left").select("row", "text", "ranges")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from without_ranges(batch, with_text, windows)

    row = docs.schema["row"].dataType.simpleString()
    changed = suspect.mapInArrow(cut, f"row {row}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept string")
    zero = F.lit(0).cast("long")
    clean = rows.where("not suspect").select(
        "row", "n_bytes", zero.alias("n_removed"), zero.alias("n_spans"), F.col("sha256").alias("kept_sha256"), F.col("text").cast("string").alias("kept"))
    return changed.unionByName(clean)
