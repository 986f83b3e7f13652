"""Near-duplicate documents by SuperMinHash signatures, verified on full shingle sets.

A document is the set of its five-word shingles.  SuperMinHash gives each
shingle a random permutation of the signature's slots and one rank per slot, a
slot keeping the least; a document is done in the round after which no later
rank could be lower.  Bands of the signature name candidates.

Documents with equal sets stand for one another.  The most central document of
each band's bucket is compared with all others in it, which joins large groups
of copies at one comparison per member.  Buckets that still hold several
components are settled by prefix filtering: two sets that overlap enough share a
shingle among the rarest of each, so only such pairs are compared, and none is lost.

Texts without words have no shingles and link with nothing.  Rows sharing a
doc_id count as one document; rows with a NULL doc_id link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from logweave.llm.bit_filter import filter_of, may_hold
from logweave.llm.components import components
from logweave.llm.storage import stored
from logweave.llm.text_arrays import BASE, IS_SPACE, LOWER, SpanHasher, scramble, text_blocks, word_spans

SHINGLE = 5

SLOTS = 256
MOST_ROWS = 8
MISSED = 1e-4


def band_shape(percent: int) -> tuple[int, int]:
    """Bands and slots per band that miss a pair of ``percent`` % similarity with a chance below MISSED.

    The longest such bands seldom name pairs that share one passage: 32 of 8 slots
    for 85 %, which miss 4 pairs in 100,000, and 42 of 6 for 80 %, which miss 3 in a million.
    """
    for rows in range(MOST_ROWS, 1, -1):
        if (1 - (percent / 100) ** rows) ** (SLOTS // rows) < MISSED:
            return SLOTS // rows, rows
    return SLOTS, 1


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, one after another in order, and their counts."""
    starts, ends, texts = word_spans(~IS_SPACE[data], bounds)
    words = SpanHasher(LOWER[data])(starts, ends)
    counts = np.bincount(texts, minlength=len(bounds) - 1)
    powers = [np.uint64(pow(BASE, i, 1 << 64)) for i in range(SHINGLE)]
    size = max(0, len(words) - SHINGLE + 1)
    joined = np.zeros(size, np.uint64)
    for i in range(SHINGLE):
        joined += words[i: i + size] * powers[i]
    joined = scramble(joined)
    sets, first = [], np.cumsum(counts) - counts
    for start, count in zip(first.tolist(), counts.tolist()):
        if count >= SHINGLE:
            sets.append(np.unique(joined[start: start + count - SHINGLE + 1]))
        elif count:
            short = (words[start: start + count] * np.array(powers[:count])).sum(dtype=np.uint64, keepdims=True)
            sets.append(scramble(short + np.uint64(count)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return np.concatenate(sets), np.array([len(s) for s in sets])


def signatures(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """SuperMinHash signatures [texts, SLOTS] of the sets given by ``shingle_sets``."""
    least = np.full((len(counts), SLOTS), np.iinfo(np.uint64).max, np.uint64)
    text = np.repeat(np.arange(len(counts)), counts)
    slots = None
    for turn in range(SLOTS):
        if not len(text):
            break
        random = scramble(shingles + np.uint64((turn + 1) * BASE % (1 << 64)))
        pick = turn + ((random & np.uint64(0xFFFFFFFF)) * np.uint64(SLOTS - turn) >> np.uint64(32)).astype(np.int64)
        at = np.arange(len(text))
        slot = pick if slots is None else slots[at, pick].astype(np.int64)
        np.minimum.at(least.reshape(-1), text * SLOTS + slot, (random >> np.uint64(32)) + np.uint64(turn << 32))
        going = (least.max(axis=1) >= np.uint64((turn + 1) << 32))[text]
        if slots is None:
            slots = np.tile(np.arange(SLOTS, dtype=np.uint8), (int(going.sum()), 1))
            slots[np.arange(len(slots)), pick[going]] = 0
        else:
            slots[at, pick] = slots[:, turn]
            slots = slots[going] if not going.all() else slots
        shingles, text = shingles[going], text[going]
    return least


def fingerprints(docs: DataFrame, percent: int) -> DataFrame:
    """(doc_id, n_shingles, set_1, set_2, bands): size and digest of each set, and its band hashes."""
    n_bands, rows = band_shape(percent)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.array([pow(BASE, i + 1, 1 << 64) for i in range(rows)], np.uint64)
        for batch in batches:
            for row, data, bounds in text_blocks(batch.column(1)):
                shingles, counts = shingle_sets(data, bounds)
                slots = signatures(shingles, counts)[:, : n_bands * rows].reshape(len(counts), n_bands, rows)
                bands = scramble((slots * weights).sum(axis=2, dtype=np.uint64) + np.arange(n_bands, dtype=np.uint64))
                sums = [np.append(np.uint64(0), np.cumsum(scramble(shingles ^ np.uint64(salt)))) for salt in (1, 2)]
                ends = np.cumsum(counts)
                digests = [pa.array((total[ends] - total[ends - counts]).view(np.int64)) for total in sums]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(counts)), pa.array(counts, pa.int64()), *digests,
                     pa.array([b.tobytes() for b in bands], pa.binary())],
                    names=["doc_id", "n_shingles", "set_1", "set_2", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        extract, "doc_id bigint, n_shingles bigint, set_1 bigint, set_2 bigint, bands binary")


def full_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, shingles) of the documents (node, text) that ``nodes`` (node) lists, and of a few others.

    A filter of the listed ids leaves the other texts where they are: none is shuffled.
    """
    listed = docs.sparkSession.sparkContext.broadcast(filter_of(nodes.select(F.xxhash64("node").alias("hash"))))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(listed.value, batch.column(2).to_numpy())))
            for row, data, bounds in text_blocks(batch.column(1)):
                shingles, counts = shingle_sets(data, bounds)
                offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(counts)), lists], names=["node", "shingles"])

    return docs.where("node is not null").withColumn("hash", F.xxhash64("node")).mapInArrow(extract, "node bigint, shingles array<bigint>")


def band_members(nodes: DataFrame) -> DataFrame:
    """(band, node, size, order) for every band hash of (node, size, bands)."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.int64)
            repeat = pa.array(np.repeat(np.arange(batch.num_rows), len(bands) // max(1, batch.num_rows)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(bands), batch.column(0).take(repeat), batch.column(1).take(repeat)], names=["band", "node", "size"])

    return nodes.select("node", "size", "bands").mapInArrow(unpack, "band bigint, node bigint, size bigint")


def similar_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have at least ``percent`` % of their union in common."""
    sides = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
    both = F.size(F.array_intersect("x", "y"))
    return sides.select("a", "b", both.alias("both"), (F.size("x") + F.size("y")).alias("total")) \
        .where(F.col("both") * 100 >= (F.col("total") - F.col("both")) * percent).select("a", "b")


def central_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of each band's most central document with the others of the band."""
    first = members.groupBy("band").agg(F.min(F.struct("order", "node", "size")).alias("first"))
    near = F.least("size", "first.size") * 100 >= F.greatest("size", "first.size") * percent
    return members.join(first, "band").where((F.col("node") != F.col("first.node")) & near) \
        .select(F.least("node", "first.node").alias("a"), F.greatest("node", "first.node").alias("b")).distinct()


def rare_shingle_pairs(members: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that may be similar, among documents whose bands hold several.

    With each set sorted by how many documents have a shingle, the first one that
    two sets share has the whole overlap behind it in both, which bounds its place.
    """
    labelled = members.join(labels.withColumnRenamed("root", "label"), "node", "left") \
        .select("band", "node", F.coalesce("label", "node").alias("label"))
    labelled = stored(labelled, "band-labels")
    mixed = labelled.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    rest = labelled.join(mixed.select("band"), "band").select("node", "label").distinct()
    shingles = stored(sets.join(rest, "node"), "mixed-sets").select(
        "node", "label", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    met = shingles.groupBy("shingle").agg(F.count("*").alias("met")).where("met > 1")
    in_set = W.partitionBy("node")
    # Shingles of one document only come first in every set and match nothing.
    place = F.col("size") - F.count("*").over(in_set) + F.row_number().over(in_set.orderBy("met", "shingle"))
    rare = shingles.join(met, "shingle").withColumn("place", place) \
        .where((F.col("size") - F.col("place") + 1) * 100 >= F.col("size") * percent).drop("met")
    rare = stored(rare, "rare-shingles")
    # One side leaves out each shingle's largest component, whose members need no comparison.
    main = rare.groupBy("shingle", "label").agg(F.count("*").alias("n")).groupBy("shingle") \
        .agg(F.max(F.struct("n", "label"))["label"].alias("main"), F.count("*").alias("labels")).where("labels > 1")
    others = rare.join(main.select("shingle", "main"), "shingle").where("label <> main").alias("x")
    needed = (F.col("x.size") + F.col("y.size")) * percent
    behind = [(F.col(f"{s}.size") - F.col(f"{s}.place") + 1) * (100 + percent) >= needed for s in "xy"]
    return others.join(
        rare.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.label") != F.col("y.label")) & behind[0] & behind[1]
    ).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document (doc_id, text).

    Documents link when their sets share ``percent`` % of their union or more;
    a component is named by its smallest doc_id, the document that is kept.
    """
    prints = stored(fingerprints(docs, percent), "fingerprints")
    key = ["set_1", "set_2", "n_shingles"]
    linked = prints.where("n_shingles > 0 and doc_id is not null")
    groups = linked.groupBy(*key).agg(F.min("doc_id").alias("node"), F.count("*").alias("rows"))
    groups = stored(groups, "set-groups")
    nodes = linked.join(groups.select(*key, F.col("node").alias("doc_id")), [*key, "doc_id"]) \
        .select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"), "bands")
    members = stored(band_members(nodes), "band-members")
    shared = members.groupBy("band").agg(F.count("*").alias("met")).where("met > 1")
    members = stored(members.join(shared, "band"), "band-members")
    # Documents that meet most others come first: copies of one original differ
    # more from each other than from the original.
    central = members.groupBy("node").agg((-F.sum("met")).alias("order"))
    members = stored(members.drop("met").join(central, "node"), "band-members")

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    sets = stored(full_sets(texts, members.select("node")), "shingle-sets")
    found = stored(similar_links(central_pairs(members, percent), sets, percent), "similar-pairs")
    pairs = rare_shingle_pairs(members, components(found), sets, percent)
    labels = components(found.unionByName(stored(similar_links(pairs, sets, percent), "similar-pairs")))

    roots = groups.select(*key, "node", "rows").join(labels, "node", "left")
    moved = roots.where("rows > 1 or root is not null").select(*key, F.coalesce("root", "node").alias("component_id"))
    return prints.drop("bands").join(moved, key, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id"))) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, the one with the smallest doc_id.

    Each row counts on its own, also where several share a doc_id or have none.
    """
    # Row ids are stored since they may differ each time they are computed.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row")), "numbered-documents")
    groups = near_duplicates(rows.select(F.col("id").alias("doc_id"), "row.text"), percent)
    members = groups.select(F.col("doc_id").alias("id"), "component_id").join(rows.select("id", "row.doc_id"), "id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "id"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.id")
    return rows.join(kept, "id", "left_semi").select("row.*")
