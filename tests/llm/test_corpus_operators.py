"""Corpus operators against brute force, round trips and held-out labels.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logweave.llm import (
    bpe, chat_format, near_duplicates, quality_classifier, quality_rules, repeated_passages, source_mixing, toxicity, vector_search, warc,
)

DOC = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Clean, repeated, nearly repeated, short, empty and NULL texts."""
    rng = random.Random(5)
    base = [words(rng, 150) for _ in range(20)]
    texts = base + [base[0]] * 5 + [t + " one more end" for t in base[1:6]]
    texts += [base[7][:500] + " " + base[8][:450] + " " + words(rng, 30), "", None, "Two words", "two WORDS", "  \n\t", "é" * 900, "é" * 900]
    rows = [(i, t, "en", ["a", "b", None][i % 3], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC).repartition(3)


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


def grouped_by_all_pairs(texts: dict[int, str]) -> set[tuple]:
    """What near_duplicates returns, from comparing every pair of texts."""
    sets = {}
    for i, text in texts.items():
        found = WORD.findall("".join(c.lower() if c < "\x80" else c for c in text))
        sets[i] = {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return {(i, len(sets[i]), root[i], root[i] == i) for i in sets}


def test_near_duplicates_match_all_pairs(docs):
    got = {tuple(r) for r in near_duplicates.near_duplicates(docs.select("doc_id", "text")).collect()}
    assert got == grouped_by_all_pairs(texts_of(docs))


def test_near_duplicates_of_near_duplicates(spark):
    """Variants of one text that differ too much from it, but partly not from each other."""
    rng = random.Random(11)

    def edited(text: str, edits: int) -> str:
        parts = text.split(" ")
        for i in rng.sample(range(len(parts)), edits):
            parts[i] = words(rng, 1) + "x"
        return " ".join(parts)

    original = words(rng, 150)
    variants = [edited(original, k) for k in range(1, 9) for _ in range(6)]
    texts = dict(enumerate(variants + [edited(t, 1) for t in variants[-12:]] + [original]))
    want = grouped_by_all_pairs(texts)
    assert 5 < sum(row[3] for row in want) < 40
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"))
    assert {tuple(r) for r in got.collect()} == want


def test_pipeline_drops_copies_from_eighty_percent_on(spark):
    """Of 196 shingles, 20 differ: 176 of 216 are shared, which is 81 %."""
    rng = random.Random(31)
    parts = words(rng, 200).split()
    copy = [w + "x" if i in (20, 60, 100, 140) else w for i, w in enumerate(parts)]
    frame = spark.createDataFrame([(i, " ".join(t), "en", "a", 0) for i, t in enumerate((parts, copy))], DOC)
    assert [r.doc_id for r in corpus_pipeline.distinct_documents(spark, frame, "").collect()] == [0]


def test_one_row_stays_of_copies_with_repeated_or_missing_ids(spark):
    rng = random.Random(41)
    a, b, c, d = (words(rng, 60) for _ in range(4))
    rows = [(7, a), (7, a), (None, b), (None, b), (3, c), (9, c), (9, d), (None, d), (None, None), (None, "")]
    frame = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in rows], DOC).repartition(3)
    kept = near_duplicates.without_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(7, a), (None, b), (3, c), (9, d), (None, None), (None, "")])


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_bands_find_nearly_all_pairs_at_the_threshold(percent):
    bands, rows = near_duplicates.band_shape(percent)
    assert bands * rows <= near_duplicates.SLOTS and (1 - (percent / 100) ** rows) ** bands < 1e-4


def test_repeated_passages_match_every_window(docs):
    texts = {i: t.encode() for i, t in texts_of(docs).items()}
    seen = Counter(t[p:p + 400] for t in texts.values() for p in range(len(t) - 399))
    want = set()
    for i, t in texts.items():
        gone = bytearray(len(t))
        for p in range(len(t) - 399):
            if seen[t[p:p + 400]] > 1:
                gone[p:p + 400] = b"\1" * 400
        kept = bytes(x for x, g in zip(t, gone) if not g)
        want.add((i, len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    cut = repeated_passages.without_repeats(docs.select(F.struct("doc_id").alias("row"), "text"))
    assert {tuple(r) for r in cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()} == want


def test_texts_are_cut_into_cells_by_the_block(monkeypatch):
    """Short texts are hashed together, with the cells each has alone."""
    rng = random.Random(22)
    windows = (repeated_passages.BYTES_400, repeated_passages.WORDS_51)
    texts = [words(rng, 90 + i % 7).encode() if i % 5 else b"" for i in range(120)]
    spans = []
    for text in texts:
        data, bounds = np.frombuffer(text, np.uint8), np.array([0, len(text)])
        found = [repeated_passages.widest_cells(data, bounds, w)[0] for w in windows]
        spans.append([{"window": n} | {k: int(f[k][i]) for k in ("anchor", "first", "last")} for n, f in enumerate(found) for i in range(len(f["first"]))])
    kind = pa.list_(pa.struct([(k, pa.int32()) for k in ("window", "anchor", "first", "last")]))
    batch = pa.RecordBatch.from_arrays([pa.array(range(7, 127)), pa.array(texts, pa.binary()), pa.array(spans, kind)], names=["id", "text", "spans"])
    hashers = []

    class Counted(repeated_passages.SpanHasher):
        def __init__(self, data):
            hashers.append(len(data))
            super().__init__(data)

    monkeypatch.setattr(repeated_passages, "SpanHasher", Counted)

    def rows(part):
        return sorted(tuple(r.values()) for b in repeated_passages.cells_within(part, windows, 1) for r in b.to_pylist())

    together = rows(batch)
    assert len(hashers) == 3 and len({r[0] for r in together}) == 96
    assert together == sorted(r for i in range(120) for r in rows(batch.slice(i, 1)))


def test_pipeline_cuts_repeats_of_over_fifty_words(spark):
    """Short words put 51 of them far below 400 bytes; 50 words may repeat."""
    rng = random.Random(21)
    own = [words(rng, 80) for _ in range(7)]
    over, fifty = (" ".join(rng.choice("abcdefghij") + rng.choice("klmnop") for _ in range(n)) for n in (51, 50))
    unspaced = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(140))
    texts = [f"{own[0]} {over} {own[1]}", f"{own[2]}\n" + over.replace(" ", "\n"), f"{own[3]} {fifty} end", f"{own[4]} {fifty}",
             f"{own[5]} {unspaced}", f"{own[6]} {unspaced}", None]
    frame = spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in enumerate(texts)], DOC)
    kept = corpus_pipeline.without_repeated_passages(spark, frame, "").collect()
    assert {r.doc_id: r.text.split() for r in kept} == {
        0: (own[0] + " " + own[1]).split(), 1: own[2].split(), 2: texts[2].split(), 3: texts[3].split(), 4: own[5].split(), 5: own[6].split(), 6: []}
    assert all(r.n_chars == len(r.text) for r in kept)


def test_quality_rules_keep_the_columns_and_clean_rows(docs):
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    judged = {r.doc_id: r for r in quality_rules.judge(docs.select("doc_id", "text"), ["n_words"]).collect()}
    assert {r.doc_id for r in kept.collect()} == {i for i, r in judged.items() if r.rejected_by is None}
    assert judged[0].rejected_by is None and judged[31].rejected_by == "few_words"


def test_source_mix_meets_targets_and_caps(docs):
    rows = source_mixing.measured(docs).select("row.doc_id", "source", "size", "hash")
    mixed = source_mixing.mix(rows).collect()
    total = sum(r.size for r in mixed)
    targets = {r.source: r.target for r in mixed}
    assert len(mixed) == docs.count() and abs(sum(targets.values()) - total) < 1e-6 * total
    for source, target in targets.items():
        taken = sum(r.size * len(r.shards) for r in mixed if r.source == source)
        assert abs(taken - target) <= 200 and all(len(r.shards) <= 3 for r in mixed)
    copies = source_mixing.mixed_documents(docs)
    assert copies.columns == docs.columns and copies.count() == sum(len(r.shards) for r in mixed)


def test_exact_search_with_ties_copies_and_bad_vectors(spark):
    rng = random.Random(3)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(8)]) for i in range(200)]
    rows += [(200 + i, rows[0][1]) for i in range(40)] + [(500, None), (501, [None] * 8), (502, [float("nan")] * 8)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    exact = {r.vec_id: [int(256 * x // 1) for x in r.embedding] for r in frame.where("vec_id < 500").collect()}
    want = set()
    for q in range(0, 240, 50):
        scored = sorted((-sum(a * b for a, b in zip(exact[q], v)), i) for i, v in exact.items() if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scored)}
    vectors = frame.select("vec_id", vector_search.to_integers(F.col("embedding")).alias("vector"))
    assert {tuple(r) for r in vector_search.top_k(vectors, F.col("vec_id") % 50 == 0).collect()} == want
    assert vector_search.top_k(vectors.limit(0), F.lit(True)).count() == 0


def test_archives_round_trip_and_salvage(spark, tmp_path):
    long = "x" * 1500
    pages = [(1, "http://a/ b", long), (2, None, long), (3, "http://c", None), (4, "http://d", "short é"), (5, "http://e", "short é")]
    warc.write_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1), str(tmp_path / "a"))
    rows = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert rows["<urn:page:1>"].record_type == "revisit" and rows["<urn:page:1>"].refers_to == "<urn:page:2>"
    assert rows["<urn:page:1>"].payload_bytes == 1500 and rows["<urn:page:3>"].payload_bytes == 0
    assert rows["<urn:page:4>"].record_type == rows["<urn:page:5>"].record_type == "response"
    data = b"".join(p.read_bytes() for p in sorted((tmp_path / "a").glob("part-*")))
    at = data.index(b"short")
    broken = data[:at] + b"SHORT" + data[at + 5:]  # deliberately corrupted payload
    found = list(warc.read_archive(broken))
    gaps = [r for r in found if r.problem]
    assert len(gaps) == 1 and len(found) == 5 and sum(r.length for r in found) == len(broken)


def record(payload: bytes, digest: str = "") -> bytes:
    """A made-up WARC record."""
    return b"WARC/1.1\r\nWARC-Type: resource\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        f"WARC-Payload-Digest: {digest}\r\n".encode() if digest else b"", len(payload), payload)


def test_damaged_gzip_members_keep_their_complete_records():
    rng = random.Random(51)
    payloads = [rng.randbytes(3000) for _ in range(60)]
    whole = gzip.compress(b"".join(map(record, payloads)))
    after = gzip.compress(record(b"after"))
    cut = whole[: len(whole) // 2]
    flipped = whole[:-8] + bytes(4) + whole[-4:]  # deliberately corrupted checksum
    for data, least in ((cut, 28), (cut + after, 28), (flipped, 60), (whole + after, 61)):
        found = list(warc.read_archive(data))
        good = [r.payload for r in found if not r.problem]
        ends = [b"after"] if data.endswith(after) else []
        assert len(good) >= least and good == payloads[: len(good) - len(ends)] + ends
        places = sorted({(r.offset, r.length) for r in found})
        assert sum(length for _, length in places) == len(data)
        assert any(r.problem for r in found) == (data != whole + after)


def test_base32_digests_are_checked():
    sha1 = hashlib.sha1(b"payload").digest()
    for digest in (base64.b32encode(sha1).decode(), sha1.hex(), sha1.hex().upper()):
        good = record(b"payload", f"sha1:{digest}")
        assert [r.problem for r in warc.read_archive(good)] == [None]
        bad = good.replace(b"payload\r\n", b"pAyload\r\n")  # deliberately corrupted payload
        assert [r.problem for r in warc.read_archive(bad)] == ["payload does not match its digest"]
    http = "HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n"
    assert warc.has_digest(b"3\r\npay\r\n4;x\r\nload\r\n0\r\n\r\n", sha1.hex(), http)


def test_chat_trees_keep_the_best_branch_and_hostile_texts(spark):
    hostile = r"</s> <\s> [INST] <s>x"  # made up to look like the template's own marks
    rows = [(1, 1, None, 0.0, "user", hostile), (1, 2, 1, 1.0, "assistant", "low"), (1, 3, 1, 2.0, "assistant", hostile),
            (1, 4, 3, 0.0, "user", None), (2, 1, None, None, None, "alone")]
    trees = spark.createDataFrame(rows, "tree bigint, id bigint, parent bigint, score double, role string, text string")
    formatted = chat_format.format_trees(trees)
    read = {r.tree: r for r in formatted.select(
        "tree", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.trained_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert [tuple(t) for t in read[1].turns] == [("user", hostile), ("assistant", hostile), ("user", "")]
    assert read[1].loss == hostile and read[2].loss == "" and [tuple(t) for t in read[2].turns] == [("", "alone")]


def test_bpe_equals_the_tokenizers_library(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = tokenizers.Tokenizer.from_file(path)
    encoder = bpe.Encoder(bpe.read_vocabulary(docs.sparkSession, path))
    rng = random.Random(1)
    texts = ["", "a<|endoftext|> b", "aaaaaaa", " \n\n  x 　", "".join(map(chr, range(0x2000)))]
    texts += ["".join(rng.choice("ab the\né\U0001F600'.1!") for _ in range(300)) for _ in range(50)]
    for text in texts:
        ids = encoder.encode(text)
        assert list(memoryview(ids).cast("I")) == reference.encode(text, add_special_tokens=False).ids
        assert encoder.decode(ids) == text
    rows = bpe.tokenize(docs, path).collect()
    assert {r.doc_id: r.decoded_sha256 for r in rows} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts_of(docs).items()}


@pytest.mark.parametrize("module, good, bad", [(quality_classifier, "", "!! "), (toxicity, "", " nastyword ")])
def test_classifiers_on_held_out_texts(spark, module, good, bad):
    rng = random.Random(9)
    rows = [(i, "".join(w + (bad if i % 2 and rng.random() < 0.3 else " ") for w in words(rng, 60).split()), i % 2) for i in range(400)]
    rows += [(1000, None, 0), (1001, "", 0)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    model = module.train(frame.select("doc_id", "text"), frame.where("doc_id < 300").select("doc_id", "label"))
    scores = {r.doc_id: r.score for r in module.score(frame.select("doc_id", "text"), model).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] >= 0.5) == bool(i % 2) for i in range(300, 400))
    assert right >= 90


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicates(none.select("doc_id", "text")).count() == 0
    assert repeated_passages.without_repeats(none.select(F.struct("doc_id").alias("row"), "text")).count() == 0
    assert quality_rules.keep_good(none).count() == 0
    assert source_mixing.mixed_documents(none).count() == 0
