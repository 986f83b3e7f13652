"""Whole-table results against brute force over the same rows, and tables with odd shapes."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logweave.llm import bpe, near_duplicates, quality_rules, queries, source_mixing, warc
from logweave.llm.storage import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(params=["small_tables", "odd_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def measures_of(text: str) -> tuple:
    """Words, their characters, symbols, repeated lines and words in repeated windows."""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_quality_measures_match_python(spark, tables):
    got = queries.document_quality_rules(spark, tables).collect()
    want = Counter((r.doc_id, *measures_of(r.text or "")) for r in read_table(spark, tables, "documents").select("doc_id", "text").collect())
    assert Counter(tuple(r)[:6] for r in got) == want
    for row in got:
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
        assert row.kept == (row.rejected_by is None)
    again = queries.document_quality_rules(spark, tables).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))


def test_texts_without_repeats_are_returned(spark, tmp_path):
    """A passage of 400 bytes goes from both documents, one of 399 stays; all texts are made up for the test."""
    rng = random.Random(51)
    own = ["".join(rng.choices("abcdefgh ", k=500)) for _ in range(4)]
    long, short = ("".join(rng.choices("ijklmnop ", k=n)) for n in (400, 399))
    texts = {0: f"{own[0]}1{long}2{own[1]}", 1: f"3{long}4", 2: f"{own[2]}5{short}6", 3: f"7{short}8{own[3]}", 4: "", 5: None}
    spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in queries.documents_without_repeats(spark, str(tmp_path)).collect()}
    assert {i: r.text for i, r in got.items()} == {0: f"{own[0]}12{own[1]}", 1: "34", 2: texts[2], 3: texts[3], 4: "", 5: ""}
    for row in got.values():
        assert row.n_bytes - row.n_removed == len(row.text)
        assert row.kept_sha256 == hashlib.sha256(row.text.encode()).hexdigest()


def test_source_targets_match_python(spark, tables):
    docs = read_table(spark, tables, "documents").select("doc_id", "source", "text").collect()
    sizes: dict = {}
    for row in docs:
        sizes[row.source] = sizes.get(row.source, 0) + len(WORD.findall(row.text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    free, left, target = set(order), float(sum(sizes.values())), {}
    while free:
        share = left / sum(weights[s] for s in free)
        over = {s for s in free if weights[s] * share > 3 * sizes[s]}
        if not over:
            target |= {s: weights[s] * share for s in free}
            break
        target |= {s: 3.0 * sizes[s] for s in over}
        left -= sum(3 * sizes[s] for s in over)
        free -= over
    got = queries.document_mix(spark, tables).collect()
    source = {r.doc_id: r.source for r in docs}
    taken = Counter()
    for row in got:
        name = source[row.doc_id]
        assert row.source_size == sizes[name] and row.target == pytest.approx(target[name])
        assert row.taken <= 3 * row.size
        taken[name] += row.taken
    assert len(got) == len(docs)
    longest = max(row.size for row in got)
    assert all(abs(taken[s] - target[s]) <= longest for s in order)


def test_archived_pages_match_python(spark, tables):
    pages = [(r.page_id, (r.html or "").encode()) for r in read_table(spark, tables, "pages").collect()]
    largest: dict = {}
    for page_id, payload in pages:
        largest[payload] = max(page_id, largest.get(payload, page_id))
    want = Counter()
    for page_id, payload in pages:
        revisit = len(payload) >= 1000 and largest[payload] != page_id
        want[page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response",
             largest[payload] if revisit else None] += 1
    assert Counter(map(tuple, queries.archived_pages(spark, tables).collect())) == want


def test_archives_hold_a_bounded_number_of_bytes(spark, tmp_path):
    """Long pages fill a file sooner than short ones."""
    long = spark.range(40).select(F.col("id").alias("page_id"), F.lit("http://long").alias("url"),
                                  F.concat(F.col("id").cast("string"), F.expr("repeat('x', 300000)")).alias("html"))
    short = spark.range(100, 140).select(F.col("id"), F.lit("http://short"), F.col("id").cast("string"))
    path = str(tmp_path / "archives")
    warc.write_pages(long.union(short).coalesce(1), path, file_bytes=4_000_000)
    files = [p.stat().st_size for p in (tmp_path / "archives").rglob("part-*")]
    assert max(files) <= 4_100_000 and sum(files) > 12_000_000 and len(files) < 12
    assert warc.read_archives(spark, path).where("problem is null").select("record_id").distinct().count() == 80


def test_extra_columns_of_any_type_and_name(spark):
    """Columns named like internal ones, a map, and a name with a dot come through unchanged."""
    text = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame(
        [(1, text, "a", {"k": 1}, "x", 5, "r"), (2, None, None, None, None, None, None)],
        "doc_id bigint, text string, source string, tags map<string,int>, _text string, n_words int, `row.id` string")
    kept = [quality_rules.keep_good(docs), near_duplicates.without_near_duplicates(docs), source_mixing.mixed_documents(docs)]
    for result in kept:
        assert result.columns == docs.columns
        assert {(r.doc_id, r["_text"], r.n_words, r["row.id"]) for r in result.collect()} >= {(1, "x", 5, "r")}
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = {r.doc_id: r for r in bpe.tokenize(docs, path).collect()}
    assert encoded[1].tags == {"k": 1} and encoded[1]["_text"] == "x" and encoded[2].n_tokens == 0
    assert bpe.tokenize(docs.limit(0), path).count() == 0
