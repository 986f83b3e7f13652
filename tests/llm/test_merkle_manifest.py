"""Merkle manifest against one built node by node in plain Python."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

from logweave.llm import queries

DOC = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text) -> str:
    values = [row[0], row[3], row[2], row[4], text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def proofs(leaves: list[str]) -> tuple[str, list[list[tuple[list[str], int]]]]:
    """The top digest, and for each leaf the (run, own slot) pairs on its way up."""
    ways, nodes, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for way, i in zip(ways, at):
            way.append((runs[i // 8], i % 8))
        nodes, at = [digest(*r) for r in runs], [i // 8 for i in at]
    return nodes[0], ways


def expected(rows) -> set[tuple]:
    parts = {}
    for row in rows:
        parts.setdefault(row[2], []).append(row)
    langs = sorted(parts, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = []
    for lang in langs:
        docs = sorted(parts[lang], key=lambda r: r[0])
        trees.append((docs, *proofs([leaf_of(r, r[1]) for r in docs])))
    root, tops = proofs([subroot for _, subroot, _ in trees])
    out = set()
    for (docs, subroot, ways), top in zip(trees, tops):
        for row, way in zip(docs, ways):
            text = row[1]
            if text is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded, siblings = leaf_of(row, text), []
            for run, slot in way + top:
                siblings += run[:slot] + run[slot + 1:]
                folded = digest(*run[:slot], folded, *run[slot + 1:])
            out.add((row[0], leaf_of(row, row[1]), subroot, root, digest(*siblings), folded, folded == root))
    return out


def table(spark, tmp_path, rows) -> str:
    spark.createDataFrame(rows, DOC).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("n, langs", [(700, ["en"] * 20 + ["fr", None, "Éo", "de", "", "a", "b", "c", "d"]), (9, ["en"]), (1, ["en"]), (2, ["en", None])])
def test_manifest_matches_plain_python(spark, tmp_path, n, langs):
    rng = random.Random(n)
    rows = [(i * 7 - 50, rng.choice([None, "", "plain", "With Capitals É", "x" * 3000]), langs[i % len(langs)], rng.choice(["s", None]), rng.choice([i, None]))
            for i in range(n)]
    rows += [(9_000, "Lone", "only one", "s", 4)] if n > 100 else []
    got = queries.document_manifest(spark, table(spark, tmp_path, rows))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(rows) and set(got) == expected(rows)


def test_manifest_of_an_empty_table(spark, tmp_path):
    assert queries.document_manifest(spark, table(spark, tmp_path, [])).collect() == []


def test_manifest_keeps_repeated_rows_and_missing_ids(spark, tmp_path):
    rows = [(1, "A", "en", "s", 1)] * 3 + [(None, "B", None, None, None)] * 2
    got = queries.document_manifest(spark, table(spark, tmp_path, rows)).collect()
    assert len(got) == 5 and len({r.root for r in got}) == 1 and all(r.verified for r in got if r.doc_id is None)
