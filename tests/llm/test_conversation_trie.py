"""Conversation trie against nodes counted one by one.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logweave.llm import conversation_trie

TURNS = "conv_id long, turn int, role string, text string"


def expected(rows, silent=()) -> list[tuple]:
    """All nodes of turn rows (conv_id, turn, role, text) and of conversations without turns."""
    convs = {c: [] for c in silent}
    for c, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        convs.setdefault(c, []).append((role or "", text or ""))
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = sum(saved[k] for k in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(convs[c]) == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                    leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up(rng: random.Random, n: int) -> list[tuple]:
    """Threads that branch off each other, with many equal ones and a few long ones."""
    texts, rows, threads = ["yes", "no", "", None, "é" * 5, "why?"], [], [[]]
    for c in range(n):
        base = rng.choice(threads[-40:] + threads[:3])
        thread = base[: rng.randrange(len(base) + 1)] + [(rng.choice(["user", "assistant", None]), rng.choice(texts)) for _ in range(rng.randrange(5))]
        thread = threads[1] if c % 3 == 0 and len(threads) > 1 else thread or [("user", "hello")]
        thread += [("user", "and then?")] * 300 if c == n // 2 else []
        threads.append(thread)
        rows += [(c * 977, i if i else None, *turn) for i, turn in enumerate(thread)]
    return rows


@pytest.mark.parametrize("waiting", [10_000, 2])
def test_trie_matches_counting(spark, monkeypatch, waiting):
    monkeypatch.setattr(conversation_trie, "WAITING", waiting)
    rows = made_up(random.Random(8), 600)
    found = conversation_trie.nodes(conversation_trie.threads(spark.createDataFrame(rows, TURNS).repartition(5)))
    assert found.columns == conversation_trie.COLUMNS
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(rows)


def test_shards_agree_on_every_cut():
    """Cutting anywhere, into any number of shards, loses and doubles no node."""
    paths = sorted({bytes(random.Random(i).choices(b"ab", k=i % 7)) for i in range(60)})
    paths = [b"".join(bytes([c]) * 16 for c in p) for p in paths]
    for cuts in ([], [paths[20]], [paths[5], paths[6], paths[30]], paths[1:]):
        shards = defaultdict(list)
        for i, p in enumerate(paths):
            shards[sum(cut <= p for cut in cuts)].append((p, [1] * (len(p) // 16), str(i), 1, i))
        rows = [row for shard in shards.values() for row in conversation_trie.shard_nodes(iter(shard), cuts)]
        whole = {r[9] for r in rows if r[11]}
        assert len(whole) + sum(not r[11] for r in rows) == len({p[:d] for p in paths for d in range(0, len(p) + 1, 16)})


def test_silent_conversations_and_empty_tables(spark):
    rows = [(3, 0, "user", "hi"), (5, 0, "user", "hi"), (None, 0, "user", "lost")]
    threads = conversation_trie.threads(spark.createDataFrame(rows, TURNS))
    silent = threads.select((F.col("conv_id") + 7).alias("conv_id"), F.slice("turns", 1, 0).alias("turns"))
    both = conversation_trie.nodes(threads.union(silent)).collect()
    assert sorted((tuple(r) for r in both), key=str) == expected(rows[:2], silent=[10, 12])
    assert [tuple(r)[:7] for r in conversation_trie.nodes(silent).collect()] == [(10, 0, None, 2, 0, 1, 0)]
    assert conversation_trie.nodes(threads.limit(0)).collect() == []
