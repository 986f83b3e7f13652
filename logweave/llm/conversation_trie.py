"""Prefix trie of conversations: which openings are shared, by whom, and what caching them saves.

Each node is a distinct sequence of first turns.  A conversation is one byte
string, its path: a digest of 16 bytes per turn.  Byte order then groups
conversations by common openings, and a node is a prefix of its members' paths.

Splitters taken from the paths cut that order into shards of similar size.  Only
the splitters' own prefixes, the skeleton, can have members in several shards.
The splitters are broadcast; every shard finishes its other nodes alone, from
its sorted paths, and hands in partial sums for skeleton nodes, which are added
up afterwards.  Equal conversations travel as one path with a list of members,
so a frequent conversation costs little more than a rare one.

NULL roles and texts count as empty.  Turns with equal numbers are ordered by
digest.  Rows without a conv_id are left out; an empty table has no nodes.
"""

from __future__ import annotations

import bisect
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.storage import stored

STEP = 16  # bytes of a path per turn
# Splitters are chosen among a fixed number of paths, of which this many turns count.
# Both only place the cuts: all paths are counted, whole.
PATHS_PER_SHARD = 8
SPLITTER_TURNS = 256
SHARD_PATHS = 1 << 18
MAX_SHARDS = 1024
# Members of a path travel as lists of those ids that lie in one range of this width.
ID_RANGE = 1 << 16
# Children that wait in memory to learn their parent's smallest member; more look it up later.
WAITING = 10_000

ROWS = """
    conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint,
    saved_tokens bigint, ends_sha256 string, own_chars bigint, name binary, parent_name binary, is_partial boolean
"""
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def threads(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns) of rows (conv_id, turn, role, text), turns as (turn_id, n_chars) in order."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn_id = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", turn_id.alias("turn_id"), F.char_length(text).cast("bigint").alias("n_chars"))
    listed = F.sort_array(F.collect_list(F.struct("turn", "turn_id", "n_chars")))
    return turns.groupBy("conv_id").agg(F.transform(listed, lambda t: F.struct(t["turn_id"], t["n_chars"])).alias("turns"))


def common_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths share."""
    low, high = 0, min(len(a), len(b)) // STEP
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * STEP: middle * STEP] == b[low * STEP: middle * STEP]:
            low = middle
        else:
            high = middle - 1
    return low


def splitters(paths: DataFrame, shards: int) -> list[bytes]:
    """Cuts between ``shards`` parts of the order, each just long enough to tell its neighbours apart."""
    start = F.substring("path", 1, SPLITTER_TURNS * STEP).alias("start")
    some = paths.orderBy(F.xxhash64("path"), "path").limit(PATHS_PER_SHARD * shards).select(start).collect()
    some, cuts = sorted(bytes(r.start) for r in some), set()
    for i in range(1, shards):
        at = i * len(some) // shards
        if at and some[at] != some[at - 1]:
            cuts.add(some[at][: (common_turns(some[at - 1], some[at]) + 1) * STEP])
    return sorted(cuts)


def skeleton_depth(path: bytes, cuts: list[bytes]) -> int:
    """How deep the nodes of ``path`` belong to the skeleton, the proper prefixes of the cuts.

    The cuts next to ``path`` in order share most with it.
    """
    at = bisect.bisect_right(cuts, path)
    return max((min(common_turns(path, cut), len(cut) // STEP - 1) for cut in cuts[max(0, at - 1): at + 1]), default=0)


class Node:
    """An open node: sums over what its shard has shown of it so far."""

    __slots__ = ("chars", "shared", "members", "smallest", "children", "leaves", "saved", "ends", "name", "waiting")

    def __init__(self, chars: int, shared: bool):
        self.chars, self.shared, self.members, self.smallest, self.ends, self.name = chars, shared, 0, None, None, None
        self.children = self.leaves = self.saved = 0
        self.waiting: list[list] = []


def shard_nodes(rows: Iterator[tuple], cuts: list[bytes]) -> Iterator[list]:
    """Nodes (ROWS) of a shard's rows (path, chars, ids, n_ids, smallest), which come in order."""
    path, open_ = None, []

    def close(keep: int) -> Iterator[list]:
        while len(open_) > keep:
            node, depth = open_.pop(), len(open_)
            over = open_[-1] if open_ else None
            if node.shared:
                node.name = path[: depth * STEP]
            else:
                node.saved += (node.members - 1) * node.chars
                node.leaves = node.leaves or 1
            for row in node.waiting:
                row[2] = node.smallest
                yield row
            ends = node.ends.hexdigest() if node.ends else None
            row = [node.smallest, depth, None, node.members, node.children, node.leaves, node.saved, ends, node.chars, node.name, None, node.shared]
            if over is None:
                yield row
                continue
            over.members += node.members
            over.smallest = node.smallest if over.smallest is None else min(over.smallest, node.smallest)
            over.leaves += node.leaves
            over.saved += node.saved
            over.children += not node.shared
            if over.shared or len(over.waiting) >= WAITING:
                over.name = path[: (depth - 1) * STEP]
                row[10] = over.name
                yield row
            else:
                over.waiting.append(row)

    for next_path, chars, ids, n_ids, smallest in rows:
        if next_path != path:
            if path is not None:
                yield from close(common_turns(path, next_path) + 1)
            path, shared = next_path, skeleton_depth(next_path, cuts)
            for depth in range(len(open_), len(path) // STEP + 1):
                open_.append(Node(int(chars[depth - 1]) if depth else 0, depth <= shared))
            open_[-1].ends = hashlib.sha256()
        else:
            open_[-1].ends.update(b",")
        last = open_[-1]
        last.ends.update(ids.encode())
        last.members += n_ids
        last.smallest = smallest if last.smallest is None else min(last.smallest, smallest)
    if path is not None:
        yield from close(0)


def nodes(conversations: DataFrame) -> DataFrame:
    """All nodes of the trie over ``conversations`` (conv_id, turns), as ``threads`` returns them.

    A node's conv_id is its smallest member; n_leaves and saved_tokens sum over
    its subtree, itself included.  saved_tokens counts the code points of turns
    that a prefix cache need not read again.  ends_sha256 is the digest of the
    ascending ids, joined by commas, of conversations that end at the node.
    """
    path = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["turn_id"])), ""))
    members = conversations.select("conv_id", path.alias("path"), F.transform("turns", lambda t: t["n_chars"]).alias("chars"))
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    lists = stored(members.groupBy("path", F.floor(F.col("conv_id") / ID_RANGE).alias("id_range")).agg(
        F.first("chars").alias("chars"), ids.alias("ids"), F.count("*").alias("n_ids"), F.min("conv_id").alias("smallest")), "trie-paths")
    cuts = splitters(lists, max(8, min(MAX_SHARDS, lists.count() // SHARD_PATHS)))

    def shard(paths: pd.Series) -> pd.Series:
        return paths.map(lambda p: bisect.bisect_right(cuts, bytes(p))).astype("int32")

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((bytes(p), *rest) for batch in batches for p, *rest in batch.itertuples(index=False))
        columns, done = [c.split()[0] for c in ROWS.split(",")], []
        for row in shard_nodes(rows, cuts):
            done.append(row)
            if len(done) == WAITING:
                yield pd.DataFrame(done, columns=columns, dtype=object)
                done = []
        yield pd.DataFrame(done, columns=columns, dtype=object)

    in_order = lists.withColumn("shard", F.pandas_udf(shard, "int")("path")).repartition("shard").sortWithinPartitions("path", "id_range")
    found = stored(in_order.select("path", "chars", "ids", "n_ids", "smallest").mapInPandas(finish, ROWS), "trie-nodes")

    # Skeleton nodes: add up the shards' parts, then what skeleton nodes below them contribute.
    parts = found.where("is_partial").groupBy("name", "depth").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("ends_sha256").alias("ends_sha256"), F.max("own_chars").alias("own_chars"))
    parts = stored(parts, "trie-skeleton")
    above = F.explode(F.transform(F.sequence(F.lit(0).cast("bigint"), "depth"), lambda d: F.substring("name", F.lit(1), (d * STEP).cast("int"))))
    below = parts.select("depth", ((F.col("n_convs") - 1) * F.col("own_chars")).alias("saved"), above.alias("name")).groupBy("name").agg(
        F.sum("saved").alias("saved"), F.count_if(F.col("depth") == F.octet_length("name") / STEP + 1).alias("children"))
    whole = parts.join(below, "name").select(
        "conv_id", "depth", F.lit(None).cast("bigint").alias("parent_conv_id"), "n_convs", (F.col("n_children") + F.col("children")).alias("n_children"),
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), (F.col("saved_tokens") + F.col("saved")).alias("saved_tokens"), "ends_sha256",
        "name", F.when(F.col("depth") > 0, F.substring("name", F.lit(1), (F.octet_length("name") - STEP))).alias("parent_name"))

    local = found.where("not is_partial").select(whole.columns)
    named = whole.union(local.where("name is not null")).select(F.col("name").alias("parent_name"), F.col("conv_id").alias("parent"))
    settled = local.where("parent_name is null").union(whole.where("parent_name is null"))
    looked_up = local.union(whole).where("parent_name is not null").join(named, "parent_name").withColumn("parent_conv_id", F.col("parent"))
    no_ends = F.lit(hashlib.sha256().hexdigest())
    return settled.select(COLUMNS).union(looked_up.select(COLUMNS)).withColumn("ends_sha256", F.coalesce("ends_sha256", no_ends))
