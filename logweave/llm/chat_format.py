"""Format reply trees as training conversations with a loss mask.

Messages point to the message they answer.  Iterative self-joins double the
known distance to an ancestor, which gives every message the score of its path
in a logarithmic number of rounds; the best leaves of each tree are kept and
their paths listed by the same jumps.  Each chosen path becomes one string:

    <s>role\\ntext</s><s>role\\ntext</s>...

Control strings inside a text get a backslash after their first character (one
more if they have some), so the original texts can be read back.  ``loss_spans``
marks the assistant texts by position and length in code points.

A NULL role or text counts as empty.  A message whose parent is missing starts a
path; messages whose parents run in a circle belong to none.  Repeated messages
of a thread are all kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from logweave.llm.storage import stored

CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
ESCAPED = r"([<\[])(\\*)\\(/?(?:s>|INST\]))"
TURN = r"(?s)<s>([^\n]*)\n(.*?)</s>"


def escape(text: Column) -> Column:
    """``text`` without strings that could be read as control strings."""
    return F.regexp_replace(text, F.lit(CONTROL), F.lit(r"$1$2\\$3"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, F.lit(ESCAPED), F.lit("$1$2$3"))


def threads_as_trees(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) as trees in which each turn answers the one before.

    Equal or missing turn numbers are ordered by role and text; NULL turns come last.
    """
    order = W.partitionBy("conv_id").orderBy(
        F.col("turn").asc_nulls_last(), F.col("role").asc_nulls_last(), F.col("text").asc_nulls_last())
    position = F.row_number().over(order).cast("long")
    return turns.select(F.col("conv_id").alias("tree"), position.alias("id"), "role", "text").select(
        "tree", "id", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text")


def match(left: str, right: str, at: str) -> Column:
    """Join condition: the message ``left.at`` of a tree is ``right.id``; trees may be NULL."""
    return F.col(f"{left}.tree").eqNullSafe(F.col(f"{right}.tree")) & (F.col(f"{left}.{at}") == F.col(f"{right}.id"))


def chosen_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Rows (tree, leaf, id, up) of the ``branches`` best root-to-leaf paths per tree.

    ``up`` is the number of replies from the message down to the leaf.  A path
    scores the sum of its messages; ties go to the smaller leaf id.
    """
    nodes = messages.select("tree", "id", "parent", "score")
    known = nodes.alias("n").join(nodes.alias("p"), match("n", "p", "parent"), "left")
    jump = stored(known.select(
        "n.tree", "n.id", F.col("p.id").alias("above"), F.coalesce("n.score", F.lit(0.0)).alias("score")), "reply-jumps")
    has_reply = jump.where("above is not null").select("tree", F.col("above").alias("id")).distinct()
    leaves = jump.alias("n").join(has_reply.alias("r"), match("n", "r", "id"), "left_anti").select("n.tree", "n.id")
    jumps, rounds = [], max(1, jump.count()).bit_length()
    while len(jumps) <= rounds and not jump.where("above is not null").isEmpty():
        jumps.append(jump)
        doubled = jump.alias("n").join(jump.alias("p"), match("n", "p", "above"), "left")
        jump = stored(doubled.select(
            "n.tree", "n.id", "p.above", (F.col("n.score") + F.coalesce("p.score", F.lit(0.0))).alias("score")), "reply-jumps")
    rank = F.row_number().over(W.partitionBy("tree").orderBy(F.col("score").desc(), "id"))
    ends = leaves.alias("n").join(jump.alias("r"), match("n", "r", "id")).where("r.above is null").select("r.tree", "r.id", "r.score")
    paths = ends.withColumn("rank", rank).where(F.col("rank") <= branches) \
        .select("tree", F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("up"))
    for power in reversed(range(len(jumps))):
        both = F.array(
            F.struct(F.col("n.id").alias("id"), F.col("n.up").alias("up")),
            F.struct(F.col("j.above").alias("id"), (F.col("n.up") + (1 << power)).alias("up")))
        paths = paths.alias("n").join(jumps[power].alias("j"), match("n", "j", "id")) \
            .select("n.tree", "n.leaf", F.explode(both).alias("at")).where("at.id is not null").select("tree", "leaf", "at.*")
    return paths


def format_trees(messages: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """One row (tree, leaf, formatted, loss_spans) per chosen path.

    ``messages`` has (tree, id, parent, score, role, text); ids are unique in a tree.
    """
    messages = stored(messages.select("tree", "id", "parent", "score", "role", "text"), "reply-messages")
    turn = F.struct(
        (-F.col("up")).alias("order"),
        F.concat(F.lit("<s>"), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n")).alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"),
        F.coalesce(F.col("role") == trained_role, F.lit(False)).alias("trained"))
    turns = chosen_paths(messages, branches).alias("n").join(messages.alias("m"), match("n", "m", "id")) \
        .select("n.tree", "n.leaf", turn.alias("turn")) \
        .groupBy("tree", "leaf").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    start = F.struct(
        F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))

    def mark(acc: Column, turn: Column) -> Column:
        head, body = F.length(turn["head"]), F.length(turn["body"])
        span = F.struct((acc["at"] + head).cast("long").alias("start"), body.cast("long").alias("length"))
        return F.struct(
            (acc["at"] + head + body + 4).cast("long").alias("at"),
            F.when(turn["trained"], F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"))

    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit("</s>"))), "")
    return turns.select(
        "tree", "leaf", text.alias("formatted"), F.aggregate("turns", start, mark, lambda acc: acc["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as array<struct<role,text>>."""
    roles = F.regexp_extract_all(formatted, F.lit(TURN), F.lit(1))
    texts = F.regexp_extract_all(formatted, F.lit(TURN), F.lit(2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(F.url_decode(r).alias("role"), unescape(t).alias("text")))


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def digests(conversations: DataFrame) -> DataFrame:
    """Counts and digests read back from formatted conversations, one row each."""
    read = conversations.select(
        F.col("tree").alias("conv_id"), F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
