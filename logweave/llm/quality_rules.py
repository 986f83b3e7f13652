"""Rule-based quality filter: a short-circuit cascade ordered by measured worth.

Every rule rejects a text by one condition on its measures.  The cascade first
estimates each rule's cost and counts its rejections on a bounded sample, then
tests the rules in order of rejections per cost, so most bad texts leave before a
costly rule runs.  The order changes only the cost: a text is kept if no rule
rejects it.  Costs count the characters and words that a rule's measures pass over
rather than seconds, so every run over the same files finds the same order.

A NULL text has no words.  All measures cover the whole text; repeated word
windows are told apart exactly for texts of up to 16 million words.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
CAPITAL = r"\p{Lu}"

# A window's low bits hold its position, the rest the high bits of its hash.
POSITION_MASK = (1 << 24) - 1

# What a measure costs: how often it passes over every character and every word,
# in units of one search for words.
COSTS = {
    "n_words": (1.0, 0.0), "word_chars": (1.5, 0.0), "n_symbols": (0.5, 0.0), "n_capitals": (1.0, 0.0),
    "n_lines": (0.5, 0.0), "n_dup_lines": (1.0, 0.0), "n_repeat_words": (1.5, 12.0),
}


@dataclass(frozen=True)
class Rule:
    """Rejects the texts for which ``rejects``, called with the columns of ``measures``, is true."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., Column]


def default_rules() -> list[Rule]:
    """Length, repetition, symbols, repeated lines, capitals and word length."""
    return [
        Rule("few_words", ("n_words",), lambda words: words < 50),
        Rule("repeated_words", ("n_words", "n_repeat_words"), lambda words, repeated: repeated * 100 > words * 50),
        Rule("symbols", ("n_words", "n_symbols"), lambda words, symbols: symbols * 10 > words),
        Rule("repeated_lines", ("n_lines", "n_dup_lines"), lambda lines, repeated: repeated * 100 > lines * 30),
        Rule("capitals", ("word_chars", "n_capitals"), lambda chars, capitals: capitals * 100 > chars * 50),
        Rule("word_length", ("n_words", "word_chars"), lambda words, chars: (chars < words * 2) | (chars > words * 15)),
    ]


def direct_measures(text: str = "text") -> dict[str, Column]:
    """The measures that one expression over the text can state: all but ``n_repeat_words``."""
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    return {
        "n_words": F.regexp_count(body, F.lit(WORD)).cast("long"),
        "word_chars": F.length(F.regexp_replace(body, SPACE, "")).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(F.transform(lines, lambda x: F.xxhash64(x))))).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOL)).cast("long"),
        "n_capitals": F.regexp_count(body, F.lit(CAPITAL)).cast("long"),
    }


def with_measures(docs: DataFrame, measures: Sequence[str], text: str = "text") -> DataFrame:
    """``docs`` with the named measures of the text column as extra columns.

    Intermediate arrays live in columns of their own, because a lambda would
    otherwise compute them again for every element.
    """
    wanted = set(measures)
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    keep = [F.col(f"`{c}`") for c in docs.columns if c not in wanted]
    simple = direct_measures(text)
    if "n_repeat_words" not in wanted:
        return docs.select(*keep, *(simple[m].alias(m) for m in measures))

    simple = {m: simple[m] for m in measures if m in simple and m not in ("n_words", "word_chars")}
    split = docs.select(
        *keep, *(simple[m].alias(m) for m in measures if m in simple),
        F.array_remove(F.split(body, SPACE), "").alias("_words"),
    )
    kept = [F.col(f"`{c}`") for c in split.columns if c != "_words"]
    words = F.col("_words")
    last = F.size(words) - 3
    windows = F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )).otherwise(F.array().cast("array<bigint>"))
    hashed = split.select(
        *kept, F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"), windows.alias("_windows"),
    )
    kept += [F.col("n_words"), F.col("word_chars")]
    hashes = F.col("_windows")
    packed = F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes),
        F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(~POSITION_MASK)).bitwiseOR(i.cast("long")))),
    ).otherwise(F.array().cast("array<bigint>"))
    ordered = hashed.select(*kept, hashes, packed.alias("_ordered"))
    order = F.col("_ordered")

    def position(x: Column) -> Column:
        return x.bitwiseAND(F.lit(POSITION_MASK))

    def same(x: Column, y: Column) -> Column:
        return F.coalesce(F.get(hashes, position(x).cast("int")) == F.get(hashes, position(y).cast("int")), F.lit(False))

    repeated = F.filter(order, lambda x, i: same(x, F.get(order, i + 1)) | same(x, F.get(order, i - 1)))
    covered = F.flatten(F.transform(repeated, lambda x: F.array(position(x), position(x) + 1, position(x) + 2)))
    # Adding a task-dependent zero keeps the optimizer from moving a later filter
    # on this measure below the projections that hold the arrays.
    zero = F.least(F.spark_partition_id(), F.lit(0))
    done = ordered.select(*kept, (F.size(F.array_distinct(covered)) + zero).cast("long").alias("n_repeat_words"))
    return done.select(*(F.col(f"`{c}`") for c in docs.columns if c not in wanted), *measures)


def order_rules(docs: DataFrame, rules: Sequence[Rule], text: str = "text", sample_rows: int = 500) -> list[Rule]:
    """``rules`` by rejections per cost, both taken from the first ``sample_rows`` texts.

    Only verdicts and lengths of these texts reach the driver.
    """
    measures = list(dict.fromkeys(["n_words", *(m for rule in rules for m in rule.measures)]))
    measured = with_measures(docs.select(F.col(f"`{text}`").alias("text")), measures)
    sample = measured.select(
        F.coalesce(F.length("text"), F.lit(0)), "n_words",
        *(rule.rejects(*map(F.col, rule.measures)) for rule in rules)).take(sample_rows)
    chars, words = (sum(row[i] for row in sample) for i in (0, 1))

    def worth(place: int) -> float:
        cost = sum(COSTS[m][0] * chars + COSTS[m][1] * words for m in rules[place].measures)
        return sum(bool(row[place + 2]) for row in sample) / (cost + 1)

    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -worth(i))]


def keep_good(docs: DataFrame, rules: Sequence[Rule] | None = None, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with the columns of ``docs``.

    Each rule measures only what the rules before it have let through.
    """
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), F.col(f"`{text}`").alias("text"))
    for rule in order_rules(docs, rules or default_rules(), text):
        packed = with_measures(packed, rule.measures).where(~rule.rejects(*map(F.col, rule.measures))).select("_row", "text")
    return packed.select("_row.*")


def judge(docs: DataFrame, reported: Sequence[str], rules: Sequence[Rule] | None = None, text: str = "text") -> DataFrame:
    """``docs`` with the ``reported`` measures, and in ``rejected_by`` the first rule to reject a row.

    Measures that are not reported are taken only of rows whose verdict needs
    them: a branch of the verdict runs once all branches before it have failed.
    ``docs`` must not have columns named like the measures; select first.
    """
    rules = order_rules(docs, rules or default_rules(), text)
    if any("n_repeat_words" in rule.measures for rule in rules):
        reported = list(dict.fromkeys([*reported, "n_repeat_words"]))
    columns = direct_measures(text) | {m: F.col(m) for m in reported}
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(*(columns[m] for m in rule.measures)), F.lit(rule.name)).otherwise(verdict)
    return with_measures(docs, reported, text).withColumn("rejected_by", verdict)
