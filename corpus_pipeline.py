"""From raw documents to tokens: filter, deduplicate, mix and encode a corpus.

Each stage takes (spark, docs, tables_dir) and works on what the one before it
kept.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import bpe, near_duplicates, quality_rules, repeated_passages, source_mixing
from logweave.llm.storage import read_table, stored


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, which share 80 % of their shingles or more."""
    return near_duplicates.without_near_duplicates(docs, percent=80)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that occur twice; n_chars follows the text.

    Passages count from 51 words on, or from 400 bytes on where words are long or not spaced.
    """
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    cut = repeated_passages.without_repeats(
        docs.select(others.alias("row"), "text"), windows=(repeated_passages.BYTES_400, repeated_passages.WORDS_51))
    rows = cut.select("row.*", F.col("kept").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
    return rows.select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return source_mixing.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, by the vocabulary in the folder TOKENIZER_DIR names."""
    return bpe.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, tables_dir)
