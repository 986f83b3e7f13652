"""The operators of this package applied to whole tables."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import (
    bpe, html_extraction, merkle_manifest, near_duplicates, quality_classifier, quality_rules, repeated_passages, source_mixing, toxicity,
    vector_search, warc,
)
from logweave.llm.storage import read_table, stored
from logweave.session import run_dir


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measures of every document and whether the cascade keeps it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    base_failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_rules.judge(docs, measures).select(
        "doc_id", *measures,
        base_failed.alias("base_failed"),
        (~base_failed & F.col("rejected_by").isNull()).alias("kept"), "rejected_by",
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the source mix takes, and in which shards."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    rows = source_mixing.measured(docs).select(F.col("row.doc_id").alias("doc_id"), "source", "size", "hash")
    return source_mixing.mix(stored(rows, "mix-documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards",
    )


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of the ids and of the text decoded from them.

    ``vocabulary`` defaults to the 50k byte-level file in the folder TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.tokenize(docs, vocabulary).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), "decoded_sha256")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document by a network trained on the other parts' labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(4, 2)).select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.train(docs, labels)
    return toxicity.score(docs, model).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document by a classifier trained on the other parts' labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(3, 1)).select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.train(docs, labels)
    return quality_classifier.score(docs, model).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, by integer inner product."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("vec_id"), vector_search.to_integers(F.col("embedding")).alias("vector"))
    return vector_search.top_k(vectors, F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its WARC record tells it, after writing and reading archives."""
    path = run_dir(spark, "warc")
    warc.write_pages(read_table(spark, tables_dir, "pages"), path)

    def page(urn: str) -> Column:
        return F.regexp_extract(urn, warc.PAGE_URN + r"(-?\d+)", 1).try_cast("bigint")

    return warc.read_archives(spark, path, with_payload=False).where("problem is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once passages of 400 bytes that occur twice are gone."""
    docs = read_table(spark, tables_dir, "documents").select(F.struct("doc_id").alias("row"), "text")
    return repeated_passages.without_repeats(docs).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", F.col("kept").alias("text"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proofs of all documents, one part per language.

    Every third document (by a checksum of its id) is checked as if someone had
    lower-cased its text; such a document fails if it holds a capital letter.
    """
    docs = read_table(spark, tables_dir, "documents")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaf = merkle_manifest.row_digest([*others, F.col("text")])
    touched = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = docs.select(
        F.col("lang").alias("part"), F.col("doc_id").alias("key"), leaf.alias("leaf"),
        F.when(touched, merkle_manifest.row_digest([*others, lowered])).alias("claimed"))
    leaves = stored(leaves.withColumn("claimed", F.coalesce("claimed", "leaf")), "manifest-rows")
    return merkle_manifest.climbed(merkle_manifest.build(leaves)).select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page without menus, adverts, notices, forms and comments."""
    found = html_extraction.extract(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.select("row.page_id", "row.url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
