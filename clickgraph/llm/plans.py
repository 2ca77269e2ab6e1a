"""Registered queries of the text operators, each a function of (spark, data_dir).

They run an operator with production parameters over its whole table and return compact
results, such as digests in place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickgraph.llm import contamination, packing, quality, token_files, warc
from clickgraph.llm import token_counts as counts
from clickgraph.llm.alignment import align_tokens
from clickgraph.llm.fluency import score_documents, train_fluency
from clickgraph.llm.licenses import find_licenses
from clickgraph.llm.near_duplicates import near_duplicate_groups
from clickgraph.llm.repeated_lines import drop_repeated_lines
from clickgraph.llm.source_audit import audit_sources
from clickgraph.session import read_table, scratch_path


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 512 tokens."""
    return counts.token_counts(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as training sequences of at most 2048 tokens, with checksums of their tokens."""
    docs = read_table(spark, data_dir, "documents")
    packed = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1)
    return packed.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's tokens to seekable files and describe what they hold."""
    path = scratch_path(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules measure of every document, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = quality.measures(F.col("text"), F.col("words"))
    measured = docs.withColumn("words", quality.split_words(F.col("text"))).select(
        "doc_id", *(column.alias(name) for name, column in found.items())
    )
    columns = {name: F.col(name) for name in found}
    base = F.greatest(*(rule.rejects(columns) for rule in quality.BASE_RULES))
    rejected = quality.first_rejection(quality.order_rules(docs), columns)
    return measured.withColumns({"base_failed": base, "kept": rejected.isNull()})


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat passages of benchmark items, how many words, and of which items."""
    found = contamination.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and describe the records as they are read back."""
    path = scratch_path(spark, "archives")
    warc.archive_pages(read_table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path, data=False).filter("last").select(
        F.col("id").cast("long").alias("page_id"), F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        "record_type", F.col("refers_to").cast("long").alias("refers_to"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a network trained on all of them."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, train_fluency(docs))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents, with its differences from the known wording."""
    return find_licenses(read_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document an earlier one has, and a digest of the lines that stay."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of a language differ in wording, and the terms typical of each."""
    return audit_sources(read_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary meet in each document."""
    docs = read_table(spark, data_dir, "documents")
    found = align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
