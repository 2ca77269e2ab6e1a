"""Prepare a corpus for training: drop poor, copied and contaminated documents, then pack the rest.

Each stage takes what the one before it kept, written as Parquet and read again, so a run
that breaks off loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickgraph.llm.contamination import clean_documents
from clickgraph.llm.near_duplicates import first_of_groups
from clickgraph.llm.packing import pack_documents
from clickgraph.llm.plans import tokenizer_file
from clickgraph.llm.quality import good_documents
from clickgraph.session import read_table, scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that every quality rule accepts."""
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return first_of_groups(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return clean_documents(docs, read_table(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The remaining documents as training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the training sequences."""
    docs, path = read_table(spark, data_dir, "documents"), scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
