"""Corpus pipeline: from raw documents to token ids for language-model training.

Each stage applies one corpus operator to everything its predecessor kept.  ``run`` writes every
stage to the shared folder and reads it back, so a stage starts from storage and a lost executor
costs only the tasks it was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgekit.llm import byte_bpe, decontaminate, line_dedup, quality_rules, simhash
from lodgekit.llm.common import staged
from lodgekit.sources.tables import read_table


def pass_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop failing lines, and documents that the rules reject."""
    return quality_rules.keep_good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep a line shared by documents only in the first of them."""
    return line_dedup.drop_repeated_lines(docs)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_leaking_documents(docs, read_table(spark, tables_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids per document, and the text as it reads when decoded from them."""
    return byte_bpe.encoded(docs)


STAGES = [
    ("quality_rules", pass_quality_rules),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``: one row per kept document, with its token ids."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name)
    return docs
