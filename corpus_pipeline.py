"""A training corpus in five stages: clean, deduplicate, decontaminate, mix, tokenize.

Each stage is a function of (spark, docs, tables_dir).  Its result is written as
Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idsift.llm import decontamination, line_quality, simhash_dedup, source_mixing, token_files
from idsift.llm.shared import documents, stored


def clean_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines."""
    return line_quality.keep_clean(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash_dedup.keep_one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages they share with the ``benchmark`` table."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return decontamination.remove_contamination(docs, items)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn so that each source has its share of the words."""
    return source_mixing.mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the mixture: each document's place, length and checksum in them."""
    return token_files.token_files_of(docs)


STAGES = [
    ("clean_lines", clean_lines),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_passages", drop_benchmark_passages),
    ("mix_sources", mix_sources),
    ("write_tokens", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
