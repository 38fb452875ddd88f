"""Readers for the stored tables the jobs work on.

Every table is one Parquet dataset named ``<name>.parquet`` in a folder.  Reads
project only what a job uses, so the scan prunes columns and pushes filters.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Default locations inside the image store.
SERVING_ROOT = "/data/idcheck/all_images/"
TRAINING_ROOT = "/data/idcheck/idimage/"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """Where a stream finds the table or files of that name (or name pattern) in a folder.

    As a pattern, it fits tables stored as one file and those stored as a folder of files."""
    return f"{folder.rstrip('/')}/{{{name}}}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def score_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows appended by scoring workers: one per scoring attempt."""
    return read_table(spark, tables_dir, "score_log")


def image_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled list of images to score: image_path, actual_class, actual_class_id."""
    return read_table(spark, tables_dir, "image_manifest")


def id_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File listing of the image folders: path, modified_at, length, content."""
    return read_table(spark, tables_dir, "id_images")


def image_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "image_archives")


def id_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "id_labels")


def model_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_registry")


def model_tensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_tensors")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table (or at least one file of it) exists at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True
