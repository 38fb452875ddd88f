"""Image jobs over the stored file listing: decode, validate, resize, tensors
and augmentation, each reading the files and returning one row per image."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idsift.operators import images as I
from idsift.operators.scoring import spread
from idsift.session import scratch_path
from idsift.sources import tables as TB


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = TB.id_images(spark, tables_dir).select("path", "content")
    return I.decode_rgb(spread(files))


def decode_rgb_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decoded(spark, tables_dir)


def validate_images_from_tables(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Check every listed file; files that are not ok go to a quarantine table.
    The report is materialised once, so decoding runs a single time."""
    files = TB.id_images(spark, tables_dir).select("path", "length", "content")
    out = quarantine_path or scratch_path(spark, "image-quarantine")
    report = I.validate_images(spread(files)).checkpoint(eager=True)
    I.quarantine_images(report, out)
    return report


def resize_images_from_tables(spark: SparkSession, tables_dir: str, height: int = 128, width: int = 128) -> DataFrame:
    return I.resize_images(_decoded(spark, tables_dir), height, width)


def to_tensor_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.to_tensor(_decoded(spark, tables_dir))


def normalize_tensor_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.normalize_tensor(I.to_tensor(_decoded(spark, tables_dir)))


def preprocess_images_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.preprocess_images(_decoded(spark, tables_dir))


def random_flip_from_tables(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    return I.random_flip(_decoded(spark, tables_dir), seed)


def random_rotate_from_tables(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    return I.random_rotate(_decoded(spark, tables_dir), seed)


def color_jitter_from_tables(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    return I.color_jitter(_decoded(spark, tables_dir), seed)


def augment_images_from_tables(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    return I.augment_images(_decoded(spark, tables_dir), seed)
