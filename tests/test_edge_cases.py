"""Small inputs with answers worked out by hand.  All data here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import importlib.util
import io
import struct
import zipfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from idsift.functions import imaging
from idsift.operators.scoring import spread
from idsift.plans import current, reports


def test_spreading_rows_starts_no_job(spark):
    joined = spark.range(100).join(spark.range(50), "id")
    spark.sparkContext.setJobGroup("spread", "")
    spread(joined)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("spread")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not jobs


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))


def test_a_png_with_a_malformed_palette_is_undecodable():
    header = struct.pack(">IIBBBBB", 1, 1, 8, 3, 0, 0, 0)
    data = imaging.PNG_SIGNATURE + _chunk(b"IHDR", header) + _chunk(b"PLTE", b"1234") + _chunk(
        b"IDAT", zlib.compress(b"\x00\x00")) + _chunk(b"IEND", b"")
    assert imaging.try_decode_rgb(data) is None


def test_a_missing_jpeg_decoder_is_an_error():
    if importlib.util.find_spec("PIL"):
        pytest.skip("Pillow is installed")
    with pytest.raises(imaging.MissingDecoder):
        imaging.try_decode_rgb(b"\xff\xd8\xff\xe0" + b"\x00" * 20 + b"\xff\xd9")


def _log(spark, *rows):
    at = dt.datetime(2026, 3, 1)
    schema = ("score_id long, attempt int, run_id string, model_id string, image_path string, "
              "logits array<float>, scored_at timestamp")
    return spark.createDataFrame([(i, a, "r", "m", p, z, at) for i, a, p, z in rows], schema)


def test_a_failed_retry_removes_the_prediction_in_any_number_of_batches(spark, scratch):
    first, retry = (1, 1, "a.png", [3.0, 1.0, 0.0]), (1, 2, "a.png", None)
    together = current.merge_log_batch(spark, f"{scratch}/one", _log(spark, first, retry))
    current.merge_log_batch(spark, f"{scratch}/two", _log(spark, first))
    apart = current.merge_log_batch(spark, f"{scratch}/two", _log(spark, retry))
    assert together.count() == apart.count() == 0


def test_distinct_images_of_a_small_group_are_near_exact(spark):
    log = spark.range(3000).select(F.lit("r").alias("run_id"), (F.col("id") % 3).cast("string").alias("model_id"),
                                   F.format_string("p%d", F.col("id") % 948).alias("image_path"))
    for row in reports.approx_distinct_images(log).collect():
        exact = log.where(F.col("model_id") == row.model_id).select("image_path").distinct().count()
        assert abs(row.images - exact) <= 5
