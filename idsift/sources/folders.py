"""Readers for real image folders.

* ``image_listing``: a binary-file scan with the file-listing columns (path,
  modified_at, length, content), filtered by a name pattern at the scan.
* ``decoded_image_folder``: Spark's ``image`` source, which decodes PNG and
  JPEG in the JVM (no Python imaging library needed).  It yields BGR, BGRA or
  grey rows; a small Arrow UDF turns them into the RGB layout used here
  (grey copied to three channels, alpha dropped).  Unreadable files are
  dropped by the source.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idsift.session import ship_package

IMAGE_GLOB = "*.{png,jpg,jpeg,PNG,JPG,JPEG}"


def image_listing(spark: SparkSession, root: str, glob: str = IMAGE_GLOB, recursive: bool = True) -> DataFrame:
    """Files under ``root`` as (path, modified_at, length, content)."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(root).select("path", F.col("modificationTime").alias("modified_at"), "length", "content")


@F.pandas_udf(T.BinaryType())
def _to_rgb(h: pd.Series, w: pd.Series, n: pd.Series, data: pd.Series) -> pd.Series:
    out = []
    for a, b, c, d in zip(h, w, n, data):
        px = np.frombuffer(d, np.uint8).reshape(a, b, c)
        rgb = np.repeat(px[..., :1], 3, axis=2) if c == 1 else px[..., 2::-1]
        out.append(np.ascontiguousarray(rgb).tobytes())
    return pd.Series(out)


def decoded_image_folder(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """Decoded images under ``root`` as (path, height, width, data RGB)."""
    ship_package(spark)
    reader = spark.read.format("image").option("dropInvalid", "true")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    img = reader.load(root).select("image.*")
    return img.select(
        F.col("origin").alias("path"), "height", "width",
        _to_rgb("height", "width", "nChannels", "data").alias("data"),
    )
