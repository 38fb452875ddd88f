"""Pictures that return under another name, resized or slightly altered."""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idsift.functions import imaging
from idsift.operators.scoring import spread
from idsift.plans import manifest as M
from idsift.session import scratch_path, ship_package
from idsift.sources import archives as A
from idsift.sources import tables as TB

SIDE = 32
MAX_DISTANCE = 2.0
# The largest difference of two sums of all bytes, whatever their signs, at that distance.
REACH = int(MAX_DISTANCE * SIDE * SIDE * 3)
# Patterns of signs that tell looks apart, and how many of them make up a cell.
PATTERNS, CELL_PATTERNS = 16, 6
# Width of a cell; the wider, the fewer cells a picture is looked up in, and the fuller they are.
CELL = 3 * REACH
# Looks, about, that the patterns are fitted to.
FITTED_LOOKS = 2000


def fitted_patterns(looks: np.ndarray) -> np.ndarray:
    """Rows of +1 and -1 along which the looks differ most, each after what the earlier ones explain.

    They only decide how few looks have to be compared.  Sums with any signs keep close looks close."""
    left = looks.astype(np.float32) - (looks.mean(axis=0, dtype=np.float32) if len(looks) else 0)
    rng, found = np.random.default_rng(0), []
    for _ in range(PATTERNS):
        signs = rng.choice(np.array([-1, 1], np.float32), left.shape[1])
        for _ in range(12):
            signs = np.where((left @ signs) @ left < 0, -1, 1).astype(np.float32)
        found.append(signs)
        along = left @ signs
        left -= np.outer(along, along @ left / max(along @ along, 1))
    return np.array(found, np.int64)


def _look_column():
    ship_package()

    @F.pandas_udf("pixels string, small binary")
    def look(contents: pd.Series) -> pd.DataFrame:
        rows = []
        for content in contents:
            image = imaging.try_decode_rgb(content)
            if image is None:
                rows.append((None, None))
                continue
            small = imaging.resize_bilinear(image, SIDE, SIDE)
            pixels = hashlib.sha256(repr(image.shape).encode() + image.tobytes()).hexdigest()
            rows.append((pixels, small.tobytes()))
        return pd.DataFrame(rows, columns=["pixels", "small"])

    return look.asNondeterministic()


@F.pandas_udf(T.DoubleType())
def _distance(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([float(np.abs(np.frombuffer(a, np.uint8).astype(np.int16) - np.frombuffer(b, np.uint8)).mean())
                      for a, b in zip(left, right)], dtype=float)


def _stored(frame: DataFrame, name: str) -> DataFrame:
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def close_looks(looks: DataFrame) -> DataFrame:
    """(look, other, distance) for all pairs of distinct (look, small) at a distance of at most 2, both ways round."""
    n = looks.count()
    sample = looks.where(F.pmod(F.xxhash64("look"), F.lit(max(n, 1))) < FITTED_LOOKS).select("small").collect()
    patterns = fitted_patterns(np.frombuffer(b"".join(row.small for row in sample), np.uint8).reshape(-1, SIDE * SIDE * 3))

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def sums(smalls: pd.Series) -> pd.Series:
        return pd.Series([patterns @ np.frombuffer(small, np.uint8) for small in smalls])

    names = [f"s{i}" for i in range(PATTERNS)]
    summed = looks.select("look", sums.asNondeterministic()("small").alias("s"))
    summed = _stored(summed.select("look", *[F.get("s", F.lit(i)).alias(name) for i, name in enumerate(names)]), "look-sums")

    def cell(shifts: tuple[int, ...]):
        return F.xxhash64(*[F.floor((F.col(name) + shift) / CELL) for name, shift in zip(names, shifts)])

    corners = [cell(shifts) for shifts in itertools.product((-REACH, REACH), repeat=CELL_PATTERNS)]
    asked = summed.select("*", F.explode(F.array_distinct(F.array(*corners))).alias("cell"))
    held = summed.select(F.col("look").alias("other"), *[F.col(name).alias(f"other_{name}") for name in names],
                         cell((0,) * CELL_PATTERNS).alias("cell"))
    near = F.col("look") < F.col("other")
    for name in reversed(names):
        near = (F.abs(F.col(name) - F.col(f"other_{name}")) <= REACH) & near
    # Only the pairs that are left need the pictures.
    pairs = asked.join(held, "cell").where(near).select("look", "other")
    pairs = pairs.join(looks, "look").join(looks.select(F.col("look").alias("other"), F.col("small").alias("other_small")), "other")
    close = pairs.select("look", "other", _distance("small", "other_small").alias("distance")).where(F.col("distance") <= MAX_DISTANCE)
    ways = F.array(F.struct("look", "other", "distance"), F.struct(F.col("other").alias("look"), F.col("look").alias("other"), "distance"))
    return close.select(F.inline(ways))


def find_reused(images: DataFrame) -> DataFrame:
    """Per image and set, the closest other image of that set at a distance of at most 2.

    ``images`` are (source, image_set, content); a source names one image.  The distance is
    the mean difference of all bytes at 32 x 32 pixels.  ``identical`` tells whether the set
    holds another image with the same pixels at full size.  Images that cannot be decoded
    are left out.

    A picture's bytes, summed with signs, differ by no more than those of another do in
    total.  Such sums place each look in a cell, and every look is compared with the cells
    within reach, so no close one is missed.  The signs are fitted to a sample of the looks,
    so that few are in reach of each other.  Images with the same look are one entry of that
    search, however many they are."""
    looks = spread(images).select("source", "image_set", _look_column()("content").alias("l")).select("source", "image_set", "l.*")
    looks = _stored(looks.where("small is not null").withColumn("look", F.sha2("small", 256)), "looks")

    # Per set and look, two of its images are enough to name one that is not the image itself.
    named = looks.groupBy("image_set", "look").agg(F.min("source").alias("first"), F.max("source").alias("last"))
    close = close_looks(_stored(looks.groupBy("look").agg(F.first("small").alias("small")), "distinct-looks"))
    names = named.select(F.col("image_set").alias("found_in"), F.col("look").alias("other"), F.col("first").alias("match"))
    closest = close.join(names, "other").groupBy("look", "found_in").agg(F.min(F.struct("distance", "other", "match")).alias("c"))
    others = closest.select("look", "found_in", "c.match", "c.distance")

    # An image with the same look is the closest of all, unless it is the image itself.
    same = looks.select("source", "look").join(named.select("look", F.col("image_set").alias("found_in"), "first", "last"), "look")
    match = F.when(F.col("first") != F.col("source"), F.col("first")).when(F.col("last") != F.col("source"), F.col("last"))
    same = same.select("source", "found_in", match.alias("match"), F.lit(0.0).alias("distance")).where("match is not null")
    other = looks.select("source", "look").join(others, "look").select("source", "found_in", "match", "distance")
    best = same.union(other).groupBy("source", "found_in").agg(F.min(F.struct("distance", "match")).alias("b"))

    copies = looks.groupBy("pixels", F.col("image_set").alias("found_in")).agg(F.min("source").alias("first"), F.max("source").alias("last"))
    twins = looks.select("source", "pixels").join(copies, "pixels").where("first != source or last != source")
    return best.join(twins.select("source", "found_in", F.lit(True).alias("twin")).distinct(), ["source", "found_in"], "left").select(
        "source", "found_in", "b.match", "b.distance", F.coalesce("twin", F.lit(False)).alias("identical"))


def find_reused_images_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare all listed images and archive members, told apart as scoring and training images."""
    members, _ = A.explode_archives(TB.image_archives(spark, tables_dir))
    listed = TB.id_images(spark, tables_dir).select(
        F.col("path").alias("source"), F.when(F.col("path").startswith(M.SERVING_URI), "scoring").otherwise("training").alias("image_set"), "content")
    packed = members.select(F.concat_ws("!", "archive", "member").alias("source"), F.lit("training").alias("image_set"), "content")
    return find_reused(listed.unionByName(packed))
