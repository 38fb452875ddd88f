"""Distributed sequential numbering of ordered rows.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned by the sort key instead, numbered inside each
partition, and shifted by the row counts of the earlier partitions.  Only
one small row per partition ever meets in one place, so numbering scales with
the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idsift.session import scratch_path

_LOCAL_BITS = 33


def global_index(df: DataFrame, order: Sequence[Column | str], name: str = "index",
                 partitions: int | None = None) -> DataFrame:
    """Add a 0-based position in ``order`` (which must be a total order).

    The sorted rows are stored once with their places, so the counts and the rows
    stem from the same division.  The offsets table has one row per partition, a
    bound set by the plan rather than the data, so it is broadcast.
    """
    spark = df.sparkSession
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = partitions or spark.conf.get("spark.sql.shuffle.partitions")
    ranged = df.repartitionByRange(int(n), *cols).sortWithinPartitions(*cols)
    placed = ranged.withColumn("_mid", F.monotonically_increasing_id())
    path = scratch_path(spark, "global-index")
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path).withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local)
        .drop("_mid", "_part", "_offset")
    )
