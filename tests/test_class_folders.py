"""Files of class-partitioned tables."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path

from pyspark.sql import functions as F

from idsift.sources.sinks import write_by_class

ADVISORY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_files_are_even_although_one_class_holds_most_rows(spark, scratch):
    noise = F.concat(*[F.sha2(F.concat_ws("-", F.lit(i), "id"), 512) for i in range(16)])
    rows = spark.range(0, 4000, 1, 16).select(
        "id", F.when(F.col("id") % 20 == 0, F.concat(F.lit("rare"), F.col("id") % 3)).otherwise("common").alias("class_name"),
        F.unhex(noise).alias("content"))
    before = spark.conf.get(ADVISORY)
    spark.conf.set(ADVISORY, "400k")
    try:
        write_by_class(rows, f"{scratch}/table")
    finally:
        spark.conf.set(ADVISORY, before)
    sizes = defaultdict(list)
    for file in Path(scratch, "table").rglob("*.parquet"):
        sizes[file.parent.name].append(file.stat().st_size)
    common = sizes.pop("class_name=common")
    assert len(common) >= 6 and max(common) < 3 * sorted(common)[len(common) // 2]
    # A class whose hash puts it beside the common one is cut along with it.
    assert len(sizes) == 3 and sum(len(files) == 1 for files in sizes.values()) >= 2
    written = spark.read.parquet(f"{scratch}/table")
    assert written.count() == 4000 and written.select("id", "class_name", "content").exceptAll(rows).count() == 0
