"""Writers for prediction tables and class-partitioned image tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_predictions_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with a headed CSV of the rows and no index column.

    By default every task writes its own part file under ``path``.
    ``single_file`` shuffles the finished rows into one partition for the
    write only, so the scoring above keeps its parallelism (unlike a
    coalesce, which would pull the whole plan into one task); it is meant for
    small outputs, since that one task writes every row."""
    out = df.repartition(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(path)
    )


def read_predictions_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(path)
    )


def write_by_class(df: DataFrame, path: str, class_col: str = "class_name") -> None:
    """Store rows in one folder per class (a table partitioned by class), so a
    reader of one class scans only its folder.

    Rows meet by class, and adaptive execution cuts a large class into several
    tasks of about ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` each.  A
    class holding most rows thus has many even files.  A small one has a single file,
    unless its hash puts it beside a large class; it is then cut along with that."""
    together = df.hint("rebalance", F.col(class_col))
    together.sortWithinPartitions(class_col).write.partitionBy(class_col).parquet(path)
