"""Helpers shared by the corpus operators: text access and stored intermediates."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idsift.session import scratch_path

# One or more characters that are not ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared checkpoint folder and read it back.

    Later steps then reuse the rows without computing them again, and a lost
    executor costs only its running tasks."""
    spark = df.sparkSession
    path = scratch_path(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A lambda function that mentions an outer expression computes it for every
    element once the optimizer has merged the steps, as it does when it pushes a
    filter down.  A lambda variable is computed once, wherever the expression goes."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def utf8(text: Column) -> Column:
    """The text's UTF-8 bytes; a null text is empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only, whatever the language of the text."""
    return F.translate(text, UPPER, LOWER)


def with_new_text(frame: DataFrame, text_column: str, text: Column) -> DataFrame:
    """The columns of the struct ``doc`` with a new text and, where the column exists, its new ``n_chars``.

    The fields stay inside their struct until the end, so their names are free."""
    fields = {}
    for field in frame.schema["doc"].dataType:
        value = F.col("doc").getField(field.name)
        if field.name == text_column:
            value = text
        elif field.name.lower() == "n_chars":
            value = F.length(text).cast(field.dataType)
        fields[field.name] = value
    return frame.select([value.alias(name) for name, value in fields.items()])


def documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The ``documents`` table, read with only the columns named."""
    table = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    return table.select(*columns) if columns else table


def joined_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of runs from the hashes of their two parts."""
    mixed = (left ^ (left >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + right
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))
