"""Headed manifest CSV files: image_path, actual_class, actual_class_id.

Reads always use the explicit schema, so there is no type-inference pass over
the file.  Quotes are doubled inside quoted fields (RFC 4180), blanks inside
fields are kept, an empty unquoted field is null and a quoted empty field is
the empty string.

A quoted field may hold line breaks, so a file can only be divided among tasks once it is
known to have none.  A first pass, itself divided, checks that every line is a whole record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("image_path", T.StringType()),
        T.StructField("actual_class", T.StringType()),
        T.StructField("actual_class_id", T.IntegerType()),
    ]
)

_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",
    "escape": '"',
}
# Reading: only an empty unquoted field is null, so no real value may match this marker.
_READ_NULL = "\u0000"
# A field in quotes, with quotes inside doubled, or one without any quote.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def one_record_per_line(spark: SparkSession, path: str) -> bool:
    """Whether every line of the files is a whole record, however the files are divided.

    Carriage returns and blank lines count as exceptions, since Spark reads them
    differently in divided files."""
    line = F.col("value")
    whole = ~line.contains('"') | line.rlike(f"^{_FIELD}(?:,{_FIELD})*+$")
    exception = ~whole | line.contains("\r") | (F.trim(line) == "")
    lines = spark.read.option("lineSep", "\n").text(path)
    return not lines.agg(F.coalesce(F.bool_or(exception), F.lit(False))).first()[0]


def read_manifest_csv(spark: SparkSession, path: str, schema: T.StructType | None = MANIFEST_SCHEMA,
                      mode: str = "FAILFAST") -> DataFrame:
    """Read with the given schema; ``FAILFAST`` (strict) fails on a non-integer
    id, ``PERMISSIVE`` turns it into null.  ``schema=None`` infers the types,
    at the cost of an extra pass over the file.

    Many tasks share a large file if each of its lines is a record; else one task reads each file."""
    reader = spark.read.options(**_OPTIONS).option("multiLine", not one_record_per_line(spark, path))
    reader = reader.option("nullValue", _READ_NULL).option("mode", mode)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def write_manifest_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """A headed CSV (one file when ``single_file``, for small manifests); fields
    with commas or quotes are quoted and quotes doubled."""
    (df.repartition(1) if single_file else df).write.options(**_OPTIONS).option("quoteAll", "false").csv(path)
