"""Manifest files read by one task or by many give the same rows.  All contents are made up for the tests."""

from __future__ import annotations

import pytest

from idsift.sources.manifest_csv import _OPTIONS, _READ_NULL, MANIFEST_SCHEMA, one_record_per_line, read_manifest_csv

HEAD = "image_path,actual_class,actual_class_id\n"


def by_one_task(spark, path):
    return spark.read.options(**_OPTIONS).option("nullValue", _READ_NULL).schema(MANIFEST_SCHEMA).csv(path)


@pytest.mark.parametrize("body, divisible", [
    ("a.png,real,1\nb.png,fake,2\n", True),
    ('"a, b.png","says ""hi""",1\n"",,\n', True),
    ("a.png,real,1", True),
    ('"a\nb.png",real,1\nc.png,fake,2\n', False),
    ('a"b.png,"real\nx",1\nc.png,fake,2\n', False),
    ("a.png,real,1\r\nb.png,fake,2\r\n", False),
    ("a.png,real,1\n\n  \nb.png,fake,2\n", False),
    ("", True),
])
def test_rows_do_not_depend_on_the_division(spark, tmp_path, body, divisible):
    path = tmp_path / "manifest.csv"
    path.write_bytes((HEAD + body).encode())
    assert one_record_per_line(spark, str(path)) == divisible
    assert read_manifest_csv(spark, str(path), mode="PERMISSIVE").collect() == by_one_task(spark, str(path)).collect()


def test_many_tasks_share_a_large_file(spark, tmp_path):
    path = tmp_path / "manifest.csv"
    path.write_text(HEAD + "".join(f'"folder {i % 7}, part/{i}.png","class ""{i % 3}""",{i % 3}\n' for i in range(60_000)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300k")
    try:
        shared = read_manifest_csv(spark, str(path))
        assert shared.rdd.getNumPartitions() > 3
        rows = shared.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(rows) == sorted(by_one_task(spark, str(path)).collect()) and len(rows) == 60_000


def test_a_very_long_field_is_checked(spark, tmp_path):
    path = tmp_path / "manifest.csv"
    path.write_text(HEAD + '"' + 'x""' * 300_000 + '",real,1\n')
    assert one_record_per_line(spark, str(path))
