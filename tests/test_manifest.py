"""Manifest and file-listing jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from idsift.plans import manifest as M
from tests.compare import assert_same_rows, duck

CASES = [
    ("resolve_path", M.resolve_path_from_tables, M.RESOLVE_PATH_SQL),
    ("filter_classes", M.filter_classes_from_tables, M.FILTER_CLASSES_SQL),
    ("class_index", M.class_index_from_tables, M.CLASS_INDEX_SQL),
    ("existing_images", M.existing_images_from_tables, M.EXISTING_IMAGES_SQL),
    ("missing_images", M.missing_images_from_tables, M.MISSING_IMAGES_SQL),
    ("orphan_files", M.orphan_files_from_tables, M.ORPHAN_FILES_SQL),
    ("read_images", M.read_images_from_tables, M.READ_IMAGES_SQL),
    ("read_class_folders", M.read_class_folders_from_tables, M.READ_CLASS_FOLDERS_SQL),
    ("validate_manifest", M.validate_manifest_from_tables, M.VALIDATE_MANIFEST_SQL),
    ("route_by_pattern", M.route_by_pattern_from_tables, M.ROUTE_BY_PATTERN_SQL),
    ("resolve_extension", M.resolve_extension_from_tables, M.RESOLVE_EXTENSION_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_manifest_job_matches_sql(spark, data_root, folder, name, query, sql):
    tables = f"{data_root}/{folder}"
    assert_same_rows(query(spark, tables), duck(tables), sql)


def test_existing_and_missing_partition_the_manifest(spark, data_root):
    tables = f"{data_root}/odd"
    n = M.existing_images_from_tables(spark, tables).count() + M.missing_images_from_tables(spark, tables).count()
    assert n == spark.read.parquet(f"{tables}/image_manifest.parquet").count()


def test_global_index_is_dense_and_ordered(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr("cast(id * 7919 % 1000 as string) as k")
    from idsift.plans.indexing import global_index

    rows = global_index(df, ["k"], "i", partitions=5).collect()
    got = sorted((r.i, r.k) for r in rows)
    assert [i for i, _ in got] == list(range(1000))
    assert [k for _, k in got] == sorted(k for _, k in got)


def test_clean_manifest_keeps_only_rows_without_problems(spark, data_root):
    tables = f"{data_root}/odd"
    manifest = spark.read.parquet(f"{tables}/image_manifest.parquet")
    files = spark.read.parquet(f"{tables}/id_images.parquet")
    problems = M.manifest_problems(manifest, files)
    clean = M.clean_manifest(manifest, problems).collect()
    bad = {tuple(r) for r in problems.select(*M.MANIFEST_COLUMNS).collect()}
    assert clean and all(tuple(r) not in bad for r in clean)
    assert len(clean) + problems.select(*M.MANIFEST_COLUMNS, "n_rows").distinct().groupBy().sum("n_rows").first()[0] \
        == manifest.count()
