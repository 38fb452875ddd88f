"""Streams over tables stored as one file, as a folder of files, or without rows."""

from __future__ import annotations

import pytest
from idsift.sources import tables as TB
from idsift.streaming import landing


@pytest.fixture(scope="module")
def one_file(data_root):
    return f"{data_root}/sf0.001"


def stored_again(spark, tables_dir, folder, names, streamed):
    """Copies of the tables as folders of several files each, with no rows in the streamed one if told so."""
    for name in names:
        table = TB.read_table(spark, tables_dir, name)
        table = table if streamed else table.limit(0)
        table.repartition(3 if streamed else 1).write.parquet(TB.table_path(folder, name))
    return folder


def test_listing_in_a_folder_of_files_is_scored_like_one_file(spark, one_file, scratch):
    names = ["id_images", "image_manifest", "model_registry", "model_tensors"]
    folder = stored_again(spark, one_file, f"{scratch}/tables", names, True)
    columns = ["image_path", "status", "pred_class_id", "actual_class_id"]
    found, expected = (landing.stream_score_landing_images_from_tables(spark, tables).select(columns).collect()
                       for tables in (folder, one_file))
    assert sorted(found, key=str) == sorted(expected, key=str) != []
