"""Jobs that are run again, or on nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from idsift.plans import current, retry
from idsift.sources import tables as TB


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_a_second_retry_scores_nothing(spark, sf01, scratch):
    inputs = [read(spark, sf01) for read in (TB.score_log, TB.id_images, TB.model_registry, TB.model_tensors)]
    path = f"{scratch}/retries"
    first = retry.retry_failed_scorings(spark, *inputs, path)
    targets = retry.retry_targets(inputs[0], inputs[2])
    key = ["image_path", "model_id"]
    assert first.count() == targets.count() > 0 and first.join(targets, key, "left_anti").count() == 0
    assert {r.status for r in first.collect()} <= {"ok", "missing", "undecodable"}
    assert all((r.probs is not None) == (r.status == "ok") for r in first.collect())
    assert retry.retry_failed_scorings(spark, *inputs, path).count() == 0
    assert spark.read.parquet(path).count() == first.count()


def test_an_empty_first_batch_can_be_merged(spark, tables, scratch):
    log = TB.score_log(spark, tables)
    assert current.merge_log_batch(spark, scratch, log.where(F.lit(False))).count() == 0
    merged = current.merge_log_batch(spark, scratch, log)
    assert sorted(merged.drop("class_0_prob").collect()) == sorted(current.current_predictions(log).drop("class_0_prob").collect())
    assert current.merge_log_batch(spark, scratch, log.where(F.lit(False))).count() == merged.count()
