"""Restart work: re-score images whose latest scoring failed.

Targets are (image, model) pairs of registered models whose latest effective
scoring (by scoring time, ties to the larger score_id) failed.  Each target
is scored again from its file and the result is appended to a retry log as a
new attempt of that score_id.  Attempts already present are neither scored nor
appended again, so a second run has nothing to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idsift.functions import scores as S
from idsift.models.registry import load_registered_model
from idsift.operators import scoring as SC
from idsift.plans.effective import effective_scorings
from idsift.session import scratch_path
from idsift.sources import tables as TB

RESULT_COLUMNS = ["image_path", "model_id", "status", "predicted_class", "probs"]


def retry_targets(log: DataFrame, registry: DataFrame) -> DataFrame:
    """(image_path, model_id, score_id, attempt) whose latest effective scoring failed."""
    eff = effective_scorings(log).select(
        "image_path", "model_id", "score_id", "attempt", "scored_at", S.valid_logits("logits").alias("ok")
    )
    latest = eff.groupBy("image_path", "model_id").agg(
        F.max_by(F.struct("ok", "score_id", "attempt"), F.struct("scored_at", "score_id")).alias("l")
    )
    models = registry.select("model_id").distinct()
    return latest.where(~F.col("l.ok")).join(models, "model_id", "left_semi").select(
        "image_path", "model_id", "l.score_id", "l.attempt"
    )


def rescore(spark: SparkSession, targets: DataFrame, files: DataFrame, registry: DataFrame, tensors: DataFrame,
            root_uri: str = "file:" + TB.SERVING_ROOT, backend: str = "pytorch") -> DataFrame:
    """Score each target with its own model; status 'missing', 'undecodable' or 'ok'."""
    listing = files.select(F.col("path").alias("_file"), "content")
    keyed = targets.withColumn("_file", F.concat(F.lit(root_uri), F.col("image_path"))).join(listing, "_file", "left")
    model_ids = [r["model_id"] for r in targets.select("model_id").distinct().collect()]
    parts = []
    for model_id in sorted(model_ids):
        handle = SC.ModelHandle(spark, load_registered_model(registry, tensors, model_id))
        rows = SC.spread(keyed.where(F.col("model_id") == model_id))
        parts.append(rows.select("image_path", "model_id", "score_id", "attempt",
                                 SC.score_udf(handle, backend)("content").alias("s")))
    if not parts:
        return spark.createDataFrame(
            [], "image_path string, model_id string, score_id bigint, attempt int, status string, "
                "predicted_class int, probs array<double>, logits array<float>")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("image_path", "model_id", "score_id", "attempt", "s.status", "s.predicted_class", "s.probs",
                      "s.logits")


def append_retries(results: DataFrame, retry_log_path: str, run_id: str = "retry") -> None:
    """Append results as attempt + 1 of each score_id unless already present."""
    rows = results.select(
        "score_id", F.lit(run_id).alias("run_id"), "model_id", F.lit("pytorch").alias("backend"), "image_path",
        (F.col("attempt") + 1).alias("attempt"), "logits",
        F.when(F.col("status") != "ok", F.col("status")).alias("error"),
        F.current_timestamp().alias("scored_at"),
    )
    if TB.table_exists(results.sparkSession, retry_log_path):
        present = results.sparkSession.read.parquet(retry_log_path).select("score_id", "attempt")
        rows = rows.join(present, ["score_id", "attempt"], "left_anti")
    rows.write.mode("append").parquet(retry_log_path)


def retry_failed_scorings(spark: SparkSession, log: DataFrame, files: DataFrame, registry: DataFrame,
                          tensors: DataFrame, retry_log_path: str) -> DataFrame:
    """Score what failed and has not been retried yet; returns the new results."""
    targets = retry_targets(log, registry)
    if TB.table_exists(spark, retry_log_path):
        done = spark.read.parquet(retry_log_path).select("score_id", (F.col("attempt") - 1).alias("attempt"))
        targets = targets.join(done, ["score_id", "attempt"], "left_anti")
    results = rescore(spark, targets, files, registry, tensors).checkpoint(eager=True)
    append_retries(results, retry_log_path)
    return results.select(*RESULT_COLUMNS)


def retry_failed_scorings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retry_failed_scorings(
        spark, TB.score_log(spark, tables_dir), TB.id_images(spark, tables_dir),
        TB.model_registry(spark, tables_dir), TB.model_tensors(spark, tables_dir),
        scratch_path(spark, "retry-log"),
    )
