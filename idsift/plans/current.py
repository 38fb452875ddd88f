"""Keeping derived tables current as the scoring log grows.

* ``ingest_score_log``: validate rows, quarantine bad ones and keep one clean
  row per score_id (the largest attempt).
* ``current_predictions``: per (image, model) the latest successful scoring.
* ``merge_log_batch``: merge a batch of log rows into a stored table keyed by
  score_id and partitioned by a hash bucket of (image, model).  Only the
  buckets a batch touches are rewritten (dynamic partition overwrite), and the
  stored rows are the effective scoring per score_id, so merging batches in
  any order, or re-running one, gives the same table as one batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idsift.functions import scores as S
from idsift.plans.effective import effective_scorings
from idsift.session import scratch_path
from idsift.sources import tables as TB

INGEST_SCORE_LOG_SQL = """
WITH eff AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY score_id ORDER BY attempt DESC) AS rn FROM score_log)
    WHERE rn = 1)
SELECT score_id, run_id, model_id, lower(trim(backend)) AS backend, image_path, attempt,
       CASE WHEN logits IS NULL THEN 'failed'
            WHEN len(logits) = 3 AND isfinite(logits[1]) AND isfinite(logits[2]) AND isfinite(logits[3]) THEN 'ok'
            ELSE 'bad_logits' END AS status,
       CASE WHEN len(logits) = 3 AND isfinite(logits[1]) AND isfinite(logits[2]) AND isfinite(logits[3])
            THEN (list_position(logits, list_max(logits)) - 1)::INTEGER END AS predicted_class,
       scored_at, ingested_at
FROM eff
"""

INGESTED_COLUMNS = ["score_id", "run_id", "model_id", "backend", "image_path", "attempt", "status",
                    "predicted_class", "scored_at", "ingested_at"]


def validated(log: DataFrame) -> DataFrame:
    """Log rows with a status, the predicted class of ok rows and a normalised backend."""
    ok = S.valid_logits("logits")
    status = F.when(F.col("logits").isNull(), "failed").when(ok, "ok").otherwise("bad_logits")
    return log.select(
        "score_id", "run_id", "model_id", F.lower(F.trim("backend")).alias("backend"), "image_path", "attempt",
        status.alias("status"), F.when(ok, S.argmax("logits")).alias("predicted_class"), "scored_at", "ingested_at",
    )


def ingest_score_log(log: DataFrame) -> DataFrame:
    """One clean row per score_id: its largest attempt, validated."""
    return validated(effective_scorings(log)).select(*INGESTED_COLUMNS)


def ingest_score_log_job(log: DataFrame, quarantine_path: str) -> DataFrame:
    """Batch ingest: write rows whose status is not ok to a quarantine table and
    return the one-row-per-score_id result."""
    result = ingest_score_log(log)
    result.where(F.col("status") != "ok").write.parquet(quarantine_path)
    return result


def ingest_score_log_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_score_log_job(TB.score_log(spark, tables_dir), scratch_path(spark, "score-log-quarantine"))


# ---------------------------------------------------------------- current predictions

CURRENT_COLUMNS = ["image_path", "model_id", "score_id", "run_id", "scored_at", "predicted_class",
                   "class_0_prob", "class_1_prob", "class_2_prob"]

UPSERT_CURRENT_PREDICTIONS_SQL = """
WITH eff AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY score_id ORDER BY attempt DESC) AS rn FROM score_log)
    WHERE rn = 1),
ok AS (
    SELECT *, list_transform(logits, lambda x: x::DOUBLE) AS z FROM eff
    WHERE len(logits) = 3 AND isfinite(logits[1]) AND isfinite(logits[2]) AND isfinite(logits[3])),
cur AS (
    SELECT *, row_number() OVER (PARTITION BY image_path, model_id ORDER BY scored_at DESC, score_id DESC) AS rk
    FROM ok)
SELECT image_path, model_id, score_id, run_id, scored_at,
       (list_position(z, list_max(z)) - 1)::INTEGER AS predicted_class,
       exp(z[1] - list_max(z)) / list_sum(list_transform(z, lambda x: exp(x - list_max(z)))) AS class_0_prob,
       exp(z[2] - list_max(z)) / list_sum(list_transform(z, lambda x: exp(x - list_max(z)))) AS class_1_prob,
       exp(z[3] - list_max(z)) / list_sum(list_transform(z, lambda x: exp(x - list_max(z)))) AS class_2_prob
FROM cur WHERE rk = 1
"""


def current_from_effective(effective: DataFrame) -> DataFrame:
    """Latest successful effective scoring per (image, model), ties to the larger
    score_id.  ``max_by`` aggregates partially before the shuffle, so an image
    scored very often is folded map-side."""
    ok = effective.where(S.valid_logits("logits"))
    pick = F.struct("score_id", "run_id", "scored_at", "logits")
    cur = ok.groupBy("image_path", "model_id").agg(F.max_by(pick, F.struct("scored_at", "score_id")).alias("c"))
    probs = S.softmax("c.logits")
    return cur.select(
        "image_path", "model_id", "c.score_id", "c.run_id", "c.scored_at",
        S.argmax("c.logits").alias("predicted_class"),
        *[F.get(probs, i).alias(f"class_{i}_prob") for i in range(3)],
    )


def current_predictions(log: DataFrame) -> DataFrame:
    return current_from_effective(effective_scorings(log))


STATE_COLUMNS = ["score_id", "attempt", "run_id", "model_id", "image_path", "logits", "scored_at"]


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("image_path", "model_id"), F.lit(buckets)).cast("int")


def merge_log_batch(spark: SparkSession, table_root: str, batch: DataFrame, buckets: int = 32) -> DataFrame:
    """Merge log rows into the stored effective scorings and current predictions.

    ``table_root/scorings`` holds one row per score_id (its largest attempt);
    ``table_root/current`` the latest success per (image, model).  Both are
    partitioned by a hash bucket of (image, model), so a retry always lands in
    the bucket of its first attempt.  The merged buckets are materialised in
    the checkpoint folder before they overwrite the buckets they were read
    from.  Returns the current-predictions table."""
    state_path = f"{table_root}/scorings"
    current_path = f"{table_root}/current"
    incoming = effective_scorings(batch.select(*STATE_COLUMNS)).withColumn("bucket", _bucket(buckets))
    touched = [r["bucket"] for r in incoming.select("bucket").distinct().collect()]
    merged = incoming
    if touched and TB.table_exists(spark, state_path):
        stored = spark.read.schema(incoming.schema).parquet(state_path).where(F.col("bucket").isin(touched))
        merged = effective_scorings(stored.unionByName(incoming))
    merged = merged.checkpoint(eager=True)
    writer_opts = {"partitionOverwriteMode": "dynamic"}
    merged.write.mode("overwrite").options(**writer_opts).partitionBy("bucket").parquet(state_path)
    current = current_from_effective(merged).withColumn("bucket", _bucket(buckets))
    # A bucket is only replaced when rows are written to it; a row without an image
    # clears those that have no success left.
    markers = spark.createDataFrame([(b,) for b in touched], "bucket int")
    current = current.unionByName(markers, allowMissingColumns=True)
    current.write.mode("overwrite").options(**writer_opts).partitionBy("bucket").parquet(current_path)
    # An empty first batch leaves a folder without files, which has no schema of its own.
    return spark.read.schema(current.schema).parquet(current_path).where("image_path is not null").select(*CURRENT_COLUMNS)


def upsert_current_predictions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the whole log into a fresh current-predictions table."""
    return merge_log_batch(spark, scratch_path(spark, "current-predictions"), TB.score_log(spark, tables_dir))
