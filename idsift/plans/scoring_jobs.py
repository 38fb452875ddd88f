"""Batch scoring jobs: score manifest rows or image files with a registered
model on a chosen backend and publish prediction tables.

Image bytes come from a file listing joined on the resolved path (the
Spark-native replacement for opening files by path inside a function), then
rows are spread over the cluster and scored once; results are cut from the
lineage into the shared checkpoint folder before several outputs reuse them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idsift.functions import scores as S
from idsift.models import classifier as C
from idsift.models.registry import load_registered_model
from idsift.operators import scoring as SC
from idsift.plans import manifest as M
from idsift.plans import reports as R
from idsift.session import checkpoint_root, scratch_path
from idsift.sources import sinks
from idsift.sources import tables as TB

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("image_path", T.StringType()),
        T.StructField("actual_class", T.StringType()),
        T.StructField("actual_class_id", T.IntegerType()),
    ]
)

DEFAULT_MODEL = "lin128-v1"


def read_manifest_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored manifest read with its explicit schema (no inference pass)."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(TB.table_path(tables_dir, "image_manifest"))


def model_handle(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL) -> SC.ModelHandle:
    model = load_registered_model(TB.model_registry(spark, tables_dir), TB.model_tensors(spark, tables_dir), model_id)
    return SC.ModelHandle(spark, model)


def with_image_bytes(manifest: DataFrame, files: DataFrame, how: str = "left",
                     root: str = TB.SERVING_ROOT) -> DataFrame:
    """Attach each manifest row's file bytes as ``image`` (null without a file)."""
    listing = files.select(F.col("path").alias("_file"), F.col("content").alias("image"))
    keyed = manifest.withColumn("_file", M.manifest_file_key(manifest, root))
    return keyed.join(listing, "_file", how).drop("_file")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a result in the shared checkpoint folder so later actions
    reuse it instead of scoring again, and survive executor loss."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------- SQL scoring function

def classify_image_sql(spark: SparkSession, files: DataFrame, handle: SC.ModelHandle,
                       backend: str = "pytorch") -> DataFrame:
    """Apply the registered ``classify_image`` SQL function to every image file
    under the serving folder; pred is null for empty or undecodable content."""
    C.check_backend(backend)
    SC.register_classify_image(spark, handle)
    SC.spread(M.serving_files(files.select("path", "content"))).createOrReplaceTempView("serving_files")
    scored = spark.sql(
        "SELECT path, classify_image(content, :backend) AS pred FROM serving_files", args={"backend": backend}
    )
    return scored.select("path", SC.null_if_unscored("pred").alias("pred"))


def classify_image_sql_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_image_sql(spark, TB.id_images(spark, tables_dir), model_handle(spark, tables_dir))


def query_images(spark: SparkSession, manifest: DataFrame, files: DataFrame, handle: SC.ModelHandle,
                 sql: str | None = None, backend: str = "onnx", root: str = TB.SERVING_ROOT) -> DataFrame:
    """Expose the manifest as view ``images`` (with an ``image`` bytes column),
    register ``classify_image`` and run caller SQL with ``:backend`` bound as a
    parameter.  The backend is checked before the statement is submitted."""
    C.check_backend(backend)
    SC.register_classify_image(spark, handle)
    SC.spread(with_image_bytes(manifest, files, root=root)).createOrReplaceTempView("images")
    sql = sql or "SELECT image_path, classify_image(image, :backend) AS pred FROM images"
    out = spark.sql(sql, args={"backend": backend})
    if "pred" in out.columns:
        out = out.withColumn("pred", SC.null_if_unscored("pred"))
    return out


def query_images_sql_from_tables(spark: SparkSession, tables_dir: str, backend: str = "onnx") -> DataFrame:
    C.check_backend(backend)
    return query_images(
        spark, read_manifest_table(spark, tables_dir), TB.id_images(spark, tables_dir),
        model_handle(spark, tables_dir), backend=backend,
    )


# ---------------------------------------------------------------- backends

def score_with_backend(manifest: DataFrame, files: DataFrame, handle: SC.ModelHandle,
                       backend: str = "pytorch", root: str = TB.SERVING_ROOT) -> DataFrame:
    """Probabilities for manifest rows whose file exists and decodes, on the named backend.

    Each file is scored once, however many rows name it."""
    C.check_backend(backend)
    keyed = manifest.select("image_path", M.manifest_file_key(manifest, root).alias("_file"))
    named = files.select(F.col("path").alias("_file"), "content").join(keyed.select("_file").distinct(), "_file", "left_semi")
    scored = SC.spread(named).select("_file", SC.score_udf(handle, backend)("content").alias("s"))
    return keyed.join(scored.where(F.col("s.status") == "ok"), "_file").select(
        "image_path",
        F.lit(backend).alias("backend"),
        F.col("s.predicted_class").alias("predicted_class"),
        F.transform("s.probs", lambda x: x.cast("float")).alias("probs"),
    )


def score_with_backend_from_tables(spark: SparkSession, tables_dir: str, backend: str = "pytorch",
                                   model_id: str = DEFAULT_MODEL) -> DataFrame:
    C.check_backend(backend)
    return score_with_backend(
        read_manifest_table(spark, tables_dir), TB.id_images(spark, tables_dir),
        model_handle(spark, tables_dir, model_id), backend,
    )


def score_clean_manifest(manifest: DataFrame, files: DataFrame, handle: SC.ModelHandle, quarantine_path: str,
                         backend: str = "pytorch", root: str = TB.SERVING_ROOT) -> DataFrame:
    """Check the manifest, set its failing rows aside in a new quarantine table, and score the others.

    One row per clean manifest row whose image decodes, as ``score_with_backend`` gives them."""
    C.check_backend(backend)
    M.write_quarantine(M.manifest_problems(manifest, files, root), quarantine_path)
    problems = manifest.sparkSession.read.parquet(quarantine_path)
    return score_with_backend(M.clean_manifest(manifest, problems), files, handle, backend, root)


def score_clean_manifest_from_tables(spark: SparkSession, tables_dir: str, backend: str = "pytorch",
                                     quarantine_path: str | None = None) -> DataFrame:
    return score_clean_manifest(
        read_manifest_table(spark, tables_dir), TB.id_images(spark, tables_dir), model_handle(spark, tables_dir),
        quarantine_path or scratch_path(spark, "manifest-quarantine"), backend,
    )


def backend_agreement(files: DataFrame, handle: SC.ModelHandle) -> DataFrame:
    """Score each decodable serving image on both backends in one pass and
    report the largest probability difference and whether the classes agree."""
    rows = SC.spread(M.serving_files(files.select("path", "content")))
    both = rows.select(
        "path",
        SC.score_udf(handle, "pytorch")("content").alias("a"),
        SC.score_udf(handle, "onnx")("content").alias("b"),
    ).where((F.col("a.status") == "ok") & (F.col("b.status") == "ok"))
    diff = F.array_max(F.zip_with("a.probs", "b.probs", lambda x, y: F.abs(x - y)))
    return both.select(
        "path",
        diff.alias("max_abs_diff"),
        (F.col("a.predicted_class") == F.col("b.predicted_class")).alias("same_class"),
    )


def backend_agreement_from_tables(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    return backend_agreement(TB.id_images(spark, tables_dir), model_handle(spark, tables_dir, model_id))


# ---------------------------------------------------------------- whole batch jobs

def _details_columns(pred: str = "pred") -> list:
    p = F.col(pred)
    return [
        "image_path",
        "actual_class",
        p["pred_label"].alias("pred_label"),
        "actual_class_id",
        p["pred_class_id"].alias("pred_class_id"),
        *[S.round_half_up(p[f], 2).alias(f) for f in
          ("pred_class_confidence", "class_0_prob", "class_1_prob", "class_2_prob")],
    ]


def score_manifest(spark: SparkSession, manifest: DataFrame, files: DataFrame, handle: SC.ModelHandle,
                   backend: str, on_error: str = "null", root: str = TB.SERVING_ROOT) -> DataFrame:
    """Manifest rows (repeats kept) with the prediction struct.

    The manifest is exposed as view ``images`` and the file listing as
    ``image_files``; the registered SQL function scores each distinct file the
    manifest names exactly once (repeated paths fold in a partial
    aggregation), and predictions join back to every manifest row.  In strict
    mode ('fail') a row without a file stops the job on the driver before any
    scoring and an undecodable file fails the scoring task; 'null' keeps such
    rows with a null prediction and 'skip' leaves them out."""
    if on_error not in SC.ON_ERROR:
        raise ValueError(f"on_error must be one of {SC.ON_ERROR}")
    C.check_backend(backend)
    keyed = manifest.withColumn("_file", M.manifest_file_key(manifest, root))
    listing = files.select(F.col("path").alias("_file"), F.col("content").alias("image"))
    if on_error == "fail" and keyed.join(listing.select("_file"), "_file", "left_anti").limit(1).count():
        raise FileNotFoundError("manifest rows without an image file; use on_error='null' to keep them")
    SC.register_classify_image(spark, handle, on_error=on_error)
    keyed.createOrReplaceTempView("images")
    listing.createOrReplaceTempView("image_files")
    needed = spark.sql(
        "SELECT f._file, f.image FROM (SELECT DISTINCT _file FROM images WHERE _file IS NOT NULL) AS k "
        "JOIN image_files AS f ON f._file = k._file"
    )
    SC.spread(needed).createOrReplaceTempView("images_to_score")
    scored = spark.sql(
        "SELECT _file, classify_image(image, :backend) AS pred FROM images_to_score", args={"backend": backend}
    )
    out = keyed.join(scored, "_file", "left")
    out = out.select("image_path", "actual_class", "actual_class_id", SC.null_if_unscored("pred").alias("pred"))
    return out.where(F.col("pred").isNotNull()) if on_error == "skip" else out


def batch_prediction_details(spark: SparkSession, manifest: DataFrame, files: DataFrame, handle: SC.ModelHandle,
                             backend: str = "pytorch", on_error: str = "fail", output_path: str | None = None,
                             preview_rows: int = 30, seed: int = 7, show: bool = False,
                             single_file: bool = False, root: str = TB.SERVING_ROOT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The whole scoring job: score every manifest row once, write the nine
    prediction-detail columns as a headed CSV, and return (details, preview,
    pairwise confusion counts), all read from the one scored result.  With
    ``show`` the preview rows (untruncated) and the counts are printed."""
    C.check_backend(backend)
    scored = cut_lineage(score_manifest(spark, manifest, files, handle, backend, on_error, root))
    details = scored.select(*_details_columns())
    sinks.write_predictions_csv(details, output_path or scratch_path(spark, "prediction-details"), single_file)
    preview = R.random_preview(scored.withColumn("_k", F.xxhash64("image_path", "actual_class", "actual_class_id")),
                               preview_rows, seed, key="_k").select(*_details_columns())
    pairwise = pairwise_counts(scored.where(F.col("actual_class_id").isin(0, 1)))
    if show:
        preview.show(preview_rows, truncate=False)
        pairwise.show(truncate=False)
    return details, preview, pairwise


def pairwise_counts(scored: DataFrame) -> DataFrame:
    """One row of crop-versus-font cells; all null on empty input."""
    a, p = F.col("actual_class_id"), F.col("pred.pred_class_id")

    def cell(x, y):
        return F.sum(F.when((a == x) & (p == y), 1).otherwise(0)).cast("long")

    pre = R.PAIRWISE_PREFIX
    return scored.agg(
        cell(1, 1).alias(f"{pre}true_positives"),
        cell(0, 1).alias(f"{pre}false_positives"),
        cell(0, 0).alias(f"{pre}true_negatives"),
        cell(1, 0).alias(f"{pre}false_negatives"),
    )


def batch_prediction_details_from_tables(spark: SparkSession, tables_dir: str, backend: str = "pytorch",
                                         model_id: str = DEFAULT_MODEL, on_error: str = "null") -> DataFrame:
    C.check_backend(backend)
    details, _, _ = batch_prediction_details(
        spark, read_manifest_table(spark, tables_dir), TB.id_images(spark, tables_dir),
        model_handle(spark, tables_dir, model_id), backend, on_error,
    )
    return details


def batch_pairwise_confusion(spark: SparkSession, manifest: DataFrame, files: DataFrame, handle: SC.ModelHandle,
                             backend: str = "pytorch", on_error: str = "null",
                             root: str = TB.SERVING_ROOT) -> DataFrame:
    """Filter to true classes 0 and 1 before scoring, score each kept row once,
    and count the crop-versus-font cells."""
    kept = M.filter_classes(manifest, (0, 1))
    return pairwise_counts(score_manifest(spark, kept, files, handle, backend, on_error, root))


def batch_pairwise_confusion_from_tables(spark: SparkSession, tables_dir: str, backend: str = "pytorch",
                                         model_id: str = DEFAULT_MODEL) -> DataFrame:
    C.check_backend(backend)
    return batch_pairwise_confusion(
        spark, read_manifest_table(spark, tables_dir), TB.id_images(spark, tables_dir),
        model_handle(spark, tables_dir, model_id), backend,
    )


def sequential_prediction_records(spark: SparkSession, manifest: DataFrame, files: DataFrame,
                                  handle: SC.ModelHandle, backend: str = "pytorch", on_error: str = "null",
                                  output_path: str | None = None, single_file: bool = False,
                                  root: str = TB.SERVING_ROOT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Score rows whose file exists, write eight-column records to 4 places as
    a headed CSV, and compute one-versus-rest counts (positive class 1) from
    the written rows.  Returns (records, missing rows, counts)."""
    C.check_backend(backend)
    missing = M.missing_images(manifest, files, root)
    keyed = manifest.withColumn("_file", M.manifest_file_key(manifest, root))
    present = keyed.join(files.select(F.col("path").alias("_file")), "_file", "left_semi").drop("_file")
    scored = score_manifest(spark, present, files, handle, backend, on_error, root).where(
        F.col("pred.pred_class_id").isNotNull()
    )
    p = F.col("pred")
    records = scored.select(
        "image_path", "actual_class", "actual_class_id",
        p["pred_class_id"].alias("predicted_class"),
        S.round_half_even(p["pred_class_confidence"], 4).alias("confidence"),
        *[S.round_half_even(p[f"class_{i}_prob"], 4).alias(f"class_{i}_prob") for i in range(3)],
    )
    path = output_path or scratch_path(spark, "prediction-records")
    missing.write.mode("overwrite").parquet(f"{path}-missing")
    sinks.write_predictions_csv(records, path, single_file)
    written = sinks.read_predictions_csv(spark, path, records.schema)
    counts = written.agg(*R.one_vs_rest_cells("actual_class_id", "predicted_class", 1))
    return written, missing, counts


def sequential_prediction_records_from_tables(spark: SparkSession, tables_dir: str, backend: str = "pytorch",
                                              model_id: str = DEFAULT_MODEL) -> DataFrame:
    C.check_backend(backend)
    records, _, _ = sequential_prediction_records(
        spark, read_manifest_table(spark, tables_dir), TB.id_images(spark, tables_dir),
        model_handle(spark, tables_dir, model_id), backend,
    )
    return records


def write_predictions_csv_from_tables(spark: SparkSession, tables_dir: str, single_file: bool = False) -> DataFrame:
    """Overwrite a folder with the prediction-detail rows as a headed CSV
    (optionally one file) and read the written rows back with their schema."""
    details = R.prediction_details_from_tables(spark, tables_dir)
    path = scratch_path(spark, "predictions-csv")
    sinks.write_predictions_csv(details, path, single_file=single_file)
    return sinks.read_predictions_csv(spark, path, details.schema)
