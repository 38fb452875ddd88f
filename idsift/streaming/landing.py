"""Score image files as they land in the serving folder.

A file stream (``binaryFile`` on a real folder, or appended file-listing
rows) feeds ``foreachBatch``: each micro-batch is scored with the broadcast
model and written to its own ``batch_id`` partition, replaced on replay.  The
file source commits which files each batch took, so after any stop the job
resumes where it left off and every file gets exactly one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idsift.operators import scoring as SC
from idsift.plans import manifest as M
from idsift.plans.effective import truth_by_path
from idsift.session import checkpoint_root, scratch_path
from idsift.sources import tables as TB

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Columns of Spark's binary-file source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

OUTPUT_COLUMNS = ["image_path", "status", "pred_class_id", "pred_class_confidence", "class_0_prob", "class_1_prob",
                  "class_2_prob", "actual_class_id"]
OUTPUT_SCHEMA = ("image_path string, status string, pred_class_id int, pred_class_confidence double, class_0_prob double, "
                 "class_1_prob double, class_2_prob double, actual_class_id int")


def landing_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files under a folder, oldest first, with the file-listing columns."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select("path", F.col("modificationTime").alias("modified_at"), "length", "content")


def listing_stream(spark: SparkSession, path: str, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Appended file-listing rows stored as parquet files under ``path``, or in the tables there that fit ``glob``."""
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(TB.stream_path(path, glob) if glob else path)


def score_landed(batch: DataFrame, handle: SC.ModelHandle, truth: DataFrame, root_uri: str = M.SERVING_URI,
                 backend: str = "pytorch") -> DataFrame:
    """Score one batch of landed files (image files under the root only)."""
    files = M.serving_files(batch.select("path", "content"), root_uri)
    scored = SC.spread(files).select(
        F.expr(f"substring(path, {len(root_uri) + 1})").alias("image_path"),
        SC.score_udf(handle, backend)("content").alias("s"),
    )
    ok = F.col("s.status") == "ok"
    out = scored.select(
        "image_path",
        F.when(ok, "ok").otherwise("undecodable").alias("status"),
        F.col("s.predicted_class").alias("pred_class_id"),
        F.get("s.probs", F.col("s.predicted_class")).alias("pred_class_confidence"),
        *[F.get("s.probs", i).alias(f"class_{i}_prob") for i in range(3)],
    )
    return out.join(truth, "image_path", "left").select(*OUTPUT_COLUMNS)


def score_landing_stream(stream: DataFrame, handle: SC.ModelHandle, manifest: DataFrame, table_path: str,
                         checkpoint: str, available_now: bool = True, backend: str = "pytorch"):
    """Start the landing-folder scoring stream; returns the running query."""
    truth = truth_by_path(manifest, root=None)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        (
            score_landed(batch, handle, truth, backend=backend)
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(table_path)
        )

    q = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    return q.start()


def read_landed(spark: SparkSession, table_path: str) -> DataFrame:
    if not TB.table_exists(spark, table_path):
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    return spark.read.parquet(table_path).select(*OUTPUT_COLUMNS)


def stream_score_landing_images_from_tables(spark: SparkSession, tables_dir: str,
                                            model_id: str = "lin128-v1") -> DataFrame:
    from idsift.plans.scoring_jobs import model_handle

    checkpoint_root(spark)
    base = scratch_path(spark, "landing")
    stream = listing_stream(spark, tables_dir, "id_images.parquet")
    q = score_landing_stream(stream, model_handle(spark, tables_dir, model_id), TB.image_manifest(spark, tables_dir),
                             f"{base}/table", f"{base}/_checkpoint")
    q.awaitTermination()
    return read_landed(spark, f"{base}/table")
