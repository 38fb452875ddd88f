"""Labels before training: which images to label next, and what gives the present labels away."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idsift.operators import images as I
from idsift.operators.scoring import spread
from idsift.plans import manifest as M
from idsift.plans.current import current_predictions
from idsift.plans.model_comparison import agreed_classes, labelled_files
from idsift.plans.scoring_jobs import cut_lineage
from idsift.plans.training_data import training_rows
from idsift.session import scratch_path
from idsift.sources import sinks
from idsift.sources import tables as TB

# ---------------------------------------------------------------- what to label next

def least_certain(files: DataFrame, manifest: DataFrame, log: DataFrame, model_ids: Sequence[str], n: int = 100,
                  root: str = TB.SERVING_ROOT) -> DataFrame:
    """The ``n`` unlabelled images whose average probabilities leave the first two classes closest.

    Current predictions of the given models count, each model once.  Images that no model
    has scored or that cannot be decoded are left out, and of equal contents the first one
    stays.  Only images that are still in question are decoded."""
    root_uri = "file:" + root
    latest = current_predictions(log).where(F.col("model_id").isin(list(model_ids)))
    means = [F.avg(f"class_{k}_prob") for k in range(3)]
    ordered = F.sort_array(F.array(*means), asc=False)
    margins = latest.groupBy("image_path").agg(
        F.count(F.lit(1)).cast("int").alias("n_models"), F.round(F.get(ordered, F.lit(0)) - F.get(ordered, F.lit(1)), 6).alias("margin"))
    margins = margins.withColumn("path", F.concat(F.lit(root_uri), "image_path"))
    open_ = M.serving_files(files.select("path", "content"), root_uri).join(agreed_classes(manifest, root), "path", "left_anti")
    candidates = spread(open_.join(margins, "path"))
    decoded = candidates.select("image_path", "n_models", "margin", F.sha2("content", 256).alias("content"),
                                I.decode_column("content")["height"].isNotNull().alias("decodes")).where("decodes")
    order = ["margin", "image_path"]
    first = decoded.withColumn("copy", F.row_number().over(Window.partitionBy("content").orderBy(*order))).where("copy <= 1")
    chosen = first.select("image_path", "n_models", "margin").orderBy(*order).limit(n)
    # At most n rows are left to be numbered.
    return chosen.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "image_path", "n_models", "margin")


def choose_images_to_label_from_tables(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Choose the images and write their paths as a headed CSV for the labelling tool."""
    models = [r.model_id for r in TB.model_registry(spark, tables_dir).select("model_id").distinct().collect()]
    chosen = cut_lineage(least_certain(TB.id_images(spark, tables_dir), TB.image_manifest(spark, tables_dir),
                                       TB.score_log(spark, tables_dir), models))
    sinks.write_predictions_csv(chosen.select("image_path"), output_path or scratch_path(spark, "to-label"), single_file=True)
    return chosen


# ---------------------------------------------------------------- what gives a label away

def label_giveaways(images: DataFrame) -> DataFrame:
    """How often a file property alone gives away the class, per set of images.

    ``images`` are (image_set, class, source, content).  An image is guessed when its class
    is strictly the most frequent one among the other images of its set with the same
    value.  The property ``none``, which all images share, shows what guessing gains
    without any.  Images that cannot be decoded are left out.

    Images are counted by value and class first, so a value that most images share costs
    one row a class."""
    decoded = spread(images).select("image_set", "class", "source", F.length("content").alias("length"),
                                    I.sniff_format("content").alias("format"), I.decode_column("content").alias("image"))
    decoded = decoded.where(F.col("image.height").isNotNull())
    values = {"format": F.col("format"), "extension": I.file_extension("source"), "length": F.col("length").cast("string"),
              "dimensions": F.concat_ws("x", "image.height", "image.width"), "none": F.lit("")}
    properties = F.inline(F.array(*[F.struct(F.lit(name).alias("property"), v.alias("value")) for name, v in values.items()]))
    by_class = decoded.select("image_set", "class", properties).groupBy("image_set", "property", "value", "class").agg(
        F.count(F.lit(1)).alias("n"))
    by_value = by_class.groupBy("image_set", "property", "value").agg(
        F.sum("n").alias("n"), F.sort_array(F.collect_list("n"), asc=False).alias("classes"))
    first, second = F.get("classes", F.lit(0)), F.coalesce(F.get("classes", F.lit(1)), F.lit(0))
    found = by_value.groupBy("image_set", "property").agg(
        F.sum("n").alias("n_images"), F.count(F.lit(1)).alias("n_values"),
        F.sum(F.when(first - 1 > second, first).otherwise(0)).alias("n_guessed"))
    return found.withColumn("guessed_share", F.col("n_guessed") / F.col("n_images"))


def find_label_giveaways_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the images that models are trained on and those that they are evaluated on."""
    training = training_rows(spark, tables_dir).select(F.lit("training").alias("image_set"), F.col("class_name").alias("class"), "source", "content")
    listed = labelled_files(TB.image_manifest(spark, tables_dir), TB.id_images(spark, tables_dir))
    evaluation = listed.select(F.lit("evaluation").alias("image_set"), F.col("actual_class_id").cast("string").alias("class"),
                               F.col("path").alias("source"), "content")
    return label_giveaways(training.unionByName(evaluation))
