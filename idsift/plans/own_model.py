"""Scoring listed images with a trained ONNX file of your own, its labels and its preprocessing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idsift.models.classifier import ImageClassifier
from idsift.operators.scoring import ModelHandle, register_classify_image, spread
from idsift.plans import manifest as M
from idsift.plans.model_comparison import scores_of_models


def score_listed_images(paths: DataFrame, files: DataFrame, model: ImageClassifier, root: str,
                        sql_name: str | None = None) -> DataFrame:
    """One row for each distinct ``image_path``: its label, class, confidence and one probability per label.

    Paths are relative to ``root`` or absolute.  A path without a file, or whose file cannot
    be decoded, keeps only its path.  ``ImageClassifier.from_graph_file`` makes the model and
    refuses unusable graphs and wrong labels before anything is scored.  With ``sql_name``,
    the model is also offered as the SQL function ``sql_name(image, 'onnx')``."""
    spark = files.sparkSession
    if sql_name:
        register_classify_image(spark, ModelHandle(spark, model), sql_name)
    listed = paths.select("image_path", M.manifest_file_key(paths, root).alias("path")).distinct()
    named = files.select("path", "content").join(listed.select("path").distinct(), "path", "left_semi")
    scored = spread(named).select("path", F.get(scores_of_models([model], spark), F.lit(0)).alias("s"))
    # Only names and scores meet here, no image.
    found = listed.join(scored, "path", "left")
    predicted = F.col("s.predicted_class")
    labels = F.array(*[F.lit(name) for name in model.class_names])
    return found.select("image_path", F.get(labels, predicted).alias("pred_label"), predicted.alias("pred_class_id"),
                        F.get("s.probs", predicted).alias("confidence"), "s.probs")
