"""Cross-validation: how well a trained classifier does on images that it has not seen."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idsift.functions import scores as S
from idsift.models.classifier import ImageClassifier, softmax
from idsift.models.registry import load_registered_model
from idsift.plans import training as TR
from idsift.plans.training_data import GENUINE_FOLDER, training_rows
from idsift.session import scratch_path, ship_package
from idsift.sources import tables as TB

# Class folders in the order of the class ids.
CLASS_FOLDERS = ("fraud_5", "fraud_6", GENUINE_FOLDER)
FOLDS = 5


def with_folds(images: DataFrame, seed: int = 0, folds: int = FOLDS) -> DataFrame:
    """Add a fold from 1, drawn by content, so that copies of an image never stand on both sides."""
    return images.withColumn("fold", (F.pmod(F.xxhash64(F.lit(seed), F.md5("content")), F.lit(folds)) + 1).cast("int"))


def fit_folds(features: DataFrame, k: int, d: int, epochs: int = 50, lr: float = 1e-4, weight_decay: float = 1e-4,
              folds: int = FOLDS) -> np.ndarray:
    """One linear model per fold, each fitted to the rows (fold, label, x) of all other folds.

    All models are trained side by side: an epoch is one pass over the rows for all of them."""
    spark = features.sparkSession
    ship_package(spark)
    features = TR.rows_per_task(features)
    size = k * d + k
    params = np.zeros((folds, size))
    adam = TR.Adam(params.shape, lr)
    for _ in range(epochs):
        weights = spark.sparkContext.broadcast(params)

        def gradients(batches: Iterator[pd.DataFrame], weights=weights) -> Iterator[pd.DataFrame]:
            total = np.zeros((folds, size + 3))
            for rows in batches:
                if not len(rows):
                    continue
                x, y, fold = np.stack(rows["x"].to_numpy()).astype(np.float64), rows["label"].to_numpy(np.int64), rows["fold"].to_numpy()
                for i in range(folds):
                    seen = fold != i + 1
                    total[i] += TR.gradient_sums(x[seen], y[seen], weights.value[i], k, d)
            yield pd.DataFrame({"v": [total.tobytes()]})

        partial = features.select("fold", "label", "x").mapInPandas(gradients, "v binary")
        total = TR.sum_vectors(partial, "v", folds * (size + 3)).reshape(folds, size + 3)
        weights.unpersist()
        params = adam.step(params, total[:, :size] / np.maximum(total[:, size:size + 1], 1) + weight_decay * params)
    return params


def cross_validate(images: DataFrame, template: ImageClassifier, epochs: int = 50, seed: int = 0,
                   report_path: str | None = None) -> DataFrame:
    """Predict every image (image_id, class_name, content) with a model that has not seen its fold.

    ``template`` gives the architecture.  Images that cannot be decoded and classes other
    than the three known ones are left out.  A report at ``report_path`` holds, per fold,
    the accuracy and mean loss of its model on unseen and on training images."""
    spark = images.sparkSession
    k, d = len(CLASS_FOLDERS), 3 * template.height * template.width
    class_id = F.array_position(F.array(*[F.lit(c) for c in CLASS_FOLDERS]), F.col("class_name")).cast("int") - 1
    rows = with_folds(images, seed).withColumn("class_id", class_id).where("class_id >= 0")
    rows = rows.select(F.struct("image_id", "class_name", "fold").alias("image"), "class_id", "content")
    features = TR.training_features(rows, template, key="image").select("image.*", "label", "x")
    weights = spark.sparkContext.broadcast(fit_folds(features, k, d, epochs))

    @F.pandas_udf("array<array<double>>")
    def by_model(inputs: pd.Series) -> pd.Series:
        """The probabilities by the model of each fold."""
        if not len(inputs):
            return pd.Series([], dtype=object)
        x = np.stack(inputs.to_numpy()).astype(np.float64)
        probs = [softmax(x @ w[: k * d].reshape(k, d).T + w[k * d:]) for w in weights.value]
        return pd.Series([list(p) for p in np.stack(probs, axis=1)])

    path = scratch_path(spark, "fold-predictions")
    features.select("image_id", "class_name", "label", "fold", by_model("x").alias("models")).write.parquet(path)
    scored = spark.read.parquet(path)
    each = scored.select("label", "fold", F.posexplode("models").alias("model", "probs")).withColumn("model", F.col("model") + 1)
    each.groupBy(F.col("model").alias("fold"), F.when(F.col("model") == F.col("fold"), "unseen").otherwise("training").alias("images")).agg(
        F.count(F.lit(1)).alias("n"), (100 * F.avg((S.argmax("probs") == F.col("label")).cast("int"))).alias("accuracy"),
        F.avg(-F.ln(F.greatest(F.get("probs", F.col("label")), F.lit(1e-300)))).alias("mean_loss"),
    ).write.parquet(report_path or scratch_path(spark, "fold-report"))
    own = F.get("models", F.col("fold") - 1)
    return scored.select("image_id", "class_name", F.col("label").alias("actual_class_id"), "fold",
                         S.argmax(own).alias("predicted_class"), own.alias("probs"))


def cross_validate_classifier_from_tables(spark: SparkSession, tables_dir: str, epochs: int = 50, seed: int = 0,
                                          report_path: str | None = None) -> DataFrame:
    template = load_registered_model(TB.model_registry(spark, tables_dir), TB.model_tensors(spark, tables_dir), "pool8-v1")
    return cross_validate(training_rows(spark, tables_dir), template, epochs, seed, report_path)
