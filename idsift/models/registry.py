"""The model registry: classifiers with their weights in a tensor table, or as ONNX graphs.

A graph is kept in the registry row itself, in the column ``graph``, which registries
without graphs lack.  A column ``temperature``, where there is one, holds each model's
calibration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idsift.models.classifier import ImageClassifier


def register_graph(registry: DataFrame, model_id: str, graph: bytes, class_names: Sequence[str],
                   mean: Sequence[float], std: Sequence[float]) -> DataFrame:
    """The registry with an ONNX graph as a further model.

    Raises ValueError for an unusable graph, labels that do not match its outputs, or a
    ``model_id`` that is taken."""
    model = ImageClassifier.from_graph_file(graph, class_names, mean, std, model_id)
    if registry.where(F.col("model_id") == model_id).limit(1).count():
        raise ValueError(f"model {model_id!r} is registered already")
    row = (model_id, model.arch, model.height, model.width, list(model.mean), list(model.std), list(model.class_names), graph)
    new = registry.sparkSession.createDataFrame(
        [row], "model_id string, arch string, input_height int, input_width int, mean array<double>, "
               "std array<double>, class_names array<string>, graph binary").withColumn("created_at", F.current_timestamp())
    return registry.unionByName(new, allowMissingColumns=True)


def load_all_models(registry: DataFrame, tensors: DataFrame) -> list[ImageClassifier]:
    """Every registered model, in the order of the ids."""
    ids = sorted(r.model_id for r in registry.select("model_id").distinct().collect())
    return [load_registered_model(registry, tensors, model_id) for model_id in ids]


def load_registered_model(registry: DataFrame, tensors: DataFrame, model_id: str) -> ImageClassifier:
    """Build one model from its registry row and weight tensors.

    Only the rows of one model reach the driver; their size is the model's
    parameter count, independent of any data table.  Repeated tensor rows are
    copies, so the first of each name is used.
    """
    reg = registry.where(F.col("model_id") == model_id).limit(1).collect()
    if not reg:
        raise KeyError(f"model {model_id!r} is not registered")
    r = reg[0]
    temperature = 1.0 if "temperature" not in r or r["temperature"] is None else r["temperature"]
    if "graph" in r and r["graph"] is not None:
        model = ImageClassifier.from_graph_file(bytes(r["graph"]), r["class_names"], r["mean"], r["std"], model_id)
        return replace(model, temperature=temperature)
    parts = (
        tensors.where(F.col("model_id") == model_id)
        .groupBy("tensor")
        .agg(F.first("shape").alias("shape"), F.first("values").alias("values"))
        .collect()
    )
    arrays = {p["tensor"]: np.asarray(p["values"], np.float32).reshape(p["shape"]) for p in parts}
    if "weight" not in arrays:
        raise KeyError(f"model {model_id!r} has no weight tensor")
    return ImageClassifier(
        model_id=model_id,
        arch=r["arch"],
        height=int(r["input_height"]),
        width=int(r["input_width"]),
        mean=tuple(float(x) for x in r["mean"]),
        std=tuple(float(x) for x in r["std"]),
        class_names=tuple(r["class_names"]),
        weight=arrays["weight"],
        bias=arrays.get("bias"),
        temperature=temperature,
    )

