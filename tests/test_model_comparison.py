"""Jobs over several models, against one model and one image at a time."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from idsift.functions import imaging
from idsift.models.onnx_graph import linear_graph
from idsift.models.registry import load_all_models, register_graph
from idsift.operators.scoring import ModelHandle
from idsift.sources import tables as TB

ROOT = "file:" + TB.SERVING_ROOT
LABELS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def models(spark, tables):
    return load_all_models(TB.model_registry(spark, tables), TB.model_tensors(spark, tables))


@pytest.fixture(scope="module")
def images(spark, tables):
    """Every serving image by path, None where it does not decode."""
    files = TB.id_images(spark, tables).where(F.col("path").startswith(ROOT) & F.lower("path").rlike(r"\.(png|jpe?g)$"))
    return {r.path: imaging.try_decode_rgb(bytes(r.content)) for r in files.collect()}


def logits_of(model, image):
    return model.logits(model.tensor(image)[None])[0].astype(float)


def graph(height=4, width=6):
    weight = np.random.default_rng(0).standard_normal((3, 3 * height * width)).astype(np.float32)
    return linear_graph(weight, None, [3, height, width])


def test_unusable_graphs_are_refused(spark, tables):
    registry = TB.model_registry(spark, tables)
    for model_id, data, labels in [("x", b"no graph", LABELS), ("x", graph(), LABELS[:2]), ("lin128-v1", graph(), LABELS)]:
        with pytest.raises(ValueError):
            register_graph(registry, model_id, data, labels, [0.5] * 3, [0.2] * 3)
