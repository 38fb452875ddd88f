"""Data-parallel training of a convolutional network's dense head.

The convolution blocks stay fixed: each image passes through them once, and
the flattened features are materialised in the checkpoint folder.  Every
epoch is then one Spark job in which each task computes the loss, correct
count and gradient sums of the two dense layers over its rows with the
broadcast weights; the vectors are summed as a tree and the driver applies
an Adam step (weight decay added to the gradient).  Dropout is not applied,
so a run is deterministic for a seed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idsift.functions import imaging
from idsift.models import cnn
from idsift.operators.networks import NetworkHandle
from idsift.operators.row_results import row_udf
from idsift.operators.scoring import spread
from idsift.plans.training import _labelled_training_rows, rows_per_task, sum_vectors
from idsift.session import checkpoint_root, scratch_path, ship_package

HEAD_NAMES = ("fc1.weight", "fc1.bias", "fc2.weight", "fc2.bias")


def trunk_features(rows: DataFrame, handle: NetworkHandle, size: int = 128, mean=imaging.IMAGENET_MEAN,
                   std=imaging.IMAGENET_STD) -> DataFrame:
    """(image_id, label, x) with x the flattened convolution output of each
    decodable image, materialised so epochs never decode or convolve again."""
    checkpoint_root(rows.sparkSession)
    ship_package(rows.sparkSession)

    @row_udf(T.ArrayType(T.FloatType()))
    def features(content: bytes | None) -> np.ndarray | None:
        img = imaging.try_decode_rgb(content)
        if img is None:
            return None
        t = imaging.normalize_chw(imaging.to_chw(imaging.resize_bilinear(img, size, size)), 3, mean, std)
        return handle.load().trunk(t, size)[0]

    f = spread(rows).select("image_id", F.col("class_id").alias("label"),
                            features.asNondeterministic()("content").alias("x"))
    return f.where(F.col("x").isNotNull()).checkpoint(eager=True)


def _layout(hidden: int, d: int, k: int) -> list[tuple[str, tuple[int, ...]]]:
    return [("fc1.weight", (hidden, d)), ("fc1.bias", (hidden,)), ("fc2.weight", (k, hidden)), ("fc2.bias", (k,))]


def _unflatten(flat: np.ndarray, layout) -> dict[str, np.ndarray]:
    out, pos = {}, 0
    for name, shape in layout:
        n = int(np.prod(shape))
        out[name] = flat[pos:pos + n].reshape(shape)
        pos += n
    return out


_STATS_TYPE = T.StructType([T.StructField("v", T.BinaryType())])


def _head_stats(weights_bc, layout):
    """Per task: summed gradients of the dense head, then rows, loss sum and correct count."""

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p = _unflatten(weights_bc.value, layout)
        w1, b1, w2, b2 = (p[n] for n in HEAD_NAMES)
        acc = np.zeros(sum(int(np.prod(s)) for _, s in layout) + 3)
        for pdf in batches:
            if not len(pdf):
                continue
            x = np.stack(pdf["x"].to_numpy()).astype(np.float64)
            y = pdf["label"].to_numpy().astype(np.int64)
            pre = x @ w1.T + b1
            h = np.maximum(pre, 0)
            z = h @ w2.T + b2
            m = z.max(axis=1, keepdims=True)
            lse = (m + np.log(np.exp(z - m).sum(axis=1, keepdims=True)))[:, 0]
            rows = np.arange(len(y))
            dz = np.exp(z - lse[:, None])
            dz[rows, y] -= 1.0
            dh = (dz @ w2) * (pre > 0)
            grads = [dh.T @ x, dh.sum(axis=0), dz.T @ h, dz.sum(axis=0)]
            acc[:-3] += np.concatenate([g.reshape(-1) for g in grads])
            acc[-3:] += (len(y), float((lse - z[rows, y]).sum()), float((z.argmax(axis=1) == y).sum()))
        yield pd.DataFrame({"v": [acc.tobytes()]})

    return fn


def head_pass(features: DataFrame, flat: np.ndarray, layout) -> tuple[int, float, int, np.ndarray]:
    spark = features.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(flat)
    partial = features.select("label", "x").mapInPandas(_head_stats(bc, layout), _STATS_TYPE)
    total = sum_vectors(partial, "v", len(flat) + 3)
    bc.destroy()  # unpersisting would leave every epoch's weights with the driver
    return int(total[-3]), float(total[-2]), int(total[-1]), total[:-3]


def fit_head(features: DataFrame, weights: dict[str, np.ndarray], epochs: int = 50, lr: float = 1e-4,
             weight_decay: float = 1e-4, betas: tuple[float, float] = (0.9, 0.999), eps: float = 1e-8):
    """Adam on the dense head; returns (weights with the fitted head, history of
    (epoch, rows, loss, accuracy) measured before each epoch's step)."""
    features = rows_per_task(features)
    layout = [(n, weights[n].shape) for n in HEAD_NAMES]
    flat = np.concatenate([weights[n].reshape(-1).astype(np.float64) for n in HEAD_NAMES])
    m1, m2 = np.zeros_like(flat), np.zeros_like(flat)
    history = []
    for epoch in range(1, epochs + 1):
        n, loss, correct, grad = head_pass(features, flat, layout)
        if n == 0:
            history.append((epoch, 0, None, None))
            continue
        g = grad / n + weight_decay * flat
        m1 = betas[0] * m1 + (1 - betas[0]) * g
        m2 = betas[1] * m2 + (1 - betas[1]) * g * g
        flat = flat - lr * (m1 / (1 - betas[0] ** epoch)) / (np.sqrt(m2 / (1 - betas[1] ** epoch)) + eps)
        history.append((epoch, n, loss / n, 100.0 * correct / n))
    fitted = dict(weights)
    fitted.update({k: v.astype(np.float32) for k, v in _unflatten(flat, layout).items()})
    return fitted, history


def train_network_head_from_tables(spark: SparkSession, tables_dir: str, arch: str = "cnn4", epochs: int = 50,
                                   seed: int = 0, model_path: str | None = None) -> DataFrame:
    """Fit the dense head of a seeded convolutional network on the routed
    training images (classes numbered in name order) and save the weights
    with the architecture and label list.  Returns the epoch history."""
    rows, names = _labelled_training_rows(spark, tables_dir)
    weights = cnn.seeded_weights(arch, seed, classes=len(names))
    features = trunk_features(rows, NetworkHandle(spark, arch, weights))
    fitted, history = fit_head(features, weights, epochs)
    meta = {"arch": np.frombuffer(arch.encode(), np.uint8),
            "class_names": np.frombuffer("\n".join(names).encode(), np.uint8)}
    blob = cnn.to_bytes({**fitted, **meta})
    spark.createDataFrame([(arch, bytearray(blob))], "arch string, model binary").write.parquet(
        model_path or scratch_path(spark, "network-head"))
    return spark.createDataFrame(history, "epoch int, rows bigint, loss double, accuracy double")


def load_network(spark: SparkSession, path: str) -> tuple[str, dict[str, np.ndarray], list[str]]:
    """(architecture, weights, class names) of a network saved by the training job."""
    row = spark.read.parquet(path).first()
    stored = cnn.from_bytes(bytes(row["model"]))
    arch = bytes(stored.pop("arch")).decode()
    names = bytes(stored.pop("class_names")).decode().split("\n")
    return arch, stored, names
