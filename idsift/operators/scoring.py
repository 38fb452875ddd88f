"""Model scoring as Arrow-batched Spark functions.

A model is broadcast once as bytes; each Python worker loads it on first use
and caches it by digest, so an executor loads each model once however many
tasks it runs.  Images arrive in Arrow batches and are scored in chunks of
``chunk`` rows, which bounds worker memory whatever the batch size.

The SQL function ``classify_image(image, backend)`` returns the six-field
prediction struct; it takes the encoded image bytes (or a readable path) and
the backend name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idsift.functions import imaging
from idsift.models import classifier as C
from idsift.session import ship_package

PREDICTION_TYPE = T.StructType(
    [
        T.StructField("pred_label", T.StringType()),
        T.StructField("pred_class_id", T.IntegerType()),
        T.StructField("pred_class_confidence", T.FloatType()),
        T.StructField("class_0_prob", T.FloatType()),
        T.StructField("class_1_prob", T.FloatType()),
        T.StructField("class_2_prob", T.FloatType()),
    ]
)

SCORE_TYPE = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("logits", T.ArrayType(T.FloatType())),
        T.StructField("probs", T.ArrayType(T.DoubleType())),
        T.StructField("predicted_class", T.IntegerType()),
    ]
)

# What happens to a row whose image is missing or undecodable: stop the job,
# keep it with a null prediction, or leave it out.
ON_ERROR = ("fail", "null", "skip")
DEFAULT_CHUNK = 64


class ModelHandle:
    """A broadcast model and the digest that keys its executor-side cache."""

    def __init__(self, spark: SparkSession, model: C.ImageClassifier):
        ship_package(spark)
        data = model.to_bytes()
        self.model = model
        self.digest = C.digest(data)
        self.broadcast = spark.sparkContext.broadcast(data)

    def load(self, backend: str) -> C.LoadedModel:
        return C.load(self.broadcast.value, self.digest, backend)


def _read_bytes(item) -> bytes | None:
    """Image bytes from a bytes value or a local path; None when absent."""
    if item is None:
        return None
    if isinstance(item, (bytes, bytearray, memoryview)):
        return bytes(item)
    path = str(item)
    if path.startswith("file:"):
        path = path[len("file://"):] if path.startswith("file://") else path[len("file:"):]
    try:
        with open(path, "rb") as fh:
            return fh.read()
    except OSError:
        return None


def score_images(items, backend: str, loaded: C.LoadedModel, on_error: str = "null",
                 chunk: int = DEFAULT_CHUNK) -> list[tuple[str, np.ndarray | None]]:
    """(status, logits) per item: 'ok', 'missing' (no bytes) or 'undecodable'."""
    out: list[tuple[str, np.ndarray | None]] = [("missing", None)] * len(items)
    pending_idx: list[int] = []
    pending_x: list[np.ndarray] = []

    def flush():
        if pending_idx:
            z = loaded.logits(np.stack(pending_x))
            for j, i in enumerate(pending_idx):
                out[i] = ("ok", z[j])
            pending_idx.clear()
            pending_x.clear()

    for i, item in enumerate(items):
        data = _read_bytes(item)
        if data is None:
            if on_error == "fail":
                raise FileNotFoundError(f"no image file for row {i}")
            continue
        img = imaging.try_decode_rgb(data)
        if img is None:
            if on_error == "fail":
                raise imaging.UndecodableImage("cannot decode image")
            out[i] = ("undecodable", None)
            continue
        pending_idx.append(i)
        pending_x.append(loaded.model.tensor(img))
        if len(pending_idx) >= chunk:
            flush()
    flush()
    return out


def _prediction_rows(results, class_names) -> pd.DataFrame:
    rows = []
    for status, z in results:
        if status != "ok":
            rows.append((None, None, None, None, None, None))
            continue
        p = C.softmax(z)
        k = int(np.argmax(p))
        label = class_names[k] if k < len(class_names) else "Unknown"
        probs = [float(p[i]) if i < len(p) else None for i in range(3)]
        rows.append((label, k, float(p[k]), *probs))
    return pd.DataFrame(rows, columns=PREDICTION_TYPE.fieldNames())


def prediction_udf(handle: ModelHandle, on_error: str = "null", chunk: int = DEFAULT_CHUNK):
    """Pandas UDF (image bytes or path, backend) -> prediction struct."""
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    row_mode = "fail" if on_error == "fail" else "null"
    names = list(handle.model.class_names)

    @F.pandas_udf(PREDICTION_TYPE)
    def classify(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for images, backends in batches:
            backend = C.check_backend(str(backends.iloc[0])) if len(backends) else "pytorch"
            if len(backends) and (backends != backend).any():
                parts = []
                for b, idx in backends.groupby(backends).groups.items():
                    res = score_images(list(images.loc[idx]), b, handle.load(C.check_backend(b)), row_mode, chunk)
                    parts.append(_prediction_rows(res, names).set_index(idx))
                yield pd.concat(parts).loc[images.index].reset_index(drop=True)
                continue
            loaded = handle.load(backend)
            yield _prediction_rows(score_images(list(images), backend, loaded, row_mode, chunk), names)

    return classify


def score_udf(handle: ModelHandle, backend: str, chunk: int = DEFAULT_CHUNK):
    """Pandas UDF image bytes -> (status, logits, probs, predicted_class) for one backend."""
    C.check_backend(backend)

    @F.pandas_udf(SCORE_TYPE)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for images in batches:
            loaded = handle.load(backend)
            rows = []
            for status, z in score_images(list(images), backend, loaded, "null", chunk):
                if status != "ok":
                    rows.append((status, None, None, None))
                else:
                    p = C.softmax(z)
                    rows.append((status, [float(v) for v in z], [float(v) for v in p], int(np.argmax(p))))
            yield pd.DataFrame(rows, columns=SCORE_TYPE.fieldNames())

    # Results are filtered on status and then projected: one scoring pass only.
    return score.asNondeterministic()


def register_classify_image(spark: SparkSession, handle: ModelHandle, name: str = "classify_image",
                            on_error: str = "null") -> None:
    """Register ``name(image, backend)`` for SQL.  Marked nondeterministic so a
    filter or several references to its fields never plan a second call."""
    spark.udf.register(name, prediction_udf(handle, on_error).asNondeterministic())


def classify_column(handle: ModelHandle, image: Column | str, backend: str, on_error: str = "null") -> Column:
    """Prediction struct for an image-bytes column; null when no prediction."""
    C.check_backend(backend)
    udf = prediction_udf(handle, on_error).asNondeterministic()
    col = F.col(image) if isinstance(image, str) else image
    return udf(col, F.lit(backend))


def null_if_unscored(pred: str = "pred") -> Column:
    """Turn an all-null prediction struct into a null struct."""
    return F.when(F.col(f"{pred}.pred_class_id").isNotNull(), F.col(pred))


def spread(df: DataFrame, parallelism: int | None = None) -> DataFrame:
    """Spread rows over the cluster before a Python scoring step.

    Round-robin repartitioning (locally sorted first, so a retried task sees
    the same rows) keeps one hot path from landing in a single task.  Without
    ``parallelism``, the partition count is ``spark.sql.shuffle.partitions`` or the
    cluster's parallelism, whichever is larger; both are known without running
    anything."""
    spark = df.sparkSession
    n = parallelism or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(int(n))


def score_decoded(images: DataFrame, handle: ModelHandle, backend: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Score rows of decoded images (height, width, data) on one backend.

    Adds ``logits`` (float), ``probs`` (double softmax) and ``predicted_class``
    (first largest) for rows the model can score."""
    C.check_backend(backend)

    @F.pandas_udf(SCORE_TYPE)
    def score(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hs, ws, data in batches:
            loaded = handle.load(backend)
            xs = [loaded.model.tensor(np.frombuffer(d, np.uint8).reshape(h, w, 3)) for h, w, d in zip(hs, ws, data)]
            rows = []
            for start in range(0, len(xs), chunk):
                part = xs[start:start + chunk]
                z = loaded.logits(np.stack(part)) if part else np.zeros((0, loaded.model.num_classes))
                for zi in z:
                    p = C.softmax(zi)
                    rows.append(("ok", [float(v) for v in zi], [float(v) for v in p], int(np.argmax(p))))
            yield pd.DataFrame(rows, columns=SCORE_TYPE.fieldNames())

    return images.withColumn("_s", score.asNondeterministic()("height", "width", "data")).select(
        "*", "_s.logits", "_s.probs", "_s.predicted_class"
    ).drop("_s")
