"""Image classifiers as immutable values: weights, architecture, preprocessing
and class labels travel together, so a model can be scored, saved and loaded
without outside configuration.

Architectures:

* ``linear``: resize to H x W (antialiased bilinear), scale to [0, 1],
  normalise per channel, logits = W x + b over the channel-row-column vector.
* ``pooled_linear``: the same after averaging the image down to H x W by area.
* ``graph``: a given ONNX graph from the tensor that ``linear`` uses to the logits.

Backends:

* ``pytorch``: named weight arrays evaluated with NumPy on CPU.
* ``onnx``: the same weights as an ONNX graph, or the given graph, run by ONNX Runtime.
"""

from __future__ import annotations

import hashlib
import io
import json
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

from idsift.functions import imaging

BACKENDS = ("pytorch", "onnx")
ARCHITECTURES = ("linear", "pooled_linear", "graph")


def check_backend(backend: str) -> str:
    """Reject unknown backend names on the driver, before any data is read."""
    if backend not in BACKENDS:
        raise ValueError(f"Unsupported backend: {backend!r}; use one of {', '.join(BACKENDS)}")
    return backend


@dataclass(frozen=True)
class ImageClassifier:
    model_id: str
    arch: str
    height: int
    width: int
    mean: tuple[float, ...]
    std: tuple[float, ...]
    class_names: tuple[str, ...]
    weight: np.ndarray | None = field(repr=False, default=None)
    bias: np.ndarray | None = field(repr=False, default=None)
    graph: bytes | None = field(repr=False, default=None)
    # Loaded models divide their logits by this, which changes confidences but no predicted class.
    temperature: float = 1.0

    @staticmethod
    def from_onnx(graph: bytes, class_names: Sequence[str], height: int, width: int, mean: Sequence[float],
                  std: Sequence[float], model_id: str = "onnx-graph") -> ImageClassifier:
        """A classifier around a trained ONNX graph, with the preprocessing it was trained for.

        Images go to the graph's first input; its first output holds the logits."""
        return ImageClassifier(model_id, "graph", height, width, tuple(mean), tuple(std), tuple(class_names), graph=graph)

    @staticmethod
    def from_graph_file(graph: bytes, class_names: Sequence[str], mean: Sequence[float], std: Sequence[float],
                        model_id: str = "onnx-graph") -> ImageClassifier:
        """``from_onnx`` with the image size that the graph's first input states.

        Raises ValueError for an unusable graph, or one whose outputs and labels differ in number."""
        height, width, outputs = graph_shape(graph)
        if outputs != len(class_names):
            raise ValueError(f"the graph has {outputs} outputs for {len(class_names)} labels")
        return ImageClassifier.from_onnx(graph, class_names, height, width, mean, std, model_id)

    @property
    def num_classes(self) -> int:
        return len(self.class_names) if self.weight is None else int(self.weight.shape[0])

    # ------------------------------------------------------------ preprocessing
    def tensor(self, img: np.ndarray) -> np.ndarray:
        """Model input for one decoded RGB image, float32 channel-row-column."""
        if self.arch == "pooled_linear":
            small = imaging.area_average(img, self.height, self.width)
            t = (np.transpose(small, (2, 0, 1)) / 255.0).astype(np.float32).reshape(-1)
        else:
            t = imaging.to_chw(imaging.resize_bilinear(img, self.height, self.width))
        return imaging.normalize_chw(t, 3, self.mean, self.std)

    # ------------------------------------------------------------ evaluation
    def logits(self, x: np.ndarray) -> np.ndarray:
        """(n, d) float32 inputs -> (n, k) float32 logits, the named-weights backend."""
        if self.weight is None:
            raise ValueError(f"model {self.model_id!r} is an ONNX graph; score it with backend 'onnx'")
        out = np.asarray(x, np.float32) @ self.weight.T.astype(np.float32)
        if self.bias is not None:
            out = out + self.bias.astype(np.float32)
        return out.astype(np.float32)

    def onnx_bytes(self) -> bytes:
        if self.graph is not None:
            return self.graph
        from idsift.models.onnx_graph import linear_graph

        return linear_graph(self.weight, self.bias, [3, self.height, self.width])

    # ------------------------------------------------------------ storage
    def to_bytes(self) -> bytes:
        meta = {
            "model_id": self.model_id, "arch": self.arch, "height": self.height, "width": self.width,
            "mean": list(self.mean), "std": list(self.std), "class_names": list(self.class_names),
            "temperature": self.temperature,
        }
        arrays = {name: np.asarray(value, np.float32) for name, value in (("weight", self.weight), ("bias", self.bias))
                  if value is not None}
        if self.graph is not None:
            arrays["graph"] = np.frombuffer(self.graph, np.uint8)
        buf = io.BytesIO()
        np.savez(buf, meta=np.frombuffer(json.dumps(meta).encode(), dtype=np.uint8), **arrays)
        return buf.getvalue()

    @staticmethod
    def from_bytes(data: bytes) -> ImageClassifier:
        z = np.load(io.BytesIO(data))
        meta = json.loads(bytes(z["meta"]).decode())
        return ImageClassifier(
            model_id=meta["model_id"], arch=meta["arch"], height=int(meta["height"]), width=int(meta["width"]),
            mean=tuple(meta["mean"]), std=tuple(meta["std"]), class_names=tuple(meta["class_names"]),
            weight=z["weight"] if "weight" in z.files else None, bias=z["bias"] if "bias" in z.files else None,
            graph=z["graph"].tobytes() if "graph" in z.files else None,
            temperature=meta.get("temperature", 1.0),
        )


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


# Per-process cache of loaded models and runtime sessions, keyed by
# (digest of the stored model bytes, backend).  Python workers are reused
# across tasks, so each executor process loads a model once.
_LOADED: dict[tuple[str, str], object] = {}


class _OnnxRunner:
    def __init__(self, graph: bytes, height: int, width: int):
        import onnxruntime as ort

        opts = ort.SessionOptions()
        opts.intra_op_num_threads = 1
        opts.inter_op_num_threads = 1
        self.session = ort.InferenceSession(graph, opts, providers=["CPUExecutionProvider"])
        self.input = self.session.get_inputs()[0].name
        batch, *item = self.session.get_inputs()[0].shape
        self.batch = batch if isinstance(batch, int) else None
        self.item = item if all(isinstance(d, int) for d in item) else [3, height, width]

    def logits(self, x: np.ndarray) -> np.ndarray:
        """Logits of ``x``; a graph with a fixed batch size gets full batches, the last one padded."""
        feed = np.asarray(x, np.float32).reshape([len(x), *self.item])
        step = self.batch or max(1, len(feed))
        padded = np.concatenate([feed, np.zeros([-len(feed) % step, *self.item], np.float32)])
        parts = [self.session.run(None, {self.input: padded[at:at + step]})[0] for at in range(0, len(padded), step)]
        return np.concatenate(parts).astype(np.float32)[:len(feed)]


def graph_shape(graph: bytes) -> tuple[int, int, int]:
    """(height, width, outputs) of an ONNX graph that takes N x 3 x height x width images."""
    try:
        runner = _OnnxRunner(graph, 0, 0)
        channels, height, width = runner.item
        if channels != 3 or height < 1 or width < 1:
            raise ValueError(f"its first input takes {runner.item}")
        logits = runner.logits(np.zeros((1, 3 * height * width), np.float32))
        if logits.ndim != 2:
            raise ValueError(f"its first output has {logits.ndim} axes")
    except Exception as error:  # the runtime has an exception for every kind of flaw
        raise ValueError(f"not a usable image classifier graph: {error}") from error
    return height, width, logits.shape[1]


class LoadedModel:
    """A classifier bound to a backend: preprocessing plus a logits function."""

    def __init__(self, model: ImageClassifier, backend: str):
        self.model = model
        self.backend = backend
        self._runner = _OnnxRunner(model.onnx_bytes(), model.height, model.width) if backend == "onnx" else None

    def logits(self, x: np.ndarray) -> np.ndarray:
        logits = self._runner.logits(x) if self._runner else self.model.logits(x)
        return logits if self.model.temperature == 1 else logits / np.float32(self.model.temperature)


def load(model_bytes: bytes, key: str, backend: str) -> LoadedModel:
    """Load a stored model once per process for a backend."""
    cached = _LOADED.get((key, backend))
    if cached is None:
        cached = LoadedModel(ImageClassifier.from_bytes(model_bytes), check_backend(backend))
        _LOADED[(key, backend)] = cached
    return cached


def softmax(z: np.ndarray) -> np.ndarray:
    z = np.asarray(z, np.float64)
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)
