"""Write small ONNX graphs as protobuf bytes without the ``onnx`` package.

Only the message fields the graphs here need are encoded: a model with one
graph of nodes, float initialisers, and typed inputs and outputs with a
dynamic batch axis.  ONNX Runtime loads the result directly from bytes.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence

import numpy as np

FLOAT = 1  # TensorProto.DataType.FLOAT
ATTR_FLOAT, ATTR_INT, ATTR_INTS = 1, 2, 7


def _varint(n: int) -> bytes:
    n &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _key(field: int, wire: int) -> bytes:
    return _varint((field << 3) | wire)


def _int(field: int, value: int) -> bytes:
    return _key(field, 0) + _varint(value)


def _bytes(field: int, value: bytes) -> bytes:
    return _key(field, 2) + _varint(len(value)) + value


def _str(field: int, value: str) -> bytes:
    return _bytes(field, value.encode())


def _float(field: int, value: float) -> bytes:
    return _key(field, 5) + struct.pack("<f", value)


def tensor(name: str, array: np.ndarray) -> bytes:
    a = np.ascontiguousarray(array, dtype=np.float32)
    body = b"".join(_int(1, d) for d in a.shape) + _int(2, FLOAT) + _str(8, name) + _bytes(9, a.tobytes())
    return body


def attribute(name: str, value) -> bytes:
    if isinstance(value, float):
        return _str(1, name) + _float(2, value) + _int(20, ATTR_FLOAT)
    if isinstance(value, int):
        return _str(1, name) + _int(3, value) + _int(20, ATTR_INT)
    return _str(1, name) + b"".join(_int(8, int(v)) for v in value) + _int(20, ATTR_INTS)


def node(op: str, inputs: Sequence[str], outputs: Sequence[str], name: str = "", **attrs) -> bytes:
    body = b"".join(_str(1, i) for i in inputs) + b"".join(_str(2, o) for o in outputs)
    body += _str(3, name or f"{op}_{outputs[0]}") + _str(4, op)
    body += b"".join(_bytes(5, attribute(k, v)) for k, v in attrs.items())
    return body


def value_info(name: str, dims: Sequence[int | str]) -> bytes:
    shape = b"".join(
        _bytes(1, _str(2, d) if isinstance(d, str) else _int(1, d)) for d in dims
    )
    tensor_type = _int(1, FLOAT) + _bytes(2, shape)
    return _str(1, name) + _bytes(2, _bytes(1, tensor_type))


def model(nodes: Sequence[bytes], initializers: Sequence[bytes], inputs: Sequence[bytes],
          outputs: Sequence[bytes], opset: int = 13, name: str = "graph") -> bytes:
    graph = b"".join(_bytes(1, n) for n in nodes) + _str(2, name)
    graph += b"".join(_bytes(5, t) for t in initializers)
    graph += b"".join(_bytes(11, v) for v in inputs) + b"".join(_bytes(12, v) for v in outputs)
    opset_id = _str(1, "") + _int(2, opset)
    return _int(1, 7) + _str(2, "idsift") + _bytes(7, graph) + _bytes(8, opset_id)


def linear_graph(weight: np.ndarray, bias: np.ndarray | None, input_dims: Sequence[int]) -> bytes:
    """logits = flatten(input) @ weight.T + bias, for input 'input' of shape
    [batch, *input_dims] and output 'output' of shape [batch, classes]."""
    k, d = weight.shape
    nodes, inits = [], [tensor("W", np.asarray(weight, np.float32).T)]
    x = "input"
    if len(input_dims) > 1:
        nodes.append(node("Flatten", ["input"], ["flat"], axis=1))
        x = "flat"
    if bias is not None:
        inits.append(tensor("B", np.asarray(bias, np.float32)))
        nodes.append(node("MatMul", [x, "W"], ["xw"]))
        nodes.append(node("Add", ["xw", "B"], ["output"]))
    else:
        nodes.append(node("MatMul", [x, "W"], ["output"]))
    return model(nodes, inits, [value_info("input", ["batch", *input_dims])], [value_info("output", ["batch", k])])


def conv_net_graph(convs, fc, pooled: tuple[int, int] | None, size: int) -> bytes:
    """A convolutional network with batch norm already folded into ``convs``
    ((weight, bias, max_pool) per block), dense layers ``fc`` ((weight, bias)
    pairs, ReLU between them) and an optional average pool to ``pooled``.
    Input 'input' is [batch, 3, size, size]; output 'output' is the logits."""
    nodes, inits = [], []
    x = "input"
    side = size
    for i, (w, b, pool) in enumerate(convs):
        inits += [tensor(f"conv{i}_w", w), tensor(f"conv{i}_b", b)]
        nodes.append(node("Conv", [x, f"conv{i}_w", f"conv{i}_b"], [f"c{i}"], kernel_shape=[3, 3], pads=[1, 1, 1, 1]))
        nodes.append(node("Relu", [f"c{i}"], [f"r{i}"]))
        x = f"r{i}"
        if pool:
            nodes.append(node("MaxPool", [x], [f"p{i}"], kernel_shape=[2, 2], strides=[2, 2]))
            x = f"p{i}"
            side //= 2
    if pooled:
        if side % pooled[0] or side % pooled[1]:
            raise ValueError("average pooling needs a size divisible by the pooled size")
        k = [side // pooled[0], side // pooled[1]]
        nodes.append(node("AveragePool", [x], ["avg"], kernel_shape=k, strides=k))
        x = "avg"
    nodes.append(node("Flatten", [x], ["flat"], axis=1))
    x = "flat"
    for j, (w, b) in enumerate(fc):
        inits += [tensor(f"fc{j}_w", w), tensor(f"fc{j}_b", b)]
        out = "output" if j == len(fc) - 1 else f"fc{j}"
        nodes.append(node("Gemm", [x, f"fc{j}_w", f"fc{j}_b"], [out], transB=1))
        if j < len(fc) - 1:
            nodes.append(node("Relu", [out], [f"fr{j}"]))
            out = f"fr{j}"
        x = out
    classes = int(fc[-1][0].shape[0])
    return model(nodes, inits, [value_info("input", ["batch", 3, size, size])], [value_info("output", ["batch", classes])])
