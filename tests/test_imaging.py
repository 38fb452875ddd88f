"""Pixel helpers against independent, plainly written computations (no Spark)."""

from __future__ import annotations

import math

import numpy as np
import pytest

from idsift.functions import imaging as im
from idsift.models.classifier import ImageClassifier, LoadedModel, check_backend
from tests.pngdata import encode_png

RNG = np.random.default_rng(3)


@pytest.mark.parametrize("filters", [(0,), (1,), (2,), (3,), (4,), (0, 1, 2, 3, 4)])
@pytest.mark.parametrize("interlace", [False, True])
def test_rgb_every_filter(filters, interlace):
    img = RNG.integers(0, 256, (9, 13, 3), dtype=np.uint8)
    out = im.decode_png(encode_png(img, 2, filters=filters, interlace=interlace))
    assert out.dtype == np.uint8 and np.array_equal(out, img)


def test_grey_is_copied_to_three_channels():
    grey = RNG.integers(0, 256, (5, 7, 1), dtype=np.uint8)
    out = im.decode_png(encode_png(grey, 0))
    assert np.array_equal(out, np.repeat(grey, 3, axis=2))


@pytest.mark.parametrize("depth", [1, 2, 4])
def test_low_bit_grey_scales_to_bytes(depth):
    top = (1 << depth) - 1
    grey = RNG.integers(0, top + 1, (4, 11, 1))
    out = im.decode_png(encode_png(grey, 0, depth=depth))
    assert np.array_equal(out[..., 0], (grey[..., 0] * 255 // top).astype(np.uint8))


def test_sixteen_bit_keeps_high_byte():
    img = RNG.integers(0, 65536, (3, 4, 3))
    out = im.decode_png(encode_png(img, 2, depth=16))
    assert np.array_equal(out, (img >> 8).astype(np.uint8))


@pytest.mark.parametrize("depth", [2, 8])
def test_palette_is_expanded(depth):
    palette = RNG.integers(0, 256, (1 << depth, 3))
    idx = RNG.integers(0, 1 << depth, (6, 5, 1))
    out = im.decode_png(encode_png(idx, 3, depth=depth, palette=palette))
    assert np.array_equal(out, palette[idx[..., 0]].astype(np.uint8))


def test_alpha_is_dropped_without_blending():
    rgba = RNG.integers(0, 256, (4, 4, 4), dtype=np.uint8)
    assert np.array_equal(im.decode_png(encode_png(rgba, 6)), rgba[..., :3])
    la = RNG.integers(0, 256, (4, 4, 2), dtype=np.uint8)
    assert np.array_equal(im.decode_png(encode_png(la, 4)), np.repeat(la[..., :1], 3, axis=2))


def test_one_pixel_image():
    px = np.array([[[10, 20, 30]]], dtype=np.uint8)
    assert np.array_equal(im.decode_png(encode_png(px, 2)), px)


@pytest.mark.parametrize("cut", [0, 8, 20, 40, -13, -1])
def test_truncated_or_damaged_files_are_undecodable(cut):
    data = encode_png(RNG.integers(0, 256, (8, 8, 3), dtype=np.uint8), 2)
    bad = data[:cut] if cut else b""
    assert im.try_decode_rgb(bad) is None


def test_bad_crc_and_foreign_formats():
    data = bytearray(encode_png(RNG.integers(0, 256, (4, 4, 3), dtype=np.uint8), 2))
    data[40] ^= 0xFF
    assert im.try_decode_rgb(bytes(data)) is None
    assert im.sniff_format(b"GIF89a....") == "gif"
    assert im.sniff_format(b"\xff\xd8\xff\xe0") == "jpeg"
    assert im.sniff_format(b"notes") is None
    assert im.try_decode_rgb(b"GIF89a" + b"\x00" * 20) is None


def _naive_resize_axis(src: np.ndarray, out_size: int) -> np.ndarray:
    """Per-output-pixel loop over the triangle filter, widened when shrinking."""
    n = src.shape[0]
    scale = n / out_size
    support = max(scale, 1.0)
    out = np.zeros((out_size,) + src.shape[1:])
    for o in range(out_size):
        centre = (o + 0.5) * scale
        lo = max(int(centre - support + 0.5), 0)
        hi = min(int(centre + support + 0.5), n)
        weights = [max(0.0, 1.0 - abs((i + 0.5 - centre) / support)) for i in range(lo, hi)]
        total = sum(weights)
        for w, i in zip(weights, range(lo, hi)):
            out[o] += w / total * src[i]
    return np.clip(np.floor(out + 0.5), 0, 255).astype(np.uint8)


@pytest.mark.parametrize("shape,target", [((150, 240), (128, 128)), ((24, 36), (128, 128)), ((7, 3), (5, 9)),
                                          ((128, 128), (8, 8)), ((1, 1), (4, 4))])
def test_resize_matches_per_pixel_loop(shape, target):
    img = RNG.integers(0, 256, shape + (3,), dtype=np.uint8)
    ref = img
    if shape[1] != target[1]:
        ref = _naive_resize_axis(ref.transpose(1, 0, 2), target[1]).transpose(1, 0, 2)
    if shape[0] != target[0]:
        ref = _naive_resize_axis(ref, target[0])
    got = im.resize_bilinear(img, *target)
    assert got.shape == target + (3,)
    assert np.abs(got.astype(int) - ref.astype(int)).max() <= 1


def test_one_pixel_resizes_to_uniform_image():
    px = np.array([[[7, 100, 250]]], dtype=np.uint8)
    out = im.resize_bilinear(px, 128, 128)
    assert (out == px).all()


def test_area_average_of_blocks():
    img = RNG.integers(0, 256, (16, 24, 3), dtype=np.uint8)
    ref = img.astype(float).reshape(8, 2, 8, 3, 3).mean(axis=(1, 3))
    assert np.allclose(im.area_average(img, 8, 8), ref)


def test_tensor_layout_and_normalisation_laws():
    img = RNG.integers(0, 256, (5, 6, 3), dtype=np.uint8)
    t = im.to_chw(img)
    h, w = 5, 6
    for c, y, x in [(0, 0, 0), (2, 4, 5), (1, 3, 2)]:
        assert round(float(t[c * h * w + y * w + x]) * 255) == img[y, x, c]
    assert np.array_equal(im.normalize_chw(t, 3, (0, 0, 0), (1, 1, 1)), t)
    n = im.normalize_chw(t, 3, im.IMAGENET_MEAN, im.IMAGENET_STD)
    assert np.isclose(n[0], (t[0] - 0.485) / 0.229, atol=1e-6)


def test_flip_and_rotate_laws():
    img = RNG.integers(0, 256, (6, 9, 3), dtype=np.uint8)
    assert np.array_equal(im.flip_left_right(im.flip_left_right(img)), img)
    assert np.array_equal(im.flip_left_right(img)[:, 0], img[:, -1])
    assert np.array_equal(im.rotate_nearest(img, 0.0), img)
    square = RNG.integers(0, 256, (8, 8, 3), dtype=np.uint8)
    assert np.array_equal(im.rotate_nearest(square, 90.0), np.rot90(square, 1))
    rotated = im.rotate_nearest(img, 15.0)
    assert rotated.shape == img.shape and (rotated[0, 0] == 0).all()


def test_colour_jitter_identity_and_clamp():
    img = RNG.integers(0, 256, (5, 5, 3), dtype=np.uint8)
    assert np.array_equal(im.color_jitter(img, 1.0, 1.0, 1.0, (0, 1, 2)), img)
    bright = im.color_jitter(np.full((2, 2, 3), 250, np.uint8), 1.2, 1.0, 1.0, (0, 1, 2))
    assert (bright == 255).all()


def test_onnx_graph_matches_named_weights():
    w = RNG.normal(size=(3, 3 * 4 * 4)).astype(np.float32)
    b = RNG.normal(size=3).astype(np.float32)
    model = ImageClassifier("t", "linear", 4, 4, im.IMAGENET_MEAN, im.IMAGENET_STD, ("a", "b", "c"), w, b)
    x = RNG.normal(size=(7, 48)).astype(np.float32)
    a = LoadedModel(model, "pytorch").logits(x)
    o = LoadedModel(model, "onnx").logits(x)
    assert np.allclose(a, o, rtol=1e-5, atol=1e-5)
    assert np.allclose(LoadedModel(model, "onnx").logits(x[:1]), a[:1], atol=1e-5)


def test_unknown_backend_is_rejected():
    with pytest.raises(ValueError):
        check_backend("tensorflow")


def test_model_round_trip():
    w = RNG.normal(size=(3, 12)).astype(np.float32)
    m = ImageClassifier("t", "pooled_linear", 2, 2, (0.5, 0.5, 0.5), (0.2, 0.2, 0.2), ("x", "y", "z"), w, None)
    back = ImageClassifier.from_bytes(m.to_bytes())
    assert back.arch == "pooled_linear" and back.class_names == ("x", "y", "z") and back.bias is None
    assert np.array_equal(back.weight, w)


def test_softmax_is_stable():
    from idsift.models.classifier import softmax

    p = softmax(np.array([1000.0, -1000.0, 1000.0]))
    assert math.isclose(p.sum(), 1.0) and p[0] == p[2] == 0.5


def test_head_gradient_matches_finite_differences():
    import pandas as pd

    from idsift.plans.network_training import _head_stats, _layout

    class Held:
        def __init__(self, value):
            self.value = value

    d, hidden, k = 6, 4, 3
    layout = _layout(hidden, d, k)
    flat = RNG.normal(size=sum(int(np.prod(s)) for _, s in layout)) * 0.5
    pdf = pd.DataFrame({"label": RNG.integers(0, k, 5), "x": list(RNG.normal(size=(5, d)))})

    def run(p):
        return np.frombuffer(next(_head_stats(Held(p), layout)(iter([pdf])))["v"][0], np.float64)

    base = run(flat)
    for i in range(0, len(flat), 3):
        step = np.zeros_like(flat)
        step[i] = 1e-6
        numeric = (run(flat + step)[-2] - run(flat - step)[-2]) / 2e-6
        assert abs(numeric - base[i]) < 1e-5 * max(1.0, abs(numeric))
