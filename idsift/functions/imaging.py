"""Per-image pixel helpers used inside Arrow-batched Spark UDFs.

Everything here works on one image at a time with NumPy and is called from
vectorised ``pandas_udf`` / ``mapInPandas`` bodies in :mod:`idsift.operators`,
so Spark partitions and schedules the work.  Images are ``uint8`` arrays of
shape ``(height, width, 3)`` in RGB order.

PNG is decoded here with ``zlib`` and NumPy because no imaging library is a
required dependency.  Other formats are handed to Pillow when it is installed
and are reported as undecodable otherwise.
"""

from __future__ import annotations

import functools
import math
import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Scoring normalisation: per-channel mean and std of pixel / 255 (ImageNet values).
IMAGENET_MEAN = (0.485, 0.456, 0.406)
IMAGENET_STD = (0.229, 0.224, 0.225)


class UndecodableImage(ValueError):
    """Raised when bytes do not hold a complete, supported image."""


class MissingDecoder(RuntimeError):
    """Raised when a supported image cannot be decoded because a library is not installed.

    It stops the job, so that intact images are never left out without notice."""


def sniff_format(data: bytes | None) -> str | None:
    """Return 'png', 'jpeg' or 'gif' from the leading magic bytes, else None."""
    if not data:
        return None
    if data.startswith(PNG_SIGNATURE):
        return "png"
    if data.startswith(b"\xff\xd8\xff"):
        return "jpeg"
    if data.startswith(b"GIF87a") or data.startswith(b"GIF89a"):
        return "gif"
    return None


# PNG colour type -> samples per pixel.
_PNG_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


def _paeth_row(cur: np.ndarray, prev: np.ndarray, bpp: int) -> None:
    a = np.zeros(bpp, dtype=np.int16)
    c = np.zeros(bpp, dtype=np.int16)
    row = cur.astype(np.int16)
    up = prev.astype(np.int16)
    for i in range(0, len(row), bpp):
        b = up[i:i + bpp]
        p = a + b - c
        pa, pb, pc = np.abs(p - a), np.abs(p - b), np.abs(p - c)
        pred = np.where((pa <= pb) & (pa <= pc), a, np.where(pb <= pc, b, c))
        row[i:i + bpp] = (row[i:i + bpp] + pred) & 0xFF
        a = row[i:i + bpp]
        c = b
    cur[:] = row.astype(np.uint8)


def _unfilter(raw: np.ndarray, height: int, stride: int, bpp: int) -> np.ndarray:
    """Undo PNG scanline filters; ``raw`` holds height rows of 1 + stride bytes."""
    rows = raw.reshape(height, stride + 1)
    kinds = rows[:, 0]
    out = rows[:, 1:].copy()
    if not kinds.any():
        return out
    if kinds.max() > 4:
        raise UndecodableImage("bad PNG filter type")
    prev = np.zeros(stride, dtype=np.uint8)
    for y in range(height):
        cur = out[y]
        kind = kinds[y]
        if kind == 1:
            pad = (-stride) % bpp
            v = np.concatenate([cur, np.zeros(pad, np.uint8)]).reshape(-1, bpp)
            cur[:] = (np.cumsum(v.astype(np.int64), axis=0) & 0xFF).astype(np.uint8).reshape(-1)[:stride]
        elif kind == 2:
            cur[:] = cur + prev
        elif kind == 3:
            row = cur.astype(np.int32)
            up = prev.astype(np.int32)
            for i in range(stride):
                left = row[i - bpp] if i >= bpp else 0
                row[i] = (row[i] + ((left + up[i]) >> 1)) & 0xFF
            cur[:] = row.astype(np.uint8)
        elif kind == 4:
            _paeth_row(cur, prev, bpp)
        prev = cur
    return out


def _unpack_samples(rows: np.ndarray, width: int, channels: int, depth: int) -> np.ndarray:
    """Turn unfiltered scanlines into an (h, w, channels) array of sample values."""
    h = rows.shape[0]
    if depth == 8:
        return rows[:, : width * channels].reshape(h, width, channels)
    if depth == 16:
        v = rows[:, : width * channels * 2].reshape(h, width * channels, 2).astype(np.uint16)
        return ((v[..., 0] << 8) | v[..., 1]).reshape(h, width, channels)
    bits = np.unpackbits(rows, axis=1)
    n = width * channels
    bits = bits[:, : n * depth].reshape(h, n, depth)
    weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint8)
    return (bits * weights).sum(axis=2).astype(np.uint8).reshape(h, width, channels)


# Adam7 interlace passes: (x start, y start, x step, y step).
_ADAM7 = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))


def decode_png(data: bytes) -> np.ndarray:
    """Decode a complete PNG to 8-bit RGB.

    Grey is copied to three channels, palette entries are expanded and alpha
    is dropped without blending.  16-bit samples keep their high byte.
    Truncated streams, bad chunk CRCs and missing IEND raise UndecodableImage.
    """
    if not data.startswith(PNG_SIGNATURE):
        raise UndecodableImage("not a PNG")
    pos = len(PNG_SIGNATURE)
    header = None
    palette = None
    idat = []
    ended = False
    n = len(data)
    while pos + 8 <= n:
        (length,) = struct.unpack(">I", data[pos:pos + 4])
        kind = data[pos + 4:pos + 8]
        end = pos + 12 + length
        if end > n:
            raise UndecodableImage("truncated chunk")
        body = data[pos + 8:pos + 8 + length]
        (crc,) = struct.unpack(">I", data[pos + 8 + length:end])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise UndecodableImage("bad chunk CRC")
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
            break
        pos = end
    if header is None or not idat or not ended:
        raise UndecodableImage("incomplete PNG")
    width, height, depth, colour, _, _, interlace = header
    if colour not in _PNG_CHANNELS or width == 0 or height == 0:
        raise UndecodableImage("unsupported PNG header")
    channels = _PNG_CHANNELS[colour]
    try:
        raw = np.frombuffer(zlib.decompress(b"".join(idat)), dtype=np.uint8)
    except zlib.error as exc:
        raise UndecodableImage(str(exc)) from exc
    bpp = max(1, channels * depth // 8)

    def read_pass(buf: np.ndarray, w: int, h: int) -> np.ndarray:
        stride = (w * channels * depth + 7) // 8
        need = h * (stride + 1)
        if buf.size < need:
            raise UndecodableImage("short image data")
        return _unpack_samples(_unfilter(buf[:need], h, stride, bpp), w, channels, depth), need

    if interlace == 0:
        samples, _ = read_pass(raw, width, height)
    else:
        samples = np.zeros((height, width, channels), dtype=np.uint16 if depth == 16 else np.uint8)
        offset = 0
        for x0, y0, dx, dy in _ADAM7:
            w = (width - x0 + dx - 1) // dx if width > x0 else 0
            h = (height - y0 + dy - 1) // dy if height > y0 else 0
            if w == 0 or h == 0:
                continue
            part, used = read_pass(raw[offset:], w, h)
            samples[y0::dy, x0::dx] = part
            offset += used
    if colour == 3:
        if palette is None:
            raise UndecodableImage("palette image without PLTE")
        idx = samples[..., 0].astype(np.intp)
        if idx.max(initial=0) >= len(palette):
            raise UndecodableImage("palette index out of range")
        return palette[idx]
    if depth == 16:
        samples = (samples >> 8).astype(np.uint8)
    elif depth < 8:
        samples = (samples.astype(np.uint16) * 255 // ((1 << depth) - 1)).astype(np.uint8)
    if colour in (0, 4):
        return np.repeat(samples[..., :1], 3, axis=2)
    return np.ascontiguousarray(samples[..., :3])


def _decode_with_pillow(data: bytes) -> np.ndarray:
    try:
        import io

        from PIL import Image
    except ImportError as exc:
        if sniff_format(data) == "jpeg":
            raise MissingDecoder("JPEG images need Pillow") from exc
        raise UndecodableImage("unsupported format") from exc
    try:
        with Image.open(io.BytesIO(data)) as im:
            im.load()
            return np.asarray(im.convert("RGB"), dtype=np.uint8)
    except Exception as exc:
        raise UndecodableImage(str(exc)) from exc


def decode_rgb(data: bytes | None) -> np.ndarray:
    """Decode image bytes to (h, w, 3) uint8 RGB, choosing the codec from the content."""
    if not data:
        raise UndecodableImage("empty file")
    if sniff_format(data) == "png":
        try:
            return decode_png(data)
        except (ValueError, IndexError, KeyError, OverflowError, struct.error, zlib.error) as exc:
            raise UndecodableImage(f"damaged PNG: {exc}") from exc
    if sniff_format(data) is None:
        raise UndecodableImage("unknown format")
    if sniff_format(data) == "jpeg" and b"\xff\xd9" not in data:  # its end mark
        raise UndecodableImage("truncated JPEG")
    return _decode_with_pillow(data)


def try_decode_rgb(data: bytes | None) -> np.ndarray | None:
    try:
        return decode_rgb(data)
    except UndecodableImage:
        return None


@functools.lru_cache(maxsize=256)
def _triangle_weights(in_size: int, out_size: int) -> np.ndarray:
    """(out, in) antialiased bilinear weights; the filter widens when shrinking."""
    scale = in_size / out_size
    support = max(scale, 1.0)
    centres = (np.arange(out_size) + 0.5) * scale
    lo = np.maximum((centres - support + 0.5).astype(np.int64), 0)
    hi = np.minimum((centres + support + 0.5).astype(np.int64), in_size)
    pos = np.arange(in_size)
    dist = (pos[None, :] + 0.5 - centres[:, None]) / support
    w = np.clip(1.0 - np.abs(dist), 0.0, None)
    w[(pos[None, :] < lo[:, None]) | (pos[None, :] >= hi[:, None])] = 0.0
    total = w.sum(axis=1, keepdims=True)
    total[total == 0] = 1.0
    return w / total


@functools.lru_cache(maxsize=256)
def _taps(in_size: int, out_size: int) -> tuple[np.ndarray, np.ndarray]:
    """The same weights without the zeros: (taps, out) input positions and their weights."""
    dense = _triangle_weights(in_size, out_size)
    first = (dense > 0).argmax(axis=1)
    index = first + np.arange((dense > 0).sum(axis=1).max())[:, None]
    weights = np.where(index < in_size, dense[np.arange(out_size), np.minimum(index, in_size - 1)], 0.0)
    return np.minimum(index, in_size - 1), weights


def _round_u8(x: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(x + 0.5), 0, 255).astype(np.uint8)


def resize_bilinear(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Antialiased bilinear resize ignoring aspect ratio, horizontal pass first,
    rounding to 8 bits after each pass."""
    h, w, _ = img.shape
    out = img
    if w != out_w:
        out = _round_u8(sum(out[:, at] * weight[:, None] for at, weight in zip(*_taps(w, out_w))))
    if h != out_h:
        out = _round_u8(sum(out[at] * weight[:, None, None] for at, weight in zip(*_taps(h, out_h))))
    return np.ascontiguousarray(out)


@functools.lru_cache(maxsize=256)
def _box_weights(in_size: int, out_size: int) -> np.ndarray:
    """(out, in) area-coverage weights: each output cell averages the input span it covers."""
    edges = np.arange(out_size + 1) * (in_size / out_size)
    pos = np.arange(in_size)
    left = np.maximum(edges[:-1, None], pos[None, :])
    right = np.minimum(edges[1:, None], pos[None, :] + 1)
    w = np.clip(right - left, 0.0, None)
    return w / w.sum(axis=1, keepdims=True)


def area_average(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Average an image down (or up) to out_h x out_w by area coverage, as float64 pixels."""
    h, w, _ = img.shape
    x = img.astype(np.float64)
    x = np.einsum("ow,hwc->hoc", _box_weights(w, out_w), x)
    return np.einsum("oh,hwc->owc", _box_weights(h, out_h), x)


def to_chw(img: np.ndarray) -> np.ndarray:
    """Channel-row-column float32 values in [0, 1]: all red, then green, then blue."""
    return (np.transpose(img, (2, 0, 1)).astype(np.float32) / np.float32(255.0)).reshape(-1)


def normalize_chw(tensor: np.ndarray, channels: int, mean, std) -> np.ndarray:
    """Per-channel (x - mean) / std on a flat channel-first tensor, single precision."""
    t = np.asarray(tensor, dtype=np.float32).reshape(channels, -1)
    m = np.asarray(mean, dtype=np.float32)[:, None]
    s = np.asarray(std, dtype=np.float32)[:, None]
    return ((t - m) / s).reshape(-1)


def flip_left_right(img: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(img[:, ::-1, :])


def rotate_nearest(img: np.ndarray, degrees: float) -> np.ndarray:
    """Rotate about the image centre on the same canvas, nearest neighbour, black fill.

    Output pixel centre (x + 0.5, y + 0.5) is mapped back by the inverse rotation;
    a positive angle turns the content counter-clockwise.
    """
    h, w, _ = img.shape
    if degrees == 0:
        return img.copy()
    theta = math.radians(degrees)
    cos, sin = math.cos(theta), math.sin(theta)
    cx, cy = w / 2.0, h / 2.0
    ys, xs = np.mgrid[0:h, 0:w]
    dx = xs + 0.5 - cx
    dy = ys + 0.5 - cy
    src_x = cos * dx - sin * dy + cx
    src_y = sin * dx + cos * dy + cy
    ix = np.floor(src_x).astype(np.int64)
    iy = np.floor(src_y).astype(np.int64)
    inside = (ix >= 0) & (ix < w) & (iy >= 0) & (iy < h)
    out = np.zeros_like(img)
    out[inside] = img[iy[inside], ix[inside]]
    return out


def _grey(img: np.ndarray) -> np.ndarray:
    # ITU-R 601-2 luma, the usual RGB -> L conversion.
    f = img.astype(np.float64)
    return f[..., 0] * 0.299 + f[..., 1] * 0.587 + f[..., 2] * 0.114


def _blend(a: np.ndarray, b, factor: float) -> np.ndarray:
    return np.clip(b + factor * (a - b), 0, 255)


def color_jitter(img: np.ndarray, brightness: float, contrast: float, saturation: float,
                 order: tuple[int, int, int]) -> np.ndarray:
    """Apply brightness (blend with black), contrast (with the mean grey) and saturation
    (with the per-pixel grey) factors in the given order, clamping after each step."""
    x = img.astype(np.float64)
    for step in order:
        if step == 0:
            x = _blend(x, 0.0, brightness)
        elif step == 1:
            x = _blend(x, float(_grey(np.rint(x)).mean()), contrast)
        else:
            x = _blend(x, _grey(np.rint(x))[..., None], saturation)
    return np.rint(x).astype(np.uint8)
