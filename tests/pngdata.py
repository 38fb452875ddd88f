"""A small PNG writer for tests (zlib + struct), covering colour types, bit
depths, every scanline filter and Adam7 interlacing."""

from __future__ import annotations

import struct
import zlib

import numpy as np

CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
ADAM7 = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def _pack_row(samples: np.ndarray, depth: int) -> bytes:
    flat = samples.reshape(-1).astype(np.uint16)
    if depth == 8:
        return flat.astype(np.uint8).tobytes()
    if depth == 16:
        return flat.astype(">u2").tobytes()
    bits = ((flat[:, None] >> np.arange(depth - 1, -1, -1)) & 1).astype(np.uint8).reshape(-1)
    return np.packbits(bits).tobytes()


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def _filter(raw: bytes, prev: bytes, bpp: int, kind: int) -> bytes:
    out = bytearray()
    for i, x in enumerate(raw):
        a = raw[i - bpp] if i >= bpp else 0
        b = prev[i] if prev else 0
        c = prev[i - bpp] if prev and i >= bpp else 0
        pred = {0: 0, 1: a, 2: b, 3: (a + b) // 2, 4: _paeth(a, b, c)}[kind]
        out.append((x - pred) & 0xFF)
    return bytes(out)


def _scanlines(samples: np.ndarray, depth: int, bpp: int, filters) -> bytes:
    out = bytearray()
    prev = b""
    for y in range(samples.shape[0]):
        raw = _pack_row(samples[y], depth)
        kind = filters[y % len(filters)]
        out.append(kind)
        out += _filter(raw, prev, bpp, kind)
        prev = raw
    return bytes(out)


def encode_png(samples: np.ndarray, colour: int, depth: int = 8, palette: np.ndarray | None = None,
               filters=(0, 1, 2, 3, 4), interlace: bool = False) -> bytes:
    """samples: (h, w, channels) integer sample values for the colour type."""
    h, w, ch = samples.shape
    bpp = max(1, ch * depth // 8)
    header = struct.pack(">IIBBBBB", w, h, depth, colour, 0, 0, 1 if interlace else 0)
    if interlace:
        data = b""
        for x0, y0, dx, dy in ADAM7:
            part = samples[y0::dy, x0::dx]
            if part.size:
                data += _scanlines(part, depth, bpp, filters)
    else:
        data = _scanlines(samples, depth, bpp, filters)
    body = b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", header)
    if palette is not None:
        body += _chunk(b"PLTE", palette.astype(np.uint8).tobytes())
    return body + _chunk(b"IDAT", zlib.compress(data)) + _chunk(b"IEND", b"")


def rgb_png(img: np.ndarray) -> bytes:
    return encode_png(img, 2)
