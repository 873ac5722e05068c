"""Minimal PNG decoding to 8-bit RGB and encoding from RGB, with NumPy.

Used per row inside Arrow-batched Spark tasks.  Decoding follows the PNG
specification for every colour type (grey, RGB, palette, grey+alpha, RGBA) at
bit depths 1-16, plain or Adam7-interlaced.  Grey ``g`` becomes ``(g, g, g)``,
alpha is dropped without blending, 16-bit samples keep their high byte.
Truncated or corrupt files (bad chunk CRC, missing data or end chunk, failed
inflate) decode to ``None``.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Adam7 passes: (first column, first row, column step, row step).
_ADAM7 = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]


def _chunks(data: bytes):
    pos = len(SIGNATURE)
    while pos + 12 <= len(data):
        (length,) = struct.unpack(">I", data[pos:pos + 4])
        kind = data[pos + 4:pos + 8]
        body = data[pos + 8:pos + 8 + length]
        if len(body) != length or pos + 12 + length > len(data):
            raise ValueError("truncated chunk")
        (crc,) = struct.unpack(">I", data[pos + 8 + length:pos + 12 + length])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise ValueError("bad chunk crc")
        yield kind, body
        pos += 12 + length


def _unfilter(rows: np.ndarray, bpp: int) -> np.ndarray:
    """Undo the per-row filters (None, Sub, Up, Average, Paeth)."""
    if (rows[:, 0] > 2).any():
        return _unfilter_diagonally(rows, bpp)
    h, stride = rows.shape[0], rows.shape[1] - 1
    out = np.zeros((h, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.int32)
    for y in range(h):
        kind = rows[y, 0]
        line = rows[y, 1:].astype(np.int32)
        if kind == 0:
            cur = line
        elif kind == 1:
            pad = (-stride) % bpp
            cur = np.cumsum(np.concatenate([line, np.zeros(pad, np.int32)]).reshape(-1, bpp), axis=0)
            cur = cur.reshape(-1)[:stride] & 255
        elif kind == 2:
            cur = (line + prev) & 255
        else:
            raise ValueError("bad filter type")
        out[y] = cur
        prev = cur
    return out


def _unfilter_diagonally(rows: np.ndarray, bpp: int) -> np.ndarray:
    """Undo any filters along diagonals, whose pixels need only pixels of earlier diagonals."""
    kinds, h = rows[:, 0], len(rows)
    if (kinds > 4).any():
        raise ValueError("bad filter type")
    data = rows[:, 1:].reshape(h, -1, bpp).astype(np.int32)
    w = data.shape[1]
    out = np.zeros((h + 1, w + 1, bpp), np.int32)
    for t in range(h + w - 1):
        y = np.arange(max(0, t - w + 1), min(h, t + 1))
        x = t - y
        left, up, corner = out[y + 1, x], out[y, x + 1], out[y, x]
        p = left + up - corner
        pa, pb, pc = np.abs(p - left), np.abs(p - up), np.abs(p - corner)
        paeth = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, up, corner))
        guess = np.choose(kinds[y][:, None], [np.zeros_like(left), left, up, (left + up) >> 1, paeth])
        out[y + 1, x + 1] = (data[y, x] + guess) & 255
    return out[1:, 1:].reshape(h, -1).astype(np.uint8)


def _samples(raw: np.ndarray, width: int, height: int, depth: int, channels: int, ctype: int):
    """Unfiltered samples (height, width, channels) of one image or interlace pass, and
    the number of bytes it used; ``(None, 0)`` when the data is short."""
    bits = channels * depth
    stride = (width * bits + 7) // 8
    need = height * (stride + 1)
    if raw.size < need:
        return None, 0
    plane = _unfilter(raw[:need].reshape(height, stride + 1), max(1, bits // 8))
    if depth == 16:
        return plane.reshape(height, width, channels * 2)[:, :, 0::2], need
    if depth == 8:
        return plane.reshape(height, width, channels), need
    per_byte = 8 // depth
    unpacked = np.unpackbits(plane, axis=1).reshape(height, stride * per_byte, depth)
    weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint8)
    values = (unpacked * weights).sum(axis=2)[:, :width].astype(np.uint8)
    if ctype == 0:
        values = (values.astype(np.int32) * 255 // ((1 << depth) - 1)).astype(np.uint8)
    return values.reshape(height, width, 1), need


def decode_rgb(data: bytes | None) -> np.ndarray | None:
    """PNG bytes -> ``uint8`` array of shape (height, width, 3), or ``None``."""
    if not data or bytes(data[:8]) != SIGNATURE:
        return None
    try:
        data = bytes(data)
        header = palette = None
        idat = []
        ended = False
        for kind, body in _chunks(data):
            if kind == b"IHDR":
                header = struct.unpack(">IIBBBBB", body)
            elif kind == b"PLTE":
                palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
            elif kind == b"IDAT":
                idat.append(body)
            elif kind == b"IEND":
                ended = True
                break
        if header is None or not idat or not ended:
            return None
        width, height, depth, ctype, _comp, _filt, interlace = header
        if interlace not in (0, 1) or ctype not in _CHANNELS or width == 0 or height == 0:
            return None
        channels = _CHANNELS[ctype]
        raw = np.frombuffer(zlib.decompress(b"".join(idat)), dtype=np.uint8)
        if interlace == 0:
            samples, used = _samples(raw, width, height, depth, channels, ctype)
        else:
            samples = np.zeros((height, width, channels), dtype=np.uint8)
            used = 0
            for x0, y0, dx, dy in _ADAM7:
                pw, ph = (width - x0 + dx - 1) // dx, (height - y0 + dy - 1) // dy
                if pw <= 0 or ph <= 0:
                    continue
                part, n = _samples(raw[used:], pw, ph, depth, channels, ctype)
                if part is None:
                    return None
                samples[y0::dy, x0::dx] = part
                used += n
        if samples is None:
            return None
        if ctype == 3:
            if palette is None or samples.max(initial=0) >= len(palette):
                return None
            return palette[samples[:, :, 0]]
        if ctype in (0, 4):
            return np.repeat(samples[:, :, :1], 3, axis=2)
        return np.ascontiguousarray(samples[:, :, :3])
    except (ValueError, zlib.error, struct.error):
        return None


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def encode_rgb(pixels: np.ndarray) -> bytes:
    """``uint8`` array (height, width, 3) -> PNG bytes (8-bit RGB, no filtering)."""
    pixels = np.ascontiguousarray(pixels, dtype=np.uint8)
    height, width = pixels.shape[:2]
    raw = np.concatenate([np.zeros((height, 1), np.uint8), pixels.reshape(height, width * 3)], axis=1)
    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return (SIGNATURE + _chunk(b"IHDR", header) + _chunk(b"IDAT", zlib.compress(raw.tobytes(), 6))
            + _chunk(b"IEND", b""))
