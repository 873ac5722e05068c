"""Record-file framing and the ``Example`` message with float features.

A record file is a sequence of frames: little-endian uint64 length, masked
CRC-32C of the length, the payload, masked CRC-32C of the payload.  The
payload is a protocol-buffer ``Example``: a map from feature name to a list
of bytes, floats or 64-bit integers.  Only what patch records use is parsed
(float lists, packed or not); other feature kinds are skipped.
"""

from __future__ import annotations

import struct

import numpy as np

_CASTAGNOLI = 0x82F63B78
_TABLE = []
for _n in range(256):
    _c = _n
    for _ in range(8):
        _c = (_c >> 1) ^ _CASTAGNOLI if _c & 1 else _c >> 1
    _TABLE.append(_c)


def crc32c(data: bytes) -> int:
    """CRC-32C (Castagnoli) of ``data``."""
    crc = 0xFFFFFFFF
    for b in data:
        crc = _TABLE[(crc ^ b) & 0xFF] ^ (crc >> 8)
    return crc ^ 0xFFFFFFFF


def masked_crc(data: bytes) -> int:
    """The masked CRC stored in record frames."""
    crc = crc32c(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frames(data: bytes, verify_length: bool = True):
    """Yield the payloads of a record file; a truncated frame raises ``ValueError``."""
    pos, end = 0, len(data)
    while pos < end:
        if pos + 12 > end:
            raise ValueError("truncated record header")
        head = data[pos:pos + 8]
        (length,) = struct.unpack("<Q", head)
        if verify_length and struct.unpack("<I", data[pos + 8:pos + 12])[0] != masked_crc(head):
            raise ValueError("corrupt record length")
        start = pos + 12
        if start + length + 4 > end:
            raise ValueError("truncated record")
        yield data[start:start + length]
        pos = start + length + 4


def _varint(buf: bytes, pos: int) -> tuple[int, int]:
    shift = result = 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, pos
        shift += 7


def _fields(buf: bytes):
    """Yield (field number, wire type, value) of a message; length-delimited values are bytes."""
    pos = 0
    while pos < len(buf):
        key, pos = _varint(buf, pos)
        number, wire = key >> 3, key & 7
        if wire == 0:
            value, pos = _varint(buf, pos)
        elif wire == 1:
            value, pos = buf[pos:pos + 8], pos + 8
        elif wire == 2:
            size, pos = _varint(buf, pos)
            value, pos = buf[pos:pos + size], pos + size
        elif wire == 5:
            value, pos = buf[pos:pos + 4], pos + 4
        else:
            raise ValueError("unsupported wire type")
        yield number, wire, value


def parse_float_example(payload: bytes) -> dict[str, np.ndarray]:
    """Float-list features of an ``Example`` as ``float32`` arrays."""
    out: dict[str, np.ndarray] = {}
    for number, _w, features in _fields(payload):
        if number != 1:
            continue
        for n2, _w2, entry in _fields(features):
            if n2 != 1:
                continue
            name, feature = None, None
            for n3, _w3, v in _fields(entry):
                if n3 == 1:
                    name = v.decode("utf-8")
                elif n3 == 2:
                    feature = v
            if name is None or feature is None:
                continue
            for kind, wire, flist in _fields(feature):
                if kind != 2:
                    continue
                parts = []
                for n4, w4, v in _fields(flist):
                    if n4 == 1 and w4 == 2:
                        parts.append(np.frombuffer(v, dtype="<f4"))
                    elif n4 == 1 and w4 == 5:
                        parts.append(np.frombuffer(v, dtype="<f4"))
                out[name] = np.concatenate(parts) if parts else np.zeros(0, np.float32)
    return out
