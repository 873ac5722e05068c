"""Hashes of the words of whole Arrow columns, without a Python object per word.

A word is a run of letters and digits of any script, in lower case.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tessera.llm.encoding import LETTER, NUMBER, SLICE_BYTES, _classes, text_slices
from tessera.llm.hashing import mix, span_hashes

_GAP = re.compile(r"[^\w]")


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """Hash of the lower case of every code point; 0 where it is no part of a word."""
    kinds = _classes()
    codes = np.arange(0x110000, dtype=np.uint64)
    for c in np.flatnonzero(kinds == LETTER).tolist():
        low = chr(c).lower()
        if len(low) == 1:
            codes[c] = ord(low)
    values = mix(codes + np.uint64(1))
    values[(kinds != LETTER) & (kinds != NUMBER)] = 0
    return values


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of all texts end to end, and each text's number of words (null: none)."""
    parts = [_hashes(part) if len(part) > 1 or part.nbytes < 4 * SLICE_BYTES else _long(part) for part in text_slices(texts)]
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _long(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One very long text, cut between words."""
    text, found, at = texts[0].as_py(), [], 0
    while at < len(text):
        gap = _GAP.search(text, at + SLICE_BYTES)
        to = gap.start() if gap else len(text)
        found.append(_hashes(pa.array([text[at:to]]))[0])
        at = to
    words = np.concatenate(found)
    return words, np.array([len(words)])


def _spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all characters of the texts, and start, end and row of every word."""
    ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    codes = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)
    values = _folded()[codes]
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = values != 0
    edge = inside[1:] != inside[:-1]
    starts, stops = np.flatnonzero(edge & inside[1:]), np.flatnonzero(edge & inside[:-1])
    # A word also ends where its text ends.
    cuts = ends[:-1][(ends[:-1] > 0) & (ends[:-1] < len(codes))]
    cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]])
    starts, stops = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([stops, cuts]))
    return values, starts, stops, np.searchsorted(ends, starts, side="right")


def _hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values, starts, stops, rows = _spans(texts)
    return span_hashes(values, starts, stops), np.bincount(rows, minlength=len(texts))


def term_hashes(texts: pa.Array, prefixes: tuple[int, ...], known: np.ndarray | None = None
                ) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every word, and of the first letters of every word longer than each prefix length.

    ``known`` is a table over the hashes' leading bits; terms whose entry is false are left out.
    """
    found, owners, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    for part in text_slices(texts):
        values, starts, stops, rows = _spans(part)
        for size in (None, *prefixes):
            long = slice(None) if size is None else stops - starts > size
            ends = stops[long] if size is None else starts[long] + size
            terms = span_hashes(values, starts[long], ends)
            keep = slice(None) if known is None else known[terms >> np.uint64(65 - len(known).bit_length())]
            found.append(terms[keep])
            owners.append(rows[long][keep] + at)
        at += len(part)
    return np.concatenate(found), np.concatenate(owners)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words of one or more texts laid end to end."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n]
    return mix(total)
