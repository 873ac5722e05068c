"""Exact token ids of whole texts, encoding each distinct pre-token once.

A byte-level BPE tokenizer first cuts a text into pre-tokens (a word with its
leading space, a number, a run of signs or of white space) and then encodes
each pre-token by itself.  ``TextEncoder`` finds the cuts of a whole Arrow
batch with NumPy, sends only pre-tokens it has not met to the tokenizers
library, and gathers the ids of the rest from its cache.  Texts that hold one of
the file's added tokens, and other tokenizers, go through the library text by text.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tessera.llm.hashing import BASES, mix, span_hashes

SPACE, LETTER, NUMBER, OTHER = 0, 1, 2, 3
SLICE_BYTES = 1 << 19
CACHE_ENTRIES = 1_200_000
_SHOWN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
#: The letter that byte-level vocabularies write for each byte.  0xFF, which UTF-8 never uses, becomes a line end.
BYTE_LETTERS = {b: b for b in _SHOWN} | {b: 0x100 + i for i, b in enumerate(sorted({*range(0x100)} - {*_SHOWN}))} | {0xFF: "\n"}
_WORD_GAP = re.compile(r"[^\W\d_] [^\W\d_]")


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point: white space, letter, number or other."""
    import regex
    table = np.full(0x110000, OTHER, np.uint8)
    low, high = "".join(map(chr, range(0xD800))), "".join(map(chr, range(0xE000, 0x110000)))
    for kind, pattern in ((SPACE, r"\p{White_Space}+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for base, chars in ((0, low), (0xE000, high)):
            for m in regex.finditer(pattern, chars):
                table[base + m.start():base + m.end()] = kind
    return table


def pretoken_starts(codes: np.ndarray, row_starts: np.ndarray) -> np.ndarray:
    """Positions where a pre-token begins, for texts laid end to end.

    ``row_starts`` holds the first position of every non-empty text.  The cuts
    are those of the byte-level split pattern: contractions (``'s``, ``'ll``),
    runs of letters, numbers or signs with one leading space, and white space,
    whose last character is cut off when a word follows.
    """
    n = len(codes)
    kind = _classes()[codes]
    first = np.zeros(n + 1, bool)
    first[row_starts] = True
    first[n] = True
    start = first[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    after = np.flatnonzero(start & (kind != SPACE) & ~first[:n])
    after = after[kind[after - 1] == SPACE]
    start[after - 1] = True
    start[after[codes[after - 1] == 0x20]] = False
    quote = np.flatnonzero((codes == 0x27) & start)
    quote = quote[(quote + 1 < n)]
    quote = quote[~first[quote + 1]]
    if len(quote):
        one = codes[quote + 1]
        short = np.isin(one, [ord(c) for c in "stmd"])
        third = np.minimum(quote + 2, n - 1)
        two = np.where((quote + 2 < n) & ~first[third], codes[third], 0)
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        for hit, width in ((quote[short], 2), (quote[long], 3)):
            start[hit + 1] = False
            ends = hit + width
            start[ends[ends < n]] = True
    return np.flatnonzero(start)


def _gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenation of ``flat[s:s + n]`` over all (s, n)."""
    total = int(lengths.sum())
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
    return flat[shift + np.arange(total)]


class TextEncoder:
    """Token ids of Arrow string arrays by one tokenizer file of the tokenizers library.

    As in the library, the string of an added token inside a text (``<|endoftext|>``)
    gives that token's id.  No special tokens are put around a text.
    """

    def __init__(self, path: str):
        import os
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.tokenizer = Tokenizer.from_str(json.dumps(spec))
        split = spec.get("pre_tokenizer") or {}
        self.by_pretoken = (spec.get("normalizer") is None and split.get("type") == "ByteLevel"
                            and not split.get("add_prefix_space") and split.get("use_regex", True))
        added = spec.get("added_tokens") or []
        # Tokens that reach over white space could lie across the places where long texts are cut.
        if any(t.get("lstrip") or t.get("rstrip") or t.get("single_word") or re.search(r"\s", t["content"]) for t in added):
            self.by_pretoken = False
        self.added = "|".join(re.escape(t["content"]) for t in added)
        self._forget()

    def _forget(self) -> None:
        self.keys, self.checks = np.empty(0, np.uint64), np.empty(0, np.uint64)
        self.starts, self.lengths = np.empty(0, np.int32), np.empty(0, np.int32)
        self.flat = np.empty(0, np.uint32)

    def _learn(self, keys, checks, pretokens) -> None:
        """Encode new pre-tokens (keys ascending) with the library's model and merge them into the sorted cache.

        The model takes them one by one, which saves the library cutting them out of a text again."""
        joined = b"\xff".join([p.encode() for p in pretokens]).decode("latin-1").translate(BYTE_LETTERS)
        tokens = list(map(self.tokenizer.model.tokenize, joined.split("\n")))
        lengths = np.fromiter(map(len, tokens), np.int32, len(tokens))
        starts = (len(self.flat) + np.cumsum(lengths) - lengths).astype(np.int32)
        self.flat = np.concatenate([self.flat, np.fromiter((t.id for found in tokens for t in found), np.uint32, int(lengths.sum()))])
        new = np.searchsorted(self.keys, keys) + np.arange(len(keys))
        old = np.ones(len(self.keys) + len(keys), bool)
        old[new] = False
        old = np.flatnonzero(old)
        for name, values in (("keys", keys), ("checks", checks), ("starts", starts), ("lengths", lengths)):
            merged = np.empty(len(old) + len(new), values.dtype)
            merged[old], merged[new] = getattr(self, name), values
            setattr(self, name, merged)

    def _plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((x for e in ids for x in e), np.uint32, int(counts.sum())), counts

    def pretokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, entry, row) of every pre-token: its first position among the code points of all
        texts, its index in the cache, and the row it belongs to."""
        n_chars = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        blob = "".join(texts.to_pylist())
        codes = np.frombuffer(blob.encode("utf-32-le"), np.uint32)
        ends = np.cumsum(n_chars)
        full = np.flatnonzero(n_chars)
        starts = pretoken_starts(codes, (ends - n_chars)[full])
        stops = np.append(starts[1:], len(codes))
        values = mix(codes.astype(np.uint64) + np.uint64(1))
        keys = span_hashes(values, starts, stops, BASES[0])
        checks = span_hashes(values, starts, stops, BASES[1])
        which, distinct = pd.factorize(keys)
        order = np.argsort(distinct)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        which, distinct = place[which], distinct[order]
        spot = np.searchsorted(self.keys, distinct)
        known = spot < len(self.keys)
        known[known] = self.keys[spot[known]] == distinct[known]
        if not known.all():
            if len(self.keys) + len(distinct) > CACHE_ENTRIES:
                self._forget()
                known[:] = False
            seen = np.empty(len(distinct), np.int64)
            seen[which[::-1]] = np.arange(len(which))[::-1]
            new = seen[~known]
            self._learn(distinct[~known], checks[new],
                        [blob[s:e] for s, e in zip(starts[new].tolist(), stops[new].tolist())])
            spot = np.searchsorted(self.keys, distinct)
        entry = spot[which]
        if not np.array_equal(self.checks[entry], checks):
            raise ArithmeticError("two pre-tokens share a 64-bit hash")
        return starts, entry, np.searchsorted(ends, starts, side="right")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts end to end, and the number of ids of each text (null: none)."""
        parts = [self._encode(part) if part.nbytes < 4 * SLICE_BYTES or len(part) > 1 else self._encode_long(part)
                 for part in text_slices(texts)]
        if not parts:
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _encode_long(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """One very long text, cut where a pre-token surely begins: at a space between two words."""
        text, pieces, at = texts[0].as_py(), [], 0
        while self.by_pretoken and len(text) - at > SLICE_BYTES:
            cut = _WORD_GAP.search(text, at + SLICE_BYTES)
            if cut is None:
                break
            pieces.append(text[at:cut.start() + 1])
            at = cut.start() + 1
        parts = [self._encode(pa.array([p])) for p in [*pieces, text[at:]]]
        return np.concatenate([p[0] for p in parts]), np.array([sum(int(p[1][0]) for p in parts)])

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.by_pretoken:
            return self._plain(texts.to_pylist())
        marked = pc.match_substring_regex(texts, self.added).to_numpy(zero_copy_only=False) if self.added else np.zeros(len(texts), bool)
        if marked.any():
            rows = np.concatenate([np.flatnonzero(~marked), np.flatnonzero(marked)])
            parts = [self._encode(texts.filter(pa.array(~marked))), self._plain(texts.filter(pa.array(marked)).to_pylist())]
            lengths = np.concatenate([n for _, n in parts]).astype(np.int64)
            starts, counts = np.empty_like(lengths), np.empty_like(lengths)
            starts[rows], counts[rows] = np.cumsum(lengths) - lengths, lengths
            return _gather(np.concatenate([ids for ids, _ in parts]), starts, counts), counts
        try:
            _, entry, row = self.pretokens(texts)
        except ArithmeticError:
            return self._plain(texts.to_pylist())
        lengths = self.lengths[entry]
        counts = np.bincount(row, weights=lengths, minlength=len(texts)).astype(np.int64)
        return _gather(self.flat, self.starts[entry], lengths), counts


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES):
    """Consecutive slices of at most ``limit`` bytes (or one text), with nulls as empty texts."""
    texts = pc.fill_null(texts, "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    at, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > limit:
            yield texts.slice(at, i - at)
            at, held = i, 0
        held += size
    if at < len(texts):
        yield texts.slice(at)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of this Python process for a tokenizer file; its cache lasts as long as the process."""
    return TextEncoder(path)
