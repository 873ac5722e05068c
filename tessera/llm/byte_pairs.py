"""Byte-level BPE of whole texts, from and to token ids, with the rank files of the tiktoken library.

A text is first cut into pieces (a word, number or run of signs with one leading
space, a contraction, white space), and each piece is then merged by itself.  The cuts
need no regular expression.  Every character has a class, every class is a function
from the state of the reader before the character to the state after it, and
composing functions is associative: one scan over whole columns gives the state at
every character, and with it the characters where a piece begins.

Pieces are slices of the column's own bytes.  Each distinct piece is merged once and
its ids are kept for later batches.  The byte offset of every id is returned too, so
any part of a text can be decoded without the rest.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import map_batches
from tessera.llm.encoding import SLICE_BYTES, text_slices

#: Distinct pieces and ids that a process keeps.
CACHED_PIECES = 500_000
CACHED_IDS = 4_000_000
#: Longer pieces are merged one by one, shorter ones together.
SHORT_PIECE = 64
_BLOCK = 64

# What a character is to the reader.  White space differs by what follows it: a plain space
# before a word belongs to the word, other white space before a word stands alone.
LETTER, NUMBER, SIGN, SPACE_BEFORE, GAP_BEFORE, GAP, SHORT_CONTRACTION, LONG_CONTRACTION = range(8)
FIRST = 8  # added to the class of a text's first character
# What the reader is in the middle of after a character.
IN_LETTERS, IN_NUMBER, IN_SIGNS, AFTER_SPACE, IN_GAP, DONE, ONE_MORE, TWO_MORE = range(8)

_AFTER = {LETTER: IN_LETTERS, NUMBER: IN_NUMBER, SIGN: IN_SIGNS, SPACE_BEFORE: AFTER_SPACE, GAP_BEFORE: DONE,
          GAP: IN_GAP, SHORT_CONTRACTION: ONE_MORE, LONG_CONTRACTION: TWO_MORE}


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character, and whether the character begins a piece."""
    if kind >= FIRST:
        return _AFTER[kind - FIRST], True
    if state == TWO_MORE:
        return ONE_MORE, False
    if state == ONE_MORE:
        return DONE, False
    if kind in (SHORT_CONTRACTION, LONG_CONTRACTION) and state in (IN_SIGNS, AFTER_SPACE):
        return IN_SIGNS, False
    joins = state == _AFTER[kind] or state == AFTER_SPACE
    return _AFTER[kind], kind in (SPACE_BEFORE, GAP_BEFORE) or not joins


@lru_cache(maxsize=1)
def _transitions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that runs of characters can be: their values by state, their compositions, and
    for each class and state whether a piece begins."""
    single = [tuple(_step(s, k)[0] for s in range(8)) for k in range(2 * FIRST)]
    known = {f: i for i, f in enumerate(dict.fromkeys([*single, tuple(range(8))]))}
    functions = list(known)
    for f in functions:
        for g in single:
            both = tuple(g[s] for s in f)
            if both not in known:
                known[both] = len(functions)
                functions.append(both)
    values = np.array(functions, np.int32)
    table = np.array([[known[tuple(g[s] for s in f)] for g in functions] for f in functions], np.int32)
    begins = np.array([[_step(s, k)[1] for s in range(8)] for k in range(2 * FIRST)])
    return values, table, begins


@lru_cache(maxsize=1)
def _function_of_kind() -> np.ndarray:
    values = _transitions()[0]
    find = {tuple(v): i for i, v in enumerate(values.tolist())}
    return np.array([find[tuple(_step(s, k)[0] for s in range(8))] for k in range(2 * FIRST)], np.int32)


def _compose_all(functions: np.ndarray) -> np.ndarray:
    """For every position the composition of all functions up to it."""
    table = _transitions()[1]
    flat, size, n = table.reshape(-1), len(table), len(functions)
    if n <= _BLOCK:
        out, reach = functions.copy(), 1
        while reach < n:
            out[reach:] = flat[out[:-reach] * size + out[reach:]]
            reach *= 2
        return out
    identity = np.flatnonzero((_transitions()[0] == np.arange(8)).all(1))[0]
    padded = np.full(-(-n // _BLOCK) * _BLOCK, identity, np.int32)
    padded[:n] = functions
    # One column per block: all blocks advance together.
    columns = np.ascontiguousarray(padded.reshape(-1, _BLOCK).T)
    for i in range(1, _BLOCK):
        columns[i] = flat[columns[i - 1] * size + columns[i]]
    before = np.concatenate([[identity], _compose_all(columns[-1])[:-1]])
    return flat[before * size + columns].T.reshape(-1)[:n]


@lru_cache(maxsize=1)
def code_point_kinds() -> np.ndarray:
    """Letter, number, sign or white space (``GAP``) for every code point, as the tokenizer library sees
    them: its own matcher is asked once, as libraries know different versions of Unicode."""
    import tiktoken
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kinds = np.full(0x110000, SIGN, np.uint8)
    for kind, pattern in ((GAP, r"\s"), (LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        matcher = tiktoken.Encoding("kinds", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)},
                                    special_tokens={})
        found = bytes(matcher.encode_ordinary(every)).decode()
        kinds[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return kinds


def piece_starts(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Positions where a piece begins in texts laid end to end; ``first`` marks each text's first character."""
    n = len(codes)
    if n == 0:
        return np.empty(0, np.int64)
    kinds = code_point_kinds()[codes]
    follows = np.zeros(n, bool)  # a character of the same text that is no white space comes next
    follows[:-1] = (kinds[1:] != GAP) & ~first[1:]
    before_word = follows & (kinds == GAP)
    kinds[before_word] = GAP_BEFORE
    kinds[before_word & (codes == 0x20)] = SPACE_BEFORE
    quotes = np.flatnonzero((codes == ord("'")) & follows)
    if len(quotes):
        one = codes[quotes + 1]
        two = np.where(follows[quotes + 1], codes[np.minimum(quotes + 2, n - 1)], 0)
        kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_CONTRACTION
        long = np.isin(one * 256 + two, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")]) & (two < 256)
        kinds[quotes[long]] = LONG_CONTRACTION
    kinds = kinds + first.astype(np.uint8) * np.uint8(FIRST)
    values, _, begins = _transitions()
    states = values[_compose_all(_function_of_kind()[kinds]), DONE]
    before = np.concatenate([[DONE], states[:-1]])
    return np.flatnonzero(begins[kinds, before])


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: the neighbours that form the lowest-ranked token are joined first, leftmost
    among equals.  Takes n log n steps, so a piece of any length is fine."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    ends, starts = list(range(1, n + 1)), list(range(-1, n))  # end of the part at i; start of the part that ends at i
    heap = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
    heapify(heap)
    while heap:
        _, i, stop = heappop(heap)
        middle = ends[i]
        if not middle or middle == n or ends[middle] != stop:
            continue
        ends[i], ends[middle], starts[stop] = stop, 0, i
        for a, b in ((i, ends[stop] if stop < n else 0), (starts[i] if i else -1, stop)):
            if a >= 0 and b:
                rank = ranks.get(piece[a:b])
                if rank is not None:
                    heappush(heap, (rank, a, b))
    out, at = [], 0
    while at < n:
        out.append(ranks[piece[at:ends[at]]])
        at = ends[at]
    return out


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` of every (start, length), end to end."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))


class BytePairCodec:
    """Ids of Arrow string arrays and bytes of ids, by one file of token ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            pairs = (line.split() for line in file if line.strip())
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.sizes = np.zeros(max(self.ranks.values()) + 1, np.int64)
        by_rank = sorted((rank, token) for token, rank in self.ranks.items())
        self.sizes[[rank for rank, _ in by_rank]] = [len(token) for _, token in by_rank]
        self.bytes = np.frombuffer(b"".join(token for _, token in by_rank), np.uint8)
        self.places = np.cumsum(self.sizes) - self.sizes
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        # Every way to put a token together from two others, as a sorted table.
        joins = sorted((self.ranks[token[:i]] * len(self.sizes) + self.ranks[token[i:]], rank)
                       for token, rank in self.ranks.items() for i in range(1, len(token))
                       if token[:i] in self.ranks and token[i:] in self.ranks)
        self.joins, self.joined = np.array(joins, np.int64).reshape(-1, 2).T.copy()
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.starts, self.lengths = np.zeros(1024, np.int64), np.zeros(1024, np.int64)
        self.ids, self.used = np.zeros(4096, np.uint32), 0

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two neighbours form; no token has the rank ``len(sizes)``."""
        pairs = left * len(self.sizes) + right
        at = np.minimum(np.searchsorted(self.joins, pairs), len(self.joins) - 1)
        return np.where(self.joins[at] == pairs, self.joined[at], len(self.sizes))

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct pieces end to end, and the number of ids of each.

        All short pieces are merged together: in each turn every piece joins its best pair of neighbours,
        and pieces without such a pair are done."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        single = np.fromiter((self.ranks.get(p, -1) for p in pieces), np.int64, len(pieces))
        owners, found = [np.flatnonzero(single >= 0)], [single[single >= 0]]
        for i in np.flatnonzero((single < 0) & (lengths > SHORT_PIECE)).tolist():
            found.append(np.array(merge_pairs(pieces[i], self.ranks), np.int64))
            owners.append(np.full(len(found[-1]), i))
        short = np.flatnonzero((single < 0) & (lengths <= SHORT_PIECE))
        ids = self.byte_ids[np.frombuffer(b"".join([pieces[i] for i in short.tolist()]), np.uint8)]
        owner, none = np.repeat(short, lengths[short]), len(self.sizes)
        ranks = np.full(len(ids), none)
        if len(ids):
            ranks[:-1] = self._pair_ranks(ids[:-1], ids[1:])
            ranks[:-1][owner[1:] != owner[:-1]] = none
        while len(ids):
            firsts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), firsts)
            going = best >> 32 < none
            rest = np.repeat(going, np.diff(np.append(firsts, len(ids))))
            owners.append(owner[~rest])
            found.append(ids[~rest])
            at = best[going] & 0xFFFFFFFF
            ids[at] = best[going] >> 32
            rest[at + 1] = False
            ranks[at] = none
            new = np.cumsum(rest)[at] - 1
            ids, owner, ranks = ids[rest], owner[rest], ranks[rest]
            for left in (new[new < len(ids) - 1], new[new > 0] - 1):
                left = left[owner[left] == owner[left + 1]]
                ranks[left] = self._pair_ranks(ids[left], ids[left + 1])
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(found)[order], np.bincount(owner, minlength=len(pieces))

    def _entries(self, pieces: list[bytes]) -> np.ndarray:
        """Place of each distinct piece in the cache, after merging those that are new."""
        if len(self.known) > CACHED_PIECES or self.used > CACHED_IDS:
            self._forget()
        new = [p for p in pieces if p not in self.known]
        merged, lengths = self.merge(new)
        at, total = len(self.known), len(merged)
        while len(self.starts) < at + len(new):
            self.starts, self.lengths = np.resize(self.starts, 2 * len(self.starts)), np.resize(self.lengths, 2 * len(self.lengths))
        if len(self.ids) < self.used + total:
            self.ids = np.resize(self.ids, 2 * (self.used + total))
        self.starts[at:at + len(new)] = self.used + np.cumsum(lengths) - lengths
        self.lengths[at:at + len(new)] = lengths
        self.ids[self.used:self.used + total] = merged
        self.used += total
        self.known.update(zip(new, range(at, at + len(new))))
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def _encode(self, data: bytes, first_bytes: np.ndarray, complete: bool = True) -> tuple[np.ndarray, int]:
        """Ids of texts laid end to end, and how many bytes they cover.

        ``first_bytes`` are the places where non-empty texts begin.  Of a text whose end is not
        in ``data`` yet, only pieces are encoded that what follows cannot change."""
        codes = np.frombuffer(data.decode("utf-8").encode("utf-32-le"), np.uint32)
        places = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        first = np.zeros(len(codes), bool)
        first[np.searchsorted(places, first_bytes)] = True
        starts = piece_starts(codes, first)
        covered = len(data)
        if not complete:
            starts = starts[starts <= len(codes) - 3]
            if len(starts) < 2:
                return np.empty(0, np.uint32), 0
            covered = int(places[starts[-1]])
            starts = starts[:-1]
        cuts = np.append(places[starts], covered).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
        entries = self._entries(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()]
        return self.ids[_spread(self.starts[entries], self.lengths[entries])], covered

    def _encode_long(self, data: bytes) -> np.ndarray:
        """Ids of one long text, a window at a time.  A new window begins where a piece does."""
        found, at, size = [], 0, SLICE_BYTES
        while at < len(data):
            to = min(at + size, len(data))
            while to < len(data) and data[to] & 0xC0 == 0x80:
                to += 1
            ids, covered = self._encode(data[at:to], np.array([0]), to == len(data))
            found.append(ids)
            at += covered
            size = SLICE_BYTES if covered else 2 * size
        return np.concatenate(found)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of ids of each (null and empty texts: none)."""
        ids, counts = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for part in text_slices(texts):
            sizes = np.array([len(s) for s in part.cast(pa.binary()).to_pylist()], np.int64)
            data = b"".join(part.cast(pa.binary()).to_pylist())
            begins = np.cumsum(sizes) - sizes
            if len(part) == 1 and len(data) > 2 * SLICE_BYTES:
                ids.append(self._encode_long(data))
                counts.append(np.array([len(ids[-1])]))
                continue
            if data:
                ids.append(self._encode(data, begins[sizes > 0])[0])
                stops = np.concatenate([[0], np.cumsum(self.sizes[ids[-1]])])
                counts.append(np.diff(np.searchsorted(stops, np.append(begins, len(data)))))
            else:
                counts.append(np.zeros(len(part), np.int64))
        return np.concatenate(ids), np.concatenate(counts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The bytes of ids, each token at its offset."""
        lengths = self.sizes[ids]
        out = np.empty(int((offsets[-1:].astype(np.int64) + lengths[-1:]).sum()), np.uint8)
        out[_spread(offsets.astype(np.int64), lengths)] = self.bytes[_spread(self.places[ids], lengths)]
        return out


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """The codec of this Python process for a rank file; its cache lasts as long as the process."""
    return BytePairCodec(path)


def _binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value per row from ``counts`` array elements each."""
    ends = np.concatenate([[0], np.cumsum(counts)]) * values.dtype.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))])


def encode_texts(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, ids, offsets`` of every row: the text's token ids and the place of each one's first byte in the
    text's UTF-8, both as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids.  Strings of special tokens are ordinary text.  Repeated rows and null
    keys stay as they are; other columns are not read.
    """
    def run(batches):
        coder = codec(ranks_path)
        for batch in batches:
            at = 0
            for part in text_slices(batch.column(1)):
                ids, counts = coder.encode(part)
                ends = np.cumsum(coder.sizes[ids])
                offsets = ends - coder.sizes[ids]
                begins = np.concatenate([[0], ends])[np.cumsum(counts) - counts]
                offsets -= np.repeat(begins, counts)
                yield {"key": batch.column(0).slice(at, len(part)), "ids": _binary(ids.astype("<u4"), counts),
                       "offsets": _binary(offsets.astype("<u4"), counts)}
                at += len(part)

    rows = docs.select(F.col(key), F.col(text).cast("string"))
    key_type = rows.schema[0].dataType.simpleString()
    return map_batches(rows, run, f"key {key_type}, ids binary, offsets binary").withColumnRenamed("key", key)


def decode_texts(encoded: DataFrame, ranks_path: str, key: str = "doc_id") -> DataFrame:
    """``encoded`` (``key, ids, offsets``) with ``decoded``, the UTF-8 bytes behind the ids."""
    def run(batches):
        coder = codec(ranks_path)
        for batch in batches:
            for i in range(len(batch)):
                ids, offsets = (np.frombuffer(batch.column(c)[i].as_buffer(), "<u4") for c in (1, 2))
                yield {"key": batch.column(0).slice(i, 1), "ids": batch.column(1).slice(i, 1),
                       "decoded": [coder.decode(ids, offsets).tobytes()]}

    rows = encoded.select(key, "ids", "offsets")
    key_type = rows.schema[0].dataType.simpleString()
    return map_batches(rows, run, f"key {key_type}, ids binary, decoded binary").withColumnRenamed("key", key)
