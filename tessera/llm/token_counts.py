"""Token counts that follow edits without encoding a document again.

A document is cut into leaves of a few hundred characters, each cut between a
word and the white space after it.  Pre-tokens never reach over such a place
whatever stands around it, so leaves can be encoded alone.  A segment tree holds
the number of tokens below every node.  An edit encodes only the leaves that it
touches (and a neighbour when it touches the cut itself) and adds the difference
to the sums above them.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tessera.llm.batches import map_batches
from tessera.llm.encoding import encoder

LEAF_CHARS = 256
_CUT = re.compile(r"(?<=\S)(?=[ \t\r\n])")


def cut_leaves(text: str, leaf_chars: int = LEAF_CHARS) -> list[int]:
    """Lengths of the leaves: the shortest of at least ``leaf_chars`` characters that end at a safe place."""
    lengths, at = [], 0
    while len(text) - at > leaf_chars:
        cut = _CUT.search(text, at + leaf_chars)
        if cut is None or cut.start() == len(text):
            break
        lengths.append(cut.start() - at)
        at = cut.start()
    return [*lengths, len(text) - at]


def build_tree(leaves: np.ndarray) -> np.ndarray:
    """Sums over the leaves as a heap: node i is the sum of nodes 2i and 2i + 1, node 1 the total.
    The number of leaves is filled up to a power of two."""
    size = 1 << max(0, int(len(leaves) - 1).bit_length())
    tree = np.zeros(2 * size, np.int64)
    tree[size:size + len(leaves)] = leaves
    level = size
    while level > 1:
        tree[level // 2:level] = tree[level:2 * level].reshape(-1, 2).sum(1)
        level //= 2
    return tree


def set_leaf(tree: list[int], leaf: int, value: int) -> None:
    """Change one leaf and the sums above it."""
    node = len(tree) // 2 + leaf
    change = value - tree[node]
    while node and change:
        tree[node] += change
        node //= 2


def find_leaf(tree: list[int], offset: int) -> tuple[int, int]:
    """The leaf that holds the element at ``offset``, and the leaf's own offset."""
    node, before = 1, 0
    while node < len(tree) // 2:
        node *= 2
        if before + tree[node] <= offset:
            before += tree[node]
            node += 1
    return node - len(tree) // 2, before


def touch(text: str, chars: list[int], start: int, length: int, insert: str) -> tuple[str, int, list[int]]:
    """Apply one edit to the text and to ``chars``, the tree of leaf lengths.

    Returns the new text, the leaf that now holds the edited place, and the leaves that it took over
    (now of length 0).  Places outside the text are moved to its ends.
    """
    start = min(max(start, 0), len(text))
    end = min(start + max(length, 0), len(text))
    if not text:
        first, last = 0, 0
    else:
        first, before = find_leaf(chars, max(start - 1, 0))
        last, _ = find_leaf(chars, min(end, len(text) - 1))
    base = len(chars) // 2
    total = sum(chars[base + first:base + last + 1]) - (end - start) + len(insert)
    merged = [leaf for leaf in range(first + 1, last + 1) if chars[base + leaf]]
    for leaf in merged:
        set_leaf(chars, leaf, 0)
    set_leaf(chars, first, total)
    return text[:start] + insert + text[end:], first, merged


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """Add ``leaf_chars`` and ``leaf_tokens`` (segment trees as arrays) and ``n_tokens`` to every row.

    A null text counts as empty.  Existing columns with these names are replaced.
    """
    names = ("leaf_chars", "leaf_tokens", "n_tokens")
    kept = docs.drop(*names)
    place = kept.columns.index(text)
    schema = StructType(list(kept.schema))
    for name, kind in zip(names, (ArrayType(LongType()), ArrayType(LongType()), LongType())):
        schema = schema.add(name, kind)

    def run(batches):
        enc = encoder(tokenizer_path)
        for batch in batches:
            lengths, pieces = [], []
            for t in batch.column(place).to_pylist():
                t, at = t or "", 0
                lengths.append(cut_leaves(t, leaf_chars))
                for n in lengths[-1]:
                    pieces.append(t[at:at + n])
                    at += n
            _, counts = enc.encode(pa.array(pieces, pa.string()))
            owned = np.split(counts, np.cumsum([len(n) for n in lengths])[:-1]) if lengths else []
            trees = [build_tree(c) for c in owned]
            yield dict(zip(batch.schema.names, batch.columns)) | {
                "leaf_chars": [build_tree(np.array(n)) for n in lengths], "leaf_tokens": trees, "n_tokens": [int(t[1]) if len(t) > 1 else 0 for t in trees]}

    return map_batches(kept, run, schema)


def recount_edits(counted: DataFrame, tokenizer_path: str, text: str = "text", edits: str = "edits") -> DataFrame:
    """Apply each row's edits to its text, trees and ``n_tokens``; add ``encoded_chars``, the characters encoded for it.

    ``edits`` is an array of ``(start, length, insert)``: from character ``start``,
    ``length`` characters give way to ``insert``.  Each edit sees the text that the
    ones before it left.  Null edits change nothing, and null fields count as 0 or
    an empty string.  All edits of one document are applied in one task, because
    their order matters.
    """
    kept = counted.drop("encoded_chars")
    schema = StructType([*kept.schema, StructField("encoded_chars", LongType())])
    names = kept.columns

    def run(batches):
        enc = encoder(tokenizer_path)
        for batch in batches:
            rows = dict(zip(names, (c.to_pylist() for c in batch.columns)))
            pieces, spots, encoded = [], [], []
            for i, t in enumerate(rows[text]):
                chars, tokens, dirty = rows["leaf_chars"][i], rows["leaf_tokens"][i], set()
                new = t or ""
                for e in rows[edits][i] or ():
                    if e is not None:
                        new, leaf, merged = touch(new, chars, e["start"] or 0, e["length"] or 0, e["insert"] or "")
                        dirty.add(leaf)
                        for m in merged:
                            set_leaf(tokens, m, 0)
                            dirty.discard(m)
                rows[text][i] = new if dirty else t
                base, size = len(chars) // 2, 0
                for leaf in sorted(dirty):
                    before, node = 0, base + leaf
                    while node > 1:
                        before += chars[node - 1] if node % 2 else 0
                        node //= 2
                    pieces.append(new[before:before + chars[base + leaf]])
                    spots.append((i, leaf))
                    size += len(pieces[-1])
                encoded.append(size)
            _, counts = enc.encode(pa.array(pieces, pa.string()))
            for (i, leaf), n in zip(spots, counts.tolist()):
                set_leaf(rows["leaf_tokens"][i], leaf, n)
            rows["n_tokens"] = [t[1] for t in rows["leaf_tokens"]]
            yield rows | {"encoded_chars": encoded}

    return map_batches(kept, run, schema)


def attach_edits(docs: DataFrame, edits: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add an ``edits`` column from a table of single edits ``(key, seq, start, length, insert)``."""
    lists = edits.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("seq", "start", "length", "insert"))).alias("edits"))
    return docs.join(lists, key, "left")
