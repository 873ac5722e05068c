"""Find benchmark passages in documents by greedy string tiling.

A document and a benchmark item are compared when they share a seed, a run of
``MIN_WORDS`` words.  Rolling (Karp-Rabin) hashes of all such runs give the
places where the two agree; the longest agreement is marked first, then the
longest among the words not yet marked, and so on.  The share of the item's
words that end up marked catches passages that were cut up and reordered.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import map_batches, slices
from tessera.llm.hashing import span_hashes
from tessera.llm.words import shingles, word_hashes

MIN_WORDS = 5
COVERAGE = 0.8
#: Benchmark words compared with the documents in one pass; a larger benchmark takes more passes.
BLOCK_WORDS = 2_000_000
_FILTER_BITS = 22


def _room(used: np.ndarray) -> np.ndarray:
    """For each word, how many words from it on are unmarked."""
    marked = np.append(np.flatnonzero(used), len(used))
    return marked[np.searchsorted(marked, np.arange(len(used)))] - np.arange(len(used))


def tiled_words(item: np.ndarray, doc: np.ndarray, min_words: int = MIN_WORDS) -> int:
    """Words of ``item`` that greedy tiling covers with runs of at least ``min_words`` words of ``doc``.

    Each turn finds the greatest length at which unmarked words of both agree, by comparing the hashes of all runs
    of a length, and marks the matches of that length from left to right.  Matches are never listed in pairs, so
    memory stays in proportion to the texts, also where both repeat one word."""
    # Only words of the document in runs that the item has can be marked.
    near = np.isin(shingles(doc, min_words), shingles(item, min_words))
    inside = np.cumsum(np.bincount(np.flatnonzero(near), minlength=len(doc) + 1)[:len(doc)]
                       - np.bincount(np.flatnonzero(near) + min_words, minlength=len(doc) + 1)[:len(doc)]) > 0
    used, total = [np.zeros(len(item), bool), ~inside], 0
    # One unmarked word stays beside each run, or runs that do not touch would.
    kept = inside | np.append(inside[1:], False)
    texts, used[1] = [item, doc[kept]], used[1][kept]

    def runs(length):
        """Starts and hashes of the unmarked runs of a length in both texts."""
        found = []
        for words, free in zip(texts, room):
            starts = np.flatnonzero(free >= length)
            found.append((starts, span_hashes(words, starts, starts + length)))
        return found

    while True:
        room = [_room(u) for u in used]
        low, high = min_words - 1, int(min(r.max(initial=0) for r in room))
        while low < high:
            length = (low + high + 1) // 2
            (_, a), (_, b) = runs(length)
            low, high = (length, high) if np.isin(a, b).any() else (low, length - 1)
        if low < min_words:
            return total
        (in_item, a), (in_doc, b) = runs(low)
        places = {}
        order = np.argsort(b, kind="stable")
        hashes, first = np.unique(b[order], return_index=True)
        for i, h in zip(in_item[np.isin(a, b)].tolist(), a[np.isin(a, b)]):
            if used[0][i:i + low].any():
                continue
            spot = int(np.searchsorted(hashes, h))
            stop = first[spot + 1] if spot + 1 < len(first) else len(order)
            at = places.get(spot, first[spot])
            while at < stop and used[1][in_doc[order[at]]:in_doc[order[at]] + low].any():
                at += 1
            places[spot] = at
            if at < stop:
                d = in_doc[order[at]]
                used[0][i:i + low] = used[1][d:d + low] = True
                total += low


class _Items:
    """The words of one block of benchmark items, with a filter and an index of their seeds."""

    def __init__(self, ids: list[int], texts: list[str], min_words: int):
        words, counts = word_hashes(pa.array(texts, pa.string()))
        self.ids, self.min_words = ids, min_words
        self.words = np.split(words, np.cumsum(counts)[:-1]) if len(counts) else []
        seeds = [shingles(w, min_words) for w in self.words]
        owner = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        seed = np.concatenate(seeds) if seeds else np.empty(0, np.uint64)
        order = np.argsort(seed, kind="stable")
        self.seed, self.owner = seed[order], owner[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.seed >> np.uint64(64 - _FILTER_BITS)] = True

    def candidates(self, seeds: np.ndarray) -> np.ndarray:
        """Positions in ``seeds`` (one array of many texts) that an item has too."""
        hits = np.flatnonzero(self.filter[seeds >> np.uint64(64 - _FILTER_BITS)])
        at = np.searchsorted(self.seed, seeds[hits])
        at[at == len(self.seed)] = 0
        return hits[self.seed[at] == seeds[hits]] if len(self.seed) else hits[:0]

    def owners(self, seeds: np.ndarray) -> list[int]:
        low, high = np.searchsorted(self.seed, seeds), np.searchsorted(self.seed, seeds, side="right")
        return sorted({int(o) for a, b in zip(low, high) for o in self.owner[a:b]})


def _blocks(benchmark: DataFrame, block_words: int):
    ids, texts, held = [], [], 0
    for row in benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text")).toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        held += row.text.count(" ") + 1
        if held >= block_words:
            yield ids, texts
            ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                      min_words: int = MIN_WORDS, coverage: float = COVERAGE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``key, contaminated, coverage, item_ids`` of every row.

    ``coverage`` is the largest share of a benchmark item's words found in the
    text, and ``item_ids`` lists the items (``item_id, text``) with at least the
    wanted share.  Null and short texts match nothing; neither do items of fewer
    than ``min_words`` words, which ordinary sentences contain by chance.  When a
    large benchmark takes several passes, rows that repeat a key share findings.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    schema = f"key {kind}, coverage double, item_ids array<bigint>"
    found = []
    for ids, texts in _blocks(benchmark, block_words):
        shared = docs.sparkSession.sparkContext.broadcast((ids, texts))

        def run(batches, shared=shared):
            items = _Items(*shared.value, min_words)
            for batch in slices(batches):
                words, counts = word_hashes(batch.column(1))
                ends = np.cumsum(counts)
                seeds = shingles(words, min_words)
                hits = items.candidates(seeds)
                rows = np.searchsorted(ends, hits, side="right")
                inside = hits + min_words <= ends[rows] if len(hits) else hits.astype(bool)
                hits, rows = hits[inside], rows[inside]
                best, leaked = np.zeros(len(counts)), [[] for _ in range(len(counts))]
                for row in np.unique(rows).tolist():
                    doc = words[ends[row] - counts[row]:ends[row]]
                    for o in items.owners(np.unique(seeds[hits[rows == row]])):
                        share = tiled_words(items.words[o], doc, min_words) / len(items.words[o])
                        best[row] = max(best[row], share)
                        if share >= coverage:
                            leaked[row].append(items.ids[o])
                yield {"key": batch.column(0), "coverage": best, "item_ids": leaked}

        found.append(map_batches(source, run, schema))
    if not found:
        result = source.select("key", F.lit(0.0).alias("coverage"), F.array().cast("array<bigint>").alias("item_ids"))
    else:
        result = found[0]
        if len(found) > 1:
            for more in found[1:]:
                result = result.unionByName(more)
            merged = result.groupBy(F.col("key").alias("merged_key")).agg(
                F.max("coverage").alias("coverage"), F.array_distinct(F.flatten(F.collect_list("item_ids"))).alias("item_ids"))
            result = source.select("key").join(merged, F.col("key").eqNullSafe(F.col("merged_key")))
    return result.select(F.col("key").alias(key), (F.size("item_ids") > 0).alias("contaminated"), "coverage",
                         F.array_sort("item_ids").alias("item_ids"))
