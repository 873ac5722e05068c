"""Near-duplicate documents by order MinHash and banded alignment.

Plain MinHash sees a text as a set.  Order MinHash labels every run of five
words (a shingle) with its occurrence number, takes the several smallest hashes
of a random function and keeps them in text order, so two texts get the same
sketch only when they share these shingles in the same order.  Texts with equal
sketches are then aligned: shingles that both have may pair up only inside a
diagonal band, and the words in the longest run of pairs in order, over all words of
both, are their similarity.  The band is as wide as a pair above the threshold
can need, so it loses nothing.

Sketch groups may be huge, so their pairs are never listed.  All members are first
compared with the group's first text.  Groups that still hold several classes are
then dealt into random pieces of bounded size, and each member is compared with its
neighbours of other classes there, in a new order each turn, until a turn finds few
links.  Every turn's work is linear in the sizes of these groups.

An exact join then finds every link that is left between texts of the groups that are
still mixed and have the wanted share of their shingles in common.  Two such texts share one of their rarest shingles, so only texts of
different classes that do are compared, and only if their sizes and the shingle's place
among the rarest allow the similarity.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.ordering import checkpointed
from tessera.llm.batches import map_batches, slices
from tessera.llm.components import connected_components
from tessera.llm.hashing import mix
from tessera.llm.words import shingles, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: (sketches, shingles in each, largest number of shingles of a text): fewer shingles per sketch find
#: more pairs and are needed for short texts only.  A text with 3 % of its words replaced keeps about three quarters of
#: its shingles in common with the original; such a pair is missed about once in ten thousand.
PLANS = ((40, 5, None), (24, 3, 80))
#: Texts before it in its piece that each member is compared with, and the usual number of members of a piece.
NEIGHBOURS = 48
PIECE = 500
#: A turn with at most so many links is the last one before the exact join.
FEW_LINKS = 100
#: Usual number of texts with one shingle that the exact join holds against as many others in one step.
BLOCK = 2000
_BUCKET_BITS = 18
_SPREAD = 6.0


def labelled_shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Shingle hashes in text order, each mixed with its occurrence number, so that all differ.
    A shorter text is one shingle."""
    if len(words) == 0:
        return np.empty(0, np.uint64)
    found = shingles(words, min(size, len(words)))
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if new.all():
        return found
    starts = np.flatnonzero(new)
    label = np.empty(len(found), np.uint64)
    label[order] = (np.arange(len(found)) - np.repeat(starts, np.diff(np.append(starts, len(found))))).astype(np.uint64)
    return np.where(label > 0, mix(found + label * np.uint64(0x9E3779B97F4A7C15)), found)


def sketches(found: np.ndarray, multipliers: np.ndarray, keep: int) -> np.ndarray:
    """One order MinHash per multiplier: the hash of its ``keep`` smallest shingles in text order."""
    n = len(found)
    keep = min(keep, n)
    if n <= keep:
        chosen = np.broadcast_to(np.arange(n), (len(multipliers), n))
    else:
        likely = (keep + _SPREAD * keep ** 0.5 + 2) / n
        out = []
        step = max(1, (1 << 18) // n)
        for at in range(0, len(multipliers), step):
            values = found * multipliers[at:at + step, None]
            if likely < 0.5:
                row, column = np.nonzero(values < np.uint64(int(likely * 2**64)))
                counts = np.bincount(row, minlength=len(values))
                if counts.min() >= keep:
                    order = np.lexsort((values[row, column], row))
                    first = np.cumsum(counts) - counts
                    out.append(column[order[first[:, None] + np.arange(keep)]])
                    continue
            out.append(np.argpartition(values, keep - 1, axis=1)[:, :keep])
        chosen = np.sort(np.concatenate(out), axis=1)
    total = np.zeros(len(multipliers), np.uint64)
    for i in range(chosen.shape[1]):
        total = mix(total * np.uint64(31) + found[chosen[:, i]])
    return total


def _longest_chain(j: np.ndarray) -> np.ndarray:
    """Places of a longest rising run of values, in order."""
    if (np.diff(j) > 0).all():
        return np.arange(len(j))
    tails: list[int] = []
    ends, before = [], np.empty(len(j), np.int64)
    for at, x in enumerate(j.tolist()):
        spot = bisect_left(tails, x)
        tails[spot:spot + 1] = [x]
        ends[spot:spot + 1] = [at]
        before[at] = ends[spot - 1] if spot else -1
    chain = [ends[-1]]
    while before[chain[-1]] >= 0:
        chain.append(int(before[chain[-1]]))
    return np.array(chain[::-1])


def aligned_similarity(a: np.ndarray, b: np.ndarray, threshold: float = SIMILARITY, size: int = SHINGLE_WORDS) -> float:
    """Words in runs of ``size`` or more that both texts have in the same order, over all words of both (0 when
    below the threshold for sure).  Takes the texts' labelled shingles.

    One changed word breaks up to ``size`` shingles but costs one word here."""
    if len(a) == len(b) and np.array_equal(a, b):
        return 1.0
    n, m = len(a) + size - 1, len(b) + size - 1
    if min(n, m) < threshold * max(n, m) or not min(len(a), len(b)):
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    least = threshold / (1 + threshold) * (n + m)
    near = np.abs(i - j) <= n + m - 2 * least + 1
    i, j = i[near], j[near]
    if size * len(i) < least:
        return 0.0
    order = np.argsort(i)
    i, j = i[order], j[order]
    chain = _longest_chain(j)
    shared = min(int(np.minimum(np.diff(p[chain]), size).sum()) + size for p in (i, j))
    return shared / (n + m - shared)


def _multipliers(seed: int, n: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1 << 62, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sketch_rows(source: DataFrame) -> DataFrame:
    """``key, print, sketches`` per row: a 128-bit hash of all its words and its sketch values."""
    def run(batches):
        from hashlib import blake2b
        hashes = [_multipliers(i, plan[0]) for i, plan in enumerate(PLANS)]
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                words, counts = word_hashes(part.column(1))
                ends, prints, values, sizes = np.cumsum(counts), [], [], []
                for end, n in zip(ends.tolist(), counts.tolist()):
                    doc = words[end - n:end]
                    prints.append(blake2b(doc.tobytes(), digest_size=16).digest())
                    found = labelled_shingles(doc)
                    own = [mix(sketches(found, m, keep) + np.arange(len(m), dtype=np.uint64) + np.uint64(1000 * p))
                           for p, ((_, keep, most), m) in enumerate(zip(PLANS, hashes))
                           if len(found) and (most is None or len(found) <= most)]
                    values += own
                    sizes.append(sum(map(len, own)))
                flat = np.concatenate(values) if values else np.empty(0, np.uint64)
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield {"key": part.column(0), "print": prints,
                       "sketches": pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))}

    return map_batches(source, run, "key long, print binary, sketches array<bigint>")


def _words(stored: pa.Scalar) -> np.ndarray:
    """Word hashes of one text; 32 bits of each are stored for the comparison."""
    return np.frombuffer(stored.as_py(), np.uint32).astype(np.uint64)


def _similar(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a, b`` whose texts are similar enough."""
    both = (pairs.join(texts.select(F.col("key").alias("a"), F.col("words").alias("words_a")), "a")
            .join(texts.select(F.col("key").alias("b"), F.col("words").alias("words_b")), "b"))

    def run(batches):
        for batch in batches:
            keep, last, found_b = [], None, None
            for a, b in zip(batch.column(2), batch.column(3)):
                if last is None or not b.equals(last):
                    last, found_b = b, labelled_shingles(_words(b))
                found_a = labelled_shingles(_words(a))
                keep.append(aligned_similarity(found_a, found_b, threshold) >= threshold)
            chosen = batch.filter(pa.array(keep, pa.bool_()))
            yield {"a": chosen.column(0), "b": chosen.column(1)}

    return map_batches(both.select("a", "b", "words_a", "words_b"), run, "a long, b long")


def _neighbour_links(members: DataFrame, texts: DataFrame, turn: int, threshold: float) -> DataFrame:
    """Pairs ``a, b`` of roots with similar texts among near members of ``members(sketch, key, root, size)``."""
    place = F.xxhash64("key", F.lit(turn))
    dealt = (members.withColumn("piece", F.pmod(place, F.ceil(F.col("size") / PIECE))).withColumn("place", place)
             .join(texts, "key").select("sketch", "piece", "place", "key", "root", "words")
             .repartition("sketch", "piece").sortWithinPartitions("sketch", "piece", "place", "key"))

    def run(batches):
        group, before = None, deque(maxlen=NEIGHBOURS)
        for batch in batches:
            links = set()
            for sketch, piece, root, words in zip(*(batch.column(i).to_pylist() for i in (0, 1, 4)), batch.column(5)):
                if (sketch, piece) != group:
                    group = (sketch, piece)
                    before.clear()
                found = labelled_shingles(_words(words))
                for other, others in before:
                    link = (max(root, other), min(root, other))
                    if root != other and link not in links and aligned_similarity(found, others, threshold) >= threshold:
                        links.add(link)
                before.append((root, found))
            yield {"a": [a for a, _ in links], "b": [b for _, b in links]}

    return map_batches(dealt, run, "a long, b long").distinct()


def _bucket_counts(texts: DataFrame) -> np.ndarray:
    """Number of shingles of all texts in equal ranges of their hashes.  It only orders shingles, so rough counts do."""
    def run(batches):
        total = np.zeros(1 << _BUCKET_BITS, np.int64)
        for batch in slices(batches):
            found = np.concatenate([labelled_shingles(_words(words)) for words in batch.column(0)])
            total += np.bincount((found >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64), minlength=len(total))
        seen = np.flatnonzero(total)
        yield {"bucket": seen, "n": total[seen]}

    rows = map_batches(texts.select("words"), run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << _BUCKET_BITS, np.int64)
    counts[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def _rarest_shingles(texts: DataFrame, threshold: float) -> DataFrame:
    """``shingle, key, root, size, place``: of each text so many of its rarest shingles that similar texts share one.

    ``size`` is the text's number of shingles and ``place`` the number of rarer ones."""
    shared = texts.sparkSession.sparkContext.broadcast(_bucket_counts(texts))

    def run(batches):
        counts = shared.value
        for batch in slices(batches):
            chosen, sizes = [], []
            for words in batch.column(2):
                found = labelled_shingles(_words(words))
                order = np.lexsort((found, counts[found >> np.uint64(64 - _BUCKET_BITS)]))
                chosen.append(found[order[:len(found) - ceil(threshold * len(found) - 1e-6) + 1]])
                sizes.append(len(found))
            n = [len(c) for c in chosen]
            yield {"shingle": np.concatenate(chosen).view(np.int64), "key": np.repeat(batch.column(0).to_numpy(), n),
                   "root": np.repeat(batch.column(1).to_numpy(), n), "size": np.repeat(sizes, n),
                   "place": np.concatenate([np.arange(k) for k in n])}

    return map_batches(texts.select("key", "root", "words"), run, "shingle long, key long, root long, size long, place long")


def _possible_pairs(rare: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a, b`` of texts of different classes that share a rare shingle and may be similar.

    Texts with one shingle are dealt into pieces, and every two pieces meet in a step of their own."""
    mixed = rare.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("n"))
    pieces = mixed.where("low < high").select("shingle", F.ceil(F.col("n") / BLOCK).alias("pieces"))
    dealt = (rare.join(pieces, "shingle").withColumn("piece", F.pmod(F.xxhash64("key"), "pieces"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
             .select("shingle", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high"),
                     "piece", "key", "root", "size", "place")
             .repartition("shingle", "low", "high").sortWithinPartitions("shingle", "low", "high"))

    def pairs(groups):
        found = [np.empty((0, 2), np.int64)]
        for group in groups:
            _, low, high, piece, key, root, size, place = group.T
            left = size - place
            for at in range(0, len(group), 256):
                part = slice(at, at + 256)
                fits = np.minimum(left[part, None], left) >= threshold / (1 + threshold) * (size[part, None] + size) - 1e-6
                fits &= (root[part, None] != root) & (key[part, None] > key)
                if low[0] < high[0]:
                    fits &= piece[part, None] != piece
                a, b = np.nonzero(fits)
                found.append(np.column_stack([key[part][a], key[b]]))
        a, b = np.unique(np.concatenate(found), axis=0).T
        return {"a": a, "b": b}

    def run(batches):
        held = np.empty((0, 8), np.int64)
        for batch in batches:
            rows = np.concatenate([held, np.column_stack([c.to_numpy() for c in batch.columns])])
            *groups, held = np.split(rows, np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(1)) + 1)
            yield pairs(groups)
        if len(held):
            yield pairs([held])

    return map_batches(dealt, run, "a long, b long").distinct()


def _remaining_links(members: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """All pairs ``a, b`` of different roots in ``members(key, root)`` that have similar texts."""
    roots = checkpointed(members.select("key", "root").distinct())
    rare = checkpointed(_rarest_shingles(checkpointed(roots.join(texts, "key")), threshold))
    links = _similar(checkpointed(_possible_pairs(rare, threshold)), texts, threshold)
    for end in ("a", "b"):
        links = links.join(roots.select(F.col("key").alias(end), F.col("root").alias(f"root_{end}")), end)
    return links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    threshold: float = SIMILARITY) -> DataFrame:
    """``key, class_id, class_size, kept`` of every row.

    A class joins texts that are linked by similarities of at least
    ``threshold``; ``class_id`` is its smallest key, and that row stays.  Texts
    without words (null, empty, signs only) are no duplicates of each other here.
    Rows that repeat a key share its class; keys must not be null.
    """
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    rows = checkpointed(_sketch_rows(source))
    worded = F.size("sketches") > 0
    prints = rows.where(worded).groupBy("print").agg(F.min("key").alias("leader"))
    leaders = rows.join(prints.select(F.col("leader").alias("key")).distinct(), "key", "left_semi")
    sketched = leaders.select("key", F.explode("sketches").alias("sketch"))
    shared = sketched.groupBy("sketch").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last")
    groups = checkpointed(sketched.join(shared.select("sketch", "first"), "sketch"))

    def words(batches):
        for batch in slices(batches):
            found, counts = word_hashes(batch.column(1))
            offsets = np.concatenate([[0], np.cumsum(counts) * 4]).astype(np.int32)
            yield {"key": batch.column(0), "words": pa.Array.from_buffers(
                pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(found.astype(np.uint32))])}

    candidates = checkpointed(groups.select("key").distinct())
    texts = checkpointed(map_batches(source.join(candidates, "key", "left_semi").dropDuplicates(["key"]), words,
                                     "key long, words binary"))
    pairs = checkpointed(groups.where("key > first").select(F.col("key").alias("a"), F.col("first").alias("b")).distinct())
    labels = connected_components(checkpointed(_similar(pairs, texts, threshold)))
    groups, turn, last = groups.select("sketch", "key"), 0, False
    while True:
        classed = groups.join(labels.withColumnRenamed("node", "key"), "key", "left").select(
            "sketch", "key", F.coalesce("root", "key").alias("root"))
        mixed = classed.groupBy("sketch").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                              F.count(F.lit(1)).alias("size")).where("low < high")
        # Classes only grow, so a group of one class needs no further turn.
        members = checkpointed(classed.join(mixed.select("sketch", "size"), "sketch"))
        if members.isEmpty():
            break
        links = checkpointed(_remaining_links(members, texts, threshold) if last else _neighbour_links(members, texts, turn, threshold))
        found = links.count()
        if found:
            merged = connected_components(links)
            labels = checkpointed(labels.join(merged.select(F.col("node").alias("root"), F.col("root").alias("new_root")), "root", "left")
                                  .select("node", F.coalesce("new_root", "root").alias("root")).unionByName(merged))
        if last:
            break
        groups, turn, last = members.select("sketch", "key"), turn + 1, found <= FEW_LINKS
    classes = prints.join(labels.withColumnRenamed("node", "leader"), "leader", "left").select(
        "print", F.coalesce("root", "leader").alias("class_id"))
    out = rows.select("key", "print", worded.alias("worded")).join(classes, "print", "left").select(
        "key", F.when(F.col("worded"), F.col("class_id")).otherwise(F.col("key")).alias("class_id"))
    sizes = out.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    return out.join(sizes, "class_id").select(F.col("key").alias(key), "class_id", "class_size",
                                              (F.col("key") == F.col("class_id")).alias("kept"))
