"""Mix document sources to target weights, counted in words.

Every source gets a budget of words.  A budget beyond the source's size repeats
the whole source, and what remains is filled by a subset of its documents:

1. Count the source's documents by exact length.
2. Take the same share of every length, rounded down, then single documents
   from the longest length down while they fit, until the open rest is small.
3. Close the rest by bounded-knapsack dynamic programming over the documents
   still left of each length, to the nearest sum that they can make.
4. Pick that many documents of each length in the order of a seeded hash.

Only counts by length reach steps 2 and 3.  The order in step 4 comes from hash
ranges with a bounded number of documents each, so a source or a length that
holds most documents is still ranked in many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.ordering import checkpointed
from tessera.session import ship_package

MAX_REPEATS = 3
KNAPSACK_WORDS = 1 << 16
RANGE_DOCUMENTS = 20_000
BROADCAST_RULES = 500_000


def knapsack(lengths, counts, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their sum is nearest to ``budget`` (ties: below).

    Each length's count is split into powers of two.  ``last[s]`` is the bundle that first
    reached sum ``s``, which gives the chosen bundles back in ``O(budget)`` memory.
    """
    taken = np.zeros(len(lengths), np.int64)
    top = 2 * budget
    last = np.full(top + 1, -1, np.int64)
    reached = np.zeros(top + 1, bool)
    reached[0] = True
    bundles: list[tuple[int, int]] = []
    for i in np.argsort(-np.asarray(lengths), kind="stable").tolist():
        left, size = min(int(counts[i]), top // int(lengths[i])), 1
        while left > 0 and not reached[budget]:
            n = min(size, left)
            weight = n * int(lengths[i])
            new = weight + np.flatnonzero(reached[:top + 1 - weight] & ~reached[weight:])
            reached[new] = True
            last[new] = len(bundles)
            bundles.append((i, n))
            left, size = left - n, size * 2
    sums = np.flatnonzero(reached)
    at = int(sums[np.argmin(np.abs(sums - budget))])
    while at:
        i, n = bundles[last[at]]
        taken[i] += n
        at -= n * int(lengths[i])
    return taken


def documents_by_length(lengths, counts, budget: int, window: int = KNAPSACK_WORDS) -> np.ndarray:
    """Numbers of documents to take of each length for a word budget of at most their sum."""
    lengths, counts = np.asarray(lengths, np.int64), np.asarray(counts, np.int64)
    total = int((lengths * counts).sum())
    if budget <= 0 or total == 0:
        return np.zeros(len(lengths), np.int64)
    if budget >= total:
        return counts.copy()
    taken = np.array([int(n) * int(budget) // total for n in counts], np.int64)
    rest = int(budget - (lengths * taken).sum())
    for most in (1, None):
        for i in np.argsort(-lengths, kind="stable").tolist():
            if rest <= window or lengths[i] == 0:
                break
            n = min(int(counts[i] - taken[i]), rest // int(lengths[i]), most or rest)
            taken[i] += n
            rest -= n * int(lengths[i])
    left = counts - taken
    if rest > window:
        longer = np.flatnonzero((left > 0) & (lengths > 0))
        nearest = longer[np.argmin(lengths[longer])] if len(longer) else None
        if nearest is not None and lengths[nearest] < 2 * rest:
            taken[nearest] += 1
        return taken
    usable = (left > 0) & (lengths > 0) & (lengths <= 2 * rest)
    taken[usable] += knapsack(lengths[usable], left[usable], rest)
    return taken


def water_levels(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``: words for each row of ``source_key, source_size, rank, weight``.

    The targets share the total of all sizes by weight.  A target stops at
    ``max_repeats`` times its source's size, and the others share the excess by
    weight until none is above.  Works on one row per source.
    """
    order = Window.orderBy(F.col("full_at"), "rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    limit = F.col("source_size") * F.lit(float(max_repeats))
    steps = (sources.withColumn("full_at", limit / F.col("weight"))
             .withColumn("open_words", F.sum("source_size").over(everything)
                         - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             .withColumn("open_weight", F.sum("weight").over(everything)
                         - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
             .withColumn("level", F.col("open_words") / F.col("open_weight")))
    first_open = F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "rank", "level"))).over(everything)
    return (steps.withColumn("final", first_open["level"])
            .withColumn("target", F.when(F.col("final").isNull(), limit).otherwise(F.least(limit, F.col("final") * F.col("weight"))))
            .select("source_key", "source_size", "target"))


def cycling_weights(sizes: DataFrame, cycle=(1, 2, 3)) -> DataFrame:
    """Weights for sources in code-point order, null last, repeating ``cycle``.  One row per source."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return (sizes.withColumn("rank", rank)
            .withColumn("weight", F.get(weights, (F.col("rank") % len(cycle)).cast("int"))))


def _measures(key: str, text: str, source: str, seed: int) -> list[Column]:
    """What the mix knows of a document: its key, source, size in words and place in the seeded order."""
    words = F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    return [F.col(key).alias("key"), F.col(source).cast("string").alias("source"),
            F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("source_key"), words.cast("long").alias("size"),
            F.xxhash64(F.lit(seed), F.col(key)).alias("draw")]


def _plans(slim: DataFrame, weigh, max_repeats: int) -> DataFrame:
    """For each source and length how often all its documents are taken (``whole``), and how many once more (``extra``)."""
    counts = checkpointed(slim.groupBy("source_key", "source", "size").agg(F.count(F.lit(1)).alias("n")))
    sizes = counts.groupBy("source_key", "source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = water_levels(weigh(sizes), max_repeats)

    def plan(group: pd.DataFrame) -> pd.DataFrame:
        total, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
        whole = min(int(target // total), max_repeats) if total else 0
        rest = round(target) - whole * total if whole < max_repeats else 0
        extra = documents_by_length(group["size"].to_numpy(), group["n"].to_numpy(), rest)
        return group.assign(whole=whole, extra=extra)

    ship_package(slim.sparkSession)
    return checkpointed(counts.drop("source").join(targets, "source_key").groupBy("source_key").applyInPandas(
        plan, "source_key string, size long, n long, source_size long, target double, whole long, extra long"))


GROUP = ["source_key", "size"]


def _hash_range() -> Column:
    return F.pmod("draw", F.greatest(F.lit(1), F.ceil(F.col("n") / RANGE_DOCUMENTS)))


def _ranked(slim: DataFrame, plans: DataFrame) -> DataFrame:
    """Add ``position``: the place of each document among those of its source and length, from 1, by hash range and draw."""
    # Rank documents of one length by their draw: hash ranges first, then rows inside a range.
    drawn = slim.join(plans, GROUP).withColumn("range", _hash_range())
    before = Window.partitionBy(*GROUP).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (drawn.groupBy(*GROUP, "range").agg(F.count(F.lit(1)).alias("range_n"))
               .select(*GROUP, "range", F.coalesce(F.sum("range_n").over(before), F.lit(0)).alias("offset")))
    place = F.row_number().over(Window.partitionBy(*GROUP, "range").orderBy("draw", "key"))
    return drawn.withColumn("place", place).join(offsets, [*GROUP, "range"]).withColumn("position", F.col("place") + F.col("offset"))


def mix_sources(docs: DataFrame, weigh=cycling_weights, max_repeats: int = MAX_REPEATS, seed: int = 7,
                key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``key, size, source_size, target, taken`` of every row.

    ``size`` counts the runs of characters other than space, tab and line breaks
    (null text: 0).  ``weigh`` adds ``rank`` and ``weight`` to one row per source
    (``source_key, source, source_size``).  ``taken`` is the number of words that the mix
    takes from the row, a multiple of its size, at most ``max_repeats`` times.  A
    null source is a source of its own, and empty documents take nothing.
    Equal rows and reruns get the same result whatever the partitioning, up to
    which of several identical rows is taken.
    """
    slim = checkpointed(docs.select(*_measures(key, text, source, seed)))
    copies = F.col("whole") + (F.col("position") <= F.col("extra")).cast("long")
    return _ranked(slim, _plans(slim, weigh, max_repeats)).select(
        F.col("key").alias(key), "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies"))


def mixed_documents(docs: DataFrame, weigh=cycling_weights, max_repeats: int = MAX_REPEATS, seed: int = 7,
                    key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Every row of ``docs`` as often as ``mix_sources`` takes it.  Keys are unique; rows without a key are never taken.

    Of each source and length, the last document taken once more is looked up.  Every row then tells from its own
    place in the order how often it is taken, so no text is shuffled.
    """
    measures = _measures(key, text, source, seed)
    slim = checkpointed(docs.select(*measures))
    plans = _plans(slim, weigh, max_repeats)
    place = F.struct(_hash_range().alias("range"), "draw", "key")
    last = _ranked(slim, plans).where("position = extra").select(*GROUP, place.alias("last"))
    rules = checkpointed(plans.select(*GROUP, "n", "whole").join(last, GROUP, "left"))
    # One row for each source and length, which is little unless there are very many sources.
    rules = F.broadcast(rules) if rules.count() <= BROADCAST_RULES else rules
    copies = F.col("whole") + F.coalesce(place <= F.col("last"), F.lit(False)).cast("long")
    # The row travels as one value, so columns of any name are safe.
    taken = docs.select(F.struct("*").alias("row"), *measures).join(rules, GROUP).select("row", "key", copies.alias("copies"))
    taken = taken.where("copies > 0 and key is not null")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
