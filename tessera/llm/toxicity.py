"""Toxicity of documents from their nearest labelled examples.

Terms are words and beginnings of words that labelled toxic texts use far more
often than others.  Documents and examples are TF-IDF vectors over these terms,
with document frequencies from the whole corpus.  A term's second, third and
fourth occurrence in a text are terms of their own with their own frequencies,
because one chance hit says much less than several.  A document's score comes from
the examples with the highest cosine, each voting with its cosine, and is
calibrated on the examples themselves.  The examples that decided are returned
as evidence.

The search is exact.  An inverted index holds the examples in blocks with the
largest weight of every term in each block; a block whose bound cannot beat the
neighbours found so far is never opened.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.ordering import checkpointed
from tessera.llm.batches import map_batches, slices
from tessera.llm.words import term_hashes

#: At most about this many labelled rows are used, chosen by a hash of their keys.
MAX_EXAMPLES = 20_000
MAX_TERMS = 4096
PREFIXES = (4, 5, 7)
NEIGHBOURS = 15
THRESHOLD = 0.7
#: Log-likelihood ratio that a term needs; chance rarely gives more among millions of terms.
MIN_EVIDENCE = 22.0
BLOCK = 64
OCCURRENCES = 4
_FILTER_BITS = 22


def choose_terms(counts: pd.DataFrame, toxic: int, clean: int, limit: int = MAX_TERMS) -> np.ndarray:
    """Hashes of the terms (``term, toxic, clean``: texts with the term) that speak most for toxicity."""
    a, b = counts["toxic"].to_numpy(float), counts["clean"].to_numpy(float)
    if not toxic or not clean or not len(counts):
        return np.empty(0, np.int64)
    share = toxic / (toxic + clean)
    with np.errstate(divide="ignore", invalid="ignore"):
        evidence = 2 * (a * np.log(a / ((a + b) * share)) + np.where(b > 0, b * np.log(b / ((a + b) * (1 - share))), 0))
    good = (a / toxic > 3 * b / clean) & (evidence >= MIN_EVIDENCE)
    found = counts["term"].to_numpy(np.int64)[good]
    return found[np.lexsort((found, -evidence[good]))][:limit]


class BlockMaxIndex:
    """Unit vectors (CSR: ``starts, terms, weights``) for exact nearest neighbours by cosine."""

    def __init__(self, starts, terms, weights, n_terms: int):
        n = len(starts) - 1
        rows = np.repeat(np.arange(n), np.diff(starts))
        main = np.full(n, -1)
        order = np.argsort(weights, kind="stable")
        main[rows[order]] = terms[order]
        # Examples with the same heaviest term share blocks, which keeps the blocks' bounds tight.
        self.row = np.argsort(main, kind="stable")
        place = np.empty(n, np.int64)
        place[self.row] = np.arange(n)
        slot = place[rows]
        by = np.lexsort((slot, terms))
        self.slot, self.weight = slot[by], weights[by]
        self.blocks = -(-n // BLOCK)
        block = self.slot // BLOCK
        self.first = np.searchsorted(terms[by] * self.blocks + block, np.arange(n_terms * self.blocks + 1))
        self.bound = np.zeros((n_terms, max(1, self.blocks)))
        np.maximum.at(self.bound, (terms[by], block), self.weight)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the ``k`` most similar vectors with a common term (ties: lower slot), ``but`` left out."""
        bounds = weights @ self.bound[terms]
        best_rows, best = np.empty(0, np.int64), np.empty(0)
        for b in np.argsort(-bounds, kind="stable").tolist():
            if bounds[b] <= 0 or len(best) == k and bounds[b] < best[-1]:
                break
            score = np.zeros(BLOCK)
            for t, w in zip(terms.tolist(), weights.tolist()):
                s, e = self.first[t * self.blocks + b], self.first[t * self.blocks + b + 1]
                score[self.slot[s:e] - b * BLOCK] += w * self.weight[s:e]
            hit = np.flatnonzero(score > 0)
            rows = self.row[hit + b * BLOCK]
            score = score[hit][rows != but]
            best_rows, best = np.concatenate([best_rows, rows[rows != but]]), np.concatenate([best, score])
            order = np.lexsort((best_rows, -best))[:k]
            best_rows, best = best_rows[order], best[order]
        return best_rows, best


def vote(labels: np.ndarray, cosines: np.ndarray, base: float) -> float:
    """Share of toxic neighbours, each weighing the square of its cosine, with a little weight for the base rate."""
    w = cosines ** 2
    return float((w @ labels + 0.1 * base) / (w.sum() + 0.1))


def monotone_steps(x: np.ndarray, y: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing calibration of votes ``x`` to outcomes ``y`` (pool adjacent violators), as points to
    interpolate between.  Every pool gets one extra observation of ``prior`` strength."""
    pools: list[list[float]] = []
    for v, outcome in sorted(zip(x.tolist(), y.tolist())):
        pools.append([v, v, outcome, 1])
        while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
            low, high, hits, n = pools.pop()
            pools[-1] = [pools[-1][0], high, pools[-1][2] + hits, pools[-1][3] + n]
    points = [((low + high) / 2, (hits + prior) / (n + 1)) for low, high, hits, n in pools]
    xs, ys = zip(*points) if points else ((0.0,), (prior,))
    return np.array(xs), np.maximum.accumulate(np.array(ys))


class ToxicityModel:
    """Everything that scoring needs; its size is bounded by ``MAX_EXAMPLES`` and ``MAX_TERMS``."""

    def __init__(self, keys, labels, vectors, idf):
        self.keys, self.labels, self.idf = np.asarray(keys), np.asarray(labels, float), idf
        unit = [self.weigh(np.asarray(t, np.int64)) for t in vectors]
        sizes = [len(w) for w in unit]
        self.index = BlockMaxIndex(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64),
                                   np.concatenate([np.empty(0, np.int64), *(np.asarray(t, np.int64) for t in vectors)]),
                                   np.concatenate([np.empty(0), *unit]), len(idf))
        plain = np.array(sizes, int) == 0
        self.base = float(self.labels.mean()) if len(self.labels) else 0.0
        self.no_terms = float((self.labels[plain].sum() + self.base) / (plain.sum() + 1))
        termed = np.flatnonzero(~plain)
        votes = np.array([self._vote(vectors[i], unit[i], i)[0] for i in termed.tolist()])
        self.steps = monotone_steps(votes, self.labels[termed], self.base)

    def weigh(self, terms: np.ndarray) -> np.ndarray:
        w = self.idf[terms]
        return w / max(1e-12, float(np.sqrt(w @ w)))

    def _vote(self, terms, weights, but: int = -1):
        rows, cosines = self.index.nearest(np.asarray(terms, np.int64), weights, NEIGHBOURS, but)
        return vote(self.labels[rows], cosines, self.base), rows, cosines

    def score(self, terms) -> tuple[float, list[dict]]:
        if not len(terms):
            return self.no_terms, []
        terms = np.asarray(terms, np.int64)
        raw, rows, cosines = self._vote(terms, self.weigh(terms))
        evidence = [{"key": int(self.keys[r]), "label": int(self.labels[r]), "cosine": float(c)}
                    for r, c in zip(rows[:3].tolist(), cosines[:3].tolist())]
        return float(np.clip(np.interp(raw, *self.steps), 0, 1)), evidence


def _term_counts(labelled: DataFrame) -> pd.DataFrame:
    """Number of toxic and of clean texts with each term that at least three toxic texts have."""
    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                terms, rows = term_hashes(part.column(0), PREFIXES)
                once = pd.DataFrame({"term": terms.view(np.int64), "row": rows}).drop_duplicates()
                toxic = part.column(1).to_numpy().astype(np.int64)[once["row"]]
                sums = once.assign(toxic=toxic, clean=1 - toxic).groupby("term")[["toxic", "clean"]].sum().reset_index()
                yield {c: sums[c].to_numpy() for c in ("term", "toxic", "clean")}

    counts = map_batches(labelled.select("text", "label"), run, "term long, toxic long, clean long")
    return (counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where("toxic >= 3 and toxic > clean / 3").orderBy(F.desc("toxic"), "term").limit(50 * MAX_TERMS).toPandas())


def _vectors(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``key, terms``: every chosen term of each text, as its position in ``terms`` times ``OCCURRENCES``
    plus the number of its earlier occurrences, up to that limit."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches):
        chosen = shared.value.view(np.uint64)
        order = np.argsort(chosen)
        known = np.zeros(1 << _FILTER_BITS, bool)
        known[chosen >> np.uint64(64 - _FILTER_BITS)] = True
        for batch in slices(batches):
            found, rows = term_hashes(batch.column(1), PREFIXES, known)
            if len(chosen):
                at = np.minimum(np.searchsorted(chosen[order], found), len(chosen) - 1)
                real = chosen[order][at] == found
                found, rows = order[at[real]], rows[real]
            else:
                found, rows = np.empty(0, np.int64), np.empty(0, np.int64)
            pairs, counts = np.unique(rows * MAX_TERMS + found, return_counts=True)
            levels = np.minimum(counts, OCCURRENCES)
            nth = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
            pairs = np.repeat(pairs, levels)
            offsets = pa.array(np.searchsorted(pairs // MAX_TERMS, np.arange(len(batch) + 1)).astype(np.int32))
            yield {"key": batch.column(0), "terms": pa.ListArray.from_arrays(
                offsets, pa.array((pairs % MAX_TERMS * OCCURRENCES + nth).astype(np.int32)))}

    return map_batches(docs, run, "key long, terms array<int>")


def toxicity_scores(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                    max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """``key, score, evidence`` of every row.

    ``score`` lies between 0 and 1 and estimates the chance that the text would
    be labelled toxic; ``evidence`` holds up to three nearest examples with key,
    label and cosine.  ``labels`` (``key, label``) are the rows to learn from;
    null labels are skipped, and copies of a text count once.  Null and empty
    texts, and texts without any telling term, get the rate of toxic examples
    among such texts.  Without labels every score is 0.
    """
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    wanted = (labels.select(F.col(key).cast("long").alias("key"), (F.col(label) > 0).cast("int").alias("label"))
              .where("label is not null").dropDuplicates(["key"]))
    share = min(1.0, max_examples / max(1, wanted.count()))
    wanted = wanted.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(share * 1_000_000))
    examples = checkpointed(source.join(wanted, "key").withColumn("text", F.coalesce("text", F.lit("")))
                            .withColumn("print", F.xxhash64("text")).dropDuplicates(["print", "label"]).drop("print"))
    sizes = {r.label: r["count"] for r in examples.groupBy("label").count().collect()}
    terms = choose_terms(_term_counts(examples), sizes.get(1, 0), sizes.get(0, 0))
    vectors = checkpointed(_vectors(source, terms))
    total = vectors.count()
    frequency = np.zeros(len(terms) * OCCURRENCES)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[row.term] = row["count"]
    idf = np.log((1 + total) / (1 + frequency)) + 1
    rows = (_vectors(examples.select("key", "text"), terms).join(examples.select("key", "label"), "key")
            .orderBy("key", "label").collect())
    model = docs.sparkSession.sparkContext.broadcast(
        ([r.key for r in rows], [r.label for r in rows], [r.terms for r in rows], idf))

    def run(batches):
        fitted = ToxicityModel(*model.value)
        scored = lru_cache(maxsize=100_000)(fitted.score)
        for batch in batches:
            found = [scored(tuple(t)) for t in batch.column(1).to_pylist()]
            yield {"key": batch.column(0), "score": [f[0] for f in found], "evidence": [f[1] for f in found]}

    return map_batches(vectors, run, "key long, score double, evidence array<struct<key:bigint,label:int,cosine:double>>"
                       ).withColumnRenamed("key", key)
