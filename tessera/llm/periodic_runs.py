"""Stretches of a text that repeat themselves: the same words again and again, three times or more.

A run is a longest stretch of words in which words ``period`` apart are equal.  Runs are
found by seeds.  A run of period p and length n holds n - p neighbouring pairs of equal
words p apart, so two equal grams of at least ``least_overlap`` words lie p apart in it.
For longer periods the guaranteed overlap grows with the period, so grams of doubling
length serve periods of doubling length.  A gram as long as the period cannot occur
again earlier inside the run, so only neighbouring occurrences have to be paired, and the
pairs of even a text of one repeated word stay linear in its length.

Each pair lies on a diagonal (its lag) and is extended both ways until words differ.  A
table of how far each diagonal is covered skips pairs inside earlier extensions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import map_batches
from tessera.llm.encoding import text_slices

LEAST_WORDS = 24
LEAST_REPEATS = 3
RUN = "struct<start:bigint,length:bigint,period:bigint>"


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all words end to end, each word's size, and the number of words of each text.

    Words are parted by spaces and the control characters 9 to 13."""
    data = b"".join(t + b" " for t in texts.cast(pa.binary()).to_pylist())
    chars = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(chars) + 1, bool)
    inside[1:] = ~((chars == 0x20) | (chars >= 0x09) & (chars <= 0x0D))
    starts, stops = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    ends = np.cumsum([len(t) + 1 for t in texts.cast(pa.binary()).to_pylist()])
    counts = np.diff(np.searchsorted(starts, np.concatenate([[0], ends])))
    return chars[inside[1:]], stops - starts, counts


def _equal_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements agree from the start, looking no further than needed."""
    at, step, most = 0, 64, min(len(a), len(b))
    while at < most:
        differ = np.flatnonzero(a[at:at + step][:most - at] != b[at:at + step][:most - at])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return most


def find_runs(words: np.ndarray, counts: np.ndarray, least_words: int = LEAST_WORDS,
              least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """``text, start, length, period`` of every run, in this order.

    ``words`` are numbers (equal words have equal numbers) of texts laid end to end, ``counts`` the texts' sizes.
    A run has at least ``least_words`` words and ``least_repeats`` (three or more) periods."""
    if least_repeats < 3:
        raise ValueError("least_repeats must be three or more")
    text = np.repeat(np.arange(len(counts)), counts)
    begins = np.cumsum(counts) - counts
    # The same word of another text is another word, so grams repeat inside texts only.
    grams = pd.factorize(words * (len(counts) + 1) + text)[0]
    grams = np.where(np.bincount(grams, minlength=1)[grams] > 1, grams, -1) if len(grams) else grams
    # Periods up to this one are found by grams of the overlap that all runs of such periods have.
    size, low = 1, 0
    high = max(1, least_words // least_repeats)
    overlap = min(least_words - high, (least_repeats - 1) * high)
    out = []
    longest = int(counts.max(initial=0)) // least_repeats
    while low < longest:
        # Double the grams until they have the wanted length, or as much of it as doubling gives.
        while 2 * size <= overlap:
            left, right = grams[:-size], grams[size:]
            at = np.flatnonzero((left >= 0) & (right >= 0))
            joined = pd.factorize(left[at] * (int(grams.max(initial=0)) + 1) + right[at])[0]
            again = np.bincount(joined, minlength=1)[joined] > 1 if len(joined) else np.empty(0, bool)
            grams = np.full(len(grams), -1)
            grams[at[again]] = joined[again]
            size *= 2
        at = np.flatnonzero(grams >= 0)
        if not len(at):
            break
        high = min(size, longest)
        order = at[np.argsort(grams[at], kind="stable")]
        lag = np.diff(order)
        pair = (grams[order[1:]] == grams[order[:-1]]) & (lag > low) & (lag <= high)
        seeds = np.column_stack([lag[pair], order[:-1][pair]])
        seeds = seeds[np.lexsort((seeds[:, 1], seeds[:, 0]))]
        new = np.ones(len(seeds), bool)
        new[1:] = (np.diff(seeds[:, 0]) != 0) | (np.diff(seeds[:, 1]) != 1)
        covered: dict[int, int] = {}
        for period, i in seeds[new].tolist():
            if i < covered.get(period, 0):
                continue
            first, last = int(begins[text[i]]), int(begins[text[i]] + counts[text[i]])
            back = _equal_length(words[first:i][::-1], words[first + period:i + period][::-1])
            on = _equal_length(words[i:last - period], words[i + period:last])
            covered[period] = i + on
            length = back + on + period
            if length >= max(least_words, least_repeats * period):
                out.append((int(text[i]), i - back - first, length, period))
        low, overlap = high, 2 * size
    found = np.array(out, np.int64).reshape(-1, 4)
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS,
                  least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """``key, n_words, runs, collapsed`` of every row.

    ``runs`` lists start (number of the first word), length and period of each run by start, then period.
    ``collapsed`` is the text with each run cut to its first period: the other words, joined by one space.
    Null and empty texts have no words, no runs and an empty ``collapsed``.  Repeated rows and null keys
    stay as they are; other columns are not read.
    """
    def run(batches):
        for batch in batches:
            at = 0
            for part in text_slices(batch.column(1)):
                letters, sizes, counts = split_words(part)
                cuts = np.concatenate([[0], np.cumsum(sizes)])
                words = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(letters)])
                numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
                runs = find_runs(numbers, counts, least_words, least_repeats)
                begins = np.concatenate([[0], np.cumsum(counts)])
                change = np.zeros(len(sizes) + 1, np.int64)
                np.add.at(change, begins[runs[:, 0]] + runs[:, 1] + runs[:, 3], 1)
                np.add.at(change, begins[runs[:, 0]] + runs[:, 1] + runs[:, 2], -1)
                kept = np.cumsum(change[:-1]) == 0
                # Each word kept, with a space behind it.
                spaced = np.full(len(letters) + len(sizes), 0x20, np.uint8)
                spaced[np.arange(len(letters)) + np.repeat(np.arange(len(sizes)), sizes)] = letters
                left = spaced[np.repeat(kept, sizes + 1)].tobytes()
                ends = np.concatenate([[0], np.cumsum((sizes + 1) * kept)])[begins]
                first = np.searchsorted(runs[:, 0], np.arange(len(part) + 1)).astype(np.int32)
                fields = [pa.array(runs[:, i]) for i in (1, 2, 3)]
                yield {"key": batch.column(0).slice(at, len(part)), "n_words": counts,
                       "runs": pa.ListArray.from_arrays(pa.array(first), pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                       "collapsed": [left[a:max(a, b - 1)].decode("utf-8") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]}
                at += len(part)

    rows = docs.select(F.col(key), F.col(text).cast("string"))
    key_type = rows.schema[0].dataType.simpleString()
    return map_batches(rows, run, f"key {key_type}, n_words long, runs array<{RUN}>, collapsed string").withColumnRenamed("key", key)


def run_digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """One line per row of ``periodic_runs``: the number of runs, the run with most repeats, and digests of all
    runs and of the collapsed text."""
    repeats = lambda r: r["length"] / r["period"]
    # The largest struct is the run with most repeats; ties go to the smallest start, then period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(repeats(r).alias("repeats"), (-r["start"]).alias("start"),
                                                              (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    period = -F.col("best.period")
    return found.withColumn("best", best).select(
        key, F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        period.alias("period"), F.floor(F.lit(1000) * F.col("best.length") / period).alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
