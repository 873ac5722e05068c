"""Vectors as short codes: each part of a vector becomes the number of the nearest entry of a codebook.

Codebooks are fitted in rounds.  A round is one pass over the vectors in Spark: tasks find
the nearest entry of every part and add up what falls to each entry, Spark adds the tasks' sums,
and only the new codebooks, whose size is fixed, reach the driver.

Nearest entries are found exactly by walking lists.  For every entry there is a list of
the others, nearest first.  The search walks its current entry's list; an entry closer
to the vector takes over, and the walk goes on in that one's list.  Entries seen once are
marked and not measured again.  An entry further from the current one than twice the
vector's distance to it cannot be closer to the vector, so the walk ends there.

Components are scaled to integers first.  All distances and sums are then exact, and
results do not depend on how the rows are spread over tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.ordering import checkpointed
from tessera.llm.batches import map_batches, slices

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Below this size, squared distances of whole vectors fit into 64 bits; larger components take Python integers.
_SMALL = 1 << 26
_DIGIT = 40
#: Vectors whose nearest entries are searched together.
BATCH = 1 << 14


def scaled(values: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """``floor(scale * x)`` of every component, exact for values of any size."""
    found = np.floor(values.astype(np.float64) * scale)
    if np.abs(found).max(initial=0) < _SMALL:
        return found.astype(np.int64)
    return np.array([int(v) for v in found.reshape(-1)], object).reshape(found.shape)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    d = a - b
    return (d * d).sum(axis=-1) if d.dtype == object else np.einsum("...i,...i->...", d, d)


def neighbour_lists(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every entry all entries, nearest first, and their squared distances."""
    gaps = _distances(entries[:, None], entries[None])
    order = np.argsort(gaps, axis=1, kind="stable")
    return order, np.take_along_axis(gaps, order, axis=1)


def first_guesses(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """An entry near each point to begin with: that of the point's signs, for which a small table is made."""
    bits = min(8, points.shape[1])
    signs = (np.arange(1 << bits)[:, None] >> np.arange(bits) & 1) * 2 - 1
    size = int(np.abs(entries[:, :bits]).sum()) // max(1, entries[:, :bits].size)
    table = _distances(signs[:, None] * size, entries[None, :, :bits]).argmin(axis=1)
    return table[(points[:, :bits] > 0) @ (1 << np.arange(bits))]


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry (lowest number on ties) and squared distance to it, for every point."""
    order, gaps = neighbour_lists(entries)
    n, size = len(points), len(entries)
    current = first_guesses(points, entries)
    best = _distances(points, entries[current])
    seen = np.zeros((n, size), bool)
    seen[np.arange(n), current] = True
    # The walking vectors, with what they need at hand: a row leaves these arrays when its walk ends.
    who, own, place = np.arange(n), points, np.zeros(n, np.int64)
    at, least = current.copy(), best.copy()
    while len(who):
        step = at * size + place
        entry, near = order.take(step), gaps.take(step) <= 4 * least  # squares: within twice the distance
        new = np.flatnonzero(near & ~seen.take(who * size + entry))
        fresh = entry[new]
        seen.reshape(-1)[who[new] * size + fresh] = True
        distance = _distances(own[new], entries[fresh])
        better = (distance < least[new]) | (distance == least[new]) & (fresh < at[new])
        place += 1
        closer = new[better]
        at[closer], least[closer], place[closer] = fresh[better], distance[better], 0
        near &= place < size
        if np.count_nonzero(near) < 0.8 * len(who) or not near.any():
            current[who], best[who] = at, least
            who, own, place, at, least = (a[near] for a in (who, own, place, at, least))
        else:
            place[~near] -= 1  # stays where its walk ended until the next clearing
    return current, best


def _parts(column: pa.Array, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have the codebooks' dimension, and their parts as ``[part, vector, component]``."""
    count, _, width = codebooks.shape
    fits = pc.equal(pc.list_value_length(column), count * width)
    flat = column.filter(fits).flatten().to_numpy(zero_copy_only=False)
    return fits.to_numpy(zero_copy_only=False), scaled(flat).reshape(-1, count, width).transpose(1, 0, 2)


def _digits(value: int) -> list[int]:
    """A whole number of any size in digits that Spark can add up without overflow."""
    sign, value, out = (-1 if value < 0 else 1), abs(value), []
    while value:
        out.append(sign * (value & (1 << _DIGIT) - 1))
        value >>= _DIGIT
    return out


def refined(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry is the mean, rounded down, of the parts nearest to it.

    An entry without parts stays as it is."""
    parts, size, width = codebooks.shape

    def run(batches):
        sums, counts = np.zeros((parts, size, width), object), np.zeros((parts, size), np.int64)
        for batch in slices(batches, BATCH):
            for p, points in enumerate(_parts(batch.column(0), codebooks)[1]):
                entry, _ = nearest_entries(points, codebooks[p])
                order = np.argsort(entry, kind="stable")
                used, first = np.unique(entry[order], return_index=True)
                if len(used):
                    sums[p, used] += np.add.reduceat(points[order], first, axis=0)
                counts[p] += np.bincount(entry, minlength=size)
        # The count of an entry stands behind its sums.
        totals = np.concatenate([sums, counts[:, :, None].astype(object)], axis=2).reshape(-1)
        rows = [(i, d, digit) for i, v in enumerate(totals.tolist()) for d, digit in enumerate(_digits(v))]
        yield {name: [r[j] for r in rows] for j, name in enumerate(("place", "digit", "value"))}

    summed = (map_batches(vectors.select("vector"), run, "place int, digit int, value long")
              .groupBy("place", "digit").agg(F.sum("value").alias("value")).collect())
    totals = np.zeros(parts * size * (width + 1), object)
    for row in summed:
        totals[row["place"]] += int(row["value"]) << _DIGIT * row["digit"]
    totals = totals.reshape(parts, size, width + 1)
    counts = totals[:, :, -1:]
    means = np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), codebooks)
    return means.astype(np.int64) if np.abs(means).max(initial=0) < _SMALL else means


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks ``[part, entry, component]`` of ``vectors(key, vector)``, or None without vectors.

    They start as the vectors with the smallest keys, so there are fewer entries than asked for
    when there are fewer vectors.  Their dimension is that of the very first one."""
    usable = vectors.where((F.size("vector") > 0) & (F.size("vector") % parts == 0))
    first = usable.orderBy("key", "vector").select("vector").first()
    if first is None:
        return None
    seeds = usable.where(F.size("vector") == len(first[0])).orderBy("key", "vector").limit(entries).collect()
    codebooks = scaled(np.array([r["vector"] for r in seeds], np.float64)).reshape(len(seeds), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = refined(vectors, codebooks)
    return codebooks


def codebooks_digest(codebooks: np.ndarray | None) -> str:
    """SHA-256 of all components as decimal numbers with commas between them."""
    numbers = [] if codebooks is None else codebooks.reshape(-1).tolist()
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def finite_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``key, label, vector`` of the rows whose vector is there and has only finite components."""
    finite = F.forall(F.col(vector), lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return rows.where(F.col(vector).isNotNull() & finite).select(F.col(key).alias("key"), F.col(label).alias("label"),
                                                                  F.col(vector).alias("vector"))


def compress_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                     parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """``key, code, error, label_error, codebooks_sha256`` of every vector with finite components.

    ``code`` has two hexadecimal digits per part: its entry's number.  ``error`` is the squared distance
    between the scaled vector and its entries, and ``label_error`` the sum of the errors of all vectors
    with the same label (null labels count as equal).  Vectors that are null or hold a null, NaN or infinite
    component are left out.  Vectors of another dimension than the codebooks' have a null code and
    error, and so have errors over 2**63.  Repeated rows all count.  Other columns are not read.
    """
    vectors = finite_vectors(rows, key, vector, label)
    codebooks = fit_codebooks(vectors, parts, entries, rounds)
    key_type, label_type = (vectors.schema[c].dataType.simpleString() for c in ("key", "label"))

    def run(batches):
        for batch in slices(batches, BATCH):
            codes, errors = np.full(len(batch), None, object), np.full(len(batch), None, object)
            if codebooks is not None:
                fits, split = _parts(batch.column(2), codebooks)
                found = [nearest_entries(points, book) for points, book in zip(split, codebooks)]
                numbers = np.column_stack([entry for entry, _ in found]).astype(np.uint8)
                text = numbers.tobytes().hex()
                codes[fits] = [text[i:i + 2 * parts] for i in range(0, len(text), 2 * parts)]
                errors[fits] = [e if e < 1 << 63 else None for e in sum(d.astype(object) for _, d in found).tolist()]
            yield {"key": batch.column(0), "label": batch.column(1), "code": codes.tolist(), "error": errors.tolist()}

    coded = checkpointed(map_batches(vectors, run, f"key {key_type}, label {label_type}, code string, error long"))
    # Written first, so that Spark knows the size of the sums and broadcasts them only if they are small.
    sums = checkpointed(coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("same")), "left").select(
        F.col("key").alias(key), "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
