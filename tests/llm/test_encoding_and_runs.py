"""Byte-pair codec, vector codes and periodic runs against plain versions of the same rules."""

import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tessera.llm.byte_pairs import codec, decode_texts, encode_texts
from tessera.llm.periodic_runs import find_runs, periodic_runs, run_digests
from tessera.llm.vector_codes import compress_vectors, nearest_entries

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=codec(RANKS).ranks, special_tokens={})


# ---------------------------------------------------------------- byte pairs

def test_ids_equal_the_library_on_odd_texts(library):
    rng = random.Random(3)
    signs = ["'", "s", "r", "e", "v", "l", "d", " ", "  ", "\n", "\t", " ", "　", "é", "9", "٣", "!", "🎉", "語", "́",
             "\x85", "\x1c", "꟎", "<|endoftext|>"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(25))) for _ in range(5000)]
    texts += [None, "", " ", "'", "x'", "it's", "we'll", "'l", "a" * 5000, " " * 3000 + "x", "don't " * 300_000]
    ids, counts = codec(RANKS).encode(pa.array(texts))
    want = [library.encode_ordinary(t or "") for t in texts]
    assert counts.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


def test_texts_come_back_from_ids(spark, library):
    texts = [(1, "It's  a\ttest 語🎉"), (2, None), (3, ""), (3, "again"), (None, "no key"), (4, "x" * 2_000_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 as ids", "'clash' as offsets", "2 as key")
    encoded = encode_texts(docs, RANKS)
    rows = {(r.doc_id, bytes(r.decoded)): np.frombuffer(r.ids, "<u4") for r in decode_texts(encoded, RANKS).collect()}
    assert len(rows) == len(texts)
    for key, text in texts[:-1]:
        assert rows[key, (text or "").encode()].tolist() == library.encode_ordinary(text or "")
    offsets = np.frombuffer(encoded.where("doc_id = 1").first().offsets, "<u4")
    ends = np.cumsum([len(library.decode_single_token_bytes(i)) for i in library.encode_ordinary(texts[0][1])])
    assert offsets.tolist() == [0, *ends[:-1].tolist()]
    assert encode_texts(docs.limit(0), RANKS).count() == 0


# ---------------------------------------------------------------- vector codes

def plain_codes(rows, parts=8, size=16, rounds=6):
    """The same codes with Python integers and every distance measured."""
    kept = sorted((k, [math.floor(4096 * x) for x in v], label) for k, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, book: min((gap(v, e), i) for i, e in enumerate(book))
    books = [[cut(v, p) for _, v, _ in kept[:size]] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            near = [nearest(cut(v, p), book)[1] for _, v, _ in kept]
            for i in range(len(book)):
                own = [cut(v, p) for (_, v, _), n in zip(kept, near) if n == i]
                if own:
                    book[i] = [sum(c) // len(own) for c in zip(*own)]
    found = [(k, [nearest(cut(v, p), books[p]) for p in range(parts)], label) for k, v, label in kept]
    total = {}
    for _, near, label in found:
        total[label] = total.get(label, 0) + sum(d for d, _ in near)
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return sorted((k, "".join(f"{i:02x}" for _, i in near), sum(d for d, _ in near), total[label], digest) for k, near, label in found)


def vector_rows(n, spread):
    rng = np.random.default_rng(n)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(0, spread, 16)], int(i % 3) or None) for i in range(n)]
    rows += [(n, None, 1), (n + 1, [None] + [0.5] * 15, 1), (n + 2, [float("nan")] * 16, 1), (n + 3, [float("-inf")] * 16, 2)]
    return rows + [(n + 4, [0.25] * 16, 1)] * 3  # repeated rows, all equally near to several entries


@pytest.mark.parametrize("n, spread", [(300, 0.2), (5, 1.0), (60, 100_000.0)])
def test_codes_equal_measuring_every_distance(spark, n, spread):
    rows = vector_rows(n, spread)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 as code", "2 as key")
    assert sorted(map(tuple, compress_vectors(table.repartition(4)).collect())) == plain_codes(rows)


def test_vectors_that_do_not_fit_are_listed(spark):
    rows = [(1, [0.5] * 8, 1), (2, [0.5] * 16, 1), (3, [], 1)]
    got = {r.vec_id: r for r in compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert got[1].code == "00" * 8 and got[2].code is None and got[3].error is None
    nothing = spark.createDataFrame([(1, None, None)], "vec_id long, embedding array<float>, label int")
    assert compress_vectors(nothing).count() == 0


def test_nearest_entries_with_ties_and_equal_entries():
    rng = np.random.default_rng(1)
    for high in (2, 6, 3000):
        points, entries = rng.integers(-high, high, (2000, 4)), rng.integers(-high, high, (16, 4))
        gaps = ((points[:, None] - entries) ** 2).sum(2)
        entry, distance = nearest_entries(points, entries)
        assert (entry == gaps.argmin(1)).all() and (distance == gaps.min(1)).all()


# ---------------------------------------------------------------- periodic runs

def plain_runs(words, least_words=24, least_repeats=3):
    """Every stretch with equal words some distance apart, kept when no shorter distance fits."""
    found, n = [], len(words)
    for period in range(1, n // least_repeats + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            if j > i and length >= max(least_words, least_repeats * period) and not any(
                    all(words[t] == words[t + p] for t in range(i, i + length - p)) for p in range(1, period)):
                found.append((i, length, period))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_texts(n, seed):
    rng, texts = random.Random(seed), []
    for _ in range(n):
        words = []
        while len(words) < rng.randrange(200):
            words += [rng.choice(["a", "b", "é"][:rng.randint(1, 3)]) for _ in range(rng.randint(1, 45))] * rng.randint(1, 5)
            del words[len(words) - rng.randrange(3):]
        texts.append(words)
    return texts


@pytest.mark.parametrize("least_words, least_repeats", [(24, 3), (6, 3), (30, 4), (9, 5), (1, 3)])
def test_runs_equal_trying_every_period(least_words, least_repeats):
    texts = looping_texts(150, least_words)
    words = np.array([ord(w) for t in texts for w in t], np.int64)
    want = [[i, *run] for i, t in enumerate(texts) for run in plain_runs(t, least_words, least_repeats)]
    assert len(want) > 20
    assert find_runs(words, np.array([len(t) for t in texts]), least_words, least_repeats).tolist() == want


def test_run_digests_of_whole_rows(spark):
    texts = [" ".join(t) for t in looping_texts(60, 7)] + [None, "", " \t\n", "one", "x " * 200_000, "\x1c y\x0b" * 30, "x " * 24]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(0, texts[0]), (None, "z " * 30)], "doc_id long, text string")
    docs = docs.selectExpr("*", "1 as runs", "'clash' as key", "2 as n_words")
    got = sorted(map(tuple, run_digests(periodic_runs(docs)).collect()), key=str)
    want = []
    for key, text in [*enumerate(texts), (0, texts[0]), (None, "z " * 30)]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        left = " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        want.append((key, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                     hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(left.encode()).hexdigest()))
    assert got == sorted(want, key=str)
    assert periodic_runs(docs.limit(0)).count() == 0
