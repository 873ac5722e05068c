"""Exact duplicates by grace hash partitioning.

Texts are equal when they are identical after lower-casing the letters A to Z.
Each input batch first reduces its equal texts to one row, so a text that a
third of all documents share reaches the shuffle once per batch.  Spark then
partitions the remaining rows by content hash.  A task puts its rows in an
open-addressing table (a ``dict`` keyed by the complete content); when the
distinct contents outgrow the table, it splits its rows by further digits of
the hash into spill files and handles each file in turn the same way.  Spill
files are anonymous and vanish with the task.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterable, Iterator
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import map_batches

TABLE_BYTES = 64 << 20
_FAN_OUT = 16


def _larger(a, b):
    return b if a is None or (b is not None and b > a) else a


def group_contents(rows: Iterable[tuple], table_bytes: int = TABLE_BYTES, depth: int = 0) -> Iterator[tuple]:
    """One ``(digest, largest key, row count)`` per distinct content of ``(content, digest, key, count)`` rows."""
    rows, table, held = iter(rows), {}, 0
    for content, digest, key, count in rows:
        entry = table.get(content)
        if entry is not None:
            entry[1], entry[2] = _larger(entry[1], key), entry[2] + count
            continue
        table[content] = [digest, key, count]
        held += len(content)
        if held > table_bytes and len({e[0] for e in table.values()}) > 1:
            yield from _split(table, rows, table_bytes, depth)
            return
    if len({e[0] for e in table.values()}) < len(table):
        raise ArithmeticError("two different texts share a SHA-256 digest")
    yield from (tuple(e) for e in table.values())


def _split(table: dict, rows: Iterator[tuple], table_bytes: int, depth: int) -> Iterator[tuple]:
    files = [tempfile.TemporaryFile() for _ in range(_FAN_OUT)]

    def spill(row):
        digit = row[1][depth // 2] >> 4 * (depth % 2) & 15
        pickle.dump(row, files[digit], pickle.HIGHEST_PROTOCOL)

    def read(file):
        file.seek(0)
        while True:
            try:
                yield pickle.load(file)
            except EOFError:
                return

    try:
        while table:
            content, entry = table.popitem()
            spill((content, *entry))
        for row in rows:
            spill(row)
        for file in files:
            yield from group_contents(read(file), table_bytes, depth + 1)
            file.close()
    finally:
        for file in files:
            file.close()


def _normalized(column) -> Iterator[bytes]:
    return ((t or "").encode("utf-8", "surrogatepass").lower() for t in column.to_pylist())


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     table_bytes: int = TABLE_BYTES) -> DataFrame:
    """``key, keep_id, group_size, kept, text_sha256`` of every row.

    Of equal texts the row with the largest key stays.  Null texts equal empty
    ones; other columns play no part.  Rows that repeat a key with one text
    share its decision, and a null key stays only when its whole group has none.
    """
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))

    def digests(batches):
        for batch in batches:
            yield {"key": batch.column(0), "digest": [sha256(t).digest() for t in _normalized(batch.column(1))]}

    def combine(batches):
        for batch in batches:
            table: dict[bytes, list] = {}
            for k, t in zip(batch.column(0).to_pylist(), _normalized(batch.column(1))):
                entry = table.setdefault(t, [None, 0])
                entry[0], entry[1] = _larger(entry[0], k), entry[1] + 1
            yield {"content": list(table), "digest": [sha256(t).digest() for t in table],
                   "key": [e[0] for e in table.values()], "n": [e[1] for e in table.values()]}

    def group(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = []
        for entry in group_contents(rows, table_bytes):
            found.append(entry)
            if len(found) == 10_000:
                yield dict(zip(("digest", "keep_id", "group_size"), zip(*found)))
                found = []
        if found:
            yield dict(zip(("digest", "keep_id", "group_size"), zip(*found)))

    contents = map_batches(source, combine, "content binary, digest binary, key long, n long")
    groups = map_batches(contents.repartition("digest"), group, "digest binary, keep_id long, group_size long")
    out = map_batches(source, digests, "key long, digest binary").join(groups, "digest")
    return out.select(F.col("key").alias(key), "keep_id", "group_size", F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"),
                      F.lower(F.hex("digest")).alias("text_sha256"))
