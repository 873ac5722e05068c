"""Token ids of documents in compact binary files.

Ids are replaced by their frequency rank over the corpus (0 is the most common
id) and written in a byte-aligned code: each rank takes one to four bytes, and
the lengths stand apart, two bits each, in control bytes for four ranks.
Common tokens so take one byte, and decoding is a NumPy table lookup of each
control byte's four lengths instead of a loop.

File layout, all integers little-endian: ``TOK1``, then int64 counts of
documents and of ids and int64 size of the rank table; uint32 id of each rank;
int64 key and int64 number of ids of each document; control bytes; data bytes.
A file is complete in itself.  Files hold consecutive key ranges in the order
of their numbers.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.ordering import checkpointed
from tessera.llm.batches import map_batches, release_memory, slices
from tessera.llm.encoding import encoder
from tessera.session import fresh_dir
from tessera.sources.files import write_file
from tessera.sources.fs import exists

MAGIC = b"TOK1"
FILE_IDS = 4_000_000
#: Documents encoded at a time, which bounds a task's memory for ids.  Short ones so fit into one slice of the encoder.
ROWS = 180
#: Lengths in bytes of the four ranks behind every control byte.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of uint32 ranks."""
    ranks = np.ascontiguousarray(ranks, np.uint32)
    code = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(code) // 4) * 4, np.uint8)
    padded[:len(code)] = code
    control = padded.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    used = np.arange(4) <= code[:, None]
    return control.astype(np.uint8).tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ranks behind control and data bytes."""
    lengths = LENGTHS[control].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = data
    return out.reshape(-1).view(np.uint32)


def _control_places(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which bytes of documents packed one by one are control bytes: the first ones of each."""
    starts = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) < np.repeat(starts + -(-counts // 4), sizes)


def pack_each(ranks: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The ranks of every document (laid end to end) as control bytes, then data bytes."""
    quarters = -(-counts // 4)
    code = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(4 * int(quarters.sum()), np.uint8)
    padded[np.arange(len(ranks)) + np.repeat(4 * (np.cumsum(quarters) - quarters) - (np.cumsum(counts) - counts), counts)] = code
    used = np.concatenate([[0], np.cumsum(code.astype(np.int64) + 1)])
    ends = np.cumsum(counts)
    sizes = quarters + used[ends] - used[ends - counts]
    control = _control_places(counts, sizes)
    out = np.empty(len(control), np.uint8)
    out[control] = padded.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    out[~control] = np.ascontiguousarray(ranks, np.uint32).view(np.uint8).reshape(-1, 4)[np.arange(4) <= code[:, None]]
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(out)])


def unpack_each(packed: pa.Array, counts: np.ndarray) -> np.ndarray:
    """The ranks behind ``pack_each``, end to end."""
    documents = packed.to_pylist()
    flat = np.frombuffer(b"".join(documents), np.uint8)
    control = _control_places(counts, np.fromiter(map(len, documents), np.int64, len(documents)))
    quarters = -(-counts // 4)
    place = np.arange(4 * int(quarters.sum())) - np.repeat(4 * (np.cumsum(quarters) - quarters), 4 * quarters)
    lengths = LENGTHS[flat[control]].reshape(-1)[place < np.repeat(counts, 4 * quarters)]
    out = np.zeros((len(lengths), 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = flat[~control]
    return out.reshape(-1).view(np.uint32)


def file_bytes(keys: np.ndarray, counts: np.ndarray, ranks: np.ndarray, id_of_rank: np.ndarray) -> bytes:
    """One file of documents; ``ranks`` are the ids' ranks end to end."""
    control, data = pack(ranks)
    head = np.array([len(keys), len(ranks), len(id_of_rank)], "<i8").tobytes()
    return b"".join([MAGIC, head, id_of_rank.astype("<u4").tobytes(), keys.astype("<i8").tobytes(),
                     counts.astype("<i8").tobytes(), control, data])


def parse_file(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, id counts and all ids (end to end) of one file."""
    if content[:4] != MAGIC:
        raise ValueError("not a token file")
    docs, n, table = np.frombuffer(content, "<i8", 3, 4)
    at = 28
    id_of_rank = np.frombuffer(content, "<u4", table, at)
    at += 4 * int(table)
    keys, counts = np.frombuffer(content, "<i8", 2 * docs, at).reshape(2, docs)
    at += 16 * int(docs)
    control = np.frombuffer(content, np.uint8, -(-n // 4), at)
    return keys, counts, id_of_rank[unpack(control, np.frombuffer(content, np.uint8, -1, at + len(control)), n)]


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int | None = None, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``key, n_tokens, ids`` of every row: ids as little-endian unsigned integers of two bytes, or of
    four with a larger vocabulary.  Null texts count as empty; ``end_id`` closes every document."""
    def run(batches):
        enc = encoder(tokenizer_path)
        width = "<u2" if max(enc.tokenizer.get_vocab_size(), end_id or 0) <= 1 << 16 else "<u4"
        for i, batch in enumerate(slices(batches, ROWS), 1):
            ids, counts = enc.encode(batch.column(1))
            if i % 12 == 0:
                release_memory()
            if end_id is not None:
                ids = np.insert(ids, np.cumsum(counts), end_id)
                counts = counts + 1
            data = ids.astype(width).view(np.uint8)
            ends = np.cumsum(counts) * int(width[2])
            offsets = np.concatenate([[0], ends]).astype(np.int32)
            yield {"key": batch.column(0), "n_tokens": counts,
                   "ids": pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])}

    return map_batches(docs.select(F.col(key).cast("long"), F.col(text).cast("string")), run,
                       "key long, n_tokens long, ids binary")


def _ids(column: pa.Array, n_tokens: int) -> np.ndarray:
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, "<u4" if len(data) == 4 * n_tokens and n_tokens else "<u2")


def rank_ids(encoded: DataFrame) -> np.ndarray:
    """Ids by falling frequency, ties by id.  The result is as long as the vocabulary in use."""
    def count(batches):
        # Python workers outlive the encoding; its tables are not needed any more.
        encoder.cache_clear()
        total = np.zeros(1, np.int64)
        for batch in slices(batches, ROWS):
            found = np.bincount(_ids(batch.column(1), sum(batch.column(0).to_pylist())))
            longer, other = (total, found) if len(total) >= len(found) else (found, total)
            longer = longer.copy()
            longer[:len(other)] += other
            total = longer
        seen = np.flatnonzero(total)
        yield {"id": seen, "n": total[seen]}

    counts = map_batches(encoded.select("n_tokens", "ids"), count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    rows = counts.toPandas().sort_values(["n", "id"], ascending=[False, True])
    return rows["id"].to_numpy(np.uint32)


def write_token_files(encoded: DataFrame, folder: str, file_ids: int = FILE_IDS) -> DataFrame:
    """Write encoded documents (``key, n_tokens, ids``) in ascending key order to ``folder``.

    Every file holds one slice of a range partition with about ``file_ids`` ids, so a
    task holds one file at a time; a longer document has a file of its own.  Returns
    one row per file.  Rows with equal keys are all written.
    """
    id_of_rank = rank_ids(encoded)
    spark = encoded.sparkSession
    shared = spark.sparkContext.broadcast(id_of_rank)
    total = encoded.agg(F.sum("n_tokens")).first()[0] or 0
    parts = int(max(1, -(-total // file_ids)))
    # Taken from the keys alone: Spark's own range partitioning would pack all ids once more to sample their keys.
    bounds = np.array(encoded.agg(F.percentile_approx("key", [i / parts for i in range(1, parts)], max(10_000, 20 * parts))).first()[0]
                      if parts > 1 else [], np.int64)

    def shrink(batches):
        encoder.cache_clear()
        rank = np.zeros(int(shared.value.max(initial=0)) + 1, np.uint32)
        rank[shared.value] = np.arange(len(shared.value))
        for batch in slices(batches, ROWS):
            counts = batch.column(1).to_numpy()
            yield {"part": np.searchsorted(bounds, batch.column(0).to_numpy()), "key": batch.column(0), "n_tokens": counts,
                   "packed": pack_each(rank[_ids(batch.column(2), int(counts.sum()))], counts)}

    def run(batches):
        from pyspark import TaskContext
        part, names = TaskContext.get().partitionId(), 0
        held: list[tuple] = []

        def flush():
            nonlocal names
            keys, counts = (np.concatenate([h[i] for h in held]) for i in (0, 1))
            body = file_bytes(keys, counts, np.concatenate([h[2] for h in held]), shared.value)
            held.clear()
            names += 1
            return {name: [value] for name, value in write_file(folder, f"{part:08d}-{names:06d}.tok", body).items()}

        size = 0
        for batch in slices(batches, ROWS):
            counts = batch.column(1).to_numpy()
            ranks = unpack_each(batch.column(2), counts)
            ends = np.cumsum(counts)
            at = 0
            while at < len(counts):
                before = int(ends[at - 1]) if at else 0
                if size and size + int(counts[at]) > file_ids:
                    yield flush()
                    size = 0
                to = max(at + 1, int(np.searchsorted(ends, before + file_ids - size, side="right")))
                held.append((batch.column(0).to_numpy()[at:to], counts[at:to], ranks[before:ends[to - 1]]))
                size += int(ends[to - 1]) - before
                at = to
        if held:
            yield flush()

    # Ids travel as packed ranks, the smallest form they have.
    small = map_batches(encoded.select("key", "n_tokens", "ids"), shrink, "part int, key long, n_tokens long, packed binary")
    ordered = small.repartitionById(parts, "part").drop("part").sortWithinPartitions("key")
    # Files are written where they are made: a second Python step in the task would need a second process for every core.
    return checkpointed(map_batches(ordered, run, "file_name string, length long, md5 string"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``key, start, n_tokens, ids_crc32`` of every document, computed from the files' contents.

    ``start`` is the number of ids of all documents before it, and ``ids_crc32`` the unsigned
    CRC-32 of its ids as little-endian unsigned 32-bit integers.  A missing folder, as an empty
    corpus leaves it, has no documents.
    """
    def run(batches):
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys, counts, ids = parse_file(content.as_py())
                ends = np.cumsum(counts)
                data = memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(data[4 * (e - c):4 * e]) for e, c in zip(ends.tolist(), counts.tolist())]
                yield {"file": [path] * len(keys), "key": keys, "before": ends - counts, "n_tokens": counts, "ids_crc32": crc}

    if not exists(spark, folder):
        return spark.createDataFrame([], "key long, start long, n_tokens long, ids_crc32 long")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.tok").load(folder)
    docs = checkpointed(map_batches(files.select(F.element_at(F.split("path", "/"), -1), "content"), run,
                                    "file string, key long, before long, n_tokens long, ids_crc32 long"))
    sizes = docs.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    order = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("offset"))
    return docs.join(offsets, "file").select("key", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, docs: DataFrame, tokenizer_path: str, end_id: int | None = 2,
                     folder: str | None = None) -> DataFrame:
    """Encode all documents, write the files to ``folder`` and list what the files hold per document."""
    folder = folder or fresh_dir(spark, "token-files")
    held = fresh_dir(spark, "encoded")
    encode_documents(docs, tokenizer_path, end_id).write.option("compression", "zstd").parquet(held)
    write_token_files(spark.read.parquet(held), folder)
    return read_token_files(spark, folder).withColumnRenamed("key", "doc_id")
