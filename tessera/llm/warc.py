"""WARC archives whose records are compressed one by one with a shared Zstandard dictionary.

Every ``.warc.zst`` file starts with a skippable frame (magic 0x184D2A5D) that
holds the dictionary, followed by one Zstandard frame per record, so each
record can be read alone and small pages still compress well.  Pages with the
payload of another page are stored as revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.ordering import checkpointed
from tessera.llm.batches import map_batches
from tessera.session import fresh_dir
from tessera.sources.files import write_files
from tessera.sources.fs import exists

DICTIONARY_FRAME = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_REVISIT_BYTES = 1000
DICTIONARY_BYTES = 64 << 10
#: The dictionary is trained on at most this many records, none above SAMPLE_RECORD_BYTES.
SAMPLE_RECORDS = 500
SAMPLE_RECORD_BYTES = 16 << 10
FILE_BYTES = 64 << 20


def record_id(page_id) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def warc_record(page_id, url: str | None, payload: bytes, date: str, refers_to=None) -> bytes:
    """One record.  A revisit keeps the HTTP head with the payload's length and leaves the payload out."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", record_id(page_id)),
            ("WARC-Date", date), ("WARC-Target-URI", quote(url or f"urn:page:{page_id}", safe="%/:=&?~#+!$,;'@()*[]")),
            ("WARC-Payload-Digest", f"sha1:{digest}")]
    if page_id is not None:
        head.append(("Page-ID", page_id))
    block = http + payload
    if refers_to is not None:
        head += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", record_id(refers_to)), ("Refers-To-Page-ID", refers_to)]
        block = http
    head += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n").encode() + block + b"\r\n\r\n"


def read_archive(content: bytes) -> Iterator[tuple[dict, dict, bytes]]:
    """WARC head, HTTP head and payload of every record of a file."""
    import zstandard
    magic, size = struct.unpack("<II", content[:8])
    if magic != DICTIONARY_FRAME:
        raise ValueError("the file does not start with a dictionary frame")
    trained = zstandard.ZstdCompressionDict(content[8:8 + size]) if size else None
    frames = io.BytesIO(content)
    frames.seek(8 + size)
    reader = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=trained).stream_reader(frames, read_across_frames=True), 1 << 20)

    def fields(stream):
        return dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(stream.readline, b"\r\n"))

    while reader.readline():
        head = fields(reader)
        block = io.BytesIO(reader.read(int(head["Content-Length"])))
        reader.read(4)
        block.readline()
        yield head, fields(block), block.read()


def train_dictionary(pages: DataFrame, date: str) -> bytes:
    """A dictionary from a seeded, bounded sample of the records; empty when the records are too few."""
    import zstandard
    # Keys are sampled first: sorting whole pages would send every task's best ones to the driver.
    chosen = (pages.where(F.octet_length("html") <= SAMPLE_RECORD_BYTES).select("page_id")
              .orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_RECORDS))
    keys = [r.page_id for r in chosen.collect()]
    rows = pages.where(F.col("page_id").isin(keys) & (F.octet_length("html") <= SAMPLE_RECORD_BYTES)).collect() if keys else []
    samples = [warc_record(r.page_id, r.url, r.html.encode(), date) for r in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``page_id, digest, refers_to`` of pages whose payload another page with a larger id has too."""
    keyed = (pages.where(F.octet_length("html") >= min_bytes)
             .select("page_id", F.sha2("html", 256).alias("digest")))
    groups = (keyed.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    return keyed.join(groups, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, date: str | None = None, level: int = 3) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id, url, html``) to new files in ``folder``; one row per file.

    A null html is an empty payload, and a missing url becomes ``urn:page:<id>``.  Rows that repeat an id have a
    record each, and pages without an id are never revisits.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    known = checkpointed(revisits(pages))
    dictionary = train_dictionary(pages, date)

    def run(batches):
        import zstandard
        from pyspark import TaskContext
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=level, dict_data=trained)
        first = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary
        part, number, held, size = TaskContext.get().partitionId(), 0, [first], 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                held.append(compressor.compress(warc_record(page_id, url, html.encode("utf-8", "replace"), date, refers_to)))
                size += len(held[-1])
                if size >= FILE_BYTES:
                    yield {"file_name": [f"{part:08d}-{number:06d}.warc.zst"], "content": [b"".join(held)]}
                    number, held, size = number + 1, [first], 0
        if size:
            yield {"file_name": [f"{part:08d}-{number:06d}.warc.zst"], "content": [b"".join(held)]}

    # One id can have several payloads, so the payload is part of the key.
    records = pages.withColumn("digest", F.sha2("html", 256)).join(known, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")
    return checkpointed(write_files(map_batches(records, run, "file_name string, content binary"), folder))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to, url, payload`` of every record.

    Length and digest of a response come from its payload, those of a revisit from its heads.
    """
    def run(batches):
        names = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload")
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for head, http, payload in read_archive(content.as_py()):
                    revisit = head["WARC-Type"] == "revisit"
                    stated = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    rows.append((int(head["Page-ID"]) if "Page-ID" in head else None,
                                 int(http["Content-Length"]) if revisit else len(payload),
                                 stated if revisit else hashlib.sha1(payload).hexdigest(), head["WARC-Type"],
                                 int(head["Refers-To-Page-ID"]) if revisit else None, head["WARC-Target-URI"],
                                 None if revisit else payload))
                    size += len(payload)
                    if size > 16 << 20 or len(rows) == 5000:
                        yield dict(zip(names, zip(*rows)))
                        rows, size = [], 0
                if rows:
                    yield dict(zip(names, zip(*rows)))

    schema = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, "
              "payload binary")
    if not exists(spark, folder):
        return spark.createDataFrame([], schema)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return map_batches(files.select("content"), run, schema)


def archive_pages(spark: SparkSession, pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write all pages to archives and read the records back: one row per page, also for null, empty and repeated ones."""
    folder = folder or fresh_dir(spark, "warc")
    write_archives(pages, folder)
    return read_archives(spark, folder)
