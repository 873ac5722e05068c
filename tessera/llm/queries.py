"""Corpus jobs over a folder of Parquet tables: each takes ``(spark, tables_dir)`` and returns one row
per document or page of the whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.byte_pairs import decode_texts, encode_texts
from tessera.llm.decontamination import benchmark_overlap
from tessera.llm.exact_dedup import exact_duplicates
from tessera.llm.html_text import main_texts
from tessera.llm.mixing import mix_sources
from tessera.llm.near_dedup import near_duplicates
from tessera.llm.token_files import token_file_index
from tessera.llm.toxicity import THRESHOLD, toxicity_scores
from tessera.llm.vector_codes import compress_vectors
from tessera.llm.warc import archive_pages

END_ID = 2


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes."""
    return mix_sources(table(spark, tables_dir, "documents"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_duplicates(table(spark, tables_dir, "documents"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compact token files and list each document's place in them."""
    return token_file_index(spark, table(spark, tables_dir, "documents"), tokenizer_file(), END_ID)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back."""
    return archive_pages(spark, table(spark, tables_dir, "pages")).drop("payload")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of each document, and which one of each class stays."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and which items."""
    return benchmark_overlap(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    return main_texts(table(spark, tables_dir, "pages"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as the numbers of its nearest codebook entries, with the error of that."""
    return compress_vectors(table(spark, tables_dir, "embeddings"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = decode_texts(encode_texts(table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


HELD_OUT = "crc32(cast(doc_id as string)) % 3 = 1"


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labels that models may learn from; a third of all keys is held out for measuring them."""
    return table(spark, tables_dir, "labels").where(~F.expr(HELD_OUT))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, with the labelled examples behind it."""
    scores = toxicity_scores(table(spark, tables_dir, "documents"), training_labels(spark, tables_dir))
    return scores.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence")
