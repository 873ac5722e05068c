"""From raw documents to token files for training, stage by stage.

Each stage reads what the one before it kept.  Its result is written as Parquet
and read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.ordering import checkpointed
from tessera.llm.decontamination import benchmark_overlap
from tessera.llm.mixing import mixed_documents
from tessera.llm.near_dedup import near_duplicates
from tessera.llm.queries import END_ID, table, tokenizer_file, training_labels
from tessera.llm.token_files import token_file_index
from tessera.llm.toxicity import THRESHOLD, toxicity_scores
from tessera.session import fresh_dir


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows of the rejected keys.  The keys are written first, so Spark knows their size."""
    return docs.join(checkpointed(rejected.select("doc_id")), "doc_id", "left_anti").select(*docs.columns)


def _one_row_per_id(docs: DataFrame) -> DataFrame:
    """``docs`` without repetitions of a ``doc_id``; rows without an id stay.  Only repeated rows are shuffled."""
    repeated = checkpointed(docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id"))
    packed = docs.select("doc_id", F.struct("*").alias("row"), F.xxhash64("text").alias("order"))
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("order"))
    first = packed.join(repeated, "doc_id", "left_semi").withColumn("place", place).where("place = 1")
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(first.select("row.*"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold.  Null and empty texts are not toxic."""
    return _without(docs, toxicity_scores(docs, training_labels(spark, sf_dir)).where(F.col("score") >= THRESHOLD))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates.

    Rows that repeat an id are one document.  Texts without words and rows without an id are copies of nothing."""
    docs = _one_row_per_id(docs)
    return _without(docs, near_duplicates(docs.where("doc_id is not null")).where(~F.col("kept")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark.  Null and empty texts hold none."""
    return _without(docs, benchmark_overlap(docs, table(spark, sf_dir, "benchmark")).where("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them.

    Rows that repeat an id are one document; texts without words and rows without an id are never taken."""
    return mixed_documents(_one_row_per_id(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token files' list of documents."""
    return token_file_index(spark, docs, tokenizer_file(), END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"stage-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
