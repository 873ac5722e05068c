"""Text jobs over the snippet manifest and its files: tokens, vocabulary, id sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import seeded_unit
from tessera.functions.ordering import checkpointed
from tessera.operators import text as tx
from tessera.sources.catalog import table

_TOKENS = ("list_filter(regexp_split_to_array(translate(translate({c}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', "
           "'abcdefghijklmnopqrstuvwxyz'), '!\"#$%&''()*+,-./:;<=>?@[\\]^_`{{|}}~', ''), "
           "'[ \\t\\n\\v\\f\\r]+'), lambda t: t <> '')")
_HASH = "(('0x' || substr(md5({}), 1, 8))::BIGINT / 4294967296.0)"


def training_texts(spark: SparkSession, tables_dir: str, train_below: float = 0.8) -> DataFrame:
    """Distinct snippet files named by manifest lines whose seeded path hash is below ``train_below``."""
    files = table(spark, tables_dir, "text_files").select("path", F.col("content").alias("text"))
    named = (table(spark, tables_dir, "class_manifest").where(F.col("textContent").isNotNull())
             .select(F.col("textContent").alias("path")).distinct())
    named = named.where(seeded_unit("42", F.col("path")) < F.lit(train_below))
    return files.join(named, "path", "left_semi")


def tokenize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every snippet file, in text order."""
    files = table(spark, tables_dir, "text_files")
    return files.select("path", tx.tokens(F.col("content")).alias("tokens"))


TOKENIZE_TEXT_SQL = "SELECT path, " + _TOKENS.format(c="content") + " AS tokens FROM text_files"


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary of the most frequent training tokens with ids from 2."""
    return tx.build_vocabulary(training_texts(spark, tables_dir))


_VOCAB = """
train AS (
  SELECT t.path, t.content FROM text_files t
  WHERE t.path IN (SELECT DISTINCT textContent FROM class_manifest WHERE textContent IS NOT NULL)
    AND """ + _HASH.format("'42:' || t.path") + """ < 0.8),
toks AS (SELECT unnest(""" + _TOKENS.format(c="content") + """) AS token FROM train),
counts AS (SELECT token, COUNT(*) AS count FROM toks GROUP BY 1),
vocab AS (SELECT token, CAST(row_number() OVER (ORDER BY count DESC, token) + 1 AS INTEGER) AS token_id, count
          FROM counts ORDER BY count DESC, token LIMIT 9998)"""

BUILD_VOCABULARY_SQL = "WITH" + _VOCAB + " SELECT token, token_id, CAST(count AS BIGINT) AS count FROM vocab"


def encode_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snippet file as 250 token ids (unknown 1, padding 0)."""
    vocab = checkpointed(tx.build_vocabulary(training_texts(spark, tables_dir)))
    files = table(spark, tables_dir, "text_files").select("path", F.col("content").alias("text"))
    return tx.encode_sequences(files, vocab, "path", "text")


ENCODE_SEQUENCES_SQL = "WITH" + _VOCAB + """,
m AS (SELECT map_from_entries(list((token, token_id))) AS m FROM vocab)
SELECT path, list_resize(list_transform((""" + _TOKENS.format(c="content") + """)[1:250],
                                        lambda t: coalesce(m.m[t], 1)), 250, 0)::INTEGER[] AS ids
FROM text_files, m"""
