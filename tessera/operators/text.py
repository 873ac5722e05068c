"""Text: tokens, a frequency vocabulary fitted on training texts, and fixed-length id sequences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

# ASCII letters to lower-case (other letters are left alone, unlike Unicode lower()).
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"
# The 32 ASCII punctuation characters, deleted from the text.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Java's \s is exactly space, tab, LF, VT, FF and CR.
WHITESPACE_RUN = r"\s+"

PAD_ID = 0
UNKNOWN_ID = 1
VOCABULARY_SLOTS = 10000
SEQUENCE_LENGTH = 250


def tokens_sql(col: str) -> str:
    """``tokens`` as Spark SQL text, for SQL transformers stored inside models."""
    punct = PUNCTUATION.replace("\\", "\\\\").replace("'", "\\'")
    return (f"filter(split(translate(translate({col}, '{UPPER}', '{LOWER}'), '{punct}', ''), '\\\\s+'), "
            "t -> t != '')")


def tokens(text: Column) -> Column:
    """ASCII lower-case, delete ASCII punctuation, split on whitespace runs, drop empty pieces."""
    lowered = F.translate(text, UPPER, LOWER)
    stripped = F.translate(lowered, PUNCTUATION, "")
    return F.filter(F.split(stripped, WHITESPACE_RUN), lambda t: t != "")


def build_vocabulary(texts: DataFrame, text_col: str = "text", slots: int = VOCABULARY_SLOTS) -> DataFrame:
    """The ``slots - 2`` most frequent tokens (ties by token) with ids from 2.

    Ids 0 and 1 are reserved for padding and unknown tokens.  Counting is a
    partial aggregate; the top-k step keeps at most ``slots`` rows per task,
    so only a bounded table is ranked.
    """
    counts = texts.select(F.explode(tokens(F.col(text_col))).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.col("count").desc(), F.col("token").asc()).limit(slots - 2)
    w = Window.orderBy(F.col("count").desc(), F.col("token").asc())
    return top.select("token", (F.row_number().over(w) + 1).cast("int").alias("token_id"), "count")


def encode_sequences(texts: DataFrame, vocabulary: DataFrame, key_col: str = "path",
                     text_col: str = "text", length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Map the first ``length`` tokens to ids (unknown = 1) and right-pad with 0.

    The vocabulary has at most ``VOCABULARY_SLOTS`` rows, so tasks hold it whole and look up all tokens of a batch at
    once; no text is shuffled.
    """
    rows = vocabulary.select("token", "token_id").toPandas()
    known, numbers = pa.array(rows["token"], pa.string()), rows["token_id"].to_numpy(np.int32)
    cut = texts.select(F.col(key_col), F.coalesce(F.slice(tokens(F.col(text_col)), 1, length), F.array().cast("array<string>")).alias("ids"))
    schema = StructType([cut.schema[key_col], StructField("ids", ArrayType(IntegerType()))])

    def look_up(batches):
        for batch in batches:
            words = batch.column(1)
            sizes = words.value_lengths().to_numpy()
            found = pc.fill_null(pc.index_in(words.flatten(), value_set=known), -1).to_numpy()
            ids = np.full((len(batch), length), PAD_ID, np.int32)
            ids[np.arange(length) < sizes[:, None]] = np.append(numbers, UNKNOWN_ID)[found]
            ends = np.arange(len(batch) + 1, dtype=np.int32) * length
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.reshape(-1)))],
                                             names=[key_col, "ids"])

    return cut.mapInArrow(look_up, schema)
