"""Reproducible splits, shuffles, batches and epochs.

Everything random here comes from ``functions.hashing``: a row's split, its
place in a shuffle and its coin flips depend only on its key and the seed, so
results do not change with partitioning, file order or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import fraction_label, seeded_unit
from tessera.functions.ordering import checkpointed, global_positions

SESSION_RANGES = [
    ("training", "20160801", "20170630"),
    ("evaluation", "20170701", "20170801"),
    ("scoring", "20170801", "20170901"),
]


def fraction_split(df: DataFrame, key: Column | str, seed="42",
                   fractions=(0.8, 0.1, 0.1), split_col: str = "split") -> DataFrame:
    """Assign ``training``/``validation``/``test`` by the seeded hash of ``key``.

    No shuffle; shares are close to the fractions but not exact.
    """
    k = F.col(key) if isinstance(key, str) else key
    return df.withColumn(split_col, fraction_label(seeded_unit(seed, k), fractions))


def predefined_split(df: DataFrame, key: Column | str, labels_col: str = "dataItemResourceLabels",
                     tag: str = "ml_use", seed="42", fractions=(0.8, 0.1, 0.1)) -> DataFrame:
    """Take the split from the item's tag; untagged items fall back to the fraction split.

    Adds ``split`` and ``source`` (``tag`` or ``fraction``).
    """
    k = F.col(key) if isinstance(key, str) else key
    has_tag = F.coalesce(F.map_contains_key(F.col(labels_col), F.lit(tag)), F.lit(False))
    fallback = fraction_label(seeded_unit(seed, k), fractions)
    return df.withColumn("split", F.when(has_tag, F.col(labels_col).getItem(tag)).otherwise(fallback)) \
             .withColumn("source", F.when(has_tag, F.lit("tag")).otherwise(F.lit("fraction")))


def file_split(df: DataFrame, file_col: str, seed="42", train_fraction: float = 0.8,
               split_col: str = "split") -> DataFrame:
    """Split rows by whole files: files are ordered by seeded hash (ties by name)
    and the first ``floor(train_fraction * n)`` go to training, the rest to test.

    Only the distinct file names are ranked (with distributed positions, not a
    single-task window); the ranked list, one row per file, is checkpointed and
    joined back to the rows.
    """
    files = df.select(F.col(file_col).alias("_file")).distinct().where(F.col("_file").isNotNull())
    files = files.withColumn("_u", seeded_unit(seed, F.col("_file")))
    ranked = global_positions(files, ["_u", "_file"], position_col="_rank")
    total = files.agg(F.floor(F.count(F.lit(1)) * F.lit(train_fraction)).alias("_n_train"))
    ranked = checkpointed(attach_row(ranked, total).select(
        "_file", F.when(F.col("_rank") < F.col("_n_train"), F.lit("training")).otherwise(F.lit("test")).alias(split_col)))
    return df.join(ranked, df[file_col] == ranked["_file"], "left").drop("_file")


def date_split(sessions: DataFrame, ranges=SESSION_RANGES, suffix_col: str = "table_suffix") -> DataFrame:
    """One output row per (row, range containing its shard suffix); ranges are
    inclusive, compared as text, and may overlap.  Rows in no range are dropped.

    Each row gets the array of matching split names, exploded; no join.
    """
    s = F.col(suffix_col)
    names = F.array_compact(F.array(*[F.when(s.between(lo, hi), F.lit(name)) for name, lo, hi in ranges]))
    return sessions.withColumn("split", F.explode(names))


def range_filter(suffix_col: str, lo: str, hi: str) -> Column:
    """Inclusive text range on a shard suffix column."""
    return F.col(suffix_col).between(F.lit(lo), F.lit(hi))


def head_per_file(df: DataFrame, file_col: str = "manifest_file", position_col: str = "line_no",
                  value_cols: Sequence[str] = ()) -> DataFrame:
    """The row with the smallest position in every file (a smoke sample).

    ``min`` over a struct led by the position is a partial aggregate, so each
    task reduces its rows before the shuffle.
    """
    first = F.min(F.struct(F.col(position_col), *[F.col(c) for c in value_cols])).alias("_first")
    return df.groupBy(file_col).agg(first).select(file_col, *[F.col(f"_first.{c}").alias(c)
                                                             for c in [position_col, *value_cols]])


def shuffle_key(key: Column, seed="42", epoch=0) -> Column:
    """Seeded sort key for an epoch's order."""
    return seeded_unit(seed, epoch if isinstance(epoch, Column) else str(epoch), key)


def seeded_shuffle(df: DataFrame, key: str, seed="42", epoch=0,
                   position_col: str = "position") -> DataFrame:
    """A repeatable random order: ``position`` is the 0-based rank by seeded hash, ties by key."""
    keyed = df.withColumn("_u", shuffle_key(F.col(key), seed, epoch))
    return global_positions(keyed, ["_u", key], position_col=position_col).drop("_u")


def repeat_epochs(df: DataFrame, key: str, epochs: int, seed="42",
                  position_col: str = "position") -> DataFrame:
    """Repeat the rows ``epochs`` times, each epoch in its own seeded order."""
    rep = df.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    rep = rep.withColumn("_u", shuffle_key(F.col(key), seed, F.col("epoch")))
    return global_positions(rep, ["_u", key], group_cols=["epoch"], position_col=position_col).drop("_u")


def assign_batches(positioned: DataFrame, batch_size: int = 16, workers: int = 1,
                   position_col: str = "position") -> DataFrame:
    """Add ``batch_id`` = floor(position / (batch_size * workers)); the last batch may be short."""
    size = batch_size * workers
    return positioned.withColumn("batch_id", F.floor(F.col(position_col) / F.lit(size)).cast("bigint"))


def batch_summary(batched: DataFrame, batch_size: int = 16, workers: int = 1) -> DataFrame:
    """One row per batch: size, whether it is full, and the number of full steps."""
    size = batch_size * workers
    per = batched.groupBy("batch_id").agg(F.count(F.lit(1)).cast("int").alias("size"))
    total = per.agg(F.floor(F.sum("size") / F.lit(size)).cast("bigint").alias("steps"))
    return (attach_row(per, total)
            .select("batch_id", "size", (F.col("size") == F.lit(size)).alias("full"), "steps"))


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row, by a broadcast equi-join on a constant."""
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one", "left").drop("_one")
