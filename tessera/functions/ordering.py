"""Order-dependent totals that stay distributed.

A window with an ``orderBy`` but no ``partitionBy`` sends every row to one
task.  The two helpers here avoid that:

* ``running_totals`` adds cumulative sums along a sort key within groups.  It
  cuts the key into quantile buckets per group, sums each bucket, runs the
  cumulative sum over the small bucket table, and finishes with a window
  inside each bucket.  Bucket bounds come from approximate quantiles, so
  heavily tied or clustered keys still spread over many tasks; the result is
  exact whatever the bounds are, because bucketing is monotone in the key.
* ``global_positions`` numbers rows 0..n-1 in a total order (per group) by
  range partitioning, counting rows per partition and adding offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute a table once and cut its lineage by writing it to a fresh folder under
    the shared ``spark.checkpoint.dir`` and reading it back.

    Later branches that read it several times then scan the written files
    instead of recomputing it from the large input.  One write job computes
    the table once (an eager ``checkpoint()`` of an unpersisted plan would
    compute it twice).
    """
    from tessera.session import fresh_dir
    path = fresh_dir(df.sparkSession, "cut")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_totals(df: DataFrame, group_cols: Sequence[str], order_col: str,
                   sum_cols: Sequence[str], descending: bool = True,
                   buckets: int | None = None, prefix: str = "cum_", total_prefix: str | None = None) -> DataFrame:
    """Add ``prefix + c``: the sum of ``c`` over rows of the same group up to and
    including this row in ``order_col`` order (descending by default).  With
    ``total_prefix`` the sum over the whole group is added as well.

    Rows should be unique per (group, order value), e.g. pre-aggregated counts;
    equal order values are then a single point.  Each group is cut into ``buckets``
    (by default as many as there are shuffle partitions, at least 256), which tasks
    handle apart.
    """
    group_cols = list(group_cols)
    if not group_cols:
        out = running_totals(df.withColumn("_g", F.lit(0)), ["_g"], order_col, sum_cols,
                             descending, buckets, prefix, total_prefix)
        return out.drop("_g")
    buckets = buckets or max(256, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    probs = [i / buckets for i in range(1, buckets)]
    # Written once: approximate quantiles computed a second time could cut elsewhere.  Spark then also
    # knows the table's size, and broadcasts it only when it is small.
    bounds = checkpointed(df.groupBy(*group_cols).agg(
        F.percentile_approx(F.col(order_col), probs, 4 * buckets).alias("_bounds"),
        *[F.sum(c).alias(f"_all_{c}") for c in sum_cols]))
    keyed = df.join(bounds, group_cols, "inner")
    bucket = F.size(F.filter("_bounds", lambda b: b < F.col(order_col)))
    if descending:
        bucket = F.lit(buckets) - bucket
    keyed = keyed.withColumn("_b", bucket).drop("_bounds")
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    w_in = (Window.partitionBy(*group_cols, "_b").orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = keyed.select("*", *[F.sum(c).over(w_in).alias(f"_in_{c}") for c in sum_cols])
    totals = keyed.groupBy(*group_cols, "_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    w_b = (Window.partitionBy(*group_cols).orderBy("_b")
           .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*group_cols, "_b", *[
        F.coalesce(F.sum(f"_t_{c}").over(w_b), F.lit(0)).alias(f"_o_{c}") for c in sum_cols])
    # The rows already lie by group and bucket, so this join moves only the offsets.
    out = inner.join(offsets, [*group_cols, "_b"], "inner")
    for c in sum_cols:
        out = out.withColumn(prefix + c, F.col(f"_o_{c}") + F.col(f"_in_{c}"))
        out = out.withColumnRenamed(f"_all_{c}", total_prefix + c) if total_prefix else out.drop(f"_all_{c}")
    return out.drop("_b", *[f"_in_{c}" for c in sum_cols], *[f"_o_{c}" for c in sum_cols])


def global_positions(df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = (),
                     position_col: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Add ``position_col``: the 0-based rank of each row within its group in
    ascending ``order_cols`` order.  The order must be total (break ties with a
    unique key); the result does not depend on the input partitioning.

    The range partitioning uses at least as many partitions as the input has
    (file splits grow with the data), so each sorted partition stays near the
    size of an input split.
    """
    spark = df.sparkSession
    n = num_partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), df.rdd.getNumPartitions())
    keys = [*group_cols, *order_cols]
    # Written once: a second range partitioning would sample other bounds and number other rows.
    ranged = (checkpointed(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                           .withColumn("_mid", F.monotonically_increasing_id()))
              .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    counts = ranged.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    w = (Window.partitionBy(*group_cols).orderBy("_part")
         .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", *group_cols, "_first",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    out = ranged.join(checkpointed(offsets), ["_part", *group_cols], "inner")
    out = out.withColumn(position_col, F.col("_offset") + F.col("_local") - F.col("_first"))
    return out.drop("_mid", "_part", "_local", "_first", "_offset")
