"""Distributed ordering helpers against brute force, and plan properties."""

import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.ordering import global_positions, running_totals
from tessera.sources.tables import read_shards

rows_strategy = st.lists(
    st.tuples(st.integers(0, 3), st.one_of(st.floats(-5, 5, allow_nan=False), st.sampled_from([0.0, 1.0, 0.5])),
              st.integers(0, 9)),
    min_size=1, max_size=60)


@settings(max_examples=8, deadline=None)
@given(rows_strategy, st.booleans())
def test_running_totals_match_brute_force(spark, rows, descending):
    df = spark.createDataFrame(rows, "g int, v double, w int").groupBy("g", "v").agg(F.sum("w").alias("w"))
    got = {(r.g, r.v): r.cum_w for r in running_totals(df, ["g"], "v", ["w"], descending, buckets=4).collect()}
    agg = {}
    for g, v, w in rows:
        agg[(g, v)] = agg.get((g, v), 0) + w
    for (g, v), _ in agg.items():
        want = sum(w for (g2, v2), w in agg.items() if g2 == g and (v2 >= v if descending else v2 <= v))
        assert got[(g, v)] == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 1000)), min_size=1, max_size=80, unique_by=lambda t: t[1]),
       st.integers(1, 5))
def test_global_positions_match_sorted_order(spark, rows, parts):
    df = spark.createDataFrame(rows, "g int, k int").repartition(parts)
    got = {(r.g, r.k): r.position for r in global_positions(df, ["k"], ["g"], num_partitions=3).collect()}
    for g in {g for g, _ in rows}:
        keys = sorted(k for g2, k in rows if g2 == g)
        assert [got[(g, k)] for k in keys] == list(range(len(keys)))


def test_shard_range_prunes_partitions(spark):
    folder = tempfile.mkdtemp(prefix="shards-")
    schema = "session_id long, table_suffix string"
    df = spark.createDataFrame([(i, f"201707{d:02d}") for i, d in enumerate([1, 2, 15, 30, 31] * 3)], schema)
    df.write.mode("overwrite").partitionBy("table_suffix").parquet(folder)
    out = read_shards(spark, folder, "20170702", "20170730", schema=df.schema)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(table_suffix" in plan
    assert sorted({r.table_suffix for r in out.collect()}) == ["20170702", "20170715", "20170730"]


def test_no_row_at_a_time_python(spark):
    from tessera.plans import evaluation, images, tabular, text
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    for job in (evaluation.evaluate_binary, evaluation.classification_report, tabular.seeded_shuffle,
                text.encode_sequences, images.duplicate_masks, images.resize_images):
        plan = job(spark, tables)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
