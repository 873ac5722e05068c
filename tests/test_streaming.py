"""Session-shard ingestion keeps one row per session across out-of-order shards and restarts."""

import tempfile

from pyspark.sql import functions as F

from tessera.streaming.ingest import WRITERS_PER_DAY, ingest_session_shards, read_session_table

SCHEMA = "session_id long, visitor_id long, table_suffix string, pageviews long"


def _write(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).write.mode("append").partitionBy("table_suffix").parquet(folder)


def test_restart_keeps_each_session_once(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    source, target, checkpoint = root + "/shards", root + "/table", root + "/checkpoint"
    schema = spark.createDataFrame([], SCHEMA).schema
    # Later shard first, with an exact copy inside the shard.
    _write(spark, [(1, 10, "20170103", 5), (1, 10, "20170103", 5), (2, 10, "20170103", 1)], source)
    ingest_session_shards(spark, source, target, checkpoint, schema)
    first = read_session_table(spark, target, schema)
    assert first.count() == 2
    # The earlier shard arrives after the stop, repeating session 2 (the same row, copies are identical).
    _write(spark, [(2, 10, "20170103", 1), (3, 11, "20170101", 0)], source)
    ingest_session_shards(spark, source, target, checkpoint, schema)
    # Running again with nothing new changes nothing.
    ingest_session_shards(spark, source, target, checkpoint, schema)
    final = read_session_table(spark, target, schema)
    assert sorted(r.session_id for r in final.collect()) == [1, 2, 3]
    assert final.groupBy("session_id").count().where(F.col("count") > 1).count() == 0
    assert final.columns == ["session_id", "visitor_id", "table_suffix", "pageviews"]


def test_a_run_adds_few_files_to_each_day(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    source, target = root + "/shards", root + "/table"
    schema = spark.createDataFrame([], SCHEMA).schema
    _write(spark, [(i, 10, f"2017010{i % 3 + 1}", 1) for i in range(600)], source)
    ingest_session_shards(spark, source, target, root + "/checkpoint", schema)
    written = read_session_table(spark, target, schema)
    assert written.count() == 600
    files = written.select("table_suffix", F.input_file_name().alias("file")).distinct().groupBy("table_suffix").count()
    assert {r["table_suffix"]: r["count"] <= WRITERS_PER_DAY for r in files.collect()} == dict.fromkeys(
        ["20170101", "20170102", "20170103"], True)
