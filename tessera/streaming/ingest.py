"""Incremental ingestion of daily session shards into a deduplicated table.

Shards arrive as files in any order, late rows included.  The stream keeps
the first row of every ``session_id`` (copies are identical) in the state
store and appends new sessions to a Parquet table partitioned by shard
suffix.  The checkpoint records source offsets, state and sink commits
together, so stopping and restarting at any point neither loses nor repeats
a session.

No watermark is used: shards may arrive in any order, so a watermark would
drop real sessions.  The state therefore holds one key per distinct session;
on large inputs use the RocksDB state store, which keeps it on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.sources import fs

#: Tasks that share the sessions of one day, and so the files that a run adds to a day.
WRITERS_PER_DAY = 2
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def session_stream(spark: SparkSession, source_dir: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The shard files under ``source_dir`` as a stream, deduplicated by session."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir).dropDuplicates(["session_id"])


def ingest_session_shards(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                          schema: StructType, max_files_per_trigger: int | None = None,
                          timeout_seconds: float | None = None) -> None:
    """Process every shard file available now, then stop; safe to call again later."""
    stream = session_stream(spark, source_dir, schema, max_files_per_trigger)
    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key, None)
    if not fs.exists(spark, checkpoint_dir):
        # A new checkpoint keeps its dedup state in RocksDB; restarts reuse the provider recorded there.
        spark.conf.set(key, ROCKSDB_PROVIDER)
    # Deduplication spreads each day over all tasks, and every task would write a file for every day.
    stream = stream.repartition("table_suffix", F.pmod(F.hash("session_id"), F.lit(WRITERS_PER_DAY)))
    query = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
             .partitionBy("table_suffix").outputMode("append").trigger(availableNow=True).start(table_dir))
    if previous is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, previous)
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def read_session_table(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The committed rows of the ingested table, columns in ``schema`` order."""
    return spark.read.schema(schema).parquet(table_dir).select(*schema.fieldNames())
