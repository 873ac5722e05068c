"""Session construction and the shared working folder for written outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tessera", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Return a session with adaptive execution, UTC time and dynamic partition overwrite."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the session's ``spark.checkpoint.dir``.  When that is unset and the
    session runs in local mode, a fresh folder is made and registered as the
    checkpoint folder; a cluster session without the setting is an error,
    because a machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
    return sc.getCheckpointDir().rstrip("/")


def store_dir(spark: SparkSession) -> str:
    """The folder for datasets, models and reports that later sessions use again.

    It is the setting ``spark.tessera.storeDir`` or else a folder in the SQL
    warehouse.  Unlike ``work_dir`` it is the same in every session.
    """
    default = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tessera"
    return spark.conf.get("spark.tessera.storeDir", default).rstrip("/")


def write_rejected(df, job: str) -> str:
    """Store rows that a job left out, in a new folder of ``<store>/rejected/<job>``; reading that
    folder gives all runs with their ``run_id``."""
    path = f"{store_dir(df.sparkSession)}/rejected/{job}"
    df.write.parquet(f"{path}/run_id={uuid.uuid4().hex[:16]}")
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the working folder, for one run's outputs."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Zips the package once per application into the shared working folder and
    adds it with ``addPyFile``; a no-op when already shipped.
    """
    import os
    import shutil

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    if os.path.isdir(package_dir):
        base = work_dir(spark)
        local_base = base[len("file:"):] if base.startswith("file:") else base
        target = os.path.join(tempfile.mkdtemp(prefix="pkg-", dir=local_base if os.path.isdir(local_base) else None),
                              "tessera")
        archive = shutil.make_archive(target, "zip", os.path.dirname(package_dir), "tessera")
        sc.addPyFile(archive)
    _SHIPPED.add(app)
