"""Spark session construction and shared work folders.

Jobs that cut lineage or write tables use the folder the cluster names in
``spark.checkpoint.dir``.  A fallback folder is only set when the setting is
absent (for example in unit tests on a laptop).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "basketcast", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder, setting ``fallback`` only when none is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir() if hasattr(spark.sparkContext, "getCheckpointDir") else None
    if not configured:
        if fallback is None:
            raise RuntimeError("spark.checkpoint.dir is not set and no fallback folder was given")
        configured = fallback
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def new_work_dir(spark: SparkSession, purpose: str, base: str | None = None) -> str:
    """A fresh folder for one run of a job, under ``base`` or the shared checkpoint folder."""
    root = base or os.path.join(checkpoint_dir(spark), "basketcast")
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def new_run_dir(table_dir: str) -> str:
    """A folder for the rows that one run adds to a table: part of the table, yet readable alone."""
    return os.path.join(table_dir, f"run={uuid.uuid4().hex[:12]}")


def materialize(df, purpose: str = "materialized"):
    """Write ``df`` once as parquet into a fresh folder of the shared checkpoint folder and continue from
    the stored table.

    Used for derived frames that a job reads several times (ranking queries, the catalogue, training
    frames): the plan above reads the stored copy instead of recomputing joins and windows once per
    consumer, and a lost executor only costs re-reading files, not the whole lineage.  (A Dataset
    checkpoint would compute the plan twice: once for the action and once to write the files.)
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
