"""Spark session settings the engine relies on."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every session running the engine should have: UTC dates, adaptive
# execution (runtime join choice, skew splitting, partition coalescing).
ENGINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the engine's runtime settings to an existing session."""
    for key, value in ENGINE_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one job's stored tables, under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for the tables that this job stores")
    return f"{base.rstrip('/')}/{name}-{os.urandom(8).hex()}"


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several consumers and cut its lineage.

    With a checkpoint folder (the shared folder a cluster names in
    ``spark.checkpoint.dir``) this is a reliable checkpoint, which survives
    lost executors. Without one it falls back to a memory-and-disk persist.
    """
    if checkpoint_dir(df.sparkSession):
        # Persisting first lets the checkpoint write reuse the computed rows
        # instead of computing the plan a second time.
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        out = cached.checkpoint(eager=True)
        cached.unpersist(blocking=False)
        return out
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``materialise`` for large tables: written once as compressed Parquet and read back.

    The table lies in the checkpoint folder until the application ends. Without
    such a folder it is persisted.
    """
    spark = df.sparkSession
    if not checkpoint_dir(spark):
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = work_folder(spark, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
