"""Intermediate results written to the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, else one set on the context, else one in the warehouse."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/_intermediate"
    )


def new_path(spark: SparkSession, name: str) -> str:
    """A new path in the shared folder, which Spark removes when the application ends."""
    path = f"{shared_folder(spark).rstrip('/')}/{name}-{uuid4().hex}"
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return path


def stored(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back: computed once, and safe when executors are lost.

    The table lies in ``folder``, if that is given, else in a new path of its own.
    """
    path = f"{folder}/{name}" if folder else new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def working_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder for tables that nothing reads after the block; it is removed at the end."""
    path = new_path(spark, name)
    yield path
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jvm_path, True)
