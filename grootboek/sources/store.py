"""Writing the stored tables: snapshots, ledger batches and side outputs.

Plain Parquet has no MERGE or DELETE, so written files are never changed. A
table folder has a list of commits, each of which names the folders that make up
the table from then on:

* **Snapshots** for the small, rewritten tables (category periods, budget):
  every change writes the complete table and replaces the one folder.
* **Batches** for the append-only ledger log: every batch has its own folder,
  and writing a batch again replaces that one.

Data is written first, beside what is there, and counts once its commit exists.
So a write that fails leaves the table as it was, and several tables change in
one step. A writer that names the commit it started from is refused if someone
else has replaced the same table since.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grootboek.schemas import LEDGER

_LIST = "_commits"
_BATCH = "batch "


class ConflictError(RuntimeError):
    """Another writer has replaced the table since this one read it."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder has this path."""
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file rather than a folder."""
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def list_dirs(spark: SparkSession, root: str) -> list[str]:
    """The names of the folders in a folder; none if it does not exist."""
    fs, p = _fs(spark, root)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def last_commit(spark: SparkSession, root: str) -> int:
    """The number of the newest commit under ``root``; 0 if there is none."""
    fs, folder = _fs(spark, f"{root}/{_LIST}")
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return max((int(n) for n in names if n.isdigit()), default=0)


def committed(spark: SparkSession, root: str, number: int | None = None) -> dict[str, str]:
    """The folder of every part as commit ``number`` (by default the newest) has it."""
    number = last_commit(spark, root) if number is None else number
    if not number:
        return {}
    return json.loads(spark.read.text(f"{root}/{_LIST}/{number}", wholetext=True).first()[0])


def write_part(df: DataFrame, root: str, name: str) -> dict[str, str]:
    """Write rows beside the table, ready for ``commit``."""
    folder = f"data/{uuid.uuid4().hex}"
    df.write.parquet(f"{root}/{folder}")
    return {name: folder}


def commit(spark: SparkSession, root: str, parts: dict[str, str], based_on: int | None = None) -> int:
    """Make written parts count, all at once, and return the commit's number.

    With ``based_on``, the commit from which the caller read, no part may have
    been replaced since: ``ConflictError`` otherwise.
    """
    before = committed(spark, root, based_on) if based_on is not None else {}
    jvm = spark.sparkContext._jvm
    while True:
        number = last_commit(spark, root)
        now = committed(spark, root, number)
        changed = [name for name in parts if based_on is not None and now.get(name) != before.get(name)]
        if changed:
            raise ConflictError(f"replaced since commit {based_on}: {', '.join(changed)}")
        fs, target = _fs(spark, f"{root}/{_LIST}/{number + 1}")
        _, waiting = _fs(spark, f"{root}/{_LIST}/.{uuid.uuid4().hex}")
        out = fs.create(waiting)
        out.write(json.dumps(now | parts).encode())
        out.close()
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
        plain = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            files.rename(waiting, target, plain)  # fails if the number is taken
            return number + 1
        except Py4JJavaError:
            fs.delete(waiting, False)
            if last_commit(spark, root) == number:
                raise


def write_snapshot(df: DataFrame, root: str, based_on: int | None = None) -> int:
    """Replace the whole table at ``root`` and return the commit's number; see ``commit`` for ``based_on``."""
    root = root.rstrip("/")
    return commit(df.sparkSession, root, write_part(df, root, "table"), based_on)


def read_snapshot(
    spark: SparkSession, root: str, schema: T.StructType | None = None, number: int | None = None, part: str = "table"
) -> DataFrame:
    """A snapshot table as commit ``number`` (by default the newest) has it.
    ``part`` names one of several tables committed under the same root."""
    root = root.rstrip("/")
    parts = committed(spark, root, number)
    if part not in parts:
        raise FileNotFoundError(f"no committed {part} under {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{root}/{parts[part]}")


def append_batch(df: DataFrame, log_root: str, batch_id: str) -> int:
    """Append ``df`` to the ledger log as batch ``batch_id``.

    Writing the same batch again replaces it instead of doubling it, also when
    nothing is left of the batch. Until the new rows are complete, the old count.
    """
    log_root = log_root.rstrip("/")
    rows = df.withColumn("batch_id", F.lit(batch_id)).select(*LEDGER.fieldNames())
    return commit(df.sparkSession, log_root, write_part(rows, log_root, f"{_BATCH}{batch_id}"))


def batch_of(part: str) -> str | None:
    """The id of the batch that a part of the ledger log holds; None for parts of other tables."""
    return part.removeprefix(_BATCH) if part.startswith(_BATCH) else None


def read_parts(spark: SparkSession, log_root: str, parts: dict[str, str], names: list[str]) -> DataFrame:
    """The log rows of some parts of a commit."""
    folders = [f"{log_root.rstrip('/')}/{parts[name]}" for name in names if batch_of(name) is not None]
    return spark.read.schema(LEDGER).parquet(*folders) if folders else spark.createDataFrame([], LEDGER)


def read_log(spark: SparkSession, log_root: str, number: int | None = None) -> DataFrame:
    """The ledger log written by ``append_batch``, as commit ``number`` (by default the newest) has it."""
    parts = committed(spark, log_root.rstrip("/"), number)
    return read_parts(spark, log_root, parts, list(parts))


def write_side_output(df: DataFrame, path: str) -> str:
    """Write rejects or surplus rows of a job to their own folder."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], cluster_cols: list[str]) -> str:
    """Write ``df`` with directory partitions on ``partition_cols`` and files
    clustered on ``cluster_cols``.

    A range repartition on partition columns plus cluster columns gives each
    task a contiguous slice, so each task writes few files, and a key holding
    a large share of the rows still spreads over several tasks.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartitionByRange(n, *partition_cols, *cluster_cols)
        .sortWithinPartitions(*partition_cols, *cluster_cols)
        .write.mode("overwrite")
        .partitionBy(*partition_cols)
        .parquet(path)
    )
    return path

