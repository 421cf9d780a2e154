"""Keeping the current ledger up to date while version batches keep arriving.

The version log is read as a file stream. Of each micro-batch, the rows of the
newest version of every transaction are written to ``<out>/epoch=<id>`` with
overwrite, so a micro-batch replayed after a failure rewrites the same folder
instead of adding to it. The streaming checkpoint keeps the source offsets, so a
restarted stream goes on where it stopped.

Readers take the newest version over all epochs; the lines of one version may
arrive in several. There is no watermark: late rows are never discarded.

After every few epochs, the current ledger up to then is written as a base, from
which readers go on, so what they read does not grow with the number of epochs.
A base counts once it is complete; one that a failure left unfinished is passed
over.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grootboek.schemas import LEDGER, LEDGER_COLUMNS
from grootboek.session import work_folder
from grootboek.sources.store import exists, is_file, list_dirs


def newest_versions(rows: DataFrame) -> DataFrame:
    """All rows of each transaction's newest version."""
    version = F.struct("ts_changed", "batch_id")
    newest = F.max(version).over(Window.partitionBy("ledger_id", "trans_id"))
    return rows.withColumn("_newest", newest).filter(version == F.col("_newest")).drop("_newest")


def _finished(spark: SparkSession, out_root: str) -> tuple[str | None, int, list[int]]:
    """The newest complete base, the last epoch in it, and the epochs written since."""
    bases = [n for n in list_dirs(spark, out_root) if n.startswith("base-") and exists(spark, f"{out_root}/{n}/_SUCCESS")]
    base = max(bases, key=lambda n: int(n.split("-")[1]), default=None)
    last = int(base.split("-")[1]) if base else -1
    epochs = [int(n.split("=")[1]) for n in list_dirs(spark, out_root) if n.startswith("epoch=")]
    return base, last, sorted(n for n in epochs if n > last)


def _epoch_writer(out_root: str, compact_every: int):
    out_root = out_root.rstrip("/")

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        newest_versions(batch).write.mode("overwrite").parquet(f"{out_root}/epoch={epoch_id}")
        if len(_finished(spark, out_root)[2]) >= compact_every:
            # A new name for every try, as an unfinished one may be left.
            read_current_ledger(spark, out_root).write.parquet(f"{out_root}/base-{epoch_id}-{os.urandom(4).hex()}")

    return write


def log_stream(spark: SparkSession, log_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The version log as a stream of appended rows."""
    reader = spark.readStream.schema(LEDGER)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, log_path):
        # A log stored as one Parquet file: watch its folder for that name.
        folder, name = log_path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        log_path = folder
    return reader.parquet(log_path).select(*LEDGER_COLUMNS)


def start_current_ledger_stream(
    spark: SparkSession, log_path: str, out_root: str, checkpoint: str, max_files_per_trigger: int | None = None,
    compact_every: int = 20,
) -> StreamingQuery:
    """Start (or restart from ``checkpoint``) the stream over ``log_path``
    and process everything available, then stop. A new base is written after
    every ``compact_every`` epochs."""
    source = log_stream(spark, log_path, max_files_per_trigger)
    return (
        source.writeStream.foreachBatch(_epoch_writer(out_root, compact_every))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now stream to process everything, then make
    sure it has fully stopped before its checkpoint is used again."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def read_current_ledger(spark: SparkSession, out_root: str) -> DataFrame:
    """The current ledger from the newest base and the epochs written since."""
    out_root = out_root.rstrip("/")
    base, _, epochs = _finished(spark, out_root)
    folders = [*([base] if base else []), *(f"epoch={n}" for n in epochs)]
    if not folders:
        return spark.createDataFrame([], LEDGER)
    written = spark.read.schema(LEDGER).parquet(*[f"{out_root}/{folder}" for folder in folders])
    return newest_versions(written).select(*LEDGER_COLUMNS)


def current_ledger_stream(spark: SparkSession, log_path: str) -> DataFrame:
    """Run the stream over the log until it has caught up and return the
    current ledger it maintains."""
    folder = work_folder(spark, "current-ledger-stream")
    query = start_current_ledger_stream(spark, log_path, f"{folder}/out", f"{folder}/checkpoint")
    run_until_caught_up(query)
    return read_current_ledger(spark, f"{folder}/out")
