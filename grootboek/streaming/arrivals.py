"""Keeping every row of the version log as it arrives.

Each micro-batch is written to a folder of its own, named by its epoch, and one
that is delivered again rewrites that folder. So a stream that stops goes on
without lost or repeated rows, and what is worked out from the rows does not
depend on how they were divided over deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grootboek.schemas import LEDGER, LEDGER_COLUMNS
from grootboek.session import work_folder
from grootboek.sources.store import list_dirs
from grootboek.streaming.current_ledger import log_stream, run_until_caught_up


def collect_arrivals(
    spark: SparkSession, log_path: str, out_root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Take in everything that has arrived since the last run, and stop."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/epoch={epoch_id}")

    stream = log_stream(spark, log_path, max_files_per_trigger).writeStream.foreachBatch(write)
    run_until_caught_up(stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_arrivals(spark: SparkSession, out_root: str) -> DataFrame:
    """All rows taken in so far."""
    folders = [f"{out_root.rstrip('/')}/{name}" for name in list_dirs(spark, out_root) if name.startswith("epoch=")]
    if not folders:
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(*folders).select(*LEDGER_COLUMNS)


def arrived_rows(spark: SparkSession, log_path: str) -> DataFrame:
    """Read the log as a stream until it has caught up, and return its rows."""
    folder = work_folder(spark, "ledger-arrivals")
    collect_arrivals(spark, log_path, f"{folder}/out", f"{folder}/checkpoint")
    return read_arrivals(spark, f"{folder}/out")
