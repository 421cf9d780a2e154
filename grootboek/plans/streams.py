"""Streaming jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grootboek.sources import tables
from grootboek.streaming.current_ledger import current_ledger_stream as _current_ledger_stream


def current_ledger_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The current ledger as maintained by the version stream over the log."""
    return _current_ledger_stream(spark, tables.table_path(folder, tables.LEDGER_LOG))
