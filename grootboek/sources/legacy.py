"""Yearly spreadsheet extracts from an older bookkeeping layout.

The old layout has two spreadsheet index columns, a ``sub_category`` where
the ledger has ``category``, a ``sub_item`` and a free ``id``. Ids in the
extracts may be blank, ``nan`` or repeated; repeated ids are lines of one
transaction.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grootboek.config import SOURCE_RABOBANK
from grootboek.schemas import LEDGER_COLUMNS, change_time
from grootboek.sources.banks import transaction_id

ORDER = ["extract_file", "unnamed_0"]


def has_id(col: str = "trans_id") -> Column:
    """A usable id: not null, not blank and not the text 'nan'."""
    t = F.trim(F.col(col))
    return F.coalesce(t.isNotNull() & (t != "") & (F.col(col) != "nan"), F.lit(False))


def _row_id(source_tag: str) -> Column:
    """A stable id for one extract row from its key."""
    return transaction_id(F.col("ledger_id"), F.lit(source_tag), F.col("extract_file"), F.col("unnamed_0"))


def _ledger_rows(df: DataFrame, trans_id: Column, line_no: Column, ts: dt.datetime, batch_id: str) -> DataFrame:
    return df.select(
        "ledger_id",
        trans_id.alias("trans_id"),
        line_no.cast("int").alias("line_no"),
        F.try_to_date(F.substring("date", 1, 10), "yyyy-MM-dd").alias("txn_date"),
        F.lit(SOURCE_RABOBANK).alias("source"),
        "transaction_type",
        "financial_type",
        "party",
        F.bround(F.col("amount").try_cast("decimal(38,10)"), 2).try_cast("decimal(18,2)").alias("amount"),
        F.lit(None).cast("string").alias("group_name"),
        F.col("sub_category").alias("category"),
        F.col("analyse_ind").cast("int").alias("analyse_ind"),
        change_time(ts).alias("ts_changed"),
        F.lit(batch_id).alias("batch_id"),
    ).select(*LEDGER_COLUMNS)


def migrate_legacy(extract: DataFrame, ts: dt.datetime, batch_id: str) -> DataFrame:
    """Old-layout rows in the ledger layout, each with a new stable id (old
    ids are discarded), line 0, no group and source Rabobank."""
    return _ledger_rows(extract, _row_id("legacy"), F.lit(0), ts, batch_id)


def backfill_history(extract: DataFrame, ts: dt.datetime, batch_id: str) -> DataFrame:
    """Extract rows as ledger rows, duplicates kept. Usable ids are kept and
    rows sharing one become its lines 0, 1, ... in extract order; rows
    without one get a new stable id each."""
    tid = F.when(has_id(), F.col("trans_id")).otherwise(_row_id("backfill"))
    keyed = extract.withColumn("_tid", tid)
    w = Window.partitionBy("ledger_id", "_tid").orderBy(*ORDER)
    numbered = keyed.withColumn("_line", F.row_number().over(w) - 1)
    return _ledger_rows(numbered, F.col("_tid"), F.col("_line"), ts, batch_id)


@dataclass
class Deduplicated:
    kept: DataFrame
    surplus: DataFrame


def deduplicate_extract_ids(extract: DataFrame) -> Deduplicated:
    """Keep the first row (by extract file, index) per usable id; rows
    without a usable id are all kept. The dropped rows are the surplus.

    Only rows with an id are ranked, so the many without one never meet in
    one window group."""
    w = Window.partitionBy("ledger_id", "trans_id").orderBy(*ORDER)
    ranked = extract.filter(has_id()).withColumn("_rank", F.row_number().over(w))
    first = ranked.filter(F.col("_rank") == 1).drop("_rank")
    return Deduplicated(
        kept=first.unionByName(extract.filter(~has_id())),
        surplus=ranked.filter(F.col("_rank") > 1).drop("_rank"),
    )
