"""Jobs over raw bank export files that wait to be stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grootboek.operators import imports as I
from grootboek.operators import ledger as L
from grootboek.operators.categorise import valid_group
from grootboek.plans.reports import CURRENT_ROWS_CTE, current
from grootboek.plans.versions import DEFAULT_CHANGE_TIME
from grootboek.schemas import change_time
from grootboek.session import materialise
from grootboek.sources import banks, store, tables

DEFAULT_FILES_BATCH = "files-20260701"


def import_bank_files(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised transactions of every waiting file of both banks."""
    return banks.import_bank_files(tables.bank_files(spark, folder)).rows


def duplicate_imports(spark: SparkSession, folder: str) -> DataFrame:
    """New rows whose payment is stored, or stands in an earlier file."""
    marked = I.mark_repeats(import_bank_files(spark, folder), current(spark, folder))
    return marked.filter(F.col("repeats").isNotNull()).select(
        *I.FILE_ROW, "txn_date", "party", "financial_type", "amount", "repeats"
    )


def unseen_payments(spark: SparkSession, folder: str) -> DataFrame:
    """New rows that repeat nothing, stamped with ids and ready to be stored."""
    marked = I.mark_repeats(import_bank_files(spark, folder), current(spark, folder))
    return banks.stamp_new(marked.filter(F.col("repeats").isNull()), F.col("bank"))


def import_history_year(spark: SparkSession, folder: str) -> DataFrame:
    """Categorised lines of every new row, January learning from December."""
    return I.categorise_by_own_year(import_bank_files(spark, folder), current(spark, folder))


def new_file_payments(spark: SparkSession, folder: str, ts: dt.datetime, batch_id: str) -> DataFrame:
    """Ledger lines of every new payment in the waiting files, with its file and row.

    Payments stored already are left out, the others categorised from history
    and given the group of their category. Rows that an earlier run stored as
    the same batch don't count, so a replay gives the same lines.
    """
    log = tables.ledger_log(spark, folder).filter(~F.col("batch_id").eqNullSafe(F.lit(batch_id)))
    current = materialise(L.current_ledger(log))
    marked = I.mark_repeats(materialise(import_bank_files(spark, folder)), current)
    new = materialise(marked.filter(F.col("repeats").isNull()).drop("repeats"))
    lines = I.categorise_by_own_year(new, current).select(*I.FILE_ROW, "line_no", "amount", "category")
    whole = valid_group(new.drop("amount").join(lines, I.FILE_ROW), tables.category_periods(spark, folder))
    own_id = banks.transaction_id(*[F.col(c) for c in I.FILE_ROW], F.lit(batch_id))
    return whole.select(
        "ledger_id", F.col("bank").alias("source"), "file_name", "row_no", "line_no", own_id.alias("trans_id"), "txn_date",
        "transaction_type", "financial_type", "party", "amount", "group_name", "category", "analyse_ind",
        change_time(ts).alias("ts_changed"), F.lit(batch_id).alias("batch_id"),
    )


def store_bank_files(
    spark: SparkSession, folder: str, ts: dt.datetime = DEFAULT_CHANGE_TIME, batch_id: str = DEFAULT_FILES_BATCH
) -> DataFrame:
    """The lines that storing the waiting bank files adds to the ledger."""
    return new_file_payments(spark, folder, ts, batch_id)


def commit_bank_files(
    spark: SparkSession, folder: str, log_root: str, rejects_root: str, ts: dt.datetime, batch_id: str
) -> None:
    """Write rejected records and files, then append the new payments to the log as one batch."""
    imported = banks.import_bank_files(materialise(tables.bank_files(spark, folder)))
    for name in ("rejects", "rejected_files"):
        store.write_side_output(getattr(imported, name), f"{rejects_root.rstrip('/')}/{name}")
    store.append_batch(new_file_payments(spark, folder, ts, batch_id), log_root, batch_id)


def write_imported_files(spark: SparkSession, folder: str, out_root: str) -> None:
    """Write accepted rows, rejected records and rejected files, each to its
    own folder under ``out_root``."""
    imported = banks.import_bank_files(materialise(tables.bank_files(spark, folder)))
    for name in ("rows", "rejects", "rejected_files"):
        store.write_side_output(getattr(imported, name), f"{out_root.rstrip('/')}/{name}")


# Repeated payments among new rows that stand in a view ``new_rows``.
DUPLICATE_IMPORTS_SQL = "WITH " + CURRENT_ROWS_CTE + """,
whole AS (
    SELECT ledger_id, trans_id, txn_date, party, financial_type, sum(amount) AS amount
    FROM (SELECT DISTINCT * FROM current_rows WHERE amount IS NOT NULL) GROUP BY ALL
),
stored AS (SELECT * EXCLUDE (trans_id), count(*) AS n FROM whole GROUP BY ALL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ledger_id, bank, file_name, txn_date, party, financial_type, amount
                                 ORDER BY row_no) AS k
    FROM new_rows
),
per_file AS (
    SELECT ledger_id, bank, file_name, txn_date, party, financial_type, amount, count(*) AS n FROM new_rows GROUP BY ALL
),
marked AS (
    SELECT r.*, CASE
        WHEN EXISTS (SELECT 1 FROM stored s WHERE s.ledger_id = r.ledger_id AND s.txn_date = r.txn_date
                     AND s.party = r.party AND s.financial_type = r.financial_type AND s.amount = r.amount
                     AND s.n >= r.k) THEN 'ledger'
        WHEN EXISTS (SELECT 1 FROM per_file f WHERE f.ledger_id = r.ledger_id AND f.txn_date = r.txn_date
                     AND f.party = r.party AND f.financial_type = r.financial_type AND f.amount = r.amount
                     AND (f.bank < r.bank OR (f.bank = r.bank AND f.file_name < r.file_name))
                     AND f.n >= r.k) THEN 'file' END AS repeats
    FROM numbered r
)
SELECT ledger_id, bank, file_name, row_no, txn_date, party, financial_type, amount, repeats
FROM marked WHERE repeats IS NOT NULL"""
