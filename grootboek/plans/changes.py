"""Jobs that follow the ledger's writes: changes of totals, stored totals, budget alerts and renamed categories."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grootboek.functions.numbers import MONEY_SUM
from grootboek.operators import changes as C
from grootboek.operators.ledger import TXN_KEY, current_ledger, stamp_batch
from grootboek.operators.reports import not_income
from grootboek.plans.versions import DEFAULT_CHANGE_TIME
from grootboek.schemas import BUDGET, CATEGORY_PERIODS
from grootboek.session import materialise
from grootboek.sources import store, tables
from grootboek.streaming.arrivals import arrived_rows

DEFAULT_RENAME = ("Uit eten", "Restaurant")
DEFAULT_RENAME_BATCH = "rename-20260701"


def report_changes(spark: SparkSession, folder: str) -> DataFrame:
    return C.report_changes(tables.ledger_log(spark, folder))


def refresh_totals(spark: SparkSession, log: DataFrame, root: str) -> int:
    """Bring the totals stored at ``root`` up to date with the log, counting only batches not applied yet.

    Totals and the list of applied batches change in one commit, so a batch
    applied again, or a run that fails halfway, changes nothing.
    """
    number = store.last_commit(spark, root)
    batches = log.select("batch_id").distinct()
    if not number:
        parts = store.write_part(C.ledger_totals(current_ledger(log)), root, "table")
        return store.commit(spark, root, parts | store.write_part(batches, root, "applied"), number)
    applied = store.read_snapshot(spark, root, number=number, part="applied")
    waiting = batches.join(applied, "batch_id", "left_anti")
    if waiting.isEmpty():
        return number
    marked = log.join(waiting.withColumn("_new", F.lit(True)), "batch_id", "left")
    totals = C.updated_totals(store.read_snapshot(spark, root, number=number), marked, F.coalesce("_new", F.lit(False)))
    parts = store.write_part(totals, root, "table") | store.write_part(applied.unionByName(waiting), root, "applied")
    return store.commit(spark, root, parts, number)


def monthly_budgets(budget: DataFrame) -> DataFrame:
    """One spending budget per ledger, category and month; unreadable months are left out."""
    month = F.date_format(F.try_to_date("year_month", "yyyy-M"), "yyyy-MM")
    return (
        budget.filter(not_income() & F.col("category").isNotNull())
        .groupBy("ledger_id", "category", month.alias("year_month"))
        .agg(F.coalesce(F.sum("budget"), F.lit(0)).cast(MONEY_SUM).alias("budget"))
        .filter(F.col("year_month").isNotNull())
    )


def budget_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts over the log read as a stream."""
    log = arrived_rows(spark, tables.table_path(folder, tables.LEDGER_LOG))
    return C.budget_alerts(log, monthly_budgets(tables.budget_lines(spark, folder)))


@dataclass
class Renaming:
    """What renaming a category changes: new versions of transactions, whole new tables, and refused ledgers."""

    versions: DataFrame
    periods: DataFrame
    budget: DataFrame
    refused: DataFrame


def renaming(
    log: DataFrame, periods: DataFrame, budget: DataFrame, old: str, new: str, ts: dt.datetime, batch_id: str
) -> Renaming:
    """Rename a category in every ledger that has the old name and not the new one.

    A transaction with the old name in any line gets a new version with all its
    lines; older versions stay as they were.
    """
    current = materialise(current_ledger(log))

    def ledgers(name: str) -> DataFrame:
        named = [t.filter(F.col("category") == F.lit(name)).select("ledger_id") for t in (current, periods, budget)]
        return named[0].unionByName(named[1]).unionByName(named[2]).distinct()

    free = materialise(ledgers(old).join(ledgers(new), "ledger_id", "left_anti").withColumn("_free", F.lit(True)))
    is_old = F.col("category") == F.lit(old)

    def renamed(rows: DataFrame) -> DataFrame:
        name = F.when(is_old & F.col("_free"), F.lit(new)).otherwise(F.col("category"))
        return rows.join(free, "ledger_id", "left").withColumn("category", name).select(*rows.columns)

    touched = current.filter(is_old).join(free, "ledger_id", "left_semi").select(*TXN_KEY).distinct()
    versions = renamed(current.join(touched, TXN_KEY, "left_semi"))
    return Renaming(
        versions=stamp_batch(versions, ts, batch_id),
        periods=renamed(periods),
        budget=renamed(budget),
        refused=ledgers(old).join(free, "ledger_id", "left_anti"),
    )


def rename_categories(
    spark: SparkSession,
    folder: str,
    names: tuple[str, str] = DEFAULT_RENAME,
    ts: dt.datetime = DEFAULT_CHANGE_TIME,
    batch_id: str = DEFAULT_RENAME_BATCH,
) -> DataFrame:
    """The new versions of the transactions whose category gets another name."""
    stored = (tables.ledger_log(spark, folder), tables.category_periods(spark, folder), tables.budget_lines(spark, folder))
    return renaming(*stored, *names, ts, batch_id).versions


def commit_renaming(change: Renaming, root: str, batch_id: str, refused_path: str, based_on: int | None = None) -> int:
    """Write new versions, periods and budget under one root and let them count together."""
    store.write_side_output(change.refused, refused_path)
    parts = store.write_part(change.versions, root, f"batch {batch_id}")
    parts |= store.write_part(change.periods.select(*CATEGORY_PERIODS.fieldNames()), root, tables.CATEGORY_PERIODS)
    parts |= store.write_part(change.budget.select(*BUDGET.fieldNames()), root, tables.BUDGET_LINES)
    return store.commit(change.versions.sparkSession, root, parts, based_on)
