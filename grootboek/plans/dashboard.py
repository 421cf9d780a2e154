"""Refreshing every dashboard table for one year in one run.

The version log is resolved once into a small daily aggregate of the year,
which is materialised; every report then reads that aggregate and the
year's budget, so the log's shuffle for version resolution is paid once
instead of once per report, and the full current ledger is never written.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grootboek.operators import categories as C
from grootboek.operators import ledger as L
from grootboek.operators import reports as R
from grootboek.plans.reports import DEFAULT_YEAR
from grootboek.session import materialise
from grootboek.sources import store, tables

KEYS = ["ledger_id", "side", "year_month", "group_name", "category", "income_ind", "is_total"]


@dataclass
class Dashboard:
    """The dashboard's report tables for one year."""

    tables: dict[str, DataFrame]

    def long(self) -> DataFrame:
        """All reports as one table with a row per report, key and measure.

        ``value`` holds amounts and counts, ``fraction`` shares and ratios, and
        ``label`` text and flags. A report of keys alone has a null measure.
        """
        return reduce(DataFrame.unionByName, [_measures(name, df) for name, df in self.tables.items()])


def _measures(report: str, df: DataFrame) -> DataFrame:
    """One report's rows, each as many times as it has measures."""
    measures = [
        F.struct(
            F.lit(name).alias("measure"),
            (F.col(name) if kind.startswith(("decimal", "int", "bigint")) else F.lit(None)).cast("decimal(38,2)").alias("value"),
            (F.col(name) if kind == "double" else F.lit(None)).cast("double").alias("fraction"),
            (F.col(name) if kind in ("string", "boolean") else F.lit(None)).cast("string").alias("label"),
        )
        for name, kind in df.dtypes
        if name not in KEYS
    ]
    none = F.lit(None).cast("struct<measure:string,value:decimal(38,2),fraction:double,label:string>")
    keys = [
        (F.col(c) if c in df.columns else F.lit(None)).cast("boolean" if c == "is_total" else "string").alias(c) for c in KEYS
    ]
    rows = df.select(F.lit(report).alias("report"), *keys, F.explode(F.array(*measures or [none])).alias("_m"))
    return rows.select("report", *KEYS, "_m.*")


def _category_months(facts: DataFrame, budget: DataFrame) -> DataFrame:
    """Category by month table of every group, on actuals and on the budget."""
    keys = ["ledger_id", "side", "group_name"]
    actual = facts.select(
        "ledger_id", F.lit("actual").alias("side"), "group_name", "category", F.col("txn_date").alias("_day"),
        F.col("net_amount").alias("_amount"),
    )
    planned = budget.select(
        "ledger_id", F.lit("budget").alias("side"), "group_name", "category", F.col("month_start").alias("_day"),
        F.col("budget").alias("_amount"),
    )
    rows = actual.unionByName(planned).filter(F.col("group_name").isNotNull())
    return R.month_pivot(rows, "_amount", "_day", keys, round_values=True)


def build_dashboard(
    log: DataFrame, budget_lines: DataFrame, periods: DataFrame, year: int = DEFAULT_YEAR
) -> Dashboard:
    """Every report of the dashboard for ``year`` from one materialised daily
    aggregate of the year's current rows (counted or not).

    Counted days are the daily facts of the year reports; non-income days,
    counted or not, give the year-to-date cutoff. The version log is
    resolved once and only the small aggregate is written.
    """
    rows = R.reporting_columns(L.year_slice(L.current_ledger(log), year))
    daily = materialise(
        rows.groupBy(
            "ledger_id", "txn_date", "year_month", "group_name", "category", "financial_type", "income_ind",
            "counted",
        ).agg(
            F.sum("net_amount").alias("net_amount"),
            F.sum("amount").alias("amount"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )
    facts = daily.filter(F.col("counted"))
    budget = R.budget_view(budget_lines, year)
    cut = R.cut_budget(budget, R.report_cutoff(facts, year))
    ledgers = log.select("ledger_id").unionByName(budget_lines.select("ledger_id")).distinct()
    spending = daily.filter(R.not_income())
    cutoff = spending.groupBy("ledger_id").agg(F.last_day(F.max("txn_date")).alias("cutoff"))
    ytd_actual = spending.filter(F.col("counted")).join(cutoff, "ledger_id").filter(
        F.col("txn_date") < F.col("cutoff")
    )
    invalid = C.invalid_categories(daily, periods).groupBy("ledger_id", "category")
    ytd_budget = R.cut_budget(budget.filter(R.not_income()), cutoff)
    return Dashboard(
        tables={
            "monthly_totals": R.monthly_totals(facts, cut),
            "group_totals": R.group_totals(facts, cut),
            "monthly_variance": R.monthly_variance(facts, cut),
            "group_variance": R.group_variance(facts, cut),
            "expense_share": R.expense_share(facts),
            "budget_vs_actual_ytd": R.budget_against_actual(ytd_actual, ytd_budget, ledgers),
            "budget_vs_actual_total": R.budget_against_actual(
                facts.filter(R.not_income()), budget.filter(R.not_income()), ledgers
            ),
            "gross_category_totals": R.gross_category_totals(facts, budget),
            "category_months": _category_months(facts, cut),
            "available_groups": R.available_groups(facts),
            "invalid_categories": invalid.agg(F.sum("n_rows").alias("n_rows")),
        }
    )


def _stored_dashboard(spark: SparkSession, folder: str, year: int) -> Dashboard:
    return build_dashboard(
        tables.ledger_log(spark, folder), tables.budget_lines(spark, folder), tables.category_periods(spark, folder), year
    )


def refresh_dashboard(spark: SparkSession, folder: str, out_root: str, year: int = DEFAULT_YEAR) -> dict[str, str]:
    """Write every dashboard table as a new snapshot under ``out_root``."""
    dash = _stored_dashboard(spark, folder, year)
    return {name: store.write_snapshot(df, f"{out_root.rstrip('/')}/{name}") for name, df in dash.tables.items()}


def dashboard_refresh(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The whole dashboard for ``year`` as one long table."""
    return _stored_dashboard(spark, folder, year).long()
