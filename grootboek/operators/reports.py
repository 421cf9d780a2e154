"""Reports over the current ledger and the stored budget.

All reports are per ledger. They start from two views: ``analysis_view``
(counted current rows with a signed ``net_amount``) and ``budget_view`` (one
year's budget dated on the first of each month). Both sides are aggregated
before they are joined, so joins only ever see one row per report key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grootboek.config import CREDIT, DEBIT, EXPENSE_LABEL, INCOME_GROUP, TOTAL_LABEL
from grootboek.functions.numbers import MONEY_SUM, ratio_2dp, share
from grootboek.operators.ledger import in_year

MONTH_COLUMNS = [f"m{m:02d}" for m in range(1, 13)]


def income_ind(group_col: str = "group_name") -> Column:
    """'Inkomsten' for the income group, 'Uitgaven' for any other or no group."""
    return F.when(F.col(group_col) == F.lit(INCOME_GROUP), F.lit(INCOME_GROUP)).otherwise(
        F.lit(EXPENSE_LABEL)
    )


def not_income(group_col: str = "group_name") -> Column:
    """True for every group but income, a null group included."""
    return ~F.col(group_col).eqNullSafe(F.lit(INCOME_GROUP))


def reporting_columns(current: DataFrame) -> DataFrame:
    """Every row with ``year_month``, ``income_ind``, ``net_amount`` and
    ``counted`` (analyse_ind = 1; a null indicator is not counted).

    ``net_amount`` makes ordinary income and spending both positive: it is
    negated for a credit outside income (a refund) and for a debit inside
    income.
    """
    ind = income_ind()
    negate = ((F.col("financial_type") == F.lit(CREDIT)) & (ind == F.lit(EXPENSE_LABEL))) | (
        (F.col("financial_type") == F.lit(DEBIT)) & (ind == F.lit(INCOME_GROUP))
    )
    return (
        current.withColumn("year_month", F.date_format("txn_date", "yyyy-MM"))
        .withColumn("income_ind", ind)
        .withColumn(
            "net_amount",
            F.when(F.coalesce(negate, F.lit(False)), -F.col("amount")).otherwise(F.col("amount")),
        )
        .withColumn("counted", F.coalesce(F.col("analyse_ind") == 1, F.lit(False)))
    )


def analysis_view(current: DataFrame) -> DataFrame:
    """Counted rows with ``year_month``, ``income_ind`` and ``net_amount``."""
    return reporting_columns(current).filter(F.col("counted")).drop("counted")


def analysis_columns(analysis: DataFrame) -> DataFrame:
    return analysis.select(
        "ledger_id",
        "trans_id",
        "line_no",
        "txn_date",
        "year_month",
        "group_name",
        "category",
        "financial_type",
        "amount",
        "income_ind",
        "net_amount",
    )


def daily_facts(analysis: DataFrame) -> DataFrame:
    """Counted rows summed per (ledger, day, group, category, direction):
    every report of a year groups by a subset of these keys, so one small
    aggregate serves them all and the version log is resolved only once."""
    return analysis.groupBy(
        "ledger_id", "txn_date", "year_month", "group_name", "category", "financial_type", "income_ind"
    ).agg(
        F.sum("net_amount").alias("net_amount"),
        F.sum("amount").alias("amount"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def month_start(year_month: Column | str = "year_month") -> Column:
    """First day of a ``yyyy-M`` or ``yyyy-MM`` month; null for other text."""
    ym = F.col(year_month) if isinstance(year_month, str) else year_month
    pattern = r"^([0-9]{4})-([0-9]{1,2})$"
    y = F.regexp_extract(ym, pattern, 1)
    m = F.regexp_extract(ym, pattern, 2)
    ok = ym.rlike(pattern) & m.try_cast("int").between(1, 12)
    return F.when(ok, F.make_date(y.cast("int"), m.cast("int"), F.lit(1)))


def budget_view(budget: DataFrame, year: int) -> DataFrame:
    """One year's budget rows dated on the first of their month, with their
    income flag. The budget is never negated. Rows whose month does not
    parse, or lies in another year, are dropped."""
    start = month_start()
    return (
        # The text prefix test is implied by the parsed date's year, and
        # unlike it reaches the Parquet scan as a pushed filter.
        budget.filter(F.col("year_month").startswith(F.lit(f"{year}-")))
        .withColumn("month_start", start)
        .filter(in_year(year, "month_start"))
        .select(
            "ledger_id",
            "group_name",
            "category",
            "month_start",
            F.date_format("month_start", "yyyy-MM").alias("year_month"),
            "budget",
            income_ind().alias("income_ind"),
            "source_file",
        )
    )


def expense_cutoff(current: DataFrame, year: int) -> DataFrame:
    """Per ledger: month end of the latest non-income row of the year,
    uncounted rows included. Used by the budget-against-actual table."""
    return (
        current.filter(in_year(year) & not_income())
        .groupBy("ledger_id")
        .agg(F.last_day(F.max("txn_date")).alias("cutoff"))
    )


def report_cutoff(analysis: DataFrame, year: int) -> DataFrame:
    """Per ledger: month end of the latest counted row of the year, income
    included. Used by the charts, which cut only the budget."""
    return (
        analysis.filter(in_year(year))
        .groupBy("ledger_id")
        .agg(F.last_day(F.max("txn_date")).alias("cutoff"))
    )


def ytd_cutoff(current: DataFrame, year: int) -> DataFrame:
    """Both cutoffs per ledger with a row in the year; null where none applies."""
    rows = current.filter(in_year(year))
    counted = F.col("analyse_ind") == 1
    return rows.groupBy("ledger_id").agg(
        F.last_day(F.max(F.when(not_income(), F.col("txn_date")))).alias("expense_cutoff"),
        F.last_day(F.max(F.when(counted, F.col("txn_date")))).alias("report_cutoff"),
    )


def cut_budget(budget_rows: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Budget months starting on or before the ledger's cutoff. A ledger with
    no cutoff keeps no budget. ``cutoff`` has one row per ledger, so this
    join never multiplies rows."""
    return budget_rows.join(cutoff, "ledger_id", "inner").filter(
        F.col("month_start") <= F.col("cutoff")
    ).drop("cutoff")


def closed_months(analysis: DataFrame, budget_rows: DataFrame, as_of: dt.date) -> DataFrame:
    """Actuals and budget of the months of ``as_of``'s year that closed before
    ``as_of``'s month, as one long table with a ``side`` column."""
    first_of_month = dt.date(as_of.year, as_of.month, 1)
    closed = in_year(as_of.year) & (F.col("txn_date") < F.lit(first_of_month))
    actual = analysis.filter(closed).select(
        "ledger_id",
        F.lit("actual").alias("side"),
        "trans_id",
        "line_no",
        F.col("txn_date").alias("value_date"),
        "group_name",
        "category",
        "income_ind",
        F.col("net_amount").alias("value"),
    )
    budget = budget_rows.filter(F.col("month_start") < F.lit(first_of_month)).select(
        "ledger_id",
        F.lit("budget").alias("side"),
        F.lit(None).cast("string").alias("trans_id"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("month_start").alias("value_date"),
        "group_name",
        "category",
        "income_ind",
        F.col("budget").alias("value"),
    )
    return actual.unionByName(budget)


def _money_sum(c: str) -> Column:
    return F.sum(c).cast(MONEY_SUM)


def monthly_totals(analysis_year: DataFrame, budget_cut: DataFrame) -> DataFrame:
    """Net income and net spending per month, on actuals and on budget."""
    keys = ["ledger_id", "year_month", "income_ind"]
    actual = analysis_year.groupBy(*keys).agg(_money_sum("net_amount").alias("total"))
    budget = budget_cut.groupBy(*keys).agg(_money_sum("budget").alias("total"))
    return actual.withColumn("side", F.lit("actual")).unionByName(
        budget.withColumn("side", F.lit("budget"))
    ).select("ledger_id", "side", "year_month", "income_ind", "total")


def _expense_groups(df: DataFrame) -> DataFrame:
    return df.filter((F.col("income_ind") == F.lit(EXPENSE_LABEL)) & F.col("group_name").isNotNull())


def group_totals(analysis_year: DataFrame, budget_cut: DataFrame) -> DataFrame:
    """Net spending per expense group on actuals and on budget. Spending
    without a group is left out."""
    keys = ["ledger_id", "group_name"]
    actual = _expense_groups(analysis_year).groupBy(*keys).agg(_money_sum("net_amount").alias("total"))
    budget = _expense_groups(budget_cut).groupBy(*keys).agg(_money_sum("budget").alias("total"))
    return actual.withColumn("side", F.lit("actual")).unionByName(
        budget.withColumn("side", F.lit("budget"))
    ).select("ledger_id", "side", "group_name", "total")


def monthly_variance(analysis_year: DataFrame, budget_cut: DataFrame) -> DataFrame:
    """Budget against actual per month and income flag, for budgeted months.
    The delta is positive when favourable: budget - actual for spending,
    actual - budget for income."""
    keys = ["ledger_id", "year_month", "income_ind"]
    budget = budget_cut.groupBy(*keys).agg(_money_sum("budget").alias("budget"))
    actual = analysis_year.groupBy(*keys).agg(_money_sum("net_amount").alias("actual"))
    joined = budget.join(actual, keys, "left").withColumn(
        "actual", F.coalesce("actual", F.lit(0).cast(MONEY_SUM))
    )
    delta = F.when(
        F.col("income_ind") == F.lit(INCOME_GROUP), F.col("actual") - F.col("budget")
    ).otherwise(F.col("budget") - F.col("actual"))
    return joined.select(*keys, "budget", "actual", delta.cast(MONEY_SUM).alias("delta"))


def variance_pivot(variance: DataFrame) -> DataFrame:
    """Monthly variance with income and expense deltas side by side; 0 where
    a month has only one of them. The pivot values are given, so no job is
    spent discovering them."""
    wide = (
        variance.groupBy("ledger_id", "year_month")
        .pivot("income_ind", [INCOME_GROUP, EXPENSE_LABEL])
        .agg(F.sum("delta"))
    )
    zero = F.lit(0).cast(MONEY_SUM)
    return wide.select(
        "ledger_id",
        "year_month",
        F.coalesce(F.col(INCOME_GROUP), zero).cast(MONEY_SUM).alias("income_delta"),
        F.coalesce(F.col(EXPENSE_LABEL), zero).cast(MONEY_SUM).alias("expense_delta"),
    )


def group_variance(analysis_year: DataFrame, budget_cut: DataFrame) -> DataFrame:
    """Budget against actual per budgeted expense group; favourable when the
    budget exceeds the actual."""
    keys = ["ledger_id", "group_name"]
    budget = _expense_groups(budget_cut).groupBy(*keys).agg(_money_sum("budget").alias("budget"))
    actual = _expense_groups(analysis_year).groupBy(*keys).agg(_money_sum("net_amount").alias("actual"))
    joined = budget.join(actual, keys, "left").withColumn(
        "actual", F.coalesce("actual", F.lit(0).cast(MONEY_SUM))
    )
    delta = (F.col("budget") - F.col("actual")).cast(MONEY_SUM)
    return joined.select(*keys, "budget", "actual", delta.alias("delta"), (delta > 0).alias("favourable"))


def expense_share(analysis_year: DataFrame) -> DataFrame:
    """Each expense group's share of the month's net spending. Refunds can
    push a share outside 0-1; a month netting to 0 gives null shares."""
    keys = ["ledger_id", "year_month", "group_name"]
    sums = _expense_groups(analysis_year).groupBy(*keys).agg(_money_sum("net_amount").alias("amount"))
    month = Window.partitionBy("ledger_id", "year_month")
    return sums.withColumn("share", share("amount", F.sum("amount").over(month)))


def debit_share(analysis_year: DataFrame) -> DataFrame:
    """Each group's percentage of the month's gross debits, income groups
    included; rows without a group are left out."""
    keys = ["ledger_id", "year_month", "group_name"]
    sums = (
        analysis_year.filter((F.col("financial_type") == F.lit(DEBIT)) & F.col("group_name").isNotNull())
        .groupBy(*keys)
        .agg(_money_sum("amount").alias("debit"))
    )
    month_total = F.sum("debit").over(Window.partitionBy("ledger_id", "year_month")).cast("double")
    pct = F.when(month_total != 0, F.lit(100.0) * F.col("debit").cast("double") / month_total)
    return sums.withColumn("percent", pct)


def available_groups(analysis_year: DataFrame) -> DataFrame:
    """Distinct non-null groups among the year's counted rows."""
    return analysis_year.filter(F.col("group_name").isNotNull()).select("ledger_id", "group_name").distinct()


def _status(ratio: Column, delta: Column) -> Column:
    return (
        F.when(ratio > 1, "over")
        .when(ratio < 1, "under")
        .when(ratio == 1, "on")
        .when(delta < 0, "over")
        .when(delta > 0, "under")
        .otherwise("on")
    )


def budget_against_actual(actual_rows: DataFrame, budget_rows: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Budget, actual, delta and ratio per category, plus a total per ledger.

    ``actual_rows`` carry ``net_amount``, ``budget_rows`` carry ``budget``;
    both are already cut to the report's period. ``ledgers`` lists the
    ledgers that get a total row even without any rows.

    Categories and totals come out of one rollup over the joined per-category
    sums, so the inputs are computed once; each ledger also contributes one
    zero row without a category, which gives an empty ledger its zero total.
    """
    keys = ["ledger_id", "category"]
    actual = (
        actual_rows.filter(F.col("category").isNotNull())
        .groupBy(*keys)
        .agg(_money_sum("net_amount").alias("actual"))
    )
    budget = (
        budget_rows.filter(F.col("category").isNotNull())
        .groupBy(*keys)
        .agg(_money_sum("budget").alias("budget"))
    )
    zero = F.lit(0).cast(MONEY_SUM)
    per_category = actual.join(budget, keys, "full").select(
        *keys,
        F.coalesce("budget", zero).alias("budget"),
        F.coalesce("actual", zero).alias("actual"),
    )
    empty = ledgers.select("ledger_id", F.lit(None).cast("string").alias("category"), zero.alias("budget"),
                           zero.alias("actual"))
    rolled = (
        per_category.unionByName(empty)
        .rollup("ledger_id", "category")
        .agg(
            F.sum("budget").cast(MONEY_SUM).alias("budget"),
            F.sum("actual").cast(MONEY_SUM).alias("actual"),
            F.grouping("category").alias("_total"),
            F.grouping("ledger_id").alias("_all"),
        )
        .filter((F.col("_all") == 0) & ((F.col("_total") == 1) | F.col("category").isNotNull()))
    )
    is_total = F.col("_total") == 1
    rows = rolled.select(
        "ledger_id",
        F.when(is_total, F.lit(TOTAL_LABEL)).otherwise(F.col("category")).alias("category"),
        is_total.alias("is_total"),
        "budget",
        "actual",
    )
    delta = (F.col("budget") - F.col("actual")).cast(MONEY_SUM)
    ratio = ratio_2dp("actual", "budget")
    order = Window.partitionBy("ledger_id").orderBy(
        F.col("is_total").asc(), F.col("actual").desc(), F.col("category").asc()
    )
    return (
        rows.withColumn("delta", delta)
        .withColumn("ratio", ratio)
        .withColumn("status", _status(F.col("ratio"), F.col("delta")))
        .withColumn("position", F.row_number().over(order).cast("int"))
        .select("ledger_id", "category", "is_total", "budget", "actual", "delta", "ratio", "status", "position")
    )


def daily_spending(rows: DataFrame) -> DataFrame:
    """Per (ledger, category, day) of non-income rows: the counted net amount
    and whether any row was counted — small enough to derive both the year-to-date
    cutoff (every row counts) and the actuals (counted rows) from one pass."""
    net = F.when(F.col("financial_type") == F.lit(CREDIT), -F.col("amount")).otherwise(F.col("amount"))
    counted = F.col("analyse_ind") == 1
    return rows.groupBy("ledger_id", "category", "txn_date").agg(
        F.sum(F.when(counted, net)).alias("net_amount"),
        F.max(F.coalesce(counted, F.lit(False))).alias("counted"),
    )


def gross_category_totals(rows_year: DataFrame, budget_rows: DataFrame) -> DataFrame:
    """Unsigned amount per category, income included, against budget, with
    delta and ratio and no total row."""
    keys = ["ledger_id", "category"]
    actual = (
        rows_year.filter(F.col("category").isNotNull())
        .groupBy(*keys)
        .agg(_money_sum("amount").alias("actual"))
    )
    budget = budget_rows.groupBy(*keys).agg(_money_sum("budget").alias("budget"))
    zero = F.lit(0).cast(MONEY_SUM)
    joined = actual.join(budget, keys, "full").select(
        *keys, F.coalesce("budget", zero).alias("budget"), F.coalesce("actual", zero).alias("actual")
    )
    return joined.select(
        *keys,
        "budget",
        "actual",
        (F.col("budget") - F.col("actual")).cast(MONEY_SUM).alias("delta"),
        ratio_2dp("actual", "budget").alias("ratio"),
    )


def month_pivot(rows: DataFrame, value_col: str, date_col: str, keys: list[str], round_values: bool) -> DataFrame:
    """Category by month table: ``m01``..``m12`` sums (0 where empty), a row
    total, and one total row per ``keys`` group that has rows.

    The twelve month columns are conditional sums in one aggregation, so the
    month list costs no extra job and empty months are plain zeros.
    """
    month = F.month(date_col)
    zero = F.lit(0).cast(MONEY_SUM)
    sums = [
        F.coalesce(F.sum(F.when(month == m, F.col(value_col))), zero).cast(MONEY_SUM).alias(name)
        for m, name in enumerate(MONTH_COLUMNS, start=1)
    ]
    per_category = rows.groupBy(*keys, "category").agg(*sums).withColumn("is_total", F.lit(False))
    totals = (
        per_category.groupBy(*keys)
        .agg(*[F.sum(c).cast(MONEY_SUM).alias(c) for c in MONTH_COLUMNS])
        .withColumn("category", F.lit(TOTAL_LABEL))
        .withColumn("is_total", F.lit(True))
    )
    out = per_category.unionByName(totals)
    total = sum((F.col(c) for c in MONTH_COLUMNS[1:]), F.col(MONTH_COLUMNS[0])).cast(MONEY_SUM)
    out = out.withColumn("total", total)
    if round_values:
        out = out.select(
            *keys,
            "category",
            "is_total",
            *[F.bround(c, 2).cast(MONEY_SUM).alias(c) for c in MONTH_COLUMNS + ["total"]],
        )
    return out.select(*keys, "category", "is_total", *MONTH_COLUMNS, "total")
