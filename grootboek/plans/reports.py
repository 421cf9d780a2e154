"""Report jobs: read the stored tables from a folder and build one report.

Each job takes ``(spark, folder)`` plus report parameters with the defaults
the dashboard uses, and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grootboek.operators import ledger as L
from grootboek.operators import reports as R
from grootboek.session import materialise
from grootboek.sources import tables

DEFAULT_YEAR = 2026
DEFAULT_AS_OF = dt.date(2026, 6, 15)
DEFAULT_PIVOT_GROUP = "Boodschappen"
DEFAULT_GROSS_PIVOT_GROUP = "Inkomsten"


def current(spark: SparkSession, folder: str) -> DataFrame:
    return L.current_ledger(tables.ledger_log(spark, folder))


def analysis(spark: SparkSession, folder: str) -> DataFrame:
    return R.analysis_view(current(spark, folder))


def year_facts(spark: SparkSession, folder: str, year: int) -> DataFrame:
    """The year's counted rows as materialised daily facts (see
    ``daily_facts``): the log is resolved once however many reports and
    cutoffs read them."""
    return materialise(R.daily_facts(L.year_slice(analysis(spark, folder), year)))


def year_inputs(spark: SparkSession, folder: str, year: int):
    """The year's daily facts and its budget cut at the report cutoff."""
    facts = year_facts(spark, folder, year)
    budget = R.budget_view(tables.budget_lines(spark, folder), year)
    cut = R.cut_budget(budget, R.report_cutoff(facts, year))
    return facts, cut


def analysis_view(spark: SparkSession, folder: str) -> DataFrame:
    return R.analysis_columns(analysis(spark, folder))


def budget_view(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return R.budget_view(tables.budget_lines(spark, folder), year)


def ytd_cutoff(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return R.ytd_cutoff(current(spark, folder), year)


def closed_months(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    budget = R.budget_view(tables.budget_lines(spark, folder), as_of.year)
    return R.closed_months(analysis(spark, folder), budget, as_of)


def monthly_totals(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return R.monthly_totals(*year_inputs(spark, folder, year))


def group_totals(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return R.group_totals(*year_inputs(spark, folder, year))


def monthly_variance(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return R.monthly_variance(*year_inputs(spark, folder, year))


def variance_pivot(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return R.variance_pivot(monthly_variance(spark, folder, year))


def group_variance(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return R.group_variance(*year_inputs(spark, folder, year))


def expense_share(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return R.expense_share(year_facts(spark, folder, year))


def debit_share(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return R.debit_share(year_facts(spark, folder, year))


def available_groups(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return R.available_groups(year_facts(spark, folder, year))


def _ledgers(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger present in the ledger log or the budget."""
    return (
        tables.ledger_log(spark, folder)
        .select("ledger_id")
        .unionByName(tables.budget_lines(spark, folder).select("ledger_id"))
        .distinct()
    )


def budget_vs_actual_ytd(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, include_month_end: bool = False
) -> DataFrame:
    """Year-to-date budget against actual per expense category, with a total.

    The cutoff is the month end of the ledger's latest non-income row of the
    year (uncounted rows too). Actuals stop before that day (on it too with
    ``include_month_end``), the budget includes the cutoff month.
    """
    spending = L.year_slice(current(spark, folder), year).filter(R.not_income())
    daily = materialise(R.daily_spending(spending))
    cutoff = daily.groupBy("ledger_id").agg(F.last_day(F.max("txn_date")).alias("cutoff"))
    actual = (
        daily.filter(F.col("counted"))
        .join(cutoff, "ledger_id", "inner")
        .filter((F.col("txn_date") <= F.col("cutoff")) if include_month_end else (F.col("txn_date") < F.col("cutoff")))
    )
    budget = R.budget_view(tables.budget_lines(spark, folder), year).filter(R.not_income())
    return R.budget_against_actual(actual, R.cut_budget(budget, cutoff), _ledgers(spark, folder))


def budget_vs_actual_total(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Whole-year budget against actual per expense category, with a total."""
    spending = R.analysis_view(L.year_slice(current(spark, folder), year)).filter(R.not_income())
    budget = R.budget_view(tables.budget_lines(spark, folder), year).filter(R.not_income())
    return R.budget_against_actual(spending, budget, _ledgers(spark, folder))


def gross_category_totals(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    rows = L.year_slice(current(spark, folder), year).filter(F.col("analyse_ind") == 1)
    budget = R.budget_view(tables.budget_lines(spark, folder), year)
    return R.gross_category_totals(rows, budget)


def category_month_pivot(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, group: str = DEFAULT_PIVOT_GROUP
) -> DataFrame:
    """Category by month table for one group, on actuals and on the budget
    cut at the report cutoff, with row and column totals."""
    rows_year, cut = year_inputs(spark, folder, year)
    actual = rows_year.filter(F.col("group_name") == F.lit(group)).select(
        "ledger_id", F.lit("actual").alias("side"), "category", F.col("txn_date").alias("d"),
        F.col("net_amount").alias("v"),
    )
    budget = cut.filter(F.col("group_name") == F.lit(group)).select(
        "ledger_id", F.lit("budget").alias("side"), "category", F.col("month_start").alias("d"),
        F.col("budget").alias("v"),
    )
    return R.month_pivot(actual.unionByName(budget), "v", "d", ["ledger_id", "side"], round_values=True)


def gross_category_month_pivot(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, group: str = DEFAULT_GROSS_PIVOT_GROUP
) -> DataFrame:
    """Category by month table of unsigned amounts for one group, income
    included."""
    rows = (
        L.year_slice(current(spark, folder), year)
        .filter((F.col("analyse_ind") == 1) & (F.col("group_name") == F.lit(group)))
        .filter(F.col("category").isNotNull())
    )
    return R.month_pivot(rows, "amount", "txn_date", ["ledger_id"], round_values=False)


# Reference SQL (DuckDB) stating what each report returns, over the stored
# tables registered as views under their own names. Tests compare the jobs
# above with these statements.

CURRENT_ROWS_CTE = """
current_rows AS (
    SELECT * EXCLUDE (_rank) FROM (
        SELECT *, rank() OVER (PARTITION BY ledger_id, trans_id
                               ORDER BY ts_changed DESC, batch_id DESC) AS _rank
        FROM ledger_log)
    WHERE _rank = 1
)"""

ANALYSIS_CTE = CURRENT_ROWS_CTE + """,
analysis AS (
    SELECT *, strftime(txn_date, '%Y-%m') AS year_month,
           CASE WHEN group_name = 'Inkomsten' THEN 'Inkomsten' ELSE 'Uitgaven' END AS income_ind,
           CASE WHEN (financial_type = 'credit' AND coalesce(group_name, '') <> 'Inkomsten')
                  OR (financial_type = 'debet' AND group_name = 'Inkomsten')
                THEN -amount ELSE amount END AS net_amount
    FROM current_rows WHERE analyse_ind = 1
)"""


def _budget_cte(year: int) -> str:
    return f""",
budget_parsed AS (
    SELECT *, CASE WHEN regexp_full_match(year_month, '[0-9]{{4}}-[0-9]{{1,2}}')
                    AND CAST(split_part(year_month, '-', 2) AS INT) BETWEEN 1 AND 12
               THEN make_date(CAST(split_part(year_month, '-', 1) AS INT),
                              CAST(split_part(year_month, '-', 2) AS INT), 1) END AS month_start
    FROM budget_lines
),
budget_rows AS (
    SELECT ledger_id, group_name, category, month_start, strftime(month_start, '%Y-%m') AS year_month,
           budget, CASE WHEN group_name = 'Inkomsten' THEN 'Inkomsten' ELSE 'Uitgaven' END AS income_ind,
           source_file
    FROM budget_parsed
    WHERE month_start >= DATE '{year}-01-01' AND month_start < DATE '{year + 1}-01-01'
)"""


def year_cte(year: int) -> str:
    """Analysis rows of the year and the budget cut at the report cutoff."""
    return ANALYSIS_CTE + _budget_cte(year) + f""",
analysis_year AS (
    SELECT * FROM analysis WHERE txn_date >= DATE '{year}-01-01' AND txn_date < DATE '{year + 1}-01-01'
),
report_cutoff AS (
    SELECT ledger_id, last_day(max(txn_date)) AS cutoff FROM analysis_year GROUP BY ledger_id
),
budget_cut AS (
    SELECT b.* FROM budget_rows b JOIN report_cutoff c USING (ledger_id) WHERE b.month_start <= c.cutoff
)"""


def _ratio_sql(actual: str, budget: str) -> str:
    """Exact half-even rounding of actual / budget to 2 decimals, in integers."""
    n = f"(CAST({actual} * 100 AS HUGEINT) * 100)"
    d = f"CAST({budget} * 100 AS HUGEINT)"
    q = f"(abs({n}) // abs({d}))"
    r2 = f"(2 * (abs({n}) % abs({d})))"
    return (
        f"CASE WHEN {budget} = 0 THEN NULL ELSE "
        f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END) * "
        f"({q} + CASE WHEN {r2} > abs({d}) OR ({r2} = abs({d}) AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
        f" / 100.0 END"
    )


Y = DEFAULT_YEAR

ANALYSIS_VIEW_SQL = "WITH " + ANALYSIS_CTE + """
SELECT ledger_id, trans_id, line_no, txn_date, year_month, group_name, category, financial_type,
       amount, income_ind, net_amount
FROM analysis"""

BUDGET_VIEW_SQL = "WITH " + _budget_cte(Y)[2:] + """
SELECT ledger_id, group_name, category, month_start, year_month, budget, income_ind, source_file
FROM budget_rows"""

YTD_CUTOFF_SQL = "WITH " + CURRENT_ROWS_CTE + f"""
SELECT ledger_id,
       last_day(max(CASE WHEN group_name IS DISTINCT FROM 'Inkomsten' THEN txn_date END)) AS expense_cutoff,
       last_day(max(CASE WHEN analyse_ind = 1 THEN txn_date END)) AS report_cutoff
FROM current_rows
WHERE txn_date >= DATE '{Y}-01-01' AND txn_date < DATE '{Y + 1}-01-01'
GROUP BY ledger_id"""

CLOSED_MONTHS_SQL = "WITH " + ANALYSIS_CTE + _budget_cte(DEFAULT_AS_OF.year) + f"""
SELECT ledger_id, 'actual' AS side, trans_id, line_no, txn_date AS value_date, group_name, category,
       income_ind, net_amount AS value
FROM analysis
WHERE txn_date >= DATE '{DEFAULT_AS_OF.year}-01-01' AND txn_date < DATE '{DEFAULT_AS_OF.strftime("%Y-%m")}-01'
UNION ALL
SELECT ledger_id, 'budget', NULL, NULL, month_start, group_name, category, income_ind, budget
FROM budget_rows
WHERE month_start < DATE '{DEFAULT_AS_OF.strftime("%Y-%m")}-01'"""

MONTHLY_TOTALS_SQL = "WITH " + year_cte(Y) + """
SELECT ledger_id, 'actual' AS side, year_month, income_ind, sum(net_amount) AS total
FROM analysis_year GROUP BY ALL
UNION ALL
SELECT ledger_id, 'budget', year_month, income_ind, sum(budget) FROM budget_cut GROUP BY ALL"""

GROUP_TOTALS_SQL = "WITH " + year_cte(Y) + """
SELECT ledger_id, 'actual' AS side, group_name, sum(net_amount) AS total
FROM analysis_year WHERE income_ind = 'Uitgaven' AND group_name IS NOT NULL GROUP BY ALL
UNION ALL
SELECT ledger_id, 'budget', group_name, sum(budget)
FROM budget_cut WHERE income_ind = 'Uitgaven' AND group_name IS NOT NULL GROUP BY ALL"""

MONTHLY_VARIANCE_SQL = "WITH " + year_cte(Y) + """,
b AS (SELECT ledger_id, year_month, income_ind, sum(budget) AS budget FROM budget_cut GROUP BY ALL),
a AS (SELECT ledger_id, year_month, income_ind, sum(net_amount) AS actual FROM analysis_year GROUP BY ALL),
v AS (
    SELECT b.ledger_id, b.year_month, b.income_ind, b.budget, coalesce(a.actual, 0)::DECIMAL(38,2) AS actual
    FROM b LEFT JOIN a USING (ledger_id, year_month, income_ind)
)
SELECT ledger_id, year_month, income_ind, budget, actual,
       CAST(CASE WHEN income_ind = 'Inkomsten' THEN actual - budget ELSE budget - actual END AS DECIMAL(38,2))
         AS delta
FROM v"""

VARIANCE_PIVOT_SQL = """
WITH v AS (""" + MONTHLY_VARIANCE_SQL + """)
SELECT ledger_id, year_month,
       CAST(coalesce(sum(CASE WHEN income_ind = 'Inkomsten' THEN delta END), 0) AS DECIMAL(38,2))
         AS income_delta,
       CAST(coalesce(sum(CASE WHEN income_ind = 'Uitgaven' THEN delta END), 0) AS DECIMAL(38,2))
         AS expense_delta
FROM v GROUP BY ledger_id, year_month"""

GROUP_VARIANCE_SQL = "WITH " + year_cte(Y) + """,
b AS (SELECT ledger_id, group_name, sum(budget) AS budget FROM budget_cut
      WHERE income_ind = 'Uitgaven' AND group_name IS NOT NULL GROUP BY ALL),
a AS (SELECT ledger_id, group_name, sum(net_amount) AS actual FROM analysis_year
      WHERE income_ind = 'Uitgaven' AND group_name IS NOT NULL GROUP BY ALL)
SELECT ledger_id, group_name, budget, CAST(coalesce(actual, 0) AS DECIMAL(38,2)) AS actual,
       CAST(budget - coalesce(actual, 0) AS DECIMAL(38,2)) AS delta,
       budget - coalesce(actual, 0) > 0 AS favourable
FROM b LEFT JOIN a USING (ledger_id, group_name)"""

EXPENSE_SHARE_SQL = "WITH " + year_cte(Y) + """,
s AS (SELECT ledger_id, year_month, group_name, sum(net_amount) AS amount FROM analysis_year
      WHERE income_ind = 'Uitgaven' AND group_name IS NOT NULL GROUP BY ALL)
SELECT ledger_id, year_month, group_name, amount,
       CASE WHEN sum(amount) OVER m <> 0
            THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER m AS DOUBLE) END AS share
FROM s WINDOW m AS (PARTITION BY ledger_id, year_month)"""

DEBIT_SHARE_SQL = "WITH " + year_cte(Y) + """,
s AS (SELECT ledger_id, year_month, group_name, sum(amount) AS debit FROM analysis_year
      WHERE financial_type = 'debet' AND group_name IS NOT NULL GROUP BY ALL)
SELECT ledger_id, year_month, group_name, debit,
       CASE WHEN sum(debit) OVER m <> 0
            THEN 100.0 * CAST(debit AS DOUBLE) / CAST(sum(debit) OVER m AS DOUBLE) END AS percent
FROM s WINDOW m AS (PARTITION BY ledger_id, year_month)"""

AVAILABLE_GROUPS_SQL = "WITH " + year_cte(Y) + """
SELECT DISTINCT ledger_id, group_name FROM analysis_year WHERE group_name IS NOT NULL"""


def _budget_vs_actual_sql(year: int, ytd: bool) -> str:
    cut_actual = "AND a.txn_date < c.cutoff" if ytd else ""
    cut_budget = "AND b.month_start <= c.cutoff" if ytd else ""
    join_actual = "JOIN cutoff c USING (ledger_id)" if ytd else ""
    join_budget = "JOIN cutoff c USING (ledger_id)" if ytd else ""
    return "WITH " + ANALYSIS_CTE + _budget_cte(year) + f""",
cutoff AS (
    SELECT ledger_id, last_day(max(txn_date)) AS cutoff FROM current_rows
    WHERE txn_date >= DATE '{year}-01-01' AND txn_date < DATE '{year + 1}-01-01'
      AND group_name IS DISTINCT FROM 'Inkomsten'
    GROUP BY ledger_id
),
act AS (
    SELECT a.ledger_id, a.category, sum(a.net_amount) AS actual FROM analysis a {join_actual}
    WHERE a.txn_date >= DATE '{year}-01-01' AND a.txn_date < DATE '{year + 1}-01-01'
      AND a.group_name IS DISTINCT FROM 'Inkomsten' AND a.category IS NOT NULL {cut_actual}
    GROUP BY ALL
),
bud AS (
    SELECT b.ledger_id, b.category, sum(b.budget) AS budget FROM budget_rows b {join_budget}
    WHERE b.group_name IS DISTINCT FROM 'Inkomsten' AND b.category IS NOT NULL {cut_budget}
    GROUP BY ALL
),
per_cat AS (
    SELECT coalesce(act.ledger_id, bud.ledger_id) AS ledger_id, coalesce(act.category, bud.category) AS category,
           false AS is_total,
           CAST(coalesce(bud.budget, 0) AS DECIMAL(38,2)) AS budget,
           CAST(coalesce(act.actual, 0) AS DECIMAL(38,2)) AS actual
    FROM act FULL OUTER JOIN bud ON act.ledger_id = bud.ledger_id AND act.category = bud.category
),
ledgers AS (SELECT ledger_id FROM ledger_log UNION SELECT ledger_id FROM budget_lines),
totals AS (
    SELECT l.ledger_id, 'Total' AS category, true AS is_total,
           CAST(coalesce(sum(p.budget), 0) AS DECIMAL(38,2)) AS budget,
           CAST(coalesce(sum(p.actual), 0) AS DECIMAL(38,2)) AS actual
    FROM ledgers l LEFT JOIN per_cat p USING (ledger_id) GROUP BY l.ledger_id
),
all_rows AS (SELECT * FROM per_cat UNION ALL SELECT * FROM totals),
scored AS (
    SELECT *, CAST(budget - actual AS DECIMAL(38,2)) AS delta, {_ratio_sql('actual', 'budget')} AS ratio
    FROM all_rows
)
SELECT ledger_id, category, is_total, budget, actual, delta, ratio,
       CASE WHEN ratio > 1 THEN 'over' WHEN ratio < 1 THEN 'under' WHEN ratio = 1 THEN 'on'
            WHEN delta < 0 THEN 'over' WHEN delta > 0 THEN 'under' ELSE 'on' END AS status,
       CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY is_total, actual DESC, category) AS INT)
         AS position
FROM scored"""


BUDGET_VS_ACTUAL_YTD_SQL = _budget_vs_actual_sql(Y, ytd=True)
BUDGET_VS_ACTUAL_TOTAL_SQL = _budget_vs_actual_sql(Y, ytd=False)

GROSS_CATEGORY_TOTALS_SQL = "WITH " + year_cte(Y) + f""",
act AS (SELECT ledger_id, category, sum(amount) AS actual FROM analysis_year
        WHERE category IS NOT NULL GROUP BY ALL),
bud AS (SELECT ledger_id, category, sum(budget) AS budget FROM budget_rows GROUP BY ALL),
j AS (
    SELECT coalesce(act.ledger_id, bud.ledger_id) AS ledger_id, coalesce(act.category, bud.category) AS category,
           CAST(coalesce(bud.budget, 0) AS DECIMAL(38,2)) AS budget,
           CAST(coalesce(act.actual, 0) AS DECIMAL(38,2)) AS actual
    FROM act FULL OUTER JOIN bud ON act.ledger_id = bud.ledger_id AND act.category IS NOT DISTINCT FROM bud.category
)
SELECT ledger_id, category, budget, actual, CAST(budget - actual AS DECIMAL(38,2)) AS delta,
       {_ratio_sql('actual', 'budget')} AS ratio
FROM j"""


def _month_pivot_sql(source: str, keys: str, rounded: bool) -> str:
    def r(expr: str) -> str:
        return f"CAST(round_even({expr}, 2) AS DECIMAL(38,2))" if rounded else f"CAST({expr} AS DECIMAL(38,2))"

    months = ",\n".join(
        f"CAST(coalesce(sum(CASE WHEN month(d) = {m} THEN v END), 0) AS DECIMAL(38,2)) AS m{m:02d}"
        for m in range(1, 13)
    )
    month_sums = ", ".join(f"CAST(sum(m{m:02d}) AS DECIMAL(38,2)) AS m{m:02d}" for m in range(1, 13))
    cols = ", ".join(r(f"m{m:02d}") + f" AS m{m:02d}" for m in range(1, 13))
    total = " + ".join(f"m{m:02d}" for m in range(1, 13))
    return f""",
per_cat AS (SELECT {keys}, category, false AS is_total, {months} FROM ({source}) GROUP BY {keys}, category),
totals AS (SELECT {keys}, 'Total' AS category, true AS is_total, {month_sums} FROM per_cat GROUP BY {keys}),
u AS (SELECT * FROM per_cat UNION ALL SELECT * FROM totals)
SELECT {keys}, category, is_total, {cols}, {r(total)} AS total FROM u"""


CATEGORY_MONTH_PIVOT_SQL = "WITH " + year_cte(Y) + _month_pivot_sql(
    f"""SELECT ledger_id, 'actual' AS side, category, txn_date AS d, net_amount AS v FROM analysis_year
        WHERE group_name = '{DEFAULT_PIVOT_GROUP}'
        UNION ALL
        SELECT ledger_id, 'budget', category, month_start, budget FROM budget_cut
        WHERE group_name = '{DEFAULT_PIVOT_GROUP}'""",
    "ledger_id, side",
    rounded=True,
)

GROSS_CATEGORY_MONTH_PIVOT_SQL = "WITH " + year_cte(Y) + _month_pivot_sql(
    f"""SELECT ledger_id, category, txn_date AS d, amount AS v FROM analysis_year
        WHERE group_name = '{DEFAULT_GROSS_PIVOT_GROUP}' AND category IS NOT NULL""",
    "ledger_id",
    rounded=False,
)
