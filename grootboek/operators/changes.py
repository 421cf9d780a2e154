"""What each write to the ledger changed in the monthly totals.

A new version of a transaction takes the amounts of the version before it out of
the totals and puts its own in. With these signed differences, reports follow
the ledger without counting it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grootboek.config import INCOME_GROUP
from grootboek.functions.numbers import MONEY_SUM
from grootboek.operators.ledger import TXN_KEY, current_ledger
from grootboek.operators.reports import analysis_view, reporting_columns

WRITE = ["ts_changed", "batch_id"]
TOTAL_KEY = ["ledger_id", "year_month", "group_name", "category"]


def _money(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_SUM)


def report_changes(log: DataFrame) -> DataFrame:
    """Per write and total, by how much it and its number of lines changed.

    The versions of a transaction stand in one group, each with its counted
    lines. A version's lines count from its own write on, and no longer from the
    next one's. Summed over all writes, the changes give today's totals.
    """
    line = F.when(F.col("counted"), F.struct("year_month", "group_name", "category", "net_amount"))
    versions = (
        reporting_columns(log)
        .repartition(*TXN_KEY)  # serves the grouping and the window after it
        .groupBy(*TXN_KEY, *WRITE)
        .agg(F.collect_list(line).alias("_lines"))  # leaves out nulls, lines that don't count
    )
    later = F.lead(F.struct(*WRITE)).over(Window.partitionBy(*TXN_KEY).orderBy(*WRITE))
    added = F.struct(F.struct(*WRITE).alias("write"), F.lit(1).alias("sign"))
    removed = F.when(F.col("_later").isNotNull(), F.struct(F.col("_later").alias("write"), F.lit(-1).alias("sign")))
    return (
        versions.withColumn("_later", later)
        .select("ledger_id", "_lines", F.explode(F.array_compact(F.array(added, removed))).alias("_at"))
        .select("ledger_id", "_at.*", F.explode("_lines").alias("_line"))
        .groupBy("ledger_id", "write", "_line.year_month", "_line.group_name", "_line.category")
        .agg(_money(F.col("_line.net_amount") * F.col("sign")).alias("change"), F.sum("sign").alias("line_change"))
        .filter((F.col("change") != 0) | (F.col("line_change") != 0))
        .select("ledger_id", "write.*", "year_month", "group_name", "category", "change", "line_change")
    )


def ledger_totals(current: DataFrame) -> DataFrame:
    """Total and number of lines per month, group and category, counted anew."""
    return analysis_view(current).groupBy(*TOTAL_KEY).agg(_money(F.col("net_amount")).alias("total"), F.count("*").alias("lines"))


def updated_totals(totals: DataFrame, log: DataFrame, new: Column) -> DataFrame:
    """Stored totals after the log rows for which ``new`` holds came in, reading only the transactions they touch.

    New rows may be older than what is stored: each transaction's newest version
    without them goes out, and its newest version with them goes in.
    """
    touched = log.join(log.filter(new).select(*TXN_KEY).distinct(), TXN_KEY, "left_semi")
    before = ledger_totals(current_ledger(touched.filter(~new)))
    after = ledger_totals(current_ledger(touched))
    parts = totals.select(*TOTAL_KEY, "total", "lines").unionByName(after)
    gone = before.select(*TOTAL_KEY, (-F.col("total")).alias("total"), (-F.col("lines")).alias("lines"))
    summed = parts.unionByName(gone).groupBy(*TOTAL_KEY).agg(_money(F.col("total")).alias("total"), F.sum("lines").alias("lines"))
    return summed.filter((F.col("total") != 0) | (F.col("lines") != 0))


def budget_alerts(log: DataFrame, budget_months: DataFrame) -> DataFrame:
    """The first write after which a month's spending in a category was above its budget.

    ``budget_months`` has one ``budget`` per ledger, category and year_month. A
    later correction does not withdraw an alert.
    """
    keys = ["ledger_id", "category", "year_month"]
    spending = ~F.col("group_name").eqNullSafe(F.lit(INCOME_GROUP)) & F.col("category").isNotNull()
    per_write = (
        report_changes(log)
        .filter(spending)
        .groupBy(*keys, *WRITE)
        .agg(F.sum("change").alias("change"), F.sum("line_change").alias("line_change"))
    )
    so_far = Window.partitionBy(*keys).orderBy(*WRITE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    over = (
        per_write.withColumn("spent", F.sum("change").over(so_far).cast(MONEY_SUM))
        .withColumn("_lines", F.sum("line_change").over(so_far))
        .join(budget_months, keys)
        .filter((F.col("_lines") > 0) & (F.col("spent") > F.col("budget")))
    )
    first = F.min_by(F.struct("budget", "spent", *WRITE), F.struct(*WRITE)).alias("_first")
    return over.groupBy(*keys).agg(first).select(*keys, "_first.*")

