"""Budget jobs: scanning, listing, retracting, importing and replacing files.

The commits take ``based_on``, the commit that the stored budget was read from,
and fail if another writer has changed the budget since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grootboek.operators import budget as B
from grootboek.schemas import BUDGET
from grootboek.sources import store, tables

DEFAULT_BUDGET_YEAR = "2026"
DEFAULT_RETRACTED_FILE = "budget2025.csv"


def read_budget(spark: SparkSession, folder: str, year: str | None = DEFAULT_BUDGET_YEAR) -> DataFrame:
    return B.read_budget(tables.budget_lines(spark, folder), year)


def budget_files(spark: SparkSession, folder: str) -> DataFrame:
    return B.budget_files(tables.budget_lines(spark, folder))


def retract_budget_files(spark: SparkSession, folder: str, files: DataFrame | None = None) -> DataFrame:
    budget = tables.budget_lines(spark, folder)
    if files is None:
        files = budget.filter(F.col("source_file") == F.lit(DEFAULT_RETRACTED_FILE)).select(*B.FILE_KEY)
    return B.retract_budget_files(budget, files)


def import_budget_file(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the waiting budget files that pass validation."""
    return B.import_budget_files(tables.budget_uploads(spark, folder), tables.budget_lines(spark, folder)).accepted


def replace_budget_file(spark: SparkSession, folder: str) -> DataFrame:
    """The budget table after re-importing every waiting file by name."""
    return B.replace_budget_files(tables.budget_uploads(spark, folder), tables.budget_lines(spark, folder)).accepted


def commit_budget_import(
    result: B.BudgetImport, stored: DataFrame, table_root: str, rejects_path: str, based_on: int | None = None
) -> int:
    """Write the stored budget plus the accepted rows as one new snapshot, and
    one rejection per rejected file. A rejected file adds nothing."""
    store.write_side_output(result.rejections, rejects_path)
    table = stored.select(*BUDGET.fieldNames()).unionByName(result.accepted)
    return store.write_snapshot(table, table_root, based_on)


def commit_budget_replacement(
    result: B.BudgetImport, table_root: str, rejects_path: str, based_on: int | None = None
) -> int:
    """Write the table that a replacement leaves as one new snapshot, and one
    rejection per rejected file."""
    store.write_side_output(result.rejections, rejects_path)
    return commit_budget_snapshot(result.accepted, table_root, based_on)


def commit_budget_snapshot(table: DataFrame, table_root: str, based_on: int | None = None) -> int:
    """Write a whole budget table, such as one after a retraction, as one new
    snapshot, so a reader sees all of the change or nothing."""
    return store.write_snapshot(table.select(*BUDGET.fieldNames()), table_root, based_on)


READ_BUDGET_SQL = f"SELECT * FROM budget_lines WHERE starts_with(year_month, '{DEFAULT_BUDGET_YEAR}')"

BUDGET_FILES_SQL = """
SELECT ledger_id, source_file, count(*) AS n_rows FROM budget_lines GROUP BY ALL ORDER BY ledger_id, source_file"""

RETRACT_BUDGET_FILES_SQL = f"SELECT * FROM budget_lines WHERE source_file <> '{DEFAULT_RETRACTED_FILE}'"

IMPORT_BUDGET_FILE_SQL = """WITH
up AS (
    SELECT *, CASE WHEN regexp_full_match(trim(budget), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                   THEN CAST(round_even(CAST(trim(budget) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS b
    FROM budget_uploads
),
bad AS (
    SELECT ledger_id, source_file FROM up
    WHERE group_name IS NULL OR category IS NULL OR year_month IS NULL OR b IS NULL
    UNION
    SELECT ledger_id, source_file FROM up
    GROUP BY ledger_id, source_file, group_name, category, year_month HAVING count(*) > 1
    UNION
    SELECT u.ledger_id, u.source_file FROM up u JOIN budget_lines s
      ON u.ledger_id = s.ledger_id AND u.group_name = s.group_name AND u.category = s.category
     AND u.year_month = s.year_month
),
fine AS (SELECT * FROM up ANTI JOIN bad USING (ledger_id, source_file)),
shared AS (
    SELECT ledger_id, group_name, category, year_month FROM fine GROUP BY ALL HAVING count(DISTINCT source_file) > 1
),
clashing AS (SELECT * FROM fine SEMI JOIN shared USING (ledger_id, group_name, category, year_month)),
accepted AS (
    SELECT ledger_id, group_name, category, year_month, b AS budget, source_file
    FROM fine ANTI JOIN clashing USING (ledger_id, source_file)
)
SELECT * FROM accepted"""
