"""Reading the stored tables from a folder of Parquet datasets.

Each table lives at ``<folder>/<name>.parquet``. Reads are lazy, so filters
and column selections of the operators reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEDGER_LOG = "ledger_log"
LEDGER_EDITS = "ledger_edits"
CATEGORY_PERIODS = "category_periods"
BUDGET_LINES = "budget_lines"
BUDGET_UPLOADS = "budget_uploads"
RABO_EXPORT_ROWS = "rabo_export_rows"
ASN_EXPORT_ROWS = "asn_export_rows"
BANK_FILES = "bank_files"
STATEMENT_PAGES = "statement_pages"
LEGACY_EXTRACT = "legacy_extract"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def ledger_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LEDGER_LOG)


def ledger_edits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LEDGER_EDITS)


def category_periods(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CATEGORY_PERIODS)


def budget_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BUDGET_LINES)


def budget_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BUDGET_UPLOADS)


def rabo_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RABO_EXPORT_ROWS)


def asn_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ASN_EXPORT_ROWS)


def bank_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BANK_FILES)


def statement_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STATEMENT_PAGES)


def legacy_extract(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LEGACY_EXTRACT)
