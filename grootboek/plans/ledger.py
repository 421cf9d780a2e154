"""Ledger jobs: version resolution and the ledger's maintenance views."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grootboek.config import PAGE_SIZE
from grootboek.operators import categories as C
from grootboek.operators import ledger as L
from grootboek.plans.reports import CURRENT_ROWS_CTE, DEFAULT_YEAR, current
from grootboek.session import materialise, work_folder
from grootboek.sources import browsing, by_transaction, store, tables

DEEP_PAGE = 20
LATER_DAYS = 30
DEFAULT_SEARCH_TEXT = "Supermarkt"
DEFAULT_MIN_AMOUNT = Decimal("10.00")
DEFAULT_MAX_AMOUNT = Decimal("100.00")


def current_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return current(spark, folder)


def materialise_current_ledger(spark: SparkSession, folder: str, out_path: str) -> str:
    """Write the current ledger for reports: one directory per year, files
    range-clustered on (ledger_id, trans_id) so a ledger's rows sit together
    and a year or ledger filter skips the rest. Ledger ids are not directory
    partitions: millions of ledgers would mean millions of tiny folders."""
    cur = current(spark, folder).withColumn("txn_year", F.year("txn_date"))
    return store.write_partitioned(cur, out_path, ["txn_year"], ["ledger_id", "trans_id"])


def current_ledger_by_transaction(spark: SparkSession, folder: str, days: int = LATER_DAYS) -> DataFrame:
    """The current ledger, with versions older than the log's last ``days`` days stored by transaction.

    Those are resolved without a shuffle; later ones are joined with them."""
    log = tables.ledger_log(spark, folder)
    start = F.col("ts_changed") >= log.agg(F.max("ts_changed")).first()[0] - dt.timedelta(days=days)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = by_transaction.write_by_transaction(log.where(~start), "log", buckets, work_folder(spark, "log-by-transaction"))
    return by_transaction.current_with_later(spark.table(table), log.where(start))


def deep_ledger_page(spark: SparkSession, folder: str, page: int = DEEP_PAGE) -> DataFrame:
    """A page far down each ledger, from a stored ledger of which only the months on the page are read."""
    path = work_folder(spark, "browsable-ledger")
    browsing.write_browsable(current(spark, folder), path)
    return browsing.read_page(spark, path, page)


def search_stored_ledger(
    spark: SparkSession,
    folder: str,
    text: str = DEFAULT_SEARCH_TEXT,
    min_amount: Decimal | None = DEFAULT_MIN_AMOUNT,
    max_amount: Decimal | None = DEFAULT_MAX_AMOUNT,
) -> DataFrame:
    """The rows of ``search_ledger``, from a stored ledger of which only files that can hold the text are read."""
    path = work_folder(spark, "browsable-ledger")
    browsing.write_browsable(current(spark, folder), path)
    return browsing.search(spark, path, text, min_amount=min_amount, max_amount=max_amount)


def current_ledger_year(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return L.year_slice(current(spark, folder), year)


def duplicate_transactions(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return L.duplicate_transactions(L.year_slice(current(spark, folder), year))


def duplicate_payments_across_ids(spark: SparkSession, folder: str) -> DataFrame:
    return L.duplicate_payments_across_ids(current(spark, folder))


def ledger_page(
    spark: SparkSession, folder: str, page: int = 0, sort_by: str = "txn_date", descending: bool = True
) -> DataFrame:
    return L.ledger_page(current(spark, folder), page, sort_by=sort_by, descending=descending)


def search_ledger(
    spark: SparkSession,
    folder: str,
    text: str | None = DEFAULT_SEARCH_TEXT,
    min_amount: Decimal | None = DEFAULT_MIN_AMOUNT,
    max_amount: Decimal | None = DEFAULT_MAX_AMOUNT,
    category: str | None = None,
) -> DataFrame:
    return L.search_ledger(current(spark, folder), text, min_amount, max_amount, category)


def category_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return L.category_frequency(current(spark, folder))


def uncategorised_rows(spark: SparkSession, folder: str) -> DataFrame:
    return L.uncategorised_rows(current(spark, folder))


def ledger_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per ledger: current rows, surplus duplicates, rows with an invalid
    category, rows without a category and uncategorised rows.

    The current ledger (only the columns the counts need) is resolved once
    and materialised for its three consumers; each count is a per-ledger
    aggregate, and the ledger list left-joins them with zeros for none.
    """
    keep = ["ledger_id", "trans_id", "line_no", "txn_date", "party", "amount", "category"]
    cur = materialise(current(spark, folder).select(*keep))
    base = cur.groupBy("ledger_id").agg(
        F.count(F.lit(1)).alias("n_current"),
        F.count(F.when(F.col("category").isNull(), 1)).alias("n_null_category"),
        F.count(F.when(F.col("category") == F.lit("Niet-gecategoriseerd"), 1)).alias("n_uncategorised"),
    )
    dups = (
        L.duplicate_transactions(cur)
        .groupBy("ledger_id")
        .agg(F.count(F.lit(1)).alias("n_duplicate"))
    )
    invalid = (
        C.invalid_categories(cur, tables.category_periods(spark, folder))
        .groupBy("ledger_id")
        .agg(F.count(F.lit(1)).alias("n_invalid"))
    )
    ledgers = tables.ledger_log(spark, folder).select("ledger_id").distinct()
    zero = F.lit(0).cast("bigint")
    return (
        ledgers.join(base, "ledger_id", "left")
        .join(dups, "ledger_id", "left")
        .join(invalid, "ledger_id", "left")
        .select(
            "ledger_id",
            F.coalesce("n_current", zero).alias("n_current"),
            F.coalesce("n_duplicate", zero).alias("n_duplicate"),
            F.coalesce("n_invalid", zero).alias("n_invalid"),
            F.coalesce("n_null_category", zero).alias("n_null_category"),
            F.coalesce("n_uncategorised", zero).alias("n_uncategorised"),
        )
    )


Y = DEFAULT_YEAR
_IN_Y = f"txn_date >= DATE '{Y}-01-01' AND txn_date < DATE '{Y + 1}-01-01'"

CURRENT_LEDGER_SQL = "WITH " + CURRENT_ROWS_CTE + "\nSELECT * FROM current_rows"

DEEP_LEDGER_PAGE_SQL = "WITH " + CURRENT_ROWS_CTE + f""",
n AS (SELECT *, row_number() OVER (PARTITION BY ledger_id ORDER BY txn_date DESC, trans_id, line_no) AS pos
      FROM current_rows)
SELECT ledger_id, CAST(pos AS INT) AS position, trans_id, line_no, txn_date, party, amount, financial_type,
       category, group_name
FROM n WHERE pos BETWEEN {DEEP_PAGE * PAGE_SIZE + 1} AND {(DEEP_PAGE + 1) * PAGE_SIZE}"""

CURRENT_LEDGER_YEAR_SQL = "WITH " + CURRENT_ROWS_CTE + f"\nSELECT * FROM current_rows WHERE {_IN_Y}"

DUPLICATE_TRANSACTIONS_SQL = "WITH " + CURRENT_ROWS_CTE + f""",
g AS (SELECT ledger_id, trans_id, line_no, txn_date, party, amount, count(*) AS n
      FROM current_rows WHERE {_IN_Y} GROUP BY ALL HAVING count(*) > 1)
SELECT ledger_id, trans_id, line_no, txn_date, party, amount, CAST(o AS INT) AS occurrence
FROM g, range(2, n + 1) t(o)"""

DUPLICATE_PAYMENTS_ACROSS_IDS_SQL = "WITH " + CURRENT_ROWS_CTE + """
SELECT ledger_id, txn_date, party, financial_type, amount, count(*) AS n_rows,
       count(DISTINCT trans_id) AS n_ids
FROM current_rows GROUP BY ALL HAVING count(*) >= 2"""

LEDGER_PAGE_SQL = "WITH " + CURRENT_ROWS_CTE + """,
n AS (SELECT *, row_number() OVER (PARTITION BY ledger_id ORDER BY txn_date DESC, trans_id, line_no) AS pos
      FROM current_rows)
SELECT ledger_id, CAST(pos AS INT) AS position, trans_id, line_no, txn_date, party, amount, financial_type,
       category, group_name
FROM n WHERE pos BETWEEN 1 AND 15"""

SEARCH_LEDGER_SQL = "WITH " + CURRENT_ROWS_CTE + f"""
SELECT * FROM current_rows
WHERE contains(party, '{DEFAULT_SEARCH_TEXT}') AND amount >= {DEFAULT_MIN_AMOUNT} AND amount <= {DEFAULT_MAX_AMOUNT}"""

CATEGORY_FREQUENCY_SQL = "WITH " + CURRENT_ROWS_CTE + """
SELECT ledger_id, category, count(*) AS n_rows FROM current_rows GROUP BY ALL"""

UNCATEGORISED_ROWS_SQL = "WITH " + CURRENT_ROWS_CTE + "\nSELECT * FROM current_rows WHERE category IS NULL"

LEDGER_QUALITY_SUMMARY_SQL = "WITH " + CURRENT_ROWS_CTE + """,
periods AS (
    SELECT ledger_id, category AS p_category, begin_year AS p_begin,
           CASE WHEN end_year IS NULL OR trim(end_year) IN ('', 'None') THEN 9999
                ELSE TRY_CAST(trim(end_year) AS INT) END AS p_end
    FROM category_periods
),
base AS (
    SELECT ledger_id, count(*) AS n_current,
           count(*) FILTER (WHERE category IS NULL) AS n_null_category,
           count(*) FILTER (WHERE category = 'Niet-gecategoriseerd') AS n_uncategorised
    FROM current_rows GROUP BY ledger_id
),
dups AS (
    SELECT ledger_id, sum(n - 1) AS n_duplicate FROM (
        SELECT ledger_id, trans_id, line_no, txn_date, party, amount, count(*) AS n
        FROM current_rows GROUP BY ALL HAVING count(*) > 1)
    GROUP BY ledger_id
),
inv AS (
    SELECT ledger_id, count(*) AS n_invalid FROM current_rows c
    WHERE c.category IS NOT NULL AND c.category <> 'Niet-gecategoriseerd'
      AND NOT EXISTS (SELECT 1 FROM periods p WHERE p.ledger_id = c.ledger_id AND p.p_category = c.category
                      AND p.p_begin <= year(c.txn_date) AND year(c.txn_date) <= p.p_end)
    GROUP BY ledger_id
),
ledgers AS (SELECT DISTINCT ledger_id FROM ledger_log)
SELECT l.ledger_id,
       CAST(coalesce(n_current, 0) AS BIGINT) AS n_current,
       CAST(coalesce(n_duplicate, 0) AS BIGINT) AS n_duplicate,
       CAST(coalesce(n_invalid, 0) AS BIGINT) AS n_invalid,
       CAST(coalesce(n_null_category, 0) AS BIGINT) AS n_null_category,
       CAST(coalesce(n_uncategorised, 0) AS BIGINT) AS n_uncategorised
FROM ledgers l LEFT JOIN base USING (ledger_id) LEFT JOIN dups USING (ledger_id) LEFT JOIN inv USING (ledger_id)"""
