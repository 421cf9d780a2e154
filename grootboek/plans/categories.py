"""Category period jobs: reading, validating and changing the dimension, and
applying it to the current ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grootboek.operators import categories as C
from grootboek.operators import ledger as L
from grootboek.plans.reports import CURRENT_ROWS_CTE, DEFAULT_YEAR, current
from grootboek.schemas import CATEGORY_KEY, CATEGORY_PERIODS
from grootboek.sources import store, tables

# Period added by default: padel under leisure, open from 2026.
DEFAULT_NEW_GROUP = "Vrije tijd"
DEFAULT_NEW_CATEGORY = "Padel"
DEFAULT_NEW_BEGIN = 2026


def read_categories(spark: SparkSession, folder: str) -> DataFrame:
    return C.read_categories(tables.category_periods(spark, folder))


def active_categories(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return C.active_categories(tables.category_periods(spark, folder), year)


def attach_valid_group(spark: SparkSession, folder: str) -> DataFrame:
    return C.attach_valid_group(current(spark, folder), tables.category_periods(spark, folder))


def invalid_categories(spark: SparkSession, folder: str) -> DataFrame:
    return C.invalid_categories(current(spark, folder), tables.category_periods(spark, folder))


def regroup_ledger(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    rows = L.year_slice(current(spark, folder), year)
    return C.regroup(rows, tables.category_periods(spark, folder), year)


def overlapping_category_periods(spark: SparkSession, folder: str) -> DataFrame:
    return C.overlapping_periods(tables.category_periods(spark, folder))


def default_new_periods(periods: DataFrame) -> DataFrame:
    """One open padel period from 2026 for every ledger with periods."""
    return periods.select("ledger_id").distinct().select(
        "ledger_id",
        F.lit(DEFAULT_NEW_GROUP).alias("group_name"),
        F.lit(DEFAULT_NEW_CATEGORY).alias("category"),
        F.lit(DEFAULT_NEW_BEGIN).alias("begin_year"),
        F.lit("").alias("end_year"),
    )


def add_categories(spark: SparkSession, folder: str, new: DataFrame | None = None) -> DataFrame:
    periods = tables.category_periods(spark, folder)
    new = default_new_periods(periods) if new is None else new
    return C.add_categories(periods, new).table


def default_removals(periods: DataFrame) -> DataFrame:
    """Keys of every 'Diversen ... potje' period (odd spacing and accents included)."""
    return periods.filter(
        F.col("category").startswith("Diversen") & F.col("category").endswith("potje")
    ).select(*CATEGORY_KEY)


def remove_categories(spark: SparkSession, folder: str, keys: DataFrame | None = None) -> DataFrame:
    periods = tables.category_periods(spark, folder)
    keys = default_removals(periods) if keys is None else keys
    return C.remove_categories(periods, keys)


def default_edits(periods: DataFrame) -> DataFrame:
    """Each sport period ending in 2022 ends a year earlier instead."""
    sport = periods.filter((F.col("category") == "Sport") & (F.trim("end_year") == "2022"))
    return sport.select(
        *[F.col(c).alias(f"old_{c}") for c in CATEGORY_KEY],
        "ledger_id",
        "group_name",
        "category",
        "begin_year",
        F.lit("2021").alias("end_year"),
    )


def edit_categories(spark: SparkSession, folder: str, edits: DataFrame | None = None) -> DataFrame:
    periods = tables.category_periods(spark, folder)
    edits = default_edits(periods) if edits is None else edits
    return C.edit_categories(periods, edits).table


def commit_period_change(
    change: C.PeriodChange, table_root: str, rejects_path: str, based_on: int | None = None
) -> int | None:
    """Write an accepted change as a new snapshot of the periods, or the
    rejected keys with their reasons; a rejected change writes no snapshot.
    ``based_on`` is the commit that the changed periods were read from."""
    if change.accepted:
        return store.write_snapshot(change.table.select(*CATEGORY_PERIODS.fieldNames()), table_root, based_on)
    store.write_side_output(change.rejections, rejects_path)
    return None


def commit_removal(spark: SparkSession, table_root: str, keys: DataFrame) -> int:
    """Remove the given keys from the stored periods, in one commit; fails if
    another writer changes the periods meanwhile."""
    number = store.last_commit(spark, table_root)
    periods = store.read_snapshot(spark, table_root, CATEGORY_PERIODS, number)
    return store.write_snapshot(C.remove_categories(periods, keys), table_root, number)


Y = DEFAULT_YEAR

_END_SQL = """CASE WHEN end_year IS NULL OR trim(end_year) IN ('', 'None') THEN 9999
                   ELSE TRY_CAST(trim(end_year) AS INT) END"""

READ_CATEGORIES_SQL = f"""
SELECT ledger_id, group_name, category, begin_year, {_END_SQL} AS end_year
FROM category_periods"""

ACTIVE_CATEGORIES_SQL = f"""
SELECT DISTINCT ledger_id, group_name, category FROM category_periods
WHERE begin_year <= {Y} AND {Y} <= {_END_SQL}"""

_PERIODS_CTE = f"""
periods AS (SELECT ledger_id, group_name AS p_group, category AS p_category, begin_year AS p_begin,
                   {_END_SQL} AS p_end FROM category_periods)"""

ATTACH_VALID_GROUP_SQL = "WITH " + CURRENT_ROWS_CTE + "," + _PERIODS_CTE + """
SELECT ledger_id, trans_id, line_no, txn_date, source, transaction_type, financial_type, party, amount,
       CAST(NULL AS VARCHAR) AS group_name, category, analyse_ind, ts_changed, batch_id
FROM current_rows WHERE category = 'Niet-gecategoriseerd'
UNION ALL
SELECT c.ledger_id, trans_id, line_no, txn_date, source, transaction_type, financial_type, party, amount,
       p.p_group, category, analyse_ind, ts_changed, batch_id
FROM current_rows c JOIN periods p
  ON c.ledger_id = p.ledger_id AND c.category = p.p_category
 AND p.p_begin <= year(c.txn_date) AND year(c.txn_date) <= p.p_end
WHERE c.category <> 'Niet-gecategoriseerd'"""

INVALID_CATEGORIES_SQL = "WITH " + CURRENT_ROWS_CTE + "," + _PERIODS_CTE + """
SELECT * FROM current_rows c
WHERE c.category IS NOT NULL AND c.category <> 'Niet-gecategoriseerd'
  AND NOT EXISTS (SELECT 1 FROM periods p WHERE p.ledger_id = c.ledger_id AND p.p_category = c.category
                  AND p.p_begin <= year(c.txn_date) AND year(c.txn_date) <= p.p_end)"""

REGROUP_LEDGER_SQL = "WITH " + CURRENT_ROWS_CTE + f""",
active AS ({ACTIVE_CATEGORIES_SQL})
SELECT c.ledger_id, trans_id, line_no, txn_date, source, transaction_type, financial_type, party, amount,
       a.group_name, c.category, analyse_ind, ts_changed, batch_id
FROM current_rows c LEFT JOIN active a ON c.ledger_id = a.ledger_id AND c.category = a.category
WHERE c.txn_date >= DATE '{Y}-01-01' AND c.txn_date < DATE '{Y + 1}-01-01'"""

OVERLAPPING_CATEGORY_PERIODS_SQL = f"""
WITH p AS (SELECT ledger_id, category, group_name, begin_year, {_END_SQL} AS e FROM category_periods
           WHERE begin_year IS NOT NULL)
SELECT DISTINCT a.ledger_id, a.category, a.group_name AS group_a, a.begin_year AS begin_a,
       b.group_name AS group_b, b.begin_year AS begin_b
FROM p a JOIN p b ON a.ledger_id = b.ledger_id AND a.category = b.category
 AND (a.group_name < b.group_name OR (a.group_name = b.group_name AND a.begin_year < b.begin_year))
 AND a.begin_year <= b.e AND b.begin_year <= a.e
WHERE a.e IS NOT NULL AND b.e IS NOT NULL"""

REMOVE_CATEGORIES_SQL = """
SELECT * FROM category_periods
WHERE NOT (starts_with(category, 'Diversen') AND ends_with(category, 'potje'))"""

_KEY_MATCH = " AND ".join(f"x.{c} IS NOT DISTINCT FROM y.{c}" for c in CATEGORY_KEY)


def _overlap_sql(new: str, others: str, new_end: str) -> str:
    """New periods overlapping another period of the same ledger and category name."""
    return f"""SELECT 1 FROM {new} n JOIN (SELECT *, {_END_SQL} AS e FROM {others}) o
        ON n.ledger_id = o.ledger_id AND n.category = o.category
       AND NOT (n.group_name = o.group_name AND n.begin_year = o.begin_year)
       AND o.begin_year IS NOT NULL AND o.e IS NOT NULL AND n.begin_year <= o.e AND o.begin_year <= {new_end}"""


ADD_CATEGORIES_SQL = f"""
WITH new AS (
    SELECT DISTINCT ledger_id, '{DEFAULT_NEW_GROUP}' AS group_name, '{DEFAULT_NEW_CATEGORY}' AS category,
           {DEFAULT_NEW_BEGIN} AS begin_year, '' AS end_year
    FROM category_periods
),
bad AS (
    SELECT 1 FROM new WHERE group_name IS NULL OR category IS NULL OR begin_year IS NULL
    UNION ALL
    SELECT 1 FROM new n JOIN category_periods o USING (ledger_id, group_name, category, begin_year)
    UNION ALL
    {_overlap_sql("new", "category_periods", "9999")}
)
SELECT * FROM category_periods
UNION ALL
SELECT * FROM new WHERE NOT EXISTS (SELECT 1 FROM bad)"""

EDIT_CATEGORIES_SQL = f"""
WITH e AS (
    SELECT ledger_id, group_name, category, begin_year FROM category_periods
    WHERE category = 'Sport' AND trim(end_year) = '2022'
),
remaining AS (
    SELECT * FROM category_periods y
    WHERE NOT EXISTS (SELECT 1 FROM e x WHERE {_KEY_MATCH})
),
new AS (SELECT ledger_id, group_name, category, begin_year, '2021' AS end_year FROM e),
bad AS (
    SELECT 1 FROM new WHERE ledger_id IS NULL OR group_name IS NULL OR category IS NULL OR begin_year IS NULL
    UNION ALL
    SELECT 1 FROM new n JOIN remaining r USING (ledger_id, group_name, category, begin_year)
    UNION ALL
    SELECT 1 FROM new GROUP BY ledger_id, group_name, category, begin_year HAVING count(*) > 1
    UNION ALL
    {_overlap_sql("new", "remaining", "2021")}
    UNION ALL
    {_overlap_sql("new", "new", "2021")}
)
SELECT * FROM remaining WHERE NOT EXISTS (SELECT 1 FROM bad)
UNION ALL
SELECT * FROM new WHERE NOT EXISTS (SELECT 1 FROM bad)
UNION ALL
SELECT * FROM category_periods WHERE EXISTS (SELECT 1 FROM bad)"""
