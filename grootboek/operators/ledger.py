"""The versioned transaction ledger: version resolution and ledger views.

The log is append-only. Every write stores whole transactions (all their
lines) under one ``(ts_changed, batch_id)``; the newest such pair per
``(ledger_id, trans_id)`` is the current version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grootboek.config import PAGE_SIZE
from grootboek.schemas import LEDGER, change_time, conform

TXN_KEY = ["ledger_id", "trans_id"]
PAGE_COLUMNS = [
    "ledger_id",
    "position",
    "trans_id",
    "line_no",
    "txn_date",
    "party",
    "amount",
    "financial_type",
    "category",
    "group_name",
]


def current_ledger(log: DataFrame) -> DataFrame:
    """Current version of every transaction, with all its lines.

    ``rank`` (not ``row_number``) keeps every line and every stored copy of
    the newest version. The window is partitioned by (ledger_id, trans_id),
    which spreads even a very large ledger over all tasks, and Catalyst turns
    the ``rank == 1`` filter into a group limit before the shuffle.
    """
    w = Window.partitionBy(*TXN_KEY).orderBy(F.col("ts_changed").desc(), F.col("batch_id").desc())
    return log.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def year_range(year: int) -> tuple[dt.date, dt.date]:
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def in_year(year: int, date_col: str = "txn_date") -> Column:
    """Half-open date range of one calendar year, a form Parquet can prune on."""
    start, end = year_range(year)
    return (F.col(date_col) >= F.lit(start)) & (F.col(date_col) < F.lit(end))


def year_slice(current: DataFrame, year: int, date_col: str = "txn_date") -> DataFrame:
    """Rows of one calendar year. Apply it after version resolution: a revision
    can move a transaction into or out of the year."""
    return current.filter(in_year(year, date_col))


def duplicate_transactions(
    current: DataFrame,
    keys: tuple[str, ...] = ("ledger_id", "trans_id", "line_no", "txn_date", "party", "amount"),
) -> DataFrame:
    """Surplus rows repeating the same key: ``n - 1`` rows per group of ``n``,
    numbered ``occurrence`` 2..n. Grouping treats nulls as equal. Nothing is
    removed from the ledger.

    Aggregating to one count per key first keeps the shuffle small; the
    surplus rows are then regenerated with ``sequence``.
    """
    counted = current.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return counted.select(
        *keys, F.explode(F.sequence(F.lit(2), F.col("_n").cast("int"))).alias("occurrence")
    )


def duplicate_payments_across_ids(current: DataFrame) -> DataFrame:
    """Payments stored more than once: same ledger, date, party, direction and
    amount. Lists legitimate repeats too; removes nothing."""
    keys = ["ledger_id", "txn_date", "party", "financial_type", "amount"]
    return (
        current.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("trans_id").alias("n_ids"))
        .filter(F.col("n_rows") >= 2)
    )


def ledger_page(
    current: DataFrame,
    page: int = 0,
    page_size: int = PAGE_SIZE,
    sort_by: str = "txn_date",
    descending: bool = True,
) -> DataFrame:
    """One page of each ledger's rows in the order of a chosen column (newest
    first by default), then by id and line; rows without a value come last.

    Only ``page_size * (page + 1)`` rows per ledger can reach the final
    window: Catalyst inserts a per-partition group limit before the shuffle,
    so a ledger with millions of rows never lands whole in one task.
    """
    w = Window.partitionBy("ledger_id").orderBy(
        F.col(sort_by).desc_nulls_last() if descending else F.col(sort_by).asc_nulls_last(),
        F.col("trans_id").asc(),
        F.col("line_no").asc(),
    )
    first = page * page_size + 1
    last = first + page_size - 1
    numbered = current.withColumn("position", F.row_number().over(w).cast("int"))
    return numbered.filter(F.col("position") <= last).filter(F.col("position") >= first).select(*PAGE_COLUMNS)


def search_ledger(
    current: DataFrame,
    text: str | None = None,
    min_amount=None,
    max_amount=None,
    category: str | None = None,
) -> DataFrame:
    """Rows whose party contains ``text`` (case-sensitive), whose amount lies in
    [min_amount, max_amount] and, when given, whose category equals
    ``category``. A null value never satisfies its condition."""
    cond = F.lit(True)
    if text is not None:
        cond = cond & F.coalesce(F.col("party").contains(F.lit(text)), F.lit(False))
    if min_amount is not None:
        cond = cond & F.coalesce(F.col("amount") >= F.lit(min_amount), F.lit(False))
    if max_amount is not None:
        cond = cond & F.coalesce(F.col("amount") <= F.lit(max_amount), F.lit(False))
    if category is not None:
        cond = cond & F.coalesce(F.col("category") == F.lit(category), F.lit(False))
    return current.filter(cond)


def category_frequency(current: DataFrame) -> DataFrame:
    """Rows per (ledger, category); a null category forms its own row."""
    return current.groupBy("ledger_id", "category").agg(F.count(F.lit(1)).alias("n_rows"))


def uncategorised_rows(current: DataFrame) -> DataFrame:
    """Rows with no category at all (not the default category, not '')."""
    return current.filter(F.col("category").isNull())


def stamp_batch(rows: DataFrame, ts, batch_id: str) -> DataFrame:
    """Ledger rows of one write: every row gets the same change time and the
    batch id, in the ledger's column order."""
    stamped = rows.withColumn("ts_changed", change_time(ts)).withColumn("batch_id", F.lit(batch_id))
    return conform(stamped, LEDGER)


def append_versions(log: DataFrame, rows: DataFrame, ts, batch_id: str) -> DataFrame:
    """The log after writing ``rows`` as batch ``batch_id``: rows of other
    batches unchanged, any earlier copy of this batch replaced. Identical
    batch rows stay separate."""
    others = log.filter(~F.col("batch_id").eqNullSafe(F.lit(batch_id)))
    return others.unionByName(stamp_batch(rows, ts, batch_id))
