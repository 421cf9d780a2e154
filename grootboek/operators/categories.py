"""Year-scoped category periods (a type-2 dimension) and their use on the ledger.

A period says that ``category`` belongs to ``group_name`` from ``begin_year``
through ``end_year`` inclusive; an open end is stored as null, '' or 'None'.
Every join here is an equi-join on (ledger_id, category) with the year test
as a residual condition, so Spark can hash-partition (or, for a small
dimension, broadcast) and never compares rows across ledgers or categories.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grootboek.config import UNCATEGORISED
from grootboek.functions.periods import end_year_int, valid_in
from grootboek.schemas import CATEGORY_KEY, CATEGORY_PERIOD_COLUMNS


def read_categories(periods: DataFrame) -> DataFrame:
    """Periods with the end year as an int (open ends become 9999), ordered
    by ledger, group, category and begin year."""
    return periods.select(
        "ledger_id", "group_name", "category", "begin_year", end_year_int().alias("end_year")
    ).orderBy(
        F.col("ledger_id").asc_nulls_first(),
        F.col("group_name").asc_nulls_first(),
        F.col("category").asc_nulls_first(),
        F.col("begin_year").asc_nulls_first(),
    )


def active_categories(periods: DataFrame, year: int) -> DataFrame:
    """Distinct (ledger, group, category) with a period valid in ``year``."""
    return (
        periods.filter(valid_in(year))
        .select("ledger_id", "group_name", "category")
        .distinct()
    )


def _period_bounds(periods: DataFrame) -> DataFrame:
    return periods.select(
        "ledger_id",
        F.col("category").alias("_p_category"),
        F.col("group_name").alias("_p_group"),
        F.col("begin_year").alias("_p_begin"),
        end_year_int().alias("_p_end"),
    )


def _period_match(rows: DataFrame, bounds: DataFrame):
    year = F.year(rows["txn_date"])
    return (
        (rows["ledger_id"] == bounds["ledger_id"])
        & (rows["category"] == bounds["_p_category"])
        & (bounds["_p_begin"] <= year)
        & (year <= bounds["_p_end"])
    )


def attach_valid_group(rows: DataFrame, periods: DataFrame) -> DataFrame:
    """Give each row the group its category had in the row's year.

    Uncategorised rows pass once with a null group. Other rows appear once per
    period valid in their year (overlapping periods repeat a row) and rows
    with no valid period, a null category included, are dropped.
    """
    cols = rows.columns
    uncategorised = rows.filter(F.col("category") == F.lit(UNCATEGORISED)).withColumn(
        "group_name", F.lit(None).cast("string")
    )
    others = rows.filter(F.col("category") != F.lit(UNCATEGORISED))
    bounds = _period_bounds(periods)
    matched = others.join(bounds, _period_match(others, bounds), "inner").select(
        *[bounds["_p_group"].alias("group_name") if c == "group_name" else others[c] for c in cols]
    )
    return uncategorised.select(*cols).unionByName(matched)


def invalid_categories(rows: DataFrame, periods: DataFrame) -> DataFrame:
    """Categorised rows whose category has no period valid in the row's year:
    the rows ``attach_valid_group`` would drop, null categories aside."""
    candidates = rows.filter(
        F.col("category").isNotNull() & (F.col("category") != F.lit(UNCATEGORISED))
    )
    bounds = _period_bounds(periods)
    return candidates.join(bounds, _period_match(candidates, bounds), "left_anti")


def regroup(rows: DataFrame, periods: DataFrame, year: int) -> DataFrame:
    """Replace the stored group with the category's group among the year's
    active categories: one row per matching group, a null group when none."""
    cols = rows.columns
    active = active_categories(periods, year).select(
        "ledger_id", F.col("category").alias("_a_category"), F.col("group_name").alias("_a_group")
    )
    cond = (rows["ledger_id"] == active["ledger_id"]) & (rows["category"] == active["_a_category"])
    joined = rows.join(active, cond, "left")
    return joined.select(
        *[active["_a_group"].alias("group_name") if c == "group_name" else rows[c] for c in cols]
    )


def overlapping_periods(periods: DataFrame) -> DataFrame:
    """Pairs of distinct periods of one (ledger, category) whose inclusive year
    ranges intersect; ``a`` is the member with the smaller (group, begin).

    A self-join on (ledger_id, category): each side holds the few periods of
    one category name, so the join is small per key and never a cross join.
    """
    usable = periods.select(
        "ledger_id", "category", "group_name", "begin_year", end_year_int().alias("end_year")
    ).filter(F.col("begin_year").isNotNull() & F.col("end_year").isNotNull())
    a = usable.alias("a")
    b = usable.alias("b")
    a_first = (F.col("a.group_name") < F.col("b.group_name")) | (
        (F.col("a.group_name") == F.col("b.group_name")) & (F.col("a.begin_year") < F.col("b.begin_year"))
    )
    cond = (
        (F.col("a.ledger_id") == F.col("b.ledger_id"))
        & (F.col("a.category") == F.col("b.category"))
        & a_first
        & (F.col("a.begin_year") <= F.col("b.end_year"))
        & (F.col("b.begin_year") <= F.col("a.end_year"))
    )
    return (
        a.join(b, cond, "inner")
        .select(
            F.col("a.ledger_id").alias("ledger_id"),
            F.col("a.category").alias("category"),
            F.col("a.group_name").alias("group_a"),
            F.col("a.begin_year").alias("begin_a"),
            F.col("b.group_name").alias("group_b"),
            F.col("b.begin_year").alias("begin_b"),
        )
        .distinct()
    )


@dataclass
class PeriodChange:
    """Outcome of a validated change to the periods: the resulting table and
    the rejected keys with their reasons (empty when accepted)."""

    table: DataFrame
    rejections: DataFrame
    accepted: bool


def open_end_text(end_year) -> F.Column:
    """End year as stored text: '' for an open period."""
    e = F.col(end_year) if isinstance(end_year, str) else end_year
    return F.when(e.isNull() | (e.cast("int") == 9999), F.lit("")).otherwise(e.cast("string"))


def _violations(base: DataFrame, new: DataFrame) -> DataFrame:
    """Keys of new periods that break the dimension's rules against ``base``
    (the periods they join) and each other, with a reason."""
    new_b = new.select(*CATEGORY_KEY, end_year_int().alias("_end"))
    nulls = new_b.filter(
        F.col("ledger_id").isNull()
        | F.col("group_name").isNull()
        | F.col("category").isNull()
        | F.col("begin_year").isNull()
    ).select(*CATEGORY_KEY, F.lit("null name or begin year").alias("reason"))
    text = F.trim(F.col("end_year").cast("string"))
    unreadable = new.filter((text != "") & end_year_int().isNull()).select(
        *CATEGORY_KEY, F.lit("unreadable end year").alias("reason")
    )
    tagged = base.select(*CATEGORY_KEY, end_year_int().alias("_end"), F.lit(False).alias("_new")).unionByName(
        new_b.withColumn("_new", F.lit(True))
    )
    repeated = (
        tagged.groupBy(*CATEGORY_KEY)
        .agg(F.count(F.lit(1)).alias("_n"), F.max(F.col("_new").cast("int")).alias("_has_new"))
        .filter((F.col("_n") > 1) & (F.col("_has_new") == 1))
        .select(*CATEGORY_KEY, F.lit("repeated key").alias("reason"))
    )
    n = tagged.filter(F.col("_new")).alias("n")
    o = tagged.filter(F.col("begin_year").isNotNull() & F.col("_end").isNotNull()).alias("o")
    same = ~(
        F.col("n.group_name").eqNullSafe(F.col("o.group_name"))
        & F.col("n.begin_year").eqNullSafe(F.col("o.begin_year"))
    )
    cond = (
        (F.col("n.ledger_id") == F.col("o.ledger_id"))
        & (F.col("n.category") == F.col("o.category"))
        & same
        & (F.col("n.begin_year") <= F.col("o._end"))
        & (F.col("o.begin_year") <= F.col("n._end"))
    )
    overlap = n.join(o, cond, "left_semi").select(
        *[F.col(f"n.{c}").alias(c) for c in CATEGORY_KEY], F.lit("overlapping period").alias("reason")
    )
    return nulls.unionByName(unreadable).unionByName(repeated).unionByName(overlap)


def _apply_change(base: DataFrame, new: DataFrame, original: DataFrame, extra_rejections=None) -> PeriodChange:
    new_rows = new.select(
        *CATEGORY_KEY, open_end_text(end_year_int()).alias("end_year")
    ).select(*CATEGORY_PERIOD_COLUMNS)
    rejections = _violations(base, new)
    if extra_rejections is not None:
        rejections = rejections.unionByName(extra_rejections)
    rejections = rejections.cache()
    # One small action decides the whole change; the tables stay distributed.
    accepted = rejections.isEmpty()
    table = base.select(*CATEGORY_PERIOD_COLUMNS).unionByName(new_rows) if accepted else original
    return PeriodChange(table=table, rejections=rejections, accepted=accepted)


def add_categories(periods: DataFrame, new: DataFrame) -> PeriodChange:
    """Add periods; any null name or begin year, repeated key, or year overlap
    with a period of the same ledger and category name rejects the change."""
    return _apply_change(periods, new, periods)


def remove_categories(periods: DataFrame, keys: DataFrame) -> DataFrame:
    """Periods without the given keys; a null begin year matches a null one.
    Transactions and budget are not touched."""
    cond = [periods[c].eqNullSafe(keys[c]) for c in CATEGORY_KEY]
    return periods.join(keys.select(*CATEGORY_KEY), cond, "left_anti")


def edit_categories(periods: DataFrame, edits: DataFrame) -> PeriodChange:
    """Replace periods: ``edits`` has the old key as ``old_<column>`` and the
    new period as the period columns. All old keys are removed, then the new
    periods are added under the rules of ``add_categories``; any violation
    or unknown old key leaves the original periods."""
    old_keys = edits.select(*[F.col(f"old_{c}").alias(c) for c in CATEGORY_KEY])
    remaining = remove_categories(periods, old_keys)
    unknown = old_keys.join(
        periods.select(*CATEGORY_KEY),
        [old_keys[c].eqNullSafe(periods[c]) for c in CATEGORY_KEY],
        "left_anti",
    ).select(*CATEGORY_KEY, F.lit("unknown old key").alias("reason"))
    new = edits.select(*CATEGORY_PERIOD_COLUMNS)
    return _apply_change(remaining, new, periods, extra_rejections=unknown)
