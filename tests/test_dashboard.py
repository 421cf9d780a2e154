"""The one-run dashboard refresh equals the individual report jobs."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from grootboek.plans import dashboard as D
from grootboek.plans import reports as P
from grootboek.plans.categories import invalid_categories
from grootboek.sources import store, tables
from tests.compare import normalise
from tests.conftest import data_dir

JOBS = {
    "monthly_totals": P.monthly_totals,
    "group_totals": P.group_totals,
    "monthly_variance": P.monthly_variance,
    "group_variance": P.group_variance,
    "expense_share": P.expense_share,
    "budget_vs_actual_ytd": P.budget_vs_actual_ytd,
    "budget_vs_actual_total": P.budget_vs_actual_total,
    "gross_category_totals": P.gross_category_totals,
    "available_groups": P.available_groups,
}


@pytest.fixture(scope="module")
def dash(spark):
    d = data_dir("sf0.01")
    return D.build_dashboard(tables.ledger_log(spark, d), tables.budget_lines(spark, d), tables.category_periods(spark, d))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_dashboard_table_equals_report(spark, dash, name):
    ours = dash.tables[name]
    alone = JOBS[name](spark, data_dir("sf0.01"))
    assert ours.columns == alone.columns
    assert normalise(ours.collect()) == normalise(alone.collect())


def test_refresh_writes_snapshots(spark, scratch_dir):
    out = os.path.join(scratch_dir, "dashboard")
    written = D.refresh_dashboard(spark, data_dir("sf0.001"), out)
    assert set(written) == {*JOBS, "category_months", "invalid_categories"}
    back = store.read_snapshot(spark, os.path.join(out, "budget_vs_actual_ytd"))
    assert back.count() == P.budget_vs_actual_ytd(spark, data_dir("sf0.001")).count()


def test_category_months_hold_the_table_of_each_group(spark, dash):
    alone = P.category_month_pivot(spark, data_dir("sf0.01"))
    ours = dash.tables["category_months"].filter(F.col("group_name") == P.DEFAULT_PIVOT_GROUP).select(*alone.columns)
    assert normalise(ours.collect()) == normalise(alone.collect())


def test_invalid_categories_are_counted(spark, dash):
    rows = invalid_categories(spark, data_dir("sf0.01")).filter(F.year("txn_date") == P.DEFAULT_YEAR)
    expected = Counter((r.ledger_id, r.category) for r in rows.collect())
    assert expected
    assert {(r.ledger_id, r.category): r.n_rows for r in dash.tables["invalid_categories"].collect()} == expected


def test_long_table_holds_every_measure(dash):
    long = dash.long()
    assert long.filter(F.col("report") == "available_groups").count() == dash.tables["available_groups"].count()
    report = dash.tables["budget_vs_actual_ytd"]
    rows = defaultdict(dict)
    for r in long.filter(F.col("report") == "budget_vs_actual_ytd").collect():
        found = [x for x in (r.value, r.fraction, r.label) if x is not None]
        rows[r.ledger_id, r.category, r.is_total][r.measure] = found[0] if found else None
    expected = {(r.ledger_id, r.category, r.is_total): {k: v for k, v in r.asDict().items() if k not in D.KEYS} for r in report.collect()}
    assert rows == expected
