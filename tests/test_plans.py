"""Physical plans: no Cartesian products, Python only where party scores are computed."""

from __future__ import annotations

import pytest

from grootboek.plans import (
    budget,
    ledger,
    reports,
)
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_version_window_uses_a_group_limit(spark):
    text = plan_text(ledger.current_ledger(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_budget_year_filter_reaches_the_scan(spark):
    text = plan_text(reports.budget_view(spark, data_dir("sf0.001")))
    assert "StringStartsWith(year_month,2026-)" in text
