"""Reports against their reference SQL, on two sizes and on the odd tables."""

from __future__ import annotations

import pytest

from grootboek.plans import reports as P
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

CASES = {
    "analysis_view": (P.analysis_view, P.ANALYSIS_VIEW_SQL),
    "budget_view": (P.budget_view, P.BUDGET_VIEW_SQL),
    "ytd_cutoff": (P.ytd_cutoff, P.YTD_CUTOFF_SQL),
    "closed_months": (P.closed_months, P.CLOSED_MONTHS_SQL),
    "monthly_totals": (P.monthly_totals, P.MONTHLY_TOTALS_SQL),
    "group_totals": (P.group_totals, P.GROUP_TOTALS_SQL),
    "monthly_variance": (P.monthly_variance, P.MONTHLY_VARIANCE_SQL),
    "variance_pivot": (P.variance_pivot, P.VARIANCE_PIVOT_SQL),
    "group_variance": (P.group_variance, P.GROUP_VARIANCE_SQL),
    "expense_share": (P.expense_share, P.EXPENSE_SHARE_SQL),
    "debit_share": (P.debit_share, P.DEBIT_SHARE_SQL),
    "available_groups": (P.available_groups, P.AVAILABLE_GROUPS_SQL),
    "budget_vs_actual_ytd": (P.budget_vs_actual_ytd, P.BUDGET_VS_ACTUAL_YTD_SQL),
    "budget_vs_actual_total": (P.budget_vs_actual_total, P.BUDGET_VS_ACTUAL_TOTAL_SQL),
    "gross_category_totals": (P.gross_category_totals, P.GROSS_CATEGORY_TOTALS_SQL),
    "category_month_pivot": (P.category_month_pivot, P.CATEGORY_MONTH_PIVOT_SQL),
    "gross_category_month_pivot": (P.gross_category_month_pivot, P.GROSS_CATEGORY_MONTH_PIVOT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    d = data_dir(folder)
    n = assert_same_rows(job(spark, d), duck(d), sql, name)
    assert n > 0
