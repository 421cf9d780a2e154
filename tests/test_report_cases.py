"""Worked report cases on a small made-up ledger and budget."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from grootboek.plans import reports as P
from grootboek.schemas import BUDGET, LEDGER

TS = dt.datetime(2024, 3, 1)
# Made-up current ledger: (id, date, direction, amount, group, category, counted).
ROWS = [
    ("t1", dt.date(2024, 1, 25), "credit", "3000.00", "Inkomsten", "Salaris", 1),
    ("t2", dt.date(2024, 1, 1), "debet", "1000.00", "Woonlasten", "Huur", 1),
    ("t3", dt.date(2024, 1, 10), "debet", "250.00", "Aankopen", "Kleding", 1),
    ("t4", dt.date(2024, 1, 12), "credit", "50.00", "Aankopen", "Kleding", 1),
    ("t5", dt.date(2024, 1, 15), "debet", "500.00", None, "Niet-gecategoriseerd", 0),
    ("t6", dt.date(2024, 2, 1), "debet", "1000.00", "Woonlasten", "Huur", 1),
    ("t7", dt.date(2024, 2, 5), "debet", "40.00", None, "Niet-gecategoriseerd", 1),
    ("t8", dt.date(2024, 2, 10), "debet", "100.00", "Inkomsten", "Salaris", 1),
    ("t9", dt.date(2024, 2, 14), "debet", "30.00", "Overig", "Sport", 1),
    ("t10", dt.date(2024, 2, 29), "debet", "80.00", "Aankopen", "Kleding", 1),
]
BUDGET_ROWS = [("Inkomsten", "Salaris", "2900.00"), ("Woonlasten", "Huur", "1000.00"),
               ("Aankopen", "Kleding", "300.00"), ("Giften", "Donaties", "10.00")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    log = spark.createDataFrame(
        [("l", t, 0, d, "Rabobank", "bc", ft, f"party {t}", Decimal(a), g, c, ind, TS, "b1")
         for t, d, ft, a, g, c, ind in ROWS],
        LEDGER,
    )
    budget = spark.createDataFrame(
        [("l", g, c, f"2024-{m:02d}", Decimal(b), "budget2024.csv") for m in (1, 2, 3) for g, c, b in BUDGET_ROWS],
        BUDGET,
    )
    log.write.parquet(str(root / "ledger_log.parquet"))
    budget.write.parquet(str(root / "budget_lines.parquet"))
    return str(root)


def test_budget_vs_actual_ytd(spark, folder):
    rows = P.budget_vs_actual_ytd(spark, folder, 2024).orderBy("position").collect()
    got = [(r.category, r.budget, r.actual, r.delta, r.ratio, r.status) for r in rows]
    d = Decimal
    assert got == [
        ("Huur", d("2000.00"), d("2000.00"), d("0.00"), 1.0, "on"),
        ("Kleding", d("600.00"), d("200.00"), d("400.00"), 0.33, "under"),
        ("Niet-gecategoriseerd", d("0.00"), d("40.00"), d("-40.00"), None, "over"),
        ("Sport", d("0.00"), d("30.00"), d("-30.00"), None, "over"),
        ("Donaties", d("20.00"), d("0.00"), d("20.00"), 0.0, "under"),
        ("Total", d("2620.00"), d("2270.00"), d("350.00"), 0.87, "under"),
    ]


def test_budget_vs_actual_total_row(spark, folder):
    total = P.budget_vs_actual_total(spark, folder, 2024).filter("is_total").first()
    assert (total.budget, total.actual, total.delta, total.ratio) == (
        Decimal("3930.00"), Decimal("2350.00"), Decimal("1580.00"), 0.6,
    )


def test_monthly_and_group_totals(spark, folder):
    monthly = {(r.side, r.year_month, r.income_ind): r.total for r in P.monthly_totals(spark, folder, 2024).collect()}
    assert monthly[("actual", "2024-01", "Inkomsten")] == Decimal("3000.00")
    assert monthly[("actual", "2024-01", "Uitgaven")] == Decimal("1200.00")
    assert monthly[("actual", "2024-02", "Inkomsten")] == Decimal("-100.00")
    assert monthly[("actual", "2024-02", "Uitgaven")] == Decimal("1150.00")
    groups = {r.group_name: r.total for r in P.group_totals(spark, folder, 2024).collect() if r.side == "actual"}
    assert groups == {"Woonlasten": Decimal("2000.00"), "Aankopen": Decimal("280.00"), "Overig": Decimal("30.00")}


def test_pivot_and_shares(spark, folder):
    pivot = P.category_month_pivot(spark, folder, 2024, "Aankopen").filter("side = 'actual'").collect()
    kleding = next(r for r in pivot if r.category == "Kleding")
    total = next(r for r in pivot if r.is_total)
    assert (kleding.m01, kleding.m02, kleding.m03, kleding.total) == (
        Decimal("200.00"), Decimal("80.00"), Decimal("0.00"), Decimal("280.00"),
    )
    assert total.total == Decimal("280.00")
    shares = {(r.year_month, r.group_name): round(r.share, 4) for r in P.expense_share(spark, folder, 2024).collect()}
    assert shares == {
        ("2024-01", "Woonlasten"): 0.8333, ("2024-01", "Aankopen"): 0.1667,
        ("2024-02", "Woonlasten"): 0.9009, ("2024-02", "Aankopen"): 0.0721, ("2024-02", "Overig"): 0.027,
    }


def test_variances(spark, folder):
    monthly = {(r.year_month, r.income_ind): r.delta for r in P.monthly_variance(spark, folder, 2024).collect()}
    assert monthly == {
        ("2024-01", "Inkomsten"): Decimal("100.00"), ("2024-01", "Uitgaven"): Decimal("110.00"),
        ("2024-02", "Inkomsten"): Decimal("-3000.00"), ("2024-02", "Uitgaven"): Decimal("160.00"),
    }
    groups = {r.group_name: (r.delta, r.favourable) for r in P.group_variance(spark, folder, 2024).collect()}
    assert groups == {
        "Woonlasten": (Decimal("0.00"), False), "Aankopen": (Decimal("320.00"), True),
        "Giften": (Decimal("20.00"), True),
    }


def test_empty_selection_still_has_a_total(spark, folder):
    rows = P.budget_vs_actual_ytd(spark, folder, 1999).collect()
    assert [(r.category, r.budget, r.actual, r.status) for r in rows] == [
        ("Total", Decimal("0.00"), Decimal("0.00"), "on")
    ]


def test_ratio_rounds_half_even(spark):
    df = spark.createDataFrame(
        [(Decimal("1.25"), Decimal("10.00")), (Decimal("71.00"), Decimal("200.00")), (Decimal("1.00"), Decimal("0"))],
        "a decimal(38,2), b decimal(38,2)",
    )
    from grootboek.functions.numbers import ratio_2dp

    assert [r.r for r in df.select(ratio_2dp("a", "b").alias("r")).collect()] == [0.12, 0.36, None]


def test_month_end_variant_counts_the_last_day(spark, folder):
    rows = {r.category: r.actual for r in P.budget_vs_actual_ytd(spark, folder, 2024, include_month_end=True).collect()}
    assert rows["Kleding"] == Decimal("280.00") and rows["Total"] == Decimal("2350.00")
