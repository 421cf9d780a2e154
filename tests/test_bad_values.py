"""Single bad values are rejected or left null; they never stop a job or change other rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from grootboek.functions.numbers import parse_decimal_point, parse_printed_amount
from grootboek.operators.categories import add_categories
from grootboek.operators.reports import closed_months
from grootboek.sources.banks import normalise_asn, normalise_rabobank
from grootboek.sources.store import append_batch, read_log
from grootboek.schemas import LEDGER


def test_amounts_too_large_for_money_are_null(spark):
    big = "9" * 20
    row = spark.range(1).select(
        parse_decimal_point(F.lit(big)), parse_printed_amount(F.lit(big))
    ).first()
    assert list(row) == [None, None]


def test_an_oversized_export_amount_is_a_reject(spark):
    # Made-up export rows, one of each bank with an amount that no ledger row can hold.
    big = "9" * 20
    rabobank = spark.createDataFrame(
        [("l", "f", k, "2026-01-05", amount, "bc", "Winkel", "Pas 1") for k, amount in enumerate(["-4,20", f"+{big},10"])],
        "ledger_id string, file_name string, row_no int, datum string, bedrag string, code string, "
        "naam_tegenpartij string, omschrijving_1 string",
    )
    asn = spark.createDataFrame(
        [("l", "f", k, "05-01-2026", "Winkel", amount, "BEA", "'Pas 1'") for k, amount in enumerate(["-4.20", big])],
        "ledger_id string, file_name string, row_no int, col_00 string, col_03 string, col_10 string, col_14 string, col_17 string",
    )
    for found in (normalise_rabobank(rabobank), normalise_asn(asn)):
        assert [r["amount"] for r in found.rows.collect()] == [Decimal("4.20")]
        assert [(r["row_no"], r["reason"]) for r in found.rejects.collect()] == [(1, "bad amount")]


def test_unreadable_end_year_rejects_the_change(spark):
    schema = "ledger_id string, group_name string, category string, begin_year int, end_year string"
    periods = spark.createDataFrame([("l", "Wonen", "Huur", 2020, "")], schema)
    change = add_categories(periods, spark.createDataFrame([("l", "Wonen", "Gas", 2020, "20x3")], schema))
    assert not change.accepted
    assert [r["reason"] for r in change.rejections.collect()] == ["unreadable end year"]
    assert change.table.count() == 1


def test_closed_months_leave_out_actuals_of_the_open_month(spark):
    analysis = spark.createDataFrame(
        [("l", f"t{m}", 0, dt.date(2026, m, 3), "Wonen", "Huur", "Uitgaven", Decimal("1.00")) for m in (3, 4, 5)],
        "ledger_id string, trans_id string, line_no int, txn_date date, group_name string, category string, "
        "income_ind string, net_amount decimal(18,2)",
    )
    budget = spark.createDataFrame(
        [], "ledger_id string, month_start date, group_name string, category string, income_ind string, budget decimal(18,2)"
    )
    rows = closed_months(analysis, budget, dt.date(2026, 4, 15)).collect()
    assert [r["trans_id"] for r in rows] == ["t3"]


def test_replaying_a_batch_with_nothing_left_removes_its_rows(spark, scratch_dir):
    row = (
        "l", "a", 0, dt.date(2026, 1, 5), "Rabobank", "bc", "debet", "Winkel", Decimal("10.00"), "Boodschappen",
        "Supermarkt", 1, dt.datetime(2026, 2, 1), "b:1",
    )
    rows = spark.createDataFrame([row], LEDGER)
    append_batch(rows, scratch_dir, "b:1")
    append_batch(rows, scratch_dir, "b:2")
    assert sorted(r["batch_id"] for r in read_log(spark, scratch_dir).collect()) == ["b:1", "b:2"]
    append_batch(rows.limit(0), scratch_dir, "b:1")
    assert [r["batch_id"] for r in read_log(spark, scratch_dir).collect()] == ["b:2"]
