"""Bank export normalisation: reference SQL, hand-made rows and id properties."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from grootboek.plans import banks as P
from grootboek.sources import banks
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

RABO_COLS = [
    "ledger_id", "file_name", "row_no", "datum", "bedrag", "naam_tegenpartij", "code", "omschrijving_1",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(P.normalise_rabobank, P.NORMALISE_RABOBANK_SQL), (P.normalise_asn, P.NORMALISE_ASN_SQL)],
    ids=["rabobank", "asn"],
)
def test_normalise_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert assert_same_rows(job(spark, d), duck(d), sql) > 0


def test_rabobank_rows(spark):
    # Made-up export rows for the test.
    rows = [
        ("l", "f", 0, "2024-01-25", "+3000,00", "Werk BV", "sb", "Salaris januari 2024 periode 1"),
        ("l", "f", 1, "2024-01-26", "-12,50", "Café Noord", "bc", "  pin   1234"),
        ("l", "f", 2, "2024-01-27", "-500,00", None, "tb", "Naar spaarrekening"),
        ("l", "f", 3, "2024-01-28", "+0,00", "Bank", "db", None),
        ("l", "f", 4, "2024-01-29", "-1.234,56", "Winkel", "bc", "Bad amount"),
        ("l", "f", 5, "29-01-2024", "-1,00", "Winkel", "bc", "Bad date"),
        ("l", "f", 6, "2024-2-3", "??", "Winkel", "bc", "Bad amount"),
    ]
    df = spark.createDataFrame(rows, RABO_COLS)
    out = banks.normalise_rabobank(df)
    got = {r.row_no: r for r in out.rows.collect()}
    assert got[0].party == "Werk BV - Salaris januari 2024" and got[0].financial_type == "credit"
    assert got[0].amount == Decimal("3000.00") and got[0].analyse_ind == 1
    assert got[1].party == "Café Noord - pin 1234" and got[1].amount == Decimal("12.50")
    assert got[2].party == "Naar spaarrekening" and got[2].analyse_ind == 0
    assert got[3].party == "Bank" and got[3].financial_type == "debet"
    assert got[0].txn_date == dt.date(2024, 1, 25)
    rejects = {r.row_no: r.reason for r in out.rejects.collect()}
    assert rejects == {4: "bad amount", 5: "bad date", 6: "bad amount"}


def test_asn_rows(spark):
    # Made-up export rows for the test.
    cols = ["ledger_id", "file_name", "row_no"] + [f"col_{i:02d}" for i in range(18)]
    base = [None] * 18
    r1 = list(base)
    r1[0], r1[3], r1[10], r1[14], r1[17] = "05-02-2024", "Bakker Bol", "-4.20", "BEA", "'pin 1234 centrum noord'"
    r2 = list(base)
    r2[0], r2[10], r2[14], r2[17] = "06-02-2024", "100.00", "NGM", "'Van spaarrekening'"
    r3 = list(base)
    r3[0], r3[3], r3[10], r3[14] = "7-2-2024", "- Kiosk -", "-1,00", "BEA"
    schema = ", ".join(f"{c} int" if c == "row_no" else f"{c} string" for c in cols)
    df = spark.createDataFrame([("l", "f", i, *r) for i, r in enumerate([r1, r2, r3])], schema)
    out = banks.normalise_asn(df)
    got = {r.row_no: r for r in out.rows.collect()}
    assert got[0].party == "Bakker Bol - pin 1234 centrum" and got[0].amount == Decimal("4.20")
    assert got[1].party == "Van spaarrekening" and got[1].analyse_ind == 0
    assert got[1].financial_type == "credit"
    assert [r.reason for r in out.rejects.collect()] == ["bad amount"]


def test_stamp_new_ids_are_unique_and_stable(spark):
    d = data_dir("sf0.01")
    first = P.stamp_new(spark, d)
    again = P.stamp_new(spark, d)
    n = first.count()
    assert first.select("trans_id").distinct().count() == n
    assert first.select("ledger_id", "file_name", "row_no", "source", "trans_id").exceptAll(
        again.select("ledger_id", "file_name", "row_no", "source", "trans_id")
    ).isEmpty()
    row = first.first()
    assert row.line_no == 0 and row.category == "Niet-gecategoriseerd" and row.group_name is None


def test_identical_rows_get_different_ids(spark):
    # Two made-up identical payments on one day in one file.
    rows = [("l", "f", i, "2024-01-26", "-12,50", "Café", "bc", "pin") for i in range(2)]
    stamped = banks.stamp_new(banks.normalise_rabobank(spark.createDataFrame(rows, RABO_COLS)).rows, "Rabobank")
    assert stamped.select(F.countDistinct("trans_id")).first()[0] == 2
