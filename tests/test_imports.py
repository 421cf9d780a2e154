"""Raw bank files: columns by name, repeats of stored payments, the right year's history."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
from decimal import Decimal

import pytest
from grootboek.operators import imports as I
from grootboek.plans import imports as P
from grootboek.plans.reports import current
from grootboek.sources import banks, tables
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

# Made-up export files: reordered and extra columns, a quoted line break, a blank line, a missing column.
FILES = [
    ("l", "Rabobank", "a.csv", 'Bedrag,Extra,Datum,Code,Omschrijving-1,Naam tegenpartij\r\n'
     '"-1,50",x,2026-01-02,bc,"pin ""1""\nnoord",Bakker\r\n\r\n"kapot",x,2026-01-03,bc,,Bakker\r\n'),
    ("l", "Rabobank", "b.csv", 'Datum,Naam tegenpartij,Code,Omschrijving-1,Bedrag,Bedrag\n2026-01-04,Werk,sb,,"+9,00","1,00"\n'),
    ("l", "Rabobank", "c.csv", 'Datum,Bedrag,Code,Omschrijving-1\n2026-01-04,"1,00",bc,\n'),
    ("l", "Rabobank", "empty.csv", ""),
    ("l", "ASN Bank", "a.csv", "05-01-2026,,,Winkel,,,,EUR,,EUR,-4.20,,,1,BEA\n"),
    ("l", "Other", "d.csv", "x"),
]


def test_columns_are_found_per_file(spark):
    files = spark.createDataFrame(FILES, "ledger_id string, bank string, file_name string, content string")
    got = banks.import_bank_files(files)
    rows = sorted((r.bank, r.file_name, r.row_no, r.party, r.amount) for r in got.rows.collect())
    assert rows == [
        ("ASN Bank", "a.csv", 0, "Winkel", Decimal("4.20")),
        ("Rabobank", "a.csv", 0, 'Bakker - pin "1" noord', Decimal("1.50")),
        ("Rabobank", "b.csv", 0, "Werk", Decimal("9.00")),
    ]
    assert [(r.file_name, r.row_no, r.reason) for r in got.rejects.collect()] == [("a.csv", 1, "bad amount")]
    rejected = {r.file_name: r.reason for r in got.rejected_files.collect()}
    assert rejected.keys() == {"c.csv", "empty.csv", "d.csv"}
    assert rejected["c.csv"] == "no column Naam tegenpartij" and rejected["d.csv"] == "unknown bank"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_record_is_accepted_or_rejected(spark, folder, scratch_dir):
    d = data_dir(folder)
    P.write_imported_files(spark, d, scratch_dir)
    rows, rejects, files = (spark.read.parquet(os.path.join(scratch_dir, n)) for n in ("rows", "rejects", "rejected_files"))
    bad = {(r.ledger_id, r.bank, r.file_name) for r in files.collect()}
    expected = 0
    for f in tables.bank_files(spark, d).collect():
        if (f.ledger_id, f.bank, f.file_name) not in bad:
            expected += sum(1 for r in csv.reader(io.StringIO(f.content, newline="")) if r) - (f.bank == "Rabobank")
    assert rows.count() + rejects.count() == expected > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repeated_payments_match_sql(spark, folder):
    d = data_dir(folder)
    con = duck(d)
    con.register("new_rows", P.import_bank_files(spark, d).toArrow())
    n = assert_same_rows(P.duplicate_imports(spark, d), con, P.DUPLICATE_IMPORTS_SQL, "duplicate_imports")
    unseen = P.unseen_payments(spark, d)
    assert n > 0 and n + unseen.count() == P.import_bank_files(spark, d).count()
    assert unseen.select("ledger_id", "trans_id").distinct().count() == unseen.count()


def test_only_payments_like_new_ones_are_added_up(spark, monkeypatch):
    day, other = dt.date(2026, 1, 2), dt.date(2026, 1, 3)
    line = "ledger_id string, txn_date date, party string, financial_type string, amount decimal(18,2)"
    lines = [("l", day, "Bakker", "debet", Decimal(k), "t") for k in (1, 2)]  # one payment of 3, split
    lines += [("l", other, "Bakker", "debet", Decimal(3), "u"), ("m", day, "Bakker", "debet", Decimal(3), "v")]
    current = spark.createDataFrame(lines, f"{line}, trans_id string")
    new = [("l", day, "Bakker", "debet", Decimal(k), "ASN Bank", "a.csv", k) for k in (1, 3)]
    new_rows = spark.createDataFrame(new, f"{line}, bank string, file_name string, row_no int")
    add_up, seen = I.stored_payments, []

    def counted(rows):
        seen.append(rows.count())
        return add_up(rows)

    monkeypatch.setattr(I, "stored_payments", counted)
    assert {r.row_no: r.repeats for r in I.mark_repeats(new_rows, current).collect()} == {1: None, 3: "ledger"}
    assert seen == [2]
