"""Reading bank and budget CSV files written by the test."""

from __future__ import annotations

import os
from decimal import Decimal

from grootboek.operators.budget import import_budget_files
from grootboek.schemas import BUDGET
from grootboek.sources import banks

# Made-up Rabobank export (Latin-1, header, doubled quotes inside a field).
RABO = (
    '"IBAN/BBAN","Munt","Volgnr","Datum","Rentedatum","Bedrag","Saldo na trn","Tegenrekening IBAN/BBAN",'
    '"Naam tegenpartij","Code","Omschrijving-1","Omschrijving-2","Omschrijving-3"\n'
    '"NL00XBNK0000000001","EUR","1","2024-01-26","2024-01-26","-12,50","+0,00","","Café ""Noord""","bc",'
    '"  pin   1234","",""\n'
    '"NL00XBNK0000000001","EUR","2","2024-01-27","2024-01-27","+3000,00","+0,00","","Werk BV","sb",'
    '"Salaris januari 2024 periode 1","",""\n'
)
# Made-up headerless ASN export.
ASN = "05-02-2024,NL00XBNK0000000002,,Bakker Bol,,,,EUR,1.00,EUR,-4.20,05-02-2024,05-02-2024,1,BEA,1,,'pin 1234 centrum noord'\n"
# Made-up budget file with an extra column.
BUDGET_FILE = "GROUP,CATEGORY,YEAR_MONTH,BUDGET,NOTE\nWoonlasten,Huur,2024-01,1000.00,x\nAankopen,Kleding,2024-01,300,\n"


def test_read_and_normalise_bank_files(spark, scratch_dir):
    rabo = os.path.join(scratch_dir, "export.csv")
    with open(rabo, "w", encoding="latin-1") as f:
        f.write(RABO)
    asn = os.path.join(scratch_dir, "asn.csv")
    with open(asn, "w", encoding="utf-8") as f:
        f.write(ASN)
    rows = banks.normalise_rabobank(banks.read_rabobank_csv(spark, [rabo], "l")).rows.orderBy("row_no").collect()
    assert [(r.row_no, r.party, r.amount, r.financial_type) for r in rows] == [
        (0, 'Café "Noord" - pin 1234', Decimal("12.50"), "debet"),
        (1, "Werk BV - Salaris januari 2024", Decimal("3000.00"), "credit"),
    ]
    assert rows[0].file_name == "export.csv" and rows[0].ledger_id == "l"
    asn_rows = banks.normalise_asn(banks.read_asn_csv(spark, [asn], "l")).rows.collect()
    assert [(r.party, r.amount) for r in asn_rows] == [("Bakker Bol - pin 1234 centrum", Decimal("4.20"))]


def test_read_budget_file_and_import(spark, scratch_dir):
    path = os.path.join(scratch_dir, "budget2024.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(BUDGET_FILE)
    uploads = banks.read_budget_csv(spark, [path], "l")
    result = import_budget_files(uploads, spark.createDataFrame([], BUDGET))
    got = sorted((r.category, r.budget, r.source_file) for r in result.accepted.collect())
    assert got == [("Huur", Decimal("1000.00"), "budget2024.csv"), ("Kleding", Decimal("300.00"), "budget2024.csv")]
