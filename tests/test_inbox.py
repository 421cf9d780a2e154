"""Incremental import of bank export files: once per file, replay-safe, late files counted."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from grootboek.schemas import LEDGER
from grootboek.sources import store
from grootboek.streaming.inbox import ingest_inboxes

# Made-up Rabobank export with a header (Latin-1), one row with a bad amount.
RABO = (
    '"IBAN/BBAN","Munt","Volgnr","Datum","Rentedatum","Bedrag","Saldo na trn","Tegenrekening IBAN/BBAN",'
    '"Naam tegenpartij","Code","Omschrijving-1","Omschrijving-2","Omschrijving-3"\n'
    '"NL00XBNK0000000001","EUR","1","2026-02-20","2026-02-20","-4,20","+100,00","","Bakker Bol","bc","pin 1234 noord","",""\n'
    '"NL00XBNK0000000001","EUR","2","2026-02-21","2026-02-21","+3000,00","+3100,00","","Werk BV","sb","Salaris februari 2026","",""\n'
    '"NL00XBNK0000000001","EUR","3","2026-02-22","2026-02-22","-1.234,56","+0,00","","Winkel","bc","kapot","",""\n'
)
# Made-up headerless ASN export.
ASN = "23-02-2026,NL00XBNK0000000002,,Café Noord,,,,EUR,10.00,EUR,-12.50,23-02-2026,23-02-2026,1,BEA,1,,'pin 5678 zuid'\n"
LATE = "01-01-2026,NL00XBNK0000000002,,Bakker Bol,,,,EUR,10.00,EUR,-4.20,01-01-2026,01-01-2026,1,BEA,2,,'pin 1234 noord'\n"


def _history(spark):
    # Made-up stored history for the ledger.
    rows = [
        ("hh-1", "h1", 0, dt.date(2026, 1, 20), "Rabobank", "bc", "debet", "Bakker Bol - pin 1234 noord",
         Decimal("4.20"), "Boodschappen", "Bakker", 1, dt.datetime(2026, 2, 1), "old"),
        ("hh-1", "h2", 0, dt.date(2026, 1, 21), "Rabobank", "sb", "credit", "Werk BV - Salaris januari 2026",
         Decimal("3000.00"), "Inkomsten", "Salaris", 1, dt.datetime(2026, 2, 1), "old"),
    ]
    return spark.createDataFrame(rows, LEDGER)


def _periods(spark):
    return spark.createDataFrame(
        [("hh-1", "Boodschappen", "Bakker", 2020, None), ("hh-1", "Inkomsten", "Salaris", 2020, "")],
        "ledger_id string, group_name string, category string, begin_year int, end_year string",
    )


def test_inbox_import(spark, scratch_dir):
    rabo_inbox = os.path.join(scratch_dir, "rabo", "hh-1")
    asn_inbox = os.path.join(scratch_dir, "asn", "hh-1")
    os.makedirs(rabo_inbox)
    os.makedirs(asn_inbox)
    with open(os.path.join(rabo_inbox, "export_1.csv"), "w", encoding="latin-1") as f:
        f.write(RABO)
    with open(os.path.join(asn_inbox, "asn_1.csv"), "w", encoding="utf-8") as f:
        f.write(ASN)
    log_root = os.path.join(scratch_dir, "log")
    work = os.path.join(scratch_dir, "work")
    store.append_batch(_history(spark), log_root, "old")
    ts = dt.datetime(2026, 3, 1)

    def run():
        ingest_inboxes(
            spark, os.path.join(scratch_dir, "rabo"), os.path.join(scratch_dir, "asn"), log_root, _periods(spark),
            work, ts,
        )

    run()
    log = store.read_log(spark, log_root)
    new = log.filter(F.col("batch_id") != "old")
    assert new.count() == 3
    bakker = new.filter(F.col("party") == "Bakker Bol - pin 1234 noord").first()
    assert bakker.category == "Bakker" and bakker.group_name == "Boodschappen"
    salary = new.filter(F.col("financial_type") == "credit").first()
    assert salary.category == "Salaris" and salary.amount == Decimal("3000.00")
    rejects = spark.read.parquet(os.path.join(work, "rejects", "rabobank", "*"))
    assert [r.reason for r in rejects.collect()] == ["bad amount"]
    # Nothing new waiting: a second run adds nothing.
    run()
    assert store.read_log(spark, log_root).count() == log.count()
    # A late file is imported when it arrives and counted in its own month.
    with open(os.path.join(asn_inbox, "asn_2.csv"), "w", encoding="utf-8") as f:
        f.write(LATE)
    run()
    after = store.read_log(spark, log_root)
    assert after.count() == log.count() + 1
    late = after.filter(F.col("txn_date") == dt.date(2026, 1, 1)).first()
    assert late.category == "Bakker"
