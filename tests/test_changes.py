"""Validated changes to category periods and budget files, and their commits."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import functions as F

from grootboek.operators import budget as B
from grootboek.operators import categories as C
from grootboek.plans import budget as BJ
from grootboek.plans import categories as CJ
from grootboek.schemas import BUDGET, CATEGORY_PERIODS
from grootboek.sources import store

PERIOD_SCHEMA = "ledger_id string, group_name string, category string, begin_year int, end_year string"


def _periods(spark):
    # Made-up category periods: Sport moves from Overig to Aankopen in 2024.
    return spark.createDataFrame(
        [("l", "Overig", "Sport", 2020, "2023"), ("l", "Aankopen", "Sport", 2024, None),
         ("l", "Woonlasten", "Huur", 2020, "None"), ("l", "Giften", "Donaties", 2020, "")],
        PERIOD_SCHEMA,
    )


def test_open_end_years_read_as_9999(spark):
    ends = {r.category + str(r.begin_year): r.end_year for r in C.read_categories(_periods(spark)).collect()}
    assert ends == {"Sport2020": 2023, "Sport2024": 9999, "Huur2020": 9999, "Donaties2020": 9999}


def test_add_rejects_overlap_and_repeated_key(spark, scratch_dir):
    periods = _periods(spark)
    overlap = spark.createDataFrame([("l", "Vrije tijd", "Sport", 2025, "")], PERIOD_SCHEMA)
    change = C.add_categories(periods, overlap)
    assert not change.accepted
    assert [r.reason for r in change.rejections.collect()] == ["overlapping period"]
    root = os.path.join(scratch_dir, "periods")
    assert CJ.commit_period_change(change, root, os.path.join(scratch_dir, "rejects")) is None
    assert store.last_commit(spark, root) == 0
    repeated = spark.createDataFrame([("l", "Overig", "Sport", 2020, "2021")], PERIOD_SCHEMA)
    assert "repeated key" in [r.reason for r in C.add_categories(periods, repeated).rejections.collect()]
    fine = spark.createDataFrame([("l", "Vrije tijd", "Padel", 2026, None)], PERIOD_SCHEMA)
    ok = C.add_categories(periods, fine)
    assert ok.accepted and ok.table.count() == 5
    assert ok.table.filter(F.col("category") == "Padel").first().end_year == ""
    path = CJ.commit_period_change(ok, root, os.path.join(scratch_dir, "rejects"))
    assert path and store.read_snapshot(spark, root, CATEGORY_PERIODS).count() == 5


def test_edit_changes_key_or_leaves_original(spark):
    periods = _periods(spark)
    edits = spark.createDataFrame(
        [("l", "Overig", "Sport", 2020, "l", "Overig", "Sport", 2019, "2023")],
        "old_ledger_id string, old_group_name string, old_category string, old_begin_year int, "
        + PERIOD_SCHEMA,
    )
    change = C.edit_categories(periods, edits)
    assert change.accepted
    assert sorted(r.begin_year for r in change.table.filter("category = 'Sport'").collect()) == [2019, 2024]
    clash = edits.withColumn("end_year", F.lit("2025"))
    failed = C.edit_categories(periods, clash)
    assert not failed.accepted
    assert failed.table.exceptAll(periods).isEmpty() and periods.exceptAll(failed.table).isEmpty()
    unknown = edits.withColumn("old_begin_year", F.lit(1990))
    assert "unknown old key" in [r.reason for r in C.edit_categories(periods, unknown).rejections.collect()]


def test_remove_by_key_with_null_begin_year(spark):
    periods = _periods(spark).unionByName(spark.createDataFrame([("l", "Overig", "Oud", None, "")], PERIOD_SCHEMA))
    keys = spark.createDataFrame([("l", "Overig", "Oud", None)], "ledger_id string, group_name string, category string, begin_year int")
    assert C.remove_categories(periods, keys).count() == 4


def _budget(spark, rows):
    return spark.createDataFrame(rows, BUDGET)


UPLOAD_SCHEMA = (
    "ledger_id string, source_file string, row_no int, group_name string, category string, "
    "year_month string, budget string, remark string"
)


def test_budget_import_rejects_whole_files_and_retraction_unblocks(spark, scratch_dir):
    stored = _budget(spark, [("l", "Woonlasten", "Huur", "2024-01", Decimal("1000.00"), "old.csv")])
    # Made-up budget uploads: one clean file, one reusing a stored key, one with bad values.
    uploads = spark.createDataFrame(
        [
            ("l", "new.csv", 0, "Aankopen", "Kleding", "2024-01", " 300.00 ", ""),
            ("l", "new.csv", 1, "Aankopen", "Kleding", "2024-02", "300", ""),
            ("l", "again.csv", 0, "Woonlasten", "Huur", "2024-01", "1100.00", ""),
            ("l", "bad.csv", 0, "Giften", "Donaties", "2024-01", "12,50", ""),
            ("l", "bad.csv", 1, "Giften", "Donaties", "2024-02", "10.00", ""),
        ],
        UPLOAD_SCHEMA,
    )
    result = B.import_budget_files(uploads, stored)
    assert sorted((r.source_file, r.budget) for r in result.accepted.collect()) == [
        ("new.csv", Decimal("300.00")), ("new.csv", Decimal("300.00"))
    ]
    reasons = {r.source_file: r.reason for r in result.rejections.collect()}
    assert reasons == {"again.csv": "key already stored", "bad.csv": "missing or unparseable value"}
    root = os.path.join(scratch_dir, "budget")
    BJ.commit_budget_import(result, stored, root, os.path.join(scratch_dir, "rejects"))
    assert store.read_snapshot(spark, root, BUDGET).count() == 3
    # After retracting the old file, the file reusing its key is accepted.
    files = spark.createDataFrame([("l", "old.csv")], "ledger_id string, source_file string")
    retracted = B.retract_budget_files(stored, files)
    again = B.import_budget_files(uploads.filter("source_file = 'again.csv'"), retracted)
    assert again.accepted.count() == 1 and again.rejections.isEmpty()


def test_replace_keeps_old_rows_of_rejected_files(spark):
    stored = _budget(
        spark,
        [("l", "Woonlasten", "Huur", "2024-01", Decimal("1000.00"), "plan.csv"),
         ("l", "Giften", "Donaties", "2024-01", Decimal("10.00"), "gift.csv")],
    )
    uploads = spark.createDataFrame(
        [("l", "plan.csv", 0, "Woonlasten", "Huur", "2024-01", "1200.00", ""),
         ("l", "gift.csv", 0, "Giften", "Donaties", "2024-01", "n.v.t.", "")],
        UPLOAD_SCHEMA,
    )
    table = {(r.source_file, r.budget) for r in B.replace_budget_files(uploads, stored).accepted.collect()}
    assert table == {("plan.csv", Decimal("1200.00")), ("gift.csv", Decimal("10.00"))}


def test_waiting_files_never_leave_one_key_twice(spark):
    # Made-up uploads: two new files share a key; a.csv takes a key of b.csv, whose own new version is bad.
    stored = _budget(
        spark,
        [("l", "Woonlasten", "Huur", "2024-01", Decimal("1000.00"), "a.csv"),
         ("l", "Giften", "Donaties", "2024-01", Decimal("10.00"), "b.csv")],
    )
    shared = spark.createDataFrame(
        [("l", "x.csv", 0, "Aankopen", "Sport", "2024-01", "5.00", ""),
         ("l", "y.csv", 0, "Aankopen", "Sport", "2024-01", "6.00", "")],
        UPLOAD_SCHEMA,
    )
    result = B.import_budget_files(shared, stored)
    assert result.accepted.isEmpty()
    assert {r.reason for r in result.rejections.collect()} == {"key also in another waiting file"}
    crossing = spark.createDataFrame(
        [("l", "a.csv", 0, "Giften", "Donaties", "2024-01", "11.00", ""),
         ("l", "b.csv", 0, "Giften", "Donaties", "2024-01", "n.v.t.", "")],
        UPLOAD_SCHEMA,
    )
    table = B.replace_budget_files(crossing, stored).accepted
    assert table.exceptAll(stored).isEmpty() and table.count() == 2
