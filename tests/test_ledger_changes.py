"""The change feed of the ledger, and the jobs that store new payments, against plain versions of their rules."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from grootboek.operators.changes import ledger_totals
from grootboek.operators.ledger import current_ledger
from grootboek.plans import changes as C
from grootboek.plans import imports
from grootboek.sources import store, tables
from grootboek.streaming.arrivals import collect_arrivals, read_arrivals
from tests.compare import normalise
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


def plain_totals(rows) -> dict:
    totals = defaultdict(lambda: [Decimal(0), 0])
    for r in rows:
        if r["analyse_ind"] == 1:
            income = r["group_name"] == "Inkomsten"
            negated = (r["financial_type"] == "credit" and not income) or (r["financial_type"] == "debet" and income)
            entry = totals[f"{r['txn_date']:%Y-%m}", r["group_name"], r["category"]]
            entry[0] += (r["amount"] or 0) * (-1 if negated else 1)
            entry[1] += 1
    return {key: tuple(value) for key, value in totals.items()}


def states_by_write(log, ledgers: int):
    """For some ledgers, the totals after every write, recounted from the start each time."""
    by_ledger = defaultdict(list)
    for r in log.collect():
        by_ledger[r["ledger_id"]].append(r)
    for ledger in sorted(by_ledger, key=lambda k: len(by_ledger[k]))[:ledgers]:
        rows = by_ledger[ledger]
        states = []
        for write in sorted({(r["ts_changed"], r["batch_id"]) for r in rows}):
            known = [r for r in rows if (r["ts_changed"], r["batch_id"]) <= write]
            newest: dict = {}
            for r in known:
                newest[r["trans_id"]] = max(newest.get(r["trans_id"], write[:0]), (r["ts_changed"], r["batch_id"]))
            states.append((write, [r for r in known if (r["ts_changed"], r["batch_id"]) == newest[r["trans_id"]]]))
        yield ledger, states


@pytest.mark.parametrize("folder", FOLDERS)
def test_changes_equal_recounting_after_every_write(spark, folder):
    log = tables.ledger_log(spark, data_dir(folder))
    found = defaultdict(list)
    for r in C.report_changes(spark, data_dir(folder)).collect():
        found[r["ledger_id"]].append(tuple(r)[1:])
    for ledger, states in states_by_write(log, 5):
        expected, before = [], {}
        for write, rows in states:
            after = plain_totals(rows)
            for key in {*before, *after}:
                change, lines = (a - b for a, b in zip(after.get(key, (0, 0)), before.get(key, (0, 0)), strict=True))
                if change or lines:
                    expected.append((*write, *key, change, lines))
            before = after
        assert Counter(map(str, normalise(found[ledger]))) == Counter(map(str, normalise(expected)))


def test_stored_totals_follow_new_batches_in_any_order(spark, scratch_dir):
    log = tables.ledger_log(spark, data_dir("sf0.001"))
    batches = [r[0] for r in log.select("batch_id").distinct().orderBy(F.xxhash64("batch_id")).collect()]
    for upto in (len(batches) // 3, len(batches) // 2, len(batches) // 2, len(batches)):
        known = log.filter(F.col("batch_id").isin(batches[:upto]))
        number = C.refresh_totals(spark, known, scratch_dir)
        stored = store.read_snapshot(spark, scratch_dir).select("ledger_id", "year_month", "group_name", "category", "total", "lines")
        full = ledger_totals(current_ledger(known))
        assert normalise(stored.collect()) == normalise(full.collect())
    assert number == 3  # the batches applied twice made no new commit


@pytest.mark.parametrize("folder", FOLDERS)
def test_alerts_name_the_first_write_above_the_budget(spark, folder):
    d = data_dir(folder)
    budgets = {tuple(r)[:3]: r["budget"] for r in C.monthly_budgets(tables.budget_lines(spark, d)).collect()}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in C.budget_alerts(spark, d).collect()}
    with_budget = tables.ledger_log(spark, d).join(tables.budget_lines(spark, d).select("ledger_id").distinct(), "ledger_id", "left_semi")
    for ledger, states in states_by_write(with_budget, 3):
        expected = {}
        for write, rows in states:
            spent = defaultdict(Decimal)
            for (month, group, category), (total, lines) in plain_totals(rows).items():
                if group != "Inkomsten" and lines:
                    spent[ledger, category, month] += total
            for key, total in spent.items():
                if key in budgets and total > budgets[key] and key not in expected:
                    expected[key] = (budgets[key], total, *write)
        assert {key: row for key, row in found.items() if key[0] == ledger} == expected


def test_arrivals_go_on_after_a_stop(spark, scratch_dir):
    log, out, ckpt = (os.path.join(scratch_dir, name) for name in ("log", "out", "ckpt"))
    rows = tables.ledger_log(spark, data_dir("sf0.001")).limit(40)
    for part in range(2):
        rows.write.mode("append").parquet(log)
        collect_arrivals(spark, log, out, ckpt)
        assert read_arrivals(spark, out).count() == 40 * (part + 1)


def test_a_category_is_renamed_everywhere_or_not_at_all(spark, scratch_dir):
    d = data_dir("sf0.01")
    log, periods, budget = tables.ledger_log(spark, d), tables.category_periods(spark, d), tables.budget_lines(spark, d)
    busy = periods.filter("category = 'Uit eten'").first()
    # One ledger made to have the new name already.
    taken = periods.unionByName(periods.filter(F.col("ledger_id") == busy["ledger_id"]).limit(1).withColumn("category", F.lit("Restaurant")))
    change = C.renaming(log, taken, budget, *C.DEFAULT_RENAME, C.DEFAULT_CHANGE_TIME, "b")
    assert busy["ledger_id"] in {r[0] for r in change.refused.collect()}
    assert change.versions.filter(F.col("ledger_id") == busy["ledger_id"]).isEmpty()
    after = current_ledger(log.unionByName(change.versions))
    count = F.count_if(F.col("category") == "Uit eten"), F.count_if(F.col("category") == "Restaurant"), F.count("*"), F.sum("amount")
    old, new = current_ledger(log).agg(*count).first(), after.agg(*count).first()
    assert old[0] + old[1] == new[0] + new[1] and new[1] > old[1] and old[2:] == new[2:]
    again = C.renaming(log.unionByName(change.versions), change.periods, change.budget, *C.DEFAULT_RENAME, C.DEFAULT_CHANGE_TIME, "c")
    assert again.versions.isEmpty()
    C.commit_renaming(change, scratch_dir, "b", os.path.join(scratch_dir, "refused"))
    assert store.read_snapshot(spark, scratch_dir, part=tables.CATEGORY_PERIODS).count() == taken.count()
    assert store.read_log(spark, scratch_dir).count() == change.versions.count()


def test_lines_of_a_stored_payment_add_up(spark):
    d = data_dir("sf0.01")
    stored = imports.store_bank_files(spark, d)
    whole = stored.groupBy("ledger_id", F.col("source").alias("bank"), "file_name", "row_no").agg(F.sum("amount").alias("total"))
    rows = imports.import_bank_files(spark, d).join(whole, ["ledger_id", "bank", "file_name", "row_no"])
    assert rows.filter("total <> amount").isEmpty() and rows.count() == whole.count()
    assert stored.filter("category = 'Niet-gecategoriseerd' AND group_name IS NOT NULL").isEmpty()
    assert stored.filter("category <> 'Niet-gecategoriseerd' AND group_name IS NULL").isEmpty()
