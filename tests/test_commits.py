"""Commits of stored tables: conflicts, failed writes, and changes handled in order."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from grootboek.operators.budget import replace_budget_files
from grootboek.plans.categories import commit_removal
from grootboek.schemas import BUDGET, CATEGORY_PERIODS
from grootboek.sources import store, tables
from tests.conftest import data_dir

PERIODS = [("l", "Wonen", "Huur", 2020, ""), ("l", "Wonen", "Gas", 2020, ""), ("l", "Wonen", "Oud", None, "")]


def test_the_second_of_two_writers_is_refused(spark, scratch_dir):
    root = os.path.join(scratch_dir, "periods")
    periods = spark.createDataFrame(PERIODS, CATEGORY_PERIODS)
    start = store.write_snapshot(periods, root)
    # Both read the same commit.
    store.write_snapshot(periods.filter("category <> 'Gas'"), root, based_on=start)
    with pytest.raises(store.ConflictError):
        store.write_snapshot(periods.filter("category <> 'Huur'"), root, based_on=start)
    assert {r["category"] for r in store.read_snapshot(spark, root).collect()} == {"Huur", "Oud"}
    assert store.read_snapshot(spark, root, number=start).count() == 3


def test_removed_periods_are_committed_as_one_snapshot(spark, scratch_dir):
    root = os.path.join(scratch_dir, "periods")
    periods = spark.createDataFrame(PERIODS, CATEGORY_PERIODS)
    store.write_snapshot(periods, root)
    commit_removal(spark, root, periods.filter("begin_year IS NULL OR category = 'Gas'"))
    assert [r["category"] for r in store.read_snapshot(spark, root).collect()] == ["Huur"]


def test_a_failed_replay_keeps_the_stored_batch(spark, scratch_dir):
    log = tables.ledger_log(spark, data_dir("sf0.001")).limit(50).drop("batch_id")
    store.append_batch(log, scratch_dir, "b")
    broken = log.withColumn("category", F.when(F.rand() < 2, F.raise_error(F.lit("broken off"))))
    with pytest.raises(Exception, match="broken off"):
        store.append_batch(broken, scratch_dir, "b")
    assert store.read_log(spark, scratch_dir).count() == 50


def plain_replacement(uploads, stored):
    """The same rules, one file after another."""
    files, table = defaultdict(list), [tuple(r) for r in stored]
    for r in uploads:
        files[r["ledger_id"], r["source_file"]].append(r)
    for (ledger, name), rows in sorted(files.items()):
        keys = [(ledger, r["group_name"], r["category"], r["year_month"]) for r in rows]
        try:
            values = [Decimal(r["budget"].strip()).quantize(Decimal("0.01")) for r in rows]
        except (ArithmeticError, AttributeError):
            continue
        others = {row[:4] for row in table if (row[0], row[5]) != (ledger, name)}
        if None not in {part for key in keys for part in key} and len({*keys}) == len(keys) and not others & {*keys}:
            table = [row for row in table if (row[0], row[5]) != (ledger, name)]
            table += [(*key, value, name) for key, value in zip(keys, values, strict=True)]
    return table


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_replaced_budget_files_are_handled_in_order(spark, folder):
    uploads, stored = tables.budget_uploads(spark, data_dir(folder)), tables.budget_lines(spark, data_dir(folder))
    found = replace_budget_files(uploads, stored).accepted
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_replacement(uploads.collect(), stored.collect()), key=str)


def test_a_later_file_may_take_a_key_that_an_earlier_one_gave_up(spark):
    # Made-up budgets: a.csv moves from gas to rent, so b.csv can take gas; c.csv wants it too and comes too late.
    stored = spark.createDataFrame([("l", "Wonen", "Gas", "2026-01", Decimal("1.00"), "a.csv")], BUDGET)
    uploads = spark.createDataFrame(
        [("l", "a.csv", 0, "Wonen", "Huur", "2026-01", "2"), ("l", "b.csv", 0, "Wonen", "Gas", "2026-01", "3"),
         ("l", "c.csv", 0, "Wonen", "Gas", "2026-01", "4")],
        "ledger_id string, source_file string, row_no int, group_name string, category string, year_month string, budget string",
    )
    result = replace_budget_files(uploads, stored)
    assert sorted((r["source_file"], r["category"]) for r in result.accepted.collect()) == [("a.csv", "Huur"), ("b.csv", "Gas")]
    assert [(r["source_file"], r["reason"]) for r in result.rejections.collect()] == [("c.csv", "key already stored")]
