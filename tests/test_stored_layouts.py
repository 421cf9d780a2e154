"""Stored layouts of the ledger: the log by transaction, and files for paging and searching."""

from __future__ import annotations

import os
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from grootboek.operators import ledger as L
from grootboek.plans import ledger
from grootboek.sources import browsing, by_transaction, store, tables
from tests.compare import assert_same_rows, normalise
from tests.conftest import data_dir, duck

JOBS = {
    ledger.current_ledger_by_transaction: ledger.CURRENT_LEDGER_SQL,
    ledger.deep_ledger_page: ledger.DEEP_LEDGER_PAGE_SQL,
    ledger.search_stored_ledger: ledger.SEARCH_LEDGER_SQL,
}


def same(ours, expected) -> int:
    found, wanted = ours.select(*expected.columns).collect(), expected.collect()
    assert normalise(found) == normalise(wanted)
    return len(found)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_equal_their_sql(spark, job, name):
    folder = data_dir(name)
    assert_same_rows(job(spark, folder), duck(folder), JOBS[job], job.__name__)


def shuffles(df) -> int:
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    return len(re.findall(r"(?<!Broadcast)Exchange ", final))


def test_a_log_by_transaction_is_resolved_without_a_shuffle(spark, scratch_dir):
    log = tables.ledger_log(spark, data_dir("sf0.001"))
    table = by_transaction.write_by_transaction(log, "versions", 4, os.path.join(scratch_dir, "versions"))
    current = L.current_ledger(spark.table(table))
    assert shuffles(current) == 0 < shuffles(L.current_ledger(log))
    same(current, L.current_ledger(log))


def test_later_replaced_and_late_batches_join_the_stored_log(spark, scratch_dir):
    log = tables.ledger_log(spark, data_dir("sf0.001"))
    root = os.path.join(scratch_dir, "log")

    def append(batch: int, condition: str = "true") -> None:
        store.append_batch(log.where(F.month("ts_changed") % 4 == batch).where(condition), root, f"batch {batch}")

    append(0)
    append(1)
    table = by_transaction.cluster_log(spark, root, "versions", 4, os.path.join(scratch_dir, "versions"))
    same(by_transaction.read_current(spark, root, table), L.current_ledger(store.read_log(spark, root)))
    # Later batches hold older versions too, and one stored batch is replaced by a part of itself.
    append(2)
    append(3)
    append(1, "amount > 50")
    assert same(by_transaction.read_current(spark, root, table), L.current_ledger(store.read_log(spark, root)))


@pytest.fixture(scope="module")
def browsable(spark, tmp_path_factory):
    current = L.current_ledger(tables.ledger_log(spark, data_dir("sf0.001"))).persist()
    # Two rows without a date, which come last.
    undated = current.orderBy("trans_id", "line_no").limit(2).withColumn("txn_date", F.lit(None).cast("date"))
    current = current.unionByName(undated.withColumn("trans_id", F.concat(F.lit("undated "), "trans_id")))
    path = str(tmp_path_factory.mktemp("browsing") / "ledger")
    browsing.write_browsable(current, path, rows_per_file=100)
    return current, path


def test_pages_equal_those_of_the_whole_ledger(spark, browsable):
    current, path = browsable
    longest = current.groupBy("ledger_id").count().agg(F.max("count")).first()[0]
    for page in (0, 1, 7, longest // 15 - 1, longest // 15, longest):
        rows = same(browsing.read_page(spark, path, page), L.ledger_page(current, page))
        assert bool(rows) == (page * 15 < longest)
    one = current.first()["ledger_id"]
    page = browsing.read_page(spark, path, 3, ledgers=[one])
    same(page, L.ledger_page(current.where(F.col("ledger_id") == one), 3))
    assert len(page.inputFiles()) < len(spark.read.parquet(f"{path}/rows").inputFiles()) / 2


def test_searches_skip_files_and_find_the_same_rows(spark, browsable):
    current, path = browsable
    rare = current.groupBy("party").count().where("length(party) > 5").orderBy("count", "party").first()["party"]
    for text in (rare, rare[1:5], "Supermarkt", "a", "", None, "no such party", "é€𝄞"):
        same(browsing.search(spark, path, text), L.search_ledger(current, text))
    found = browsing.search(spark, path, rare, min_amount=Decimal("0.01"))
    assert 0 < len(found.inputFiles()) < len(spark.read.parquet(f"{path}/rows").inputFiles())
