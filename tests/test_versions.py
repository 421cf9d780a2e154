"""Version-writing jobs against reference SQL, and replay-safe batch writes."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from grootboek.operators import ledger as L
from grootboek.sources import tables


def test_edit_moves_row_to_another_year(spark):
    # Made-up version log: one row revised from the last day of 2024 into 2025,
    # and a one-line transaction revised into two lines.
    schema = "ledger_id string, trans_id string, line_no int, txn_date date, ts_changed timestamp, batch_id string"
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    log = spark.createDataFrame(
        [
            ("l", "a", 0, dt.date(2024, 12, 31), t1, "b1"),
            ("l", "a", 0, dt.date(2025, 1, 1), t2, "b2"),
            ("l", "s", 0, dt.date(2024, 6, 1), t1, "b1"),
            ("l", "s", 0, dt.date(2024, 6, 1), t2, "b2"),
            ("l", "s", 1, dt.date(2024, 6, 1), t2, "b2"),
        ],
        schema,
    )
    cur = L.current_ledger(log)
    assert L.year_slice(cur, 2024).filter(F.col("trans_id") == "a").isEmpty()
    assert L.year_slice(cur, 2025).filter(F.col("trans_id") == "a").count() == 1
    assert sorted(r.line_no for r in cur.filter(F.col("trans_id") == "s").collect()) == [0, 1]
    assert cur.filter(F.col("batch_id") == "b1").isEmpty()
