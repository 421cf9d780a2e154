"""Ledger, category and budget jobs against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from grootboek.plans import ledger as L
from tests.conftest import data_dir


def test_ledger_page_sorts_by_a_chosen_column(spark):
    d = data_dir("sf0.001")
    rows = L.ledger_page(spark, d, sort_by="amount", descending=False).collect()
    own = sorted((r for r in rows if r.ledger_id == rows[0].ledger_id), key=lambda r: r.position)
    amounts = [r.amount for r in own]
    assert amounts == sorted(amounts)
    current = L.current_ledger(spark, d).filter(F.col("ledger_id") == rows[0].ledger_id)
    assert amounts[0] == current.agg(F.min("amount")).first()[0]
