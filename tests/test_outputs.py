"""Side outputs and the materialised current ledger."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from grootboek.plans import ledger
from grootboek.sources import tables
from tests.conftest import data_dir


def test_current_ledger_materialised_by_year(spark, scratch_dir):
    d = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "current")
    ledger.materialise_current_ledger(spark, d, out)
    years = sorted(n for n in os.listdir(out) if n.startswith("txn_year="))
    assert years and all(os.path.isdir(os.path.join(out, y)) for y in years)
    back = spark.read.parquet(out)
    assert back.count() == ledger.current_ledger(spark, d).count()
    one = back.filter((F.col("txn_year") == 2026) & (F.col("ledger_id") == "hh-00000000"))
    plan = one._jdf.queryExecution().executedPlan().toString()
    pruned = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "txn_year" in pruned
    assert one.count() == ledger.current_ledger_year(spark, d, 2026).filter(F.col("ledger_id") == "hh-00000000").count()
