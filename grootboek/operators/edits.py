"""Saving grid edits as new ledger versions.

An edit row is a whole transaction line as the user left it. Saving turns
each into a new version: the date is parsed, a hand-added row (no id) gets a
new id, a blank type becomes '-', and the group is looked up again from the
category, because the stored group may be stale.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grootboek.config import BLANK_TYPE
from grootboek.operators.categories import active_categories
from grootboek.operators.ledger import stamp_batch
from grootboek.sources.banks import transaction_id

EDIT_VALUES = [
    "date", "source", "transaction_type", "financial_type", "party", "amount", "category", "analyse_ind",
    "group_name", "edited_at",
]


@dataclass
class SavedEdits:
    rows: DataFrame
    rejects: DataFrame


def parse_edit_date(col: str = "date"):
    """``yyyy-MM-dd``, optionally followed by a time, as a date."""
    t = F.col(col)
    ok = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( .*)?$")
    return F.when(ok, F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def save_edits(edits: DataFrame, periods: DataFrame, year: int, ts, batch_id: str) -> SavedEdits:
    """New ledger versions for grid edits, ready to append as one batch.

    A row without a usable id gets one derived from the batch, the row's
    values and its occurrence among identical rows, so replaying the batch
    reproduces the same ids. The group comes from the ledger's categories
    active in ``year``: one row per matching group, or a null group.
    """
    blank_id = F.col("trans_id").isNull() | (F.trim("trans_id") == "")
    # Rows without an id are numbered together, whether it is null or blank.
    own_id = F.when(~blank_id, F.col("trans_id"))
    same = Window.partitionBy("ledger_id", own_id, *EDIT_VALUES).orderBy(F.lit(1))
    with_date = edits.withColumn("txn_date", parse_edit_date()).withColumn("_occ", F.row_number().over(same))
    rejects = with_date.filter(F.col("txn_date").isNull()).select(
        *edits.columns, F.lit("bad date").alias("reason")
    )
    ok = with_date.filter(F.col("txn_date").isNotNull())
    new_id = transaction_id(
        F.col("ledger_id"), F.lit("edit"), F.lit(batch_id), *[F.col(c) for c in EDIT_VALUES], F.col("_occ")
    )
    rows = ok.select(
        "ledger_id",
        F.when(blank_id, new_id).otherwise(F.col("trans_id")).alias("trans_id"),
        F.lit(0).alias("line_no"),
        "txn_date",
        "source",
        F.when(F.col("transaction_type").isNull() | (F.col("transaction_type") == ""), F.lit(BLANK_TYPE))
        .otherwise(F.col("transaction_type"))
        .alias("transaction_type"),
        "financial_type",
        "party",
        "amount",
        "category",
        "analyse_ind",
    )
    active = active_categories(periods, year).select(
        "ledger_id", F.col("category").alias("_a_category"), F.col("group_name")
    )
    cond = (rows["ledger_id"] == active["ledger_id"]) & (rows["category"] == active["_a_category"])
    regrouped = rows.join(active, cond, "left").select(rows["*"], active["group_name"])
    return SavedEdits(rows=stamp_batch(regrouped, ts, batch_id), rejects=rejects)
