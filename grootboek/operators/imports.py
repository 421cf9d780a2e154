"""Waiting bank exports beside the stored ledger: payments that are already
there, and categories learnt from the right year's history.

Both take the normalised rows of ``sources.banks.import_bank_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grootboek.config import UNCATEGORISED
from grootboek.operators import categorise as K
from grootboek.operators import matching as M
from grootboek.session import materialise

FILE_ROW = ["ledger_id", "bank", "file_name", "row_no"]
PAYMENT = ["ledger_id", "txn_date", "party", "financial_type", "amount"]


def stored_payments(current: DataFrame) -> DataFrame:
    """How often each payment is stored. Split lines add up to one payment,
    and rows stored twice count once."""
    whole = (
        current.filter(F.col("amount").isNotNull())
        .distinct()
        .groupBy("trans_id", *[c for c in PAYMENT if c != "amount"])
        .agg(F.sum("amount").alias("amount"))
    )
    return whole.groupBy(*PAYMENT).agg(F.count(F.lit(1)).alias("_stored"))


def unseen_statement_payments(records: DataFrame, balances: DataFrame, current: DataFrame) -> DataFrame:
    """Records of statements that match their printed totals, without those stored already.

    Statements print parties in another way than exports, so a payment is told
    by its day, direction and amount. The k-th of equal records is new if fewer
    than k such payments are stored.
    """
    fitting = balances.filter((F.col("debit_diff") == 0) & (F.col("credit_diff") == 0)).select("statement_id")
    payment = [c for c in PAYMENT if c != "party"]
    stored = stored_payments(current).groupBy(*payment).agg(F.sum("_stored").alias("_stored"))
    order = Window.partitionBy(*payment).orderBy("statement_id", "record_no")
    return (
        records.join(fitting, "statement_id", "left_semi")
        .withColumn("_k", F.row_number().over(order))
        .join(stored, payment, "left")
        .filter(F.col("_k") > F.coalesce("_stored", F.lit(0)))
        .select(*records.columns)
    )


def mark_repeats(new_rows: DataFrame, current: DataFrame) -> DataFrame:
    """New rows with ``repeats``: 'ledger' if the payment is stored already,
    'file' if an earlier file holds it, else null.

    The k-th equal row of a file repeats only a k-th stored one, or the k-th
    of another file, so two real payments alike on one day are both kept."""
    within_file = Window.partitionBy("bank", "file_name", *PAYMENT).orderBy("row_no")
    over_files = Window.partitionBy(*PAYMENT, "_k").orderBy("bank", "file_name")
    numbered = new_rows.withColumn("_k", F.row_number().over(within_file)).withColumn(
        "_file", F.row_number().over(over_files)
    )
    repeats = F.when(F.col("_stored") >= F.col("_k"), "ledger").when(F.col("_file") > 1, "file")
    # All lines of a payment agree in these, so payments that no new row can repeat need not be added up.
    asked = [c for c in PAYMENT if c != "amount"]
    alike = current.join(new_rows.select(*asked).distinct(), asked, "left_semi")
    return (
        numbered.join(stored_payments(alike), PAYMENT, "left")
        .withColumn("repeats", repeats)
        .select(*new_rows.columns, "repeats")
    )


def categorise_by_own_year(new_rows: DataFrame, current: DataFrame) -> DataFrame:
    """Lines of new rows, each categorised from the history of the year its
    previous month lies in: January payments learn from last year.

    Matching and evidence work within a ledger. Here a ledger's year takes
    that place: ``ledger_id`` holds both until the lines are done.
    """

    def scoped(rows: DataFrame, year) -> DataFrame:
        return rows.withColumn("ledger_id", F.struct("ledger_id", year.cast("int").alias("history_year")))

    new = materialise(scoped(new_rows, F.year(F.add_months("txn_date", -1))))
    years = new.select("ledger_id").distinct()
    history = materialise(scoped(current, F.year("txn_date")).join(years, "ledger_id", "left_semi"))
    evidence = materialise(M.match_evidence(materialise(M.match_parties(new, history)), history))
    repeated = materialise(K.recurring_lines(new, evidence, FILE_ROW))
    frequent = K.most_frequent_category(evidence).withColumnRenamed("new_party", "party")
    others = (
        new.join(repeated.select(*FILE_ROW).distinct(), FILE_ROW, "left_anti")
        .join(frequent, ["ledger_id", "party", "financial_type"], "left")
        .select(
            *FILE_ROW,
            F.lit(0).alias("line_no"),
            "amount",
            F.coalesce("category", F.lit(UNCATEGORISED)).alias("category"),
            F.when(F.col("category").isNull(), "none").otherwise("similar").alias("rule"),
        )
    )
    lines = repeated.withColumn("rule", F.lit("recurring")).unionByName(others)
    return lines.select(
        "ledger_id.ledger_id", "bank", "file_name", "row_no", "line_no", "ledger_id.history_year", "amount",
        "category", "rule",
    )
