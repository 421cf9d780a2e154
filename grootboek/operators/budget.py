"""Monthly budgets: reading, listing, retracting and importing budget files.

A budget row is keyed by (ledger_id, group_name, category, year_month) and
remembers the file it came from, so a whole file can be retracted or
replaced. Imports are validated per file: a file with any bad row is
rejected whole and writes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grootboek.functions.numbers import parse_decimal_point
from grootboek.schemas import BUDGET_COLUMNS
from grootboek.session import materialise

FILE_KEY = ["ledger_id", "source_file"]
ROW_KEY = ["group_name", "category", "year_month"]


def read_budget(budget: DataFrame, year: str | None) -> DataFrame:
    """Budget rows whose year_month starts with ``year`` (text); all rows when
    ``year`` is None."""
    if year is None:
        return budget
    return budget.filter(F.col("year_month").startswith(F.lit(year)))


def budget_files(budget: DataFrame) -> DataFrame:
    """Each ledger's source files with their row counts, sorted."""
    return (
        budget.groupBy(*FILE_KEY)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy("ledger_id", "source_file")
    )


def retract_budget_files(budget: DataFrame, files: DataFrame) -> DataFrame:
    """Budget rows not from the named (ledger_id, source_file) files."""
    return budget.join(files.select(*FILE_KEY).distinct(), FILE_KEY, "left_anti").select(*budget.columns)


@dataclass
class BudgetImport:
    """Rows of the accepted files, and one rejection per rejected file."""

    accepted: DataFrame
    rejections: DataFrame


def _parsed(uploads: DataFrame) -> tuple[DataFrame, Column]:
    """Uploaded rows with their amount, and which of them lack a value."""
    rows = uploads.withColumn("_budget", parse_decimal_point("budget"))
    return rows, reduce(or_, [F.col(c).isNull() for c in (*ROW_KEY, "_budget")])


def import_budget_files(uploads: DataFrame, stored: DataFrame) -> BudgetImport:
    """Validate waiting budget files against the stored budget.

    A file is accepted only when every row has a group, category and month
    and a budget that parses as a decimal with a point, no key occurs twice
    in the file, none of its keys is already stored for the ledger, and no
    other file that passes these checks holds one of them: of two such files
    neither is more right, so both are rejected.

    Every check is a grouped aggregate or a semi-join, so files are validated
    in parallel and no file is collected anywhere.
    """
    rows, missing = _parsed(uploads)
    per_row = rows.groupBy(*FILE_KEY).agg(
        F.max(missing.cast("int")).alias("_missing"), F.count(F.lit(1)).alias("_rows")
    )
    keys = rows.filter(~missing).groupBy(*FILE_KEY, *ROW_KEY).agg(F.count(F.lit(1)).alias("_n"))
    repeated = keys.filter(F.col("_n") > 1).select(*FILE_KEY).distinct().withColumn("_repeated", F.lit(1))
    taken = stored.select("ledger_id", *ROW_KEY).distinct()
    clashing = keys.join(taken, ["ledger_id", *ROW_KEY], "inner").select(*FILE_KEY).distinct().withColumn("_stored", F.lit(1))
    verdict = (
        per_row.join(repeated, FILE_KEY, "left")
        .join(clashing, FILE_KEY, "left")
        .withColumn(
            "reason",
            F.when(F.col("_missing") == 1, F.lit("missing or unparseable value"))
            .when(F.col("_repeated") == 1, F.lit("key repeated in file"))
            .when(F.col("_stored") == 1, F.lit("key already stored")),
        )
    )
    fine = keys.join(verdict.filter(F.col("reason").isNull()), FILE_KEY, "left_semi")
    shared = (
        fine.groupBy("ledger_id", *ROW_KEY)
        .agg(F.collect_set("source_file").alias("_files"))
        .filter(F.size("_files") > 1)
        .select("ledger_id", F.explode("_files").alias("source_file"))
        .distinct()
        .withColumn("_shared", F.lit("key also in another waiting file"))
    )
    verdict = verdict.join(shared, FILE_KEY, "left").withColumn("reason", F.coalesce("reason", "_shared"))
    good = verdict.filter(F.col("reason").isNull()).select(*FILE_KEY)
    rejections = verdict.filter(F.col("reason").isNotNull()).select(
        *FILE_KEY, F.col("_rows").alias("n_rows"), "reason"
    )
    accepted = rows.join(good, FILE_KEY, "left_semi").withColumn("budget", F.col("_budget"))
    return BudgetImport(accepted=accepted.select(*BUDGET_COLUMNS), rejections=rejections)


def _decide_in_order(ledger: tuple, keys: pd.DataFrame) -> pd.DataFrame:
    """Go through one ledger's waiting files by name and accept each whose keys no other file holds by then."""
    stored = keys[~keys["waiting"]]
    holder = dict(zip(zip(*(stored[c] for c in ROW_KEY), strict=True), stored["source_file"], strict=True))
    out = []
    for file, rows in keys[keys["waiting"]].groupby("source_file", sort=True):
        own = list(zip(*(rows[c] for c in ROW_KEY), strict=True))
        if any(holder.get(key, file) != file for key in own):
            out.append((*ledger, file, "key already stored"))
        else:
            holder = {key: other for key, other in holder.items() if other != file} | dict.fromkeys(own, file)
    return pd.DataFrame(out, columns=[*FILE_KEY, "reason"])


def replace_budget_files(uploads: DataFrame, stored: DataFrame) -> BudgetImport:
    """Re-import corrected files one after another, per ledger by file name.

    Each is checked like an import, against the budget that the earlier files
    left, without its own stored rows. An accepted file replaces those; a
    rejected one changes nothing, and later files can't take its keys. The
    ``accepted`` frame is the resulting budget table.

    Files of different ledgers don't touch, so ledgers are decided in parallel.
    One ledger's decision takes its keys alone: its categories times its months.
    """
    rows, missing = _parsed(uploads)
    checked = rows.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max(missing).alias("_missing"), F.countDistinct(*ROW_KEY).alias("_keys")
    )
    bad = F.when(F.col("_missing"), "missing or unparseable value").when(F.col("_keys") < F.col("n_rows"), "key repeated in file")
    checked = checked.withColumn("_bad", bad)
    fine = rows.join(checked.filter(F.col("_bad").isNull()), FILE_KEY, "left_semi")
    waiting = fine.select(*FILE_KEY, *ROW_KEY, F.lit(True).alias("waiting"))
    held = stored.join(fine.select("ledger_id").distinct(), "ledger_id", "left_semi")
    clashing = (
        waiting.unionByName(held.select(*FILE_KEY, *ROW_KEY, F.lit(False).alias("waiting")))
        .groupBy("ledger_id")
        .applyInPandas(_decide_in_order, "ledger_id string, source_file string, reason string")
    )
    verdict = materialise(
        checked.join(clashing, FILE_KEY, "left").select(*FILE_KEY, "n_rows", F.coalesce("_bad", "reason").alias("reason"))
    )
    good = verdict.filter(F.col("reason").isNull())
    accepted = rows.join(good, FILE_KEY, "left_semi").withColumn("budget", F.col("_budget"))
    table = retract_budget_files(stored, good).select(*BUDGET_COLUMNS).unionByName(accepted.select(*BUDGET_COLUMNS))
    return BudgetImport(accepted=table, rejections=verdict.filter(F.col("reason").isNotNull()))
