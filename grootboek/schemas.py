"""Schemas of the stored tables.

Every table carries ``ledger_id``: one job serves many households, and every
key, join, grouping and window in the engine includes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER = T.StructType(
    [
        T.StructField("ledger_id", T.StringType()),
        T.StructField("trans_id", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("txn_date", T.DateType()),
        T.StructField("source", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("financial_type", T.StringType()),
        T.StructField("party", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("group_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("analyse_ind", T.IntegerType()),
        T.StructField("ts_changed", T.TimestampNTZType()),
        T.StructField("batch_id", T.StringType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

CATEGORY_PERIODS = T.StructType(
    [
        T.StructField("ledger_id", T.StringType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("begin_year", T.IntegerType()),
        T.StructField("end_year", T.StringType()),
    ]
)
CATEGORY_PERIOD_COLUMNS = [f.name for f in CATEGORY_PERIODS.fields]
CATEGORY_KEY = ["ledger_id", "group_name", "category", "begin_year"]

BUDGET = T.StructType(
    [
        T.StructField("ledger_id", T.StringType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("budget", T.DecimalType(18, 2)),
        T.StructField("source_file", T.StringType()),
    ]
)
BUDGET_COLUMNS = [f.name for f in BUDGET.fields]
BUDGET_KEY = ["ledger_id", "group_name", "category", "year_month"]

# Columns of a normalised bank row, before it is stamped as a new transaction.
NORMALISED_COLUMNS = [
    "ledger_id",
    "file_name",
    "row_no",
    "txn_date",
    "financial_type",
    "transaction_type",
    "party",
    "amount",
    "analyse_ind",
]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema``, by name, in the schema's order."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def change_time(ts) -> Column:
    """A change time as a wall-clock timestamp literal, independent of the
    session time zone (the log stores timestamps without a zone)."""
    text = ts.isoformat(sep=" ") if hasattr(ts, "isoformat") else str(ts)
    return F.lit(text).cast("timestamp_ntz")
