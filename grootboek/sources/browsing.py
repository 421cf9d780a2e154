"""A stored current ledger for people who page through it and search it.

Rows lie in files by ledger and date. Two small tables say what each file
holds: rows per ledger and month, and which groups of three characters occur in
its parties. A page far down the list then reads the one or two months that it
shows, and a search reads only files that can hold the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grootboek.config import PAGE_SIZE
from grootboek.operators.ledger import PAGE_COLUMNS, search_ledger
from grootboek.schemas import LEDGER

# Groups of three characters are hashed to so many slots, which bounds the list kept per file.
_SLOTS = 1 << 15


def _month(date: str) -> Column:
    """First day of the month; rows without a date come in a month before all others."""
    return F.coalesce(F.trunc(date, "month"), F.lit("0001-01-01").cast("date"))


def _slots(text: Column) -> Column:
    """The slots of all groups of three characters in a text; null if it is shorter."""
    places = F.sequence(F.lit(1), F.length(text) - 2)
    slot = F.transform(places, lambda at: F.pmod(F.xxhash64(F.substring(text, at, F.lit(3))), F.lit(_SLOTS)).cast("int"))
    return F.when(F.length(text) > 2, slot)


def write_browsable(current: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write a current ledger and what its files hold to a new folder."""
    (
        current.repartitionByRange("ledger_id", "txn_date")
        .sortWithinPartitions("ledger_id", "txn_date")
        .write.option("maxRecordsPerFile", rows_per_file)
        .parquet(f"{path}/rows")
    )
    rows = current.sparkSession.read.schema(LEDGER).parquet(f"{path}/rows")
    rows = rows.select("ledger_id", "txn_date", "party", F.col("_metadata.file_name").alias("file"))
    months = rows.groupBy("file", "ledger_id", _month("txn_date").alias("month")).agg(F.count(F.lit(1)).alias("n_rows"))
    months.write.parquet(f"{path}/months")
    parties = rows.select("file", "party").distinct()
    slots = parties.select("file", F.explode(_slots(F.col("party"))).alias("slot"))
    slots.groupBy("file").agg(F.collect_set("slot").alias("slots")).write.parquet(f"{path}/parties")


def _read(spark: SparkSession, path: str, files: DataFrame) -> DataFrame:
    names = [r[0] for r in files.distinct().collect()]
    if not names:
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(*[f"{path}/rows/{name}" for name in names])


def read_page(
    spark: SparkSession, path: str, page: int = 0, page_size: int = PAGE_SIZE, ledgers: list[str] | None = None
) -> DataFrame:
    """One page of each ledger (or of ``ledgers`` only), newest first, as ``ledger_page`` returns it.

    Only files that hold a month on the page are read.
    """
    first, last = page * page_size + 1, (page + 1) * page_size
    months = spark.read.parquet(f"{path}/months")
    if ledgers is not None:
        months = months.where(F.col("ledger_id").isin(ledgers))
    months = months.groupBy("ledger_id", "month").agg(F.sum("n_rows").alias("n_rows"), F.collect_set("file").alias("files"))
    upto = F.sum("n_rows").over(Window.partitionBy("ledger_id").orderBy(F.col("month").desc()))
    shown = months.withColumn("before", upto - F.col("n_rows")).where(
        (F.col("before") < last) & (F.col("before") + F.col("n_rows") >= first)
    )
    rows = _read(spark, path, shown.select(F.explode("files"))).withColumn("month", _month("txn_date"))
    newest = Window.partitionBy("ledger_id", "month").orderBy(F.col("txn_date").desc(), "trans_id", "line_no")
    return (
        rows.join(shown.select("ledger_id", "month", "before"), ["ledger_id", "month"])
        .withColumn("position", (F.col("before") + F.row_number().over(newest)).cast("int"))
        .where(F.col("position").between(first, last))
        .select(*PAGE_COLUMNS)
    )


def search(spark: SparkSession, path: str, text: str | None = None, **conditions) -> DataFrame:
    """Rows that meet the conditions of ``search_ledger``, from files whose parties can hold ``text``.

    A text of one or two characters is looked for in all files.
    """
    if text is None or len(text) < 3:
        rows = spark.read.schema(LEDGER).parquet(f"{path}/rows")
    else:
        missing = F.array_except(_slots(F.lit(text)), F.col("slots"))
        rows = _read(spark, path, spark.read.parquet(f"{path}/parties").where(F.size(missing) == 0).select("file"))
    return search_ledger(rows, text, **conditions)
