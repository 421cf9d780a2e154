"""Bank exports: reading CSV files and normalising rows into transactions.

Two layouts are supported. Rabobank exports have a header and use a decimal
comma (``+12,50``); ASN exports are headerless, addressed by position, with a
day-first date and a decimal point. Both become the same normalised row:
date, direction (``credit``/``debet``), bank code, counterparty text,
unsigned amount and the counted flag (own-account transfers are not counted).

Rows whose date or amount does not parse are not fatal: they go to a rejects
frame with a reason, and the rest of the file is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grootboek.config import (
    ASN_TRANSFER_CODE,
    CREDIT,
    DEBIT,
    RABOBANK_TRANSFER_CODE,
    SOURCE_ASN,
    SOURCE_RABOBANK,
    UNCATEGORISED,
)
from grootboek.functions.text import drop_first_and_last, first_words, strip_chars
from grootboek.schemas import NORMALISED_COLUMNS
from grootboek.sources.files import FileRows, load_files, rows_by_name, rows_by_position

# Rabobank export header names and the column names used here.
RABOBANK_HEADER = {
    "IBAN/BBAN": "iban_bban",
    "Munt": "munt",
    "Volgnr": "volgnr",
    "Datum": "datum",
    "Rentedatum": "rentedatum",
    "Bedrag": "bedrag",
    "Saldo na trn": "saldo_na_trn",
    "Tegenrekening IBAN/BBAN": "tegenrekening_iban",
    "Naam tegenpartij": "naam_tegenpartij",
    "Code": "code",
    "Omschrijving-1": "omschrijving_1",
    "Omschrijving-2": "omschrijving_2",
    "Omschrijving-3": "omschrijving_3",
}
# Header names without which a Rabobank file cannot be imported.
RABOBANK_REQUIRED = ("Datum", "Bedrag", "Code", "Naam tegenpartij", "Omschrijving-1")
ASN_COLUMNS = 18


@dataclass
class Normalised:
    """Accepted normalised rows and the rejected rows with a reason."""

    rows: DataFrame
    rejects: DataFrame


def _ymd_date(y: Column, m: Column, d: Column) -> Column:
    text = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_iso_date(text: Column | str) -> Column:
    """``yyyy-M-d`` text (padding optional) as a date; null otherwise."""
    t = F.col(text) if isinstance(text, str) else text
    p = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
    return F.when(
        t.rlike(p), _ymd_date(F.regexp_extract(t, p, 1), F.regexp_extract(t, p, 2), F.regexp_extract(t, p, 3))
    )


def parse_day_first_date(text: Column | str) -> Column:
    """``d-M-yyyy`` text (padding optional) as a date; null otherwise."""
    t = F.col(text) if isinstance(text, str) else text
    p = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$"
    return F.when(
        t.rlike(p), _ymd_date(F.regexp_extract(t, p, 3), F.regexp_extract(t, p, 2), F.regexp_extract(t, p, 1))
    )


def _signed_decimal(text: Column) -> Column:
    ok = text.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$")
    return F.when(ok, F.bround(text.try_cast("decimal(38,10)"), 2).try_cast("decimal(18,2)"))


def rabobank_amount(bedrag: Column | str) -> Column:
    """Signed amount from Rabobank text: '+' dropped, ',' is the decimal point,
    no other separator allowed."""
    t = F.col(bedrag) if isinstance(bedrag, str) else bedrag
    return _signed_decimal(F.replace(F.replace(t, F.lit("+"), F.lit("")), F.lit(","), F.lit(".")))


def asn_amount(text: Column | str) -> Column:
    """Signed amount from ASN text with a decimal point."""
    t = F.col(text) if isinstance(text, str) else text
    return _signed_decimal(t)


def _finish(df: DataFrame, value: Column, date: Column) -> Normalised:
    df = df.withColumn("_value", value).withColumn("txn_date", date)
    reason = F.when(F.col("txn_date").isNull(), F.lit("bad date")).when(
        F.col("_value").isNull(), F.lit("bad amount")
    )
    df = df.withColumn("_reason", reason)
    rows = (
        df.filter(F.col("_reason").isNull())
        .withColumn("amount", F.abs("_value").cast("decimal(18,2)"))
        .withColumn("financial_type", F.when(F.col("_value") > 0, F.lit(CREDIT)).otherwise(F.lit(DEBIT)))
        .select(*NORMALISED_COLUMNS)
    )
    rejects = df.filter(F.col("_reason").isNotNull()).select(
        "ledger_id", "file_name", "row_no", F.col("_reason").alias("reason")
    )
    return Normalised(rows=rows, rejects=rejects)


def normalise_rabobank(export: DataFrame) -> Normalised:
    """Rabobank rows as normalised transactions.

    The party is the counterparty name and the first three words of the
    first description line, joined by ' - '; a missing part and its
    separator are left out. Code ``tb`` (own-account transfer) is not
    counted.
    """
    words = F.nullif(first_words("omschrijving_1"), F.lit(""))
    party = F.coalesce(F.concat_ws(" - ", F.col("naam_tegenpartij"), words), F.lit(""))
    df = export.select(
        "ledger_id",
        "file_name",
        "row_no",
        "datum",
        "bedrag",
        F.col("code").alias("transaction_type"),
        party.alias("party"),
        F.when(F.col("code") == F.lit(RABOBANK_TRANSFER_CODE), 0).otherwise(1).alias("analyse_ind"),
    )
    return _finish(df, rabobank_amount("bedrag"), parse_iso_date("datum"))


def normalise_asn(export: DataFrame) -> Normalised:
    """ASN rows (columns by position) as normalised transactions.

    The party is the name (column 3) and the first three words of the
    description (column 17, which is wrapped in quotes), joined by ' - ' and
    stripped of spaces and hyphens at both ends. Code ``NGM`` is not
    counted.
    """
    name = F.coalesce(F.col("col_03"), F.lit(""))
    words = first_words(drop_first_and_last("col_17"))
    party = F.when(F.col("col_17").isNull(), strip_chars(name, " -")).otherwise(
        strip_chars(F.concat(name, F.lit(" - "), words), " -")
    )
    df = export.select(
        "ledger_id",
        "file_name",
        "row_no",
        F.col("col_14").alias("transaction_type"),
        party.alias("party"),
        F.when(F.col("col_14") == F.lit(ASN_TRANSFER_CODE), 0).otherwise(1).alias("analyse_ind"),
        "col_00",
        "col_10",
    )
    return _finish(df, asn_amount("col_10"), parse_day_first_date("col_00"))


# Separator between id fields and the marker standing for a null field.
ID_SEPARATOR = "\x1f"
ID_NULL = "\x1e"


def transaction_id(*cols: Column) -> Column:
    """A replay-stable id: SHA-256 of the given values as text, joined by a
    unit separator with nulls marked, shown in the 8-4-4-4-12 form of a UUID."""
    text = F.concat_ws(ID_SEPARATOR, *[F.coalesce(c.cast("string"), F.lit(ID_NULL)) for c in cols])
    h = F.sha2(text, 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def transaction_id_sql(*exprs: str) -> str:
    """The same id as ``transaction_id`` written as DuckDB SQL."""
    parts = ", ".join(f"coalesce(CAST({e} AS VARCHAR), chr(30))" for e in exprs)
    h = f"sha256(concat_ws(chr(31), {parts}))"
    return (
        f"substring({h}, 1, 8) || '-' || substring({h}, 9, 4) || '-' || substring({h}, 13, 4) || '-' || "
        f"substring({h}, 17, 4) || '-' || substring({h}, 21, 12)"
    )


def stamp_new(rows: DataFrame, source: str | Column) -> DataFrame:
    """Give normalised rows their source, line 0, the default category, no
    group and an id derived from ledger, source, file, the row's values and
    its occurrence among identical rows of the file.

    Identical rows (two equal payments on one day) get different ids, and a
    rerun gives the same ids. The occurrence window is partitioned by the
    whole row, so only identical rows ever meet in one group.
    """
    values = ["txn_date", "financial_type", "transaction_type", "party", "amount", "analyse_ind"]
    same = Window.partitionBy("ledger_id", "source", "file_name", *values).orderBy("row_no")
    stamped = rows.withColumn("source", F.lit(source)).withColumn("_occ", F.row_number().over(same))
    tid = transaction_id(
        F.col("ledger_id"), F.col("source"), F.col("file_name"), *[F.col(c) for c in values], F.col("_occ")
    )
    return stamped.select(
        *NORMALISED_COLUMNS,
        "source",
        F.lit(0).alias("line_no"),
        F.lit(UNCATEGORISED).alias("category"),
        F.lit(None).cast("string").alias("group_name"),
        tid.alias("trans_id"),
    )


def stamp_exports(rabobank: DataFrame, asn: DataFrame) -> DataFrame:
    """Both banks' accepted rows, stamped with their source and ids."""
    return stamp_new(normalise_rabobank(rabobank).rows, SOURCE_RABOBANK).unionByName(
        stamp_new(normalise_asn(asn).rows, SOURCE_ASN)
    )


def rabobank_file_rows(files: DataFrame, encoding: str = "ISO-8859-1") -> FileRows:
    """Rabobank export files (ledger_id, file_name, content) as export rows,
    each file's columns found by its own header. ``encoding`` is for contents
    still held as bytes."""
    return rows_by_name(files, RABOBANK_HEADER, RABOBANK_REQUIRED, encoding)


def asn_file_rows(files: DataFrame) -> DataFrame:
    """Headerless ASN export files as export rows ``col_00``..``col_17``."""
    return rows_by_position(files, [f"col_{i:02d}" for i in range(ASN_COLUMNS)])


@dataclass
class ImportedFiles:
    """Normalised rows of both banks, rejected records and rejected files."""

    rows: DataFrame
    rejects: DataFrame
    rejected_files: DataFrame


def import_bank_files(files: DataFrame) -> ImportedFiles:
    """Raw export files of both banks (ledger_id, bank, file_name, content)
    as one set of normalised transactions. Files of other banks, and Rabobank
    files without a needed column, are rejected whole."""
    rabobank = rabobank_file_rows(files.filter(F.col("bank") == F.lit(SOURCE_RABOBANK)))
    asn = asn_file_rows(files.filter(F.col("bank") == F.lit(SOURCE_ASN)))
    known = F.coalesce(F.col("bank").isin(SOURCE_RABOBANK, SOURCE_ASN), F.lit(False))
    unknown = files.filter(~known).select("ledger_id", "bank", "file_name", F.lit("unknown bank").alias("reason"))
    parts = [(SOURCE_RABOBANK, normalise_rabobank(rabobank.rows)), (SOURCE_ASN, normalise_asn(asn))]
    rows, rejects = (
        [getattr(n, side).withColumn("bank", F.lit(bank)) for bank, n in parts] for side in ("rows", "rejects")
    )
    columns = ["ledger_id", "bank", *[c for c in NORMALISED_COLUMNS if c != "ledger_id"]]
    return ImportedFiles(
        rows=rows[0].unionByName(rows[1]).select(*columns),
        rejects=rejects[0].unionByName(rejects[1]).select("ledger_id", "bank", "file_name", "row_no", "reason"),
        rejected_files=rabobank.rejected_files.withColumn("bank", F.lit(SOURCE_RABOBANK)).unionByName(unknown),
    )


def read_rabobank_csv(spark: SparkSession, paths: list[str], ledger_id: str | Column) -> DataFrame:
    """Rabobank CSV exports (Latin-1, with a header) as export rows."""
    return rabobank_file_rows(load_files(spark, paths, ledger_id)).rows


def read_asn_csv(spark: SparkSession, paths: list[str], ledger_id: str | Column) -> DataFrame:
    """Headerless ASN CSV exports (UTF-8) as export rows."""
    return asn_file_rows(load_files(spark, paths, ledger_id))


# Budget file header names and the columns they fill.
BUDGET_HEADER = {"GROUP": "group_name", "CATEGORY": "category", "YEAR_MONTH": "year_month", "BUDGET": "budget"}


def read_budget_csv(spark: SparkSession, paths: list[str], ledger_id: str | Column) -> DataFrame:
    """Budget files (UTF-8 with a header) as waiting uploads, with the file
    name as ``source_file``. Values stay text, and a column the file lacks is
    null: ``import_budget_files`` validates them."""
    rows = rows_by_name(load_files(spark, paths, ledger_id), BUDGET_HEADER).rows
    return rows.withColumnRenamed("file_name", "source_file").withColumn("remark", F.lit(None).cast("string"))
