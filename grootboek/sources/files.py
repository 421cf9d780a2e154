"""Whole CSV files as rows: columns found per file, by header name or position.

Export and budget files are small, many, and differ in layout, and a quoted
field may hold line breaks. So a file is one row (its content as text or
bytes) until it is parsed, each with its own header: the files read beside it
never change its rows, and a row's number counts the records of its own file.
"""

from __future__ import annotations

import csv
import io
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_COLUMNS = ["ledger_id", "file_name"]


@dataclass
class FileRows:
    """Rows of the readable files, and one rejection per unreadable file."""

    rows: DataFrame
    rejected_files: DataFrame


def parse_csv(content: str | bytes, encoding: str) -> list[list[str | None]]:
    """The records of one file. Blank lines don't count, empty fields are
    None, and bytes that are no text in ``encoding`` become replacement signs."""
    text = content.decode(encoding, errors="replace") if isinstance(content, bytes) else content
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 1))
    records = csv.reader(io.StringIO(text, newline=""))
    return [[field or None for field in r] for r in records if r and not (len(r) == 1 and r[0].isspace())]


def csv_records(content: str, encoding: str) -> Column:
    """Each file's records as an array of field arrays."""

    @F.pandas_udf("array<array<string>>")
    def parse(contents: pd.Series) -> pd.Series:
        return contents.map(lambda c: None if c is None else parse_csv(c, encoding))

    return parse(F.col(content))


def rows_by_name(
    files: DataFrame, header: dict[str, str], required: tuple[str, ...] = (), encoding: str = "utf-8-sig"
) -> FileRows:
    """Records below each file's header line, as text columns.

    ``header`` maps header names to column names; the first column of a name
    counts, others are ignored, and one the file lacks is null. A file that
    lacks a ``required`` name is rejected whole.
    """
    parsed = files.select(*FILE_COLUMNS, csv_records("content", encoding).alias("_records"))
    names = F.coalesce(F.get("_records", F.lit(0)), F.array().cast("array<string>"))
    placed = parsed.withColumn(
        "_at", F.struct(*[F.array_position(names, F.lit(h)).cast("int").alias(c) for h, c in header.items()])
    )
    lacking = F.array_compact(
        F.array(F.lit(None).cast("string"), *[F.when(F.col("_at")[header[h]] == 0, F.lit(h)) for h in required])
    )
    judged = placed.withColumn("_lacking", lacking)
    body = F.slice("_records", F.lit(2), F.greatest(F.size("_records") - 1, F.lit(0)))
    rows = judged.filter(F.size("_lacking") == 0).select(
        *FILE_COLUMNS, "_at", F.posexplode(body).alias("row_no", "_fields")
    )
    value = {c: F.when(F.col("_at")[c] > 0, F.get("_fields", F.col("_at")[c] - 1)) for c in header.values()}
    return FileRows(
        rows=rows.select(*FILE_COLUMNS, "row_no", *[v.alias(c) for c, v in value.items()]),
        rejected_files=judged.filter(F.size("_lacking") > 0).select(
            *FILE_COLUMNS, F.concat(F.lit("no column "), F.array_join("_lacking", ", ")).alias("reason")
        ),
    )


def rows_by_position(files: DataFrame, columns: list[str], encoding: str = "utf-8-sig") -> DataFrame:
    """All records of headerless files, as text columns named in order."""
    records = files.select(*FILE_COLUMNS, F.posexplode(csv_records("content", encoding)).alias("row_no", "_fields"))
    return records.select(
        *FILE_COLUMNS, "row_no", *[F.get("_fields", F.lit(i)).alias(c) for i, c in enumerate(columns)]
    )


def named_files(loaded: DataFrame, ledger_id: str | Column) -> DataFrame:
    """Files loaded as ``binaryFile`` with their ledger and bare file name."""
    ledger = F.lit(ledger_id) if isinstance(ledger_id, str) else ledger_id
    return loaded.select(ledger.alias("ledger_id"), F.element_at(F.split("path", "/"), -1).alias("file_name"), "content")


def load_files(spark: SparkSession, paths: list[str], ledger_id: str | Column) -> DataFrame:
    """The files at ``paths``, one row each. ``ledger_id`` may be a column
    over ``path``, such as the name of the file's folder."""
    return named_files(spark.read.format("binaryFile").load(paths), ledger_id)
