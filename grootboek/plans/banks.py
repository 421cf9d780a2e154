"""Bank export jobs: normalise both layouts and stamp new transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grootboek.sources import banks, store, tables


def normalise_rabobank(spark: SparkSession, folder: str) -> DataFrame:
    return banks.normalise_rabobank(tables.rabo_export_rows(spark, folder)).rows


def normalise_rabobank_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return banks.normalise_rabobank(tables.rabo_export_rows(spark, folder)).rejects


def normalise_asn(spark: SparkSession, folder: str) -> DataFrame:
    return banks.normalise_asn(tables.asn_export_rows(spark, folder)).rows


def normalise_asn_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return banks.normalise_asn(tables.asn_export_rows(spark, folder)).rejects


def stamp_new(spark: SparkSession, folder: str) -> DataFrame:
    return banks.stamp_exports(tables.rabo_export_rows(spark, folder), tables.asn_export_rows(spark, folder))


_WORDS = "array_to_string(regexp_extract_all({s}, '\\S+')[1:3], ' ')"


def _ymd(y: str, m: str, d: str) -> str:
    return f"CAST(try_strptime({y} || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0'), '%Y-%m-%d') AS DATE)"


def _signed(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+([.][0-9]+)?') "
        f"THEN CAST(round_even(CAST({text} AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END"
    )


NORMALISE_RABOBANK_SQL = f"""
WITH r AS (
    SELECT *,
        CASE WHEN regexp_full_match(datum, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
             THEN {_ymd("split_part(datum, '-', 1)", "split_part(datum, '-', 2)", "split_part(datum, '-', 3)")}
        END AS d,
        {_signed("replace(replace(bedrag, '+', ''), ',', '.')")} AS v
    FROM rabo_export_rows
)
SELECT ledger_id, file_name, row_no, d AS txn_date,
       CASE WHEN v > 0 THEN 'credit' ELSE 'debet' END AS financial_type,
       code AS transaction_type,
       coalesce(concat_ws(' - ', naam_tegenpartij, nullif({_WORDS.format(s="omschrijving_1")}, '')), '') AS party,
       CAST(abs(v) AS DECIMAL(18,2)) AS amount,
       CASE WHEN code = 'tb' THEN 0 ELSE 1 END AS analyse_ind
FROM r WHERE d IS NOT NULL AND v IS NOT NULL"""

NORMALISE_ASN_SQL = f"""
WITH r AS (
    SELECT *,
        CASE WHEN regexp_full_match(col_00, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}')
             THEN {_ymd("split_part(col_00, '-', 3)", "split_part(col_00, '-', 2)", "split_part(col_00, '-', 1)")}
        END AS d,
        {_signed("col_10")} AS v,
        CASE WHEN length(col_17) >= 2 THEN substring(col_17, 2, length(col_17) - 2)
             WHEN col_17 IS NOT NULL THEN '' END AS descr
    FROM asn_export_rows
)
SELECT ledger_id, file_name, row_no, d AS txn_date,
       CASE WHEN v > 0 THEN 'credit' ELSE 'debet' END AS financial_type,
       col_14 AS transaction_type,
       CASE WHEN col_17 IS NULL THEN trim(coalesce(col_03, ''), ' -')
            ELSE trim(coalesce(col_03, '') || ' - ' || {_WORDS.format(s="descr")}, ' -') END AS party,
       CAST(abs(v) AS DECIMAL(18,2)) AS amount,
       CASE WHEN col_14 = 'NGM' THEN 0 ELSE 1 END AS analyse_ind
FROM r WHERE d IS NOT NULL AND v IS NOT NULL"""

_ID_VALUES = ["txn_date", "financial_type", "transaction_type", "party", "amount", "analyse_ind"]

STAMP_NEW_SQL = f"""
WITH rabo AS ({NORMALISE_RABOBANK_SQL}),
asn AS ({NORMALISE_ASN_SQL}),
u AS (SELECT *, 'Rabobank' AS source FROM rabo UNION ALL SELECT *, 'ASN Bank' AS source FROM asn),
o AS (SELECT *, row_number() OVER (PARTITION BY source, ledger_id, file_name, {", ".join(_ID_VALUES)}
                                   ORDER BY row_no) AS occ FROM u)
SELECT ledger_id, file_name, row_no, txn_date, financial_type, transaction_type, party, amount, analyse_ind,
       source, 0 AS line_no, 'Niet-gecategoriseerd' AS category, CAST(NULL AS VARCHAR) AS group_name,
       {banks.transaction_id_sql("ledger_id", "source", "file_name", *_ID_VALUES, "occ")} AS trans_id
FROM o"""


def write_normalised(spark: SparkSession, folder: str, out_root: str) -> dict[str, str]:
    """Write both banks' accepted rows and their rejects (with reasons) under
    ``out_root``: ``rows/<bank>`` and ``rejects/<bank>``."""
    out = {}
    for bank, result in (
        ("rabobank", banks.normalise_rabobank(tables.rabo_export_rows(spark, folder))),
        ("asn", banks.normalise_asn(tables.asn_export_rows(spark, folder))),
    ):
        out[f"rows/{bank}"] = store.write_side_output(result.rows, f"{out_root.rstrip('/')}/rows/{bank}")
        out[f"rejects/{bank}"] = store.write_side_output(result.rejects, f"{out_root.rstrip('/')}/rejects/{bank}")
    return out
