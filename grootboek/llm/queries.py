"""The operators applied to whole stored tables.

Each function takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``, and returns one digest row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .decontamination import find_leaks
from .host_quality import breaks_rules, judge_by_host, with_measures
from .jaccard_join import link_near_duplicates
from .lexical_search import rank_documents
from .license_scan import scan_licenses
from .line_dedup import delete_repeated_lines
from .mixing import mix_sources
from .sharding import shuffle_into_shards
from .storage import new_path, stored
from .substring_dedup import remove_repeated_passages
from .suffix_tree_lm import score_documents
from .token_codes import read_token_files, write_token_files
from .url_filter import UrlRule, judge_urls
from .words import WORD_PATTERN

URL_RULES = (
    UrlRule("allow", "com/"),
    UrlRule("block", "example.com/en/"),
    UrlRule("allow", "www.example.com/en/"),
    UrlRule("block", "net/es/"),
    UrlRule("block", "net/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 24
LICENSE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_count(text: str) -> F.Column:
    """Words in a text; null counts as a text without words."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, from a uniform shuffle into shards of equal row counts."""
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
    )
    return shuffle_into_shards(docs, "doc_id", SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, for source weights 5, 2 and 1."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("words"))
    return mix_sources(docs, "source", "doc_id", "words", SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict by URL: by rule where one fits, by the trained model elsewhere."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, "url", URL_RULES).drop("url")


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's rule measures and whether it is kept, its source's record included."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    measured = stored(
        with_measures(docs, keep_text=False).withColumn("base_failed", breaks_rules()), "quality-measures"
    )
    return judge_by_host(measured, "source", "base_failed").drop("source")


def link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of 5-word shingles and its group of near duplicates."""
    return link_near_duplicates(_table(spark, folder, "documents"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, verbatim or edited, with the passage's place and score."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def score_document_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability under the suffix tree and under word frequencies.

    A tenth of the documents, chosen by a checksum of the id, is held out from training.
    """
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 10 == 0
    return score_documents(_table(spark, folder, "documents"), "doc_id", "text", held_out)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, token count and checksum in the token files written from the whole table."""
    path = new_path(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_token_files(spark, path)


def remove_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, those in passages that also stand elsewhere, and a checksum of the rest."""
    return remove_repeated_passages(_table(spark, folder, "documents"))


def delete_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lines, how many were deleted as copies, and a checksum of the text that is left."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return delete_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by the terms they share."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def scan_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states, by plain phrases and by signature rules."""
    return scan_licenses(_table(spark, folder, "documents").select("doc_id", "text"), LICENSE_PHRASES).drop("text")
