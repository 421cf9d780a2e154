"""From raw documents to shuffled training shards, in five stages.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the stored
tables, and returns the documents that the next one works on. Every result is
written as Parquet and read back, so a stage never repeats its predecessors.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grootboek.llm.decontamination import drop_leaking
from grootboek.llm.host_quality import MEASURES, breaks_rules, judge_by_host, with_measures
from grootboek.llm.jaccard_join import keep_one_of_each
from grootboek.llm.mixing import mix_sources
from grootboek.llm.queries import SHARDS, SOURCE_WEIGHTS, word_count
from grootboek.llm.sharding import shuffle_into_shards
from grootboek.llm.storage import stored


READ = ("doc_id", "text", "source")


# Whole texts pass through Python in the first three stages; few rows at a time keep its workers small.
ROWS_AT_ONCE = 1000


def few_rows_at_once(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)


def row_place() -> Column:
    """A hash of where a row of a Parquet table stands, however its files are read."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


def with_row_place(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_place`` as ``_row``; rows that don't come straight from a Parquet table are written first."""
    try:
        return docs.withColumn("_row", row_place())
    except AnalysisException:
        return stored(docs, "documents").withColumn("_row", row_place())


def packed(docs: DataFrame) -> DataFrame:
    """The columns that the stages read, and all others in one struct, where no operator's own columns replace them."""
    others = [c for c in docs.columns if c.lower() not in READ]
    return docs.select(*READ, *([F.struct(*others).alias("_others")] if others else []))


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, for rows made from ``packed(docs)``."""
    return rows.select(*[F.col(c) if c.lower() in READ else F.col("_others")[c].alias(c) for c in docs.columns])


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break the rules or come from a source where most do."""
    few_rows_at_once(spark)
    measured = with_measures(packed(docs)).withColumn("base_failed", breaks_rules()).drop(*MEASURES)
    judged = judge_by_host(stored(measured, "quality-measures"), "source", "base_failed")
    return unpacked(judged.where("kept"), docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    few_rows_at_once(spark)
    return unpacked(keep_one_of_each(packed(docs)), docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    few_rows_at_once(spark)
    return unpacked(drop_leaking(packed(docs), spark.read.parquet(f"{folder}/benchmark.parquet")), docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source to its target weight; documents of small sources are repeated."""
    mixed = mix_sources(packed(docs), "source", "doc_id", word_count("text"), SOURCE_WEIGHTS)
    repeated = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return unpacked(mixed.withColumn("_copy", repeated), docs)


def sharding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shuffle the documents into shards of equal size; copies of a document are dealt out one by one."""
    # A row's place in its file tells copies apart without moving the texts once more.
    return shuffle_into_shards(with_row_place(docs), "_row", SHARDS).drop("_row")


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
    ("sharding", sharding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return STAGES[-1][1](spark, docs, folder)
