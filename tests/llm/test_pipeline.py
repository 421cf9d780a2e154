"""The corpus pipeline as a whole."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import SCHEMA, made_up_documents, words


def _run(spark, folder, docs, items):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, folder)


def test_whole_run_keeps_clean_documents_once_or_more(spark, scratch_dir):
    rows = [r for r in made_up_documents(9) if r[2] is not None]
    leaked = next(r for r in rows if len(words(r[1])) > 60)
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("n_words", F.lit("extra"))
    out = _run(spark, scratch_dir, docs, [(1, " ".join(words(leaked[1])[5:40])), (2, None)])
    found = out.collect()
    kept = {r["doc_id"] for r in found}
    assert kept and leaked[0] not in kept and {*docs.columns} <= {*out.columns}
    texts = dict(r[:2] for r in rows)
    assert all(len(words(r["text"])) >= 20 and r["text"] == texts[r["doc_id"]] and r["n_words"] == "extra" for r in found)


def test_whole_run_of_an_empty_table(spark, scratch_dir):
    assert _run(spark, scratch_dir, spark.createDataFrame([], SCHEMA), []).count() == 0
