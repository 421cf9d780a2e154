"""Exact shard sizes and source targets."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import decontamination, near_duplicates, quality_rules, sharding, source_mix
from grootboek.llm.mixing import mix_sources, source_targets
from grootboek.llm.sharding import communication_matrix, hypergeometric, shuffle_into_shards
from tests.llm.texts import SCHEMA, made_up_documents


def test_draws_follow_the_hypergeometric_law():
    rng = random.Random(3)
    draws = [hypergeometric(rng, 30, 70, 20) for _ in range(20_000)]
    mean = sum(draws) / len(draws)
    variance = sum((d - mean) ** 2 for d in draws) / len(draws)
    assert mean == pytest.approx(6, abs=0.06)
    assert variance == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.05)
    assert 0 <= hypergeometric(rng, 10**10, 2 * 10**10, 10**6) <= 10**6


def test_matrix_has_the_given_sums():
    rows, columns = [5, 0, 17, 8], [10, 10, 9, 1]
    matrix = communication_matrix(rows, columns, 1)
    assert [sum(r) for r in matrix] == rows
    assert [sum(c) for c in zip(*matrix, strict=True)] == columns


def test_shards_differ_by_one_row_and_slots_have_no_gaps(spark):
    rows = made_up_documents(9)
    docs = spark.createDataFrame([*rows, *rows[:5], (None, None, None)], SCHEMA).withColumn("Shard", F.lit("x"))
    found = shuffle_into_shards(docs, "doc_id", 7)
    assert found.columns == ["doc_id", "text", "source", "shard", "slot"]
    slots = defaultdict(list)
    for r in found.collect():
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = shuffle_into_shards(docs.repartition(3), "doc_id", 7)
    assert sorted(map(str, again.collect())) == sorted(map(str, found.collect()))
    assert shuffle_into_shards(docs.limit(0), "doc_id", 7).count() == 0


def test_large_tables_are_dealt_in_more_blocks(spark):
    docs = spark.range(5000).withColumnRenamed("id", "doc_id")
    slots = defaultdict(list)
    # 5000 rows, 20 at a time: 256 blocks and 64 pieces of each of four shards.
    for r in shuffle_into_shards(docs, "doc_id", 4, rows_at_once=20).collect():
        slots[r["shard"]].append((r["slot"], r["doc_id"]))
    assert sorted(slots) == [0, 1, 2, 3]
    assert all(sorted(slot for slot, _ in s) == list(range(1250)) for s in slots.values())
    assert len({key for s in slots.values() for _, key in s}) == 5000
    # Ids and slots are independent: their correlation has a standard error of 0.03.
    for s in slots.values():
        assert abs(np.corrcoef(np.array(s).T)[0, 1]) < 0.12


def test_copies_of_a_document_are_dealt_out_one_by_one(spark):
    rows = [(k, f"text {k}", "s") for k in range(400) for _ in range(3)] + [(None, f"text {k}", "s") for k in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sharding(spark, docs, "")
    assert found.columns == ["doc_id", "text", "source", "shard", "slot"]
    shards, unnamed = defaultdict(list), defaultdict(int)
    for r in found.collect():
        shards[r["doc_id"]].append(r["shard"])
    for shard in shards.pop(None):
        unnamed[shard] += 1
    # Three copies fall into one of 24 shards with a chance of 1 in 576.
    assert sum(len(set(own)) == 1 for own in shards.values()) < 10
    assert len(unnamed) == 24 and max(unnamed.values()) < 40


def test_columns_named_like_an_operators_own_keep_their_values(spark, scratch_dir):
    names = ["n_words", "Kept", "size", "target", "copies", "_key", "_copy"]
    docs = spark.createDataFrame([(k, " ".join(f"w{k}x{j}" for j in range(30)), "s") for k in range(20)], SCHEMA)
    docs = docs.select(*[F.concat(F.lit(name), "doc_id").alias(name) for name in names], "*")
    spark.createDataFrame([(1, "none of these words")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for stage in (quality_rules, near_duplicates, decontamination, source_mix):
        found = stage(spark, docs, scratch_dir)
        assert found.columns == docs.columns
        assert sorted(found.collect()) == sorted(docs.collect())


def _targets(sizes, weights, repeats):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-9 and free:
        share = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / share
        left = 0.0
        for s in list(free):
            if target[s] >= repeats * sizes[s]:
                left += target[s] - repeats * sizes[s]
                target[s] = repeats * sizes[s]
                free.remove(s)
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_resharing(spark, seed):
    rng = random.Random(seed)
    sizes = {name: rng.choice([0, 3, 50, 400, 9000]) for name in ["a", "B", "é", "zz", "b", "", None]}
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r["source"]: r["target"] for r in source_targets(df, (5, 2, 1), 3).collect()}
    assert found == pytest.approx(_targets(sizes, (5, 2, 1), 3))


def test_taken_sizes_come_near_the_targets(spark):
    rng = random.Random(4)
    rows = [(k, rng.choice(["a", "a", "a", "b", "c", None]), rng.randint(0, 9)) for k in range(6000)]
    docs = spark.createDataFrame(rows, "id long, source string, size long").withColumn("threshold", F.lit(1))
    for limit in (20_000, 0):
        mixed = mix_sources(docs, "source", "id", "size", (5, 2, 1), broadcast_rows=limit)
        sums = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"))
        for r in sums.collect():
            assert abs(r["taken"] - r["target"]) <= 9
    assert mix_sources(docs.limit(0), "source", "id", "size", (1,)).count() == 0
