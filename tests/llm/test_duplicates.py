"""Near duplicates, repeated passages and repeated lines against brute-force versions."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from grootboek.llm import jaccard_join
from grootboek.llm.components import connected_components
from grootboek.llm.fm_index import FMIndex
from grootboek.llm.jaccard_join import keep_one_of_each, least_difference, link_near_duplicates, sketch
from grootboek.llm.line_dedup import delete_repeated_lines
from grootboek.llm.substring_dedup import remove_repeated_passages
from tests.llm.texts import SCHEMA, made_up_documents, words


def _linked(rows):
    sets = {}
    for key, text, _ in rows:
        w = words(text, lower=True)
        sets[key] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {key: key for key in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {(key, len(sets[key]), find(key)) for key in sets}


@pytest.mark.parametrize("reach", [1, 16])
def test_near_duplicate_groups_equal_brute_force(spark, reach):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in link_near_duplicates(docs, reach=reach).collect()} == _linked(rows)


def test_one_document_of_each_group_stays(spark):
    rows = made_up_documents(2)
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {group for _, _, group in _linked(rows)}
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_whole_sets_are_stored_for_likely_pairs_only(spark, monkeypatch):
    stored, held = jaccard_join.stored, []

    def counted(df, *args):
        table = stored(df, *args)
        held.append(table.count() if "shingles" in table.columns else 0)
        return table

    monkeypatch.setattr(jaccard_join, "stored", counted)
    shared = " ".join(f"s{k}" for k in range(80))
    texts = [" ".join([*(f"{x}{k}" for k in range(80)), shared]) for x in "abcdef"]
    docs = spark.createDataFrame([(k, t, "s") for k, t in enumerate([*texts, texts[0] + " end"])], SCHEMA)
    links = {r["doc_id"]: r["component_id"] for r in link_near_duplicates(docs).collect()}
    assert links == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 0}
    assert sum(held) == 2


def test_sketches_never_exceed_the_difference():
    rng = np.random.default_rng(5)
    for size in (1, 31, 32, 33, 500, 5000):
        for new in (0, 1, size // 9, size):
            a = rng.integers(0, 2**64, size + new, dtype=np.uint64)
            least = least_difference(sketch(a[:size]), sketch(a[new:]))
            assert new / 2 < least <= 2 * new or new < 10 and least <= 2 * new


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    a, b = " ".join(f"a{k}" for k in range(30)), " ".join(f"b{k}" for k in range(30))
    rows = [(1, a, "s"), (1, a, "s"), (2, a, "s"), (2, b, "s"), (3, None, "s"), (4, None, "s"), (None, b + " end", "s")]
    kept = keep_one_of_each(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept) == [(0, b + " end"), (1, a), (3, ""), (4, "")]


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7), (300, 300)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(21)} | {k: 100 for k in range(100, 130)} | {300: 300}


def test_index_counts_runs_as_a_scan_does():
    rng = np.random.default_rng(0)
    for _ in range(40):
        length = int(rng.integers(1, 6))
        texts = [rng.integers(0, 3, int(rng.integers(1, 12))).astype(np.uint64) for _ in range(8)]
        weights = rng.integers(1, 4, len(texts))
        runs = [[tuple(t[k : k + length].tolist()) for k in range(len(t) - length + 1)] for t in texts]
        counts = Counter()
        for own, weight in zip(runs, weights.tolist(), strict=True):
            for run in own:
                counts[run] += weight
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        found = FMIndex(np.concatenate(texts), bounds, length).occurrences(weights)
        assert [f.tolist() for f in found] == [[counts[r] for r in own] for own in runs]


@pytest.mark.parametrize(("length", "common"), [(35, 100_000), (12, 2), (3, 100_000)])
def test_removed_passages_equal_brute_force(spark, length, common):
    rows = made_up_documents(3)
    split = [words(text) for _, text, _ in rows]
    counts = Counter(tuple(w[k : k + length]) for w in split for k in range(len(w) - length + 1))
    expected = set()
    for (key, _, _), w in zip(rows, split, strict=True):
        gone = set()
        for k in range(len(w) - length + 1):
            if counts[tuple(w[k : k + length])] > 1:
                gone.update(range(k, k + length))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        expected.add((key, len(w), len(gone), sha256(kept.encode()).hexdigest()))
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in remove_repeated_passages(docs, length=length, common=common).collect()} == expected
    assert remove_repeated_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("enough", [1, 3, 7, 15, 40])
def test_deleted_lines_equal_brute_force(spark, enough):
    rows = made_up_documents(4)
    again = ["\n".join((rows[k][1] or "").split("\n")[lo:hi]) for k, lo, hi in [(20, 1, 4), (21, 0, 3), (22, 2, 9), (23, 1, 2), (20, 2, 7)]]
    rows += [(500 + k, f"start {k}\n{text}\n\n{text}\nend", None) for k, text in enumerate(again)]
    seen, alone, expected = set(), set(), set()
    for key, text, _ in rows:
        lines = (text or "").split("\n")
        full = [k for k, line in enumerate(lines) if words(line)]
        gone = set()
        for k in range(len(full)):
            parts = [tuple(lines[at] for at in full[k:end]) for end in range(k + 1, len(full) + 1)]
            for part in parts:
                if sum(len(words(line)) for line in part) >= enough and part in seen:
                    gone.update(full[k : k + len(part)])
            seen.update(parts)
        if len(full) == 1:
            gone.update(full if lines[full[0]] in alone else [])
            alone.add(lines[full[0]])
        left = "\n".join(line for k, line in enumerate(lines) if k not in gone)
        expected.add((key, None if text is None else left, len(full), len(gone)))
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("source", "N_lines").withColumn("removed", F.lit(1))
    found = delete_repeated_lines(docs, min_words=enough)
    assert found.columns == ["doc_id", "text", "removed", "n_lines", "n_removed"]
    assert {tuple(r) for r in found.drop("removed").collect()} == expected


def test_program_code_stays_whole_and_long_passages_go(spark):
    # Made-up program code and a made-up notice.
    code = ["if (a) {\n  f();\n} else {\n  g();\n}\n}", "if (a) {\n  h();\n} else {\n  k();\n}\n}", "while (b) {\n  if (a) {\n  }\n}\n}"]
    notice = "All texts of this site may be read by everyone who comes here\nbut none may be sold or sent on\nAsk us"
    rows = [*enumerate(code), (10, f"one\n{notice}"), (11, f"{notice}\ntwo"), (12, "yes"), (13, "yes"), (14, "yes\nno")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in delete_repeated_lines(docs).collect()}
    assert found == dict(rows) | {11: "two", 13: ""}
    assert delete_repeated_lines(docs.limit(0)).count() == 0


def test_long_documents_at_the_threshold(spark):
    def document(own: str, shared: int, size: int) -> str:
        return " ".join([f"{own[0]}{k}" for k in range(shared)] + [f"{own}x{k}" for k in range(size - shared)])

    rows = [
        # 2000 shared shingles of 2500 link; 1999 of 2501 do not.
        (1, document("a", 2254, 2254), "s"),
        (2, document("ab", 2004, 2254), "s"),
        (3, document("ac", 2003, 2254), "s"),
        # Sets of 1900 and 2300 shingles: 1867 shared ones link, 1866 do not.
        (4, document("d", 1904, 1904), "s"),
        (5, document("de", 1871, 2304), "s"),
        (6, document("df", 1870, 2304), "s"),
    ]
    found = {r["doc_id"]: r["component_id"] for r in link_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 6}
