"""Lexical search, licence scans and hard-negative mining, against plain versions of each."""

from __future__ import annotations

import re
from collections import Counter
from math import floor, inf, log, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from grootboek.llm.hard_negatives import Codes, mine_hard_negatives, rotation
from grootboek.llm.lexical_search import rank_documents
from grootboek.llm.license_rules import signatures
from grootboek.llm.license_scan import REACH, scan_licenses
from tests.llm.texts import made_up_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, items, top: int) -> list[tuple]:
    counted = [(key, Counter(terms(text))) for key, text in docs]
    counted = [(key, c) for key, c in counted if c]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    wanted: dict[int, set[str]] = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, own in wanted.items():
        scored = []
        for key, c in counted:
            m = 50 + 50 * sum(c.values()) * n // total
            weight = {t: floor(1000 * log((2 * n + 2) / (2 * df[t] + 1))) for t in own if t in c}
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weight.items())
            if score > 0:
                scored.append((-score, key is not None, key or 0, key))
        out += [(item, rank, key, -score) for rank, (score, _, _, key) in enumerate(sorted(scored)[:top], 1)]
    return out


@pytest.mark.parametrize("options", [{}, {"block_bytes": 5000}])
def test_search_equals_scoring_every_document(spark, options):
    docs = [(key, text) for key, text, _ in made_up_documents(3)]
    docs += [docs[5], (None, docs[6][1]), (900, "Été-ÉTÉ été " * 4000)]
    items = [(k, docs[3 * k][1]) for k in range(12)] + [(3, "one Two"), (50, None), (51, " - "), (52, "été"), (53, docs[0][1])]
    found = rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("extra")),
        spark.createDataFrame(items, "item_id long, text string").withColumn("rank", F.lit("extra")),
        top=7,
        **options,
    )
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_search(docs, items, 7), key=str)


def test_search_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b")], "doc_id long, item_id long, text string")
    assert rank_documents(none, some).count() == rank_documents(some, none).count() == rank_documents(none, none).count() == 0


PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def test_licence_phrases_are_counted_at_every_place(spark):
    # Made-up documents with licence phrases put into them.
    texts = [(key, text) for key, text, _ in made_up_documents(4, 20)]
    texts += [
        (500 + k, f"{(text or '')[: 40 * k]} {phrase.title()}! {text} the {phrase.upper()} mit-license")
        for k, (phrase, (_, text)) in enumerate(zip([*PHRASES] * 4, texts, strict=False))
    ]
    texts += [(None, "general public licence"), (600, "MIT License " * 2_000), (600, "MIT License " * 2_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("labels", F.lit("extra"))
    found = scan_licenses(docs, PHRASES).collect()
    assert len(found) == len(texts)
    for r in found:
        own = terms(r["text"])
        places = {
            label: [k for k in range(len(own)) if own[k : k + len(phrase.split())] == phrase.split()]
            for phrase, label in PHRASES.items()
        }
        every = sorted(k for at in places.values() for k in at)
        assert (r["n_words"], r["n_base"]) == (len(own), len(every))
        assert (r["first_word"], r["last_word"]) == ((every[0], every[-1]) if every else (None, None))
        assert r["base_labels"] == ",".join(sorted(label for label, at in places.items() if at))
        assert set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(","))
        assert 0 <= r["score"] <= 1
    assert scan_licenses(docs.limit(0), PHRASES).count() == 0


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under the Apache License, Version 2.0 (the License).", "apache,apache-2.0"),
        ("GNU Lesser General Public Licence, version 2.1 only", "lgpl-2.1"),
        ("Licensed under CC BY-NC 4.0. All rights reserved.", "all-rights-reserved,cc-by-nc"),
        ("BSD 3-Clause License", "bsd-3-clause"),
        ("# SPDX-License-Identifier: MIT", "spdx-mit"),
        ("He got his driving license in March; the CC was a mile away.", ""),
        ("the MIT license and the Apache License 2.0", "apache,apache-2.0,mit"),
    ],
)
def test_signatures_keep_the_most_specific_statement(spark, text, labels):
    row = scan_licenses(spark.createDataFrame([(text,)], "text string"), PHRASES).first()
    assert row["labels"] == labels
    assert (row["score"] > 0) == bool(labels)


def test_signatures_fit_the_words_looked_at():
    for keyword, label, pattern in signatures():
        assert re.fullmatch("[a-z0-9]+", keyword), pattern
        before, after = pattern.split("=")
        assert max(before.count(" "), after.count(" ") + 8 * ("{0,8}" in before)) < REACH, label
        re.compile(pattern)


def plain_negatives(rows, positives: int, negatives: int) -> list[tuple]:
    usable = [
        (key, label, np.floor(256 * np.array(v)).astype(int))
        for key, v, label in rows
        if None not in (key, v, label) and None not in v and np.isfinite(v).all()
    ]
    out = []
    for anchor, label, own in usable:
        if anchor % 10 == 0:
            scored = sorted((-int(v @ own), key, other) for key, other, v in usable)
            for s, positive, _ in [x for x in scored if x[2] == label and x[1] != anchor][:positives]:
                fit = [x for x in scored if x[2] != label and 30 * -s <= 100 * -x[0] <= 90 * -s][:negatives]
                out += [(anchor, positive, rank, key, -s, -t) for rank, (t, key, _) in enumerate(fit, 1)]
    return out


@pytest.mark.parametrize("options", [{}, {"group_rows": 60, "group_anchors": 3}, {"levels": 1, "planes": 2}])
def test_negatives_equal_those_of_scoring_every_pair(spark, options):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((6, 70))
    rows = [(k, (centres[k % 6] + rng.standard_normal(70)).tolist(), int(rng.integers(3))) for k in range(300)]
    # Many equal vectors, and rows that take no part.
    rows += [(300 + k, rows[0][1], k % 2) for k in range(80)]
    rows += [(1000, None, 1), (1010, [1.0, None] * 35, 1), (1020, [nan] * 70, 1), (1030, [inf] * 70, 1), (1040, [0.0] * 70, 1)]
    rows += [(1050, [0.1] * 70, None), (None, [0.1] * 70, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("part", F.lit("extra"))
    found = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, positives=3, negatives=4, **options)
    assert sorted(map(tuple, found.collect())) == sorted(plain_negatives(rows, 3, 4))
    assert mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_intervals_hold_every_inner_product():
    rng = np.random.default_rng(3)
    vectors, turn = rng.standard_normal((500, 100)), rotation(100)
    widths = []
    for levels in (1, 4):
        found, off = Codes.of(vectors, turn, levels).estimate(vectors[0], turn, 6)
        assert (np.abs(found - vectors @ vectors[0]) <= off).all()
        widths.append(off.mean())
    assert widths[1] < widths[0] / 3
