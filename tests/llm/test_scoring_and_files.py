"""Language model scores, token files, quality rules, benchmark leaks and URL verdicts."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from grootboek.llm.decontamination import align, drop_leaking, find_leaks, words_found
from grootboek.llm.host_quality import breaks_rules, judge_by_host, with_measures
from grootboek.llm.suffix_tree_lm import byte_stream, score_documents, train_suffix_tree
from grootboek.llm.token_codes import DirectCodes, TextEncoder, read_token_files, read_tokens, write_token_files
from grootboek.llm.url_filter import UrlRule, judge_urls
from grootboek.llm.words import split_words
from tests.llm.texts import SCHEMA, made_up_documents, words


def test_word_scores_equal_their_formula_and_the_tree_learns(spark):
    rows = made_up_documents(5)
    docs = spark.createDataFrame([*rows, rows[3]], SCHEMA)
    held_out = F.col("doc_id") % 5 == 0
    tokens = {key: [*words(text, lower=True), "\n"] for key, text, _ in rows}
    counts = Counter(t for key, own in tokens.items() if key % 5 for t in own)
    counts.update(tokens[3])
    total, distinct = sum(counts.values()), len(counts)
    found = score_documents(docs, "doc_id", "text", held_out).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        own = tokens[r["doc_id"]]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(t in counts for t in own), total)
        assert r["held_out"] == (r["doc_id"] % 5 == 0)
        assert r["base_score"] == pytest.approx(base)
        assert r["score"] < 0


def test_scores_mix_the_tree_with_word_counts(spark):
    rows = made_up_documents(6)
    docs = spark.createDataFrame(rows, SCHEMA)
    held_out = F.col("doc_id") % 5 == 0
    options = {"min_share": 1e-4, "min_gain": 2.0}
    tree = train_suffix_tree(docs.where(~held_out), **options)
    counts = Counter(t for key, text, _ in rows if key % 5 for t in [*words(text, lower=True), "\n"])
    # Without the counts of frequent words in every task, all words take the join.
    results = [score_documents(docs, "doc_id", "text", held_out, frequent=n, **options).collect() for n in (500, 0)]
    for found in results:
        for r in found:
            text, expected = rows[r["doc_id"]][1], 0.0
            own, ends = tree.score_tokens(split_words(pa.array([text])))
            for word, by_tree in zip([*words(text, lower=True), "\n"], [*own, *ends], strict=True):
                expected += by_tree - math.log10(2)
                if word in counts:
                    share = counts[word] / counts.total()
                    expected += math.log10(1 + share / 10**by_tree) if by_tree > -300 else math.log10(share) - by_tree
            assert r["score"] == pytest.approx(expected, rel=1e-6)


def test_the_tree_takes_the_longest_context_it_knows(spark):
    tree = train_suffix_tree(spark.createDataFrame(made_up_documents(7), SCHEMA), min_share=1e-3, min_gain=2.0)
    width = int(tree.symbols.max()) + 1
    stream = byte_stream(split_words(pa.array(["été same two words"])), tree.depth)[0]
    state, plain = 0, []
    for at, byte in enumerate(stream):
        plain.append(tree.score[state * width + tree.symbols[byte]])
        state = tree.step[state * width + tree.symbols[byte]]
        # The state is a function of the last bytes alone: walking them again from the start leads to it.
        again = 0
        for last in stream[max(0, at + 1 - tree.depth) : at + 1]:
            again = tree.step[again * width + tree.symbols[last]]
        assert again == state
    assert tree.score_texts(pa.array(["été same two words"]))[0] == pytest.approx(sum(plain[tree.depth :]), rel=1e-5)


@pytest.mark.parametrize("held_out", [True, False])
def test_nothing_to_learn_from(spark, held_out):
    rows = [(1, "a b", None), (None, None, None)] if held_out else []
    found = score_documents(spark.createDataFrame(rows, SCHEMA), "doc_id", "text", F.lit(held_out)).collect()
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"]) for r in found] == [(3, 0, 0), (1, 0, 0)][: len(rows)]
    assert all(r["score"] < 0 and math.isfinite(r["base_score"]) for r in found)


def test_tree_gives_a_distribution_and_prefers_what_it_has_seen(spark):
    tree = train_suffix_tree(spark.createDataFrame([("to be or not to be",)] * 50, "text string"))
    width = int(tree.symbols.max()) + 1
    chances = 10.0 ** tree.score.reshape(-1, width)
    weights = np.bincount(tree.symbols, minlength=width)
    assert np.allclose((chances * weights).sum(axis=1), 1, atol=1e-4)
    good, bad = tree.score_texts(pa.array(["to be or not", "ton eb ro to"]))
    assert good > bad


def test_codes_give_any_range_back():
    rng = np.random.default_rng(1)
    ids = rng.choice([3, 200, 300, 70_000, 20_000_000], 5000).astype(np.uint32)
    codes = DirectCodes.of(ids)
    for start, stop in [(0, 5000), (0, 0), (511, 513), (4999, 5000), (1000, 3000)]:
        assert codes.read(start, stop).tolist() == ids[start:stop].tolist()


def test_token_files_hold_what_the_tokenizer_gives(spark, scratch_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = ["a  b", "x's \n\n  foo\t\tbar ", "“q” x  y", "<|endoftext|> a", "a 　 b", "\x1c a \x1f b", "\n"]
    odd += ["it's a_b (c), d's! 'x", "1.5e-3, é.é ä!", "ab<|endoftext|>, cd", " ,a.b ...c\\d", "a, b. " * 300]
    rows = made_up_documents(6)
    rows += [(1000 + k, text, None) for k, text in enumerate(odd)]
    expected = [tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for _, text, _ in rows]
    ids, sizes = TextEncoder(path, 0, max_pieces=500).encode(pa.array([text for _, text, _ in rows]))
    assert ids.tolist() == sum(expected, []) and sizes.tolist() == list(map(len, expected))

    folder = os.path.join(scratch_dir, "tokens")
    write_token_files(spark.createDataFrame(rows[::-1], SCHEMA), folder, path)
    found = {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in read_token_files(spark, folder).collect()}
    start = 0
    for (key, _, _), own in zip(rows, expected, strict=True):
        assert found[key] == (start, len(own), crc32(np.array(own, "<u4").tobytes()))
        start += len(own)


@pytest.mark.parametrize("partitions", [1, 4])
def test_a_range_of_tokens_is_read_from_the_files(spark, scratch_dir, partitions):
    rows = made_up_documents(12)
    # A text of some MB fills a block of its own.
    rows += [(1000 + k, f"{k} long text, " * 400_000, "s") for k in range(3)]
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = os.path.join(scratch_dir, "tokens")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        write_token_files(spark.createDataFrame(rows, SCHEMA), folder, file)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    ids, _ = TextEncoder(file, 0).encode(pa.array([text for _, text, _ in rows]))
    end = len(ids)
    for start, stop in [(0, 1), (0, end), (700, 900), (end - 3, end + 5), (end // 2, end // 2 + 10), (5, 5), (end, end + 9)]:
        found = sorted(read_tokens(spark, folder, start, stop).collect())
        assert sum((r["ids"] for r in found), []) == ids[start:stop].tolist()
        at = start
        for r in found:
            assert r["start"] == at
            at += len(r["ids"])


def test_no_tokens_in_the_files_of_an_empty_table(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tokens")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.createDataFrame([], SCHEMA), folder, file)
    assert read_token_files(spark, folder).count() == 0
    assert read_tokens(spark, folder, 0, 10).count() == 0


def test_measures_equal_a_plain_count(spark):
    rows = [*made_up_documents(7), (900, "a b\n\na b\n a b\n#|x", "h"), (901, "p q r s t u v w " * 3 + "z", "h")]
    for r in with_measures(spark.createDataFrame(rows, SCHEMA)).collect():
        text = r["text"] or ""
        own, lines = words(text), [line for line in text.split("\n") if words(line)]
        windows = defaultdict(list)
        for k in range(len(own) - 7):
            windows[tuple(own[k : k + 8])].append(k)
        covered = {k + j for at in windows.values() if len(at) > 1 for k in at for j in range(8)}
        assert (r["n_words"], r["word_chars"]) == (len(own), sum(map(len, own)))
        assert r["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert (r["n_dup_lines"], r["n_repeat_words"]) == (len(lines) - len(set(lines)), len(covered))


def test_small_hosts_are_judged_by_the_usual_rate(spark):
    rows = [("good", k < 5) for k in range(100)] + [("bad", k < 95) for k in range(100)] + [("new", True), ("new", False)]
    rows += [(f"h{k}", j < 1) for k in range(30) for j in range(20)] + [(None, False)]
    judged = judge_by_host(spark.createDataFrame(rows, "host string, failed boolean"), "host", "failed")
    kept = {(r["host"], r["failed"]): r["kept"] for r in judged.collect()}
    assert kept["good", False] and kept["new", False] and kept[None, False]
    assert not kept["bad", False] and not kept["good", True]


def test_edited_benchmark_copies_are_found_and_other_documents_left_alone(spark):
    rows = made_up_documents(8)
    item = " ".join(words(rows[20][1])[:30] or ["none"]) + " some words that only this item has in this very order today"
    edited = item.split(" ")
    edited[4:5], edited[12:13] = ["new", "words"], []
    leaks = [(500, "before it " + "".join(c.upper() if c.isascii() else c for c in item) + " after it", "s"), (501, "x " * 40 + " ".join(edited), "s")]
    docs = spark.createDataFrame([*rows[:20], *rows[21:80], *leaks], SCHEMA)
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    for block_items in (20_000, 1):
        found = {r["doc_id"]: r for r in find_leaks(docs, benchmark, block_items=block_items).collect()}
        assert set(found) == {500, 501}
        assert (found[500]["score"], found[500]["first_word"]) == (1.0, 2)
        assert 0.5 < found[501]["score"] < 1
    assert drop_leaking(docs, benchmark).count() == docs.count() - 2
    shared = spark.createDataFrame([(500, "another text under the same id", "s")], SCHEMA)
    assert drop_leaking(docs.union(shared), benchmark).where("doc_id = 500").count() == 1
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_no_alignment_scores_more_than_the_words_found():
    rng = np.random.default_rng(5)
    items = [rng.integers(0, 12, rng.integers(3, 20)).astype(np.uint64) for _ in range(300)]
    passages = [rng.integers(0, 30, rng.integers(1, 40)).astype(np.uint64) for _ in range(300)]
    found = words_found(items, passages)
    assert found.tolist() == [sum(w in set(b.tolist()) for w in a.tolist()) for a, b in zip(items, passages, strict=True)]
    assert (align(items, passages)[0] <= found).all()


@pytest.mark.parametrize("first", range(4))
def test_a_copy_with_every_fourth_word_changed_is_found(spark, first):
    for size in (16, 31, 59):
        item = [f"w{k}" for k in range(size)]
        # Made up for the test: a copy in which no original n-gram but every fourth is left.
        edited = [f"new{k}" if k % 4 == first else word for k, word in enumerate(item)]
        changed = range(first, size, 4)
        # Words changed at either end are lost, but lie outside the alignment and cost no more.
        expected = (size - len(changed) - sum(0 < k < size - 1 for k in changed)) / size
        docs = spark.createDataFrame([(1, "before " + " ".join(edited) + " after", "s")], SCHEMA)
        found = find_leaks(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
        assert [r["score"] for r in found] == [expected] * (expected >= 0.5)


def test_rules_decide_urls_and_the_model_the_rest(spark):
    rules = (UrlRule("allow", "com/"), UrlRule("block", "spam.com/"), UrlRule("allow", "ok.spam.com/en/"))
    urls = [f"http://casino{k}.spam.com/win{k}" for k in range(30)] + [f"https://news{k}.com/story/{k}" for k in range(30)]
    urls += ["http://casino5.org/win7", "http://news7.org/story/9", "HTTP://OK.Spam.com/en/x?q#f", "nospam.com/x", None, ""]
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, Host string")
    found = {r["url"]: r for r in judge_urls(pages, "url", rules).collect()}
    assert found["http://casino5.org/win7"]["rule"] is None
    assert found["http://casino5.org/win7"]["verdict"] == "block"
    assert found["http://news7.org/story/9"]["verdict"] == "allow"
    ok = found["HTTP://OK.Spam.com/en/x?q#f"]
    assert (ok["host"], ok["path"], ok["rule"], ok["verdict"]) == ("ok.spam.com", "/en/x", "ok.spam.com/en/", "allow")
    assert (found["nospam.com/x"]["host"], found[None]["host"], found[""]["path"]) == ("", "", "")
