"""Ranking documents for search items by the terms they share, without an index of the documents.

All terms of the items form one Aho-Corasick automaton. Every term carries a
guard, a blank on both sides, so that it only matches as a whole word. One scan
of each text then counts how often it holds any term, and the automaton's
outputs map to the items that have the term.

The counts give each term's document frequency, and with it the scores. Each
task keeps its best documents per item while it reads, so what is ranked in the
end does not grow with the number of documents an item matches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .blocks import small_blocks
from .storage import stored
from .words import raw_text

TERM_PATTERN = r"[0-9A-Za-z\x80-\x{10FFFF}]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CELLS = 1 << 20
_NO_ID = -(2**63)

# Letters and digits stay, A to Z in lower case; other ASCII characters become blanks. All further
# characters belong to terms and have only bytes above 127 in UTF-8, so bytes can be mapped one by one.
_GUARDED = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms_of(text: str) -> F.Column:
    """The distinct terms of a text column; null has none."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), _CAPITALS, _CAPITALS.lower())
    return F.array_distinct(F.regexp_extract_all(lower, F.lit(TERM_PATTERN), F.lit(0)))


def guarded_automaton(terms: list[str]) -> ahocorasick.Automaton:
    """An automaton that finds whole terms in guarded text; its outputs are places in ``terms``."""
    automaton = ahocorasick.Automaton()
    for k, term in enumerate(terms):
        automaton.add_word(f" {term.encode().decode('latin-1')} ", k)
    automaton.make_automaton()
    return automaton


def _count_terms(terms: list[str]):
    """For every text with a term: id, number of terms, and which of ``terms`` it holds how often."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = guarded_automaton(terms)
        for batch in batches:
            data, offsets = raw_text(batch.column(1))
            rows, sizes, ends, found, times = [], [], [0], [], []
            for k, (lo, hi) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                text = b" %b " % data[lo:hi].tobytes().translate(_GUARDED)
                inside = np.frombuffer(text, dtype=np.uint8) != 32
                size = int(np.count_nonzero(inside[1:] > inside[:-1]))
                if size:
                    counts = Counter(map(itemgetter(1), automaton.iter(text.decode("latin-1"))))
                    rows.append(k)
                    sizes.append(size)
                    found.extend(counts)
                    times.extend(counts.values())
                    ends.append(len(found))
            places = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(places, pa.array(found, pa.int32())),
                    pa.ListArray.from_arrays(places, pa.array(times, pa.int64())),
                ],
                names=["doc_id", "size", "terms", "times"],
            )

    return scan


def _ranked(item: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
    """The ``top`` best rows of each item, in order; equal scores by document id."""
    order = np.lexsort((doc, -score, item))
    item, score, doc = item[order], score[order], doc[order]
    first = np.flatnonzero(np.diff(item, prepend=-1))
    rank = np.arange(len(item)) - np.repeat(first, np.diff(np.append(first, len(item))))
    return tuple(x[rank < top] for x in (item, score, doc))


def _best_documents(weights: np.ndarray, holders: list[list[int]], items: int, n_docs: int, n_terms: int, top: int):
    """Score texts for all items by their term counts and keep each task's best ones per item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        degree = np.array([len(h) for h in holders], dtype=np.int64)
        holder = np.array([item for h in holders for item in h], dtype=np.int64)
        start = np.cumsum(degree) - degree
        best = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))
        least = np.ones(items, dtype=np.int64)
        step = max(1, _CELLS // items)
        for whole in batches:
            for lo in range(0, len(whole), step):
                batch = whole.slice(lo, step)
                sizes, terms, times = (batch.column(k) for k in (1, 2, 3))
                length = np.array([50 + 50 * n * n_docs // n_terms for n in sizes.to_pylist()], dtype=np.int64)
                row = np.repeat(np.arange(len(batch)), np.diff(terms.offsets.to_numpy()))
                term, tf = terms.flatten().to_numpy(), times.flatten().to_numpy()
                part = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * length[row]))
                many = degree[term]
                place = np.arange(many.sum()) + np.repeat(start[term] - np.cumsum(many) + many, many)
                scores = np.zeros(len(batch) * items, dtype=np.int64)
                np.add.at(scores, np.repeat(row * items, many) + holder[place], np.repeat(part, many))
                scores = scores.reshape(len(batch), items)
                row, item = np.nonzero(scores >= least)
                if len(row):
                    docs = batch.column(0).fill_null(_NO_ID).to_numpy()[row]
                    found = (item, scores[row, item], docs)
                    best = _ranked(*(np.concatenate(pair) for pair in zip(best, found, strict=True)), top)
                    full = np.flatnonzero(np.bincount(best[0], minlength=items) == top)
                    last = np.searchsorted(best[0], full, side="right") - 1
                    least[full] = best[1][last]
        item, score, doc = best
        ids = pa.array(doc, mask=doc == _NO_ID)
        yield pa.RecordBatch.from_arrays([pa.array(item), ids, pa.array(score)], names=["item", "doc_id", "score"])

    return run


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    top: int = 50,
    block_bytes: int = 8_000_000,
) -> DataFrame:
    """Rows ``item_id, rank, doc_id, score``: the ``top`` best documents for every item.

    Terms are runs of letters, digits and characters beyond ASCII; A to Z match
    in either case. A document scores for each of the item's terms that it
    holds: more for terms that few documents have, less for every further
    occurrence, and less in documents longer than the average. Scores are whole
    numbers, and only those above 0 count. Equal scores rank by document id.

    Items are searched for in blocks of ``block_bytes`` of item text, each in a
    scan of its own. Null and empty texts have no terms. Items that repeat an id
    count as one item with the terms of all. Documents that repeat an id are
    ranked each; null ids come first among equal scores. An empty table on
    either side gives no rows.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    wanted = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text"))
    out = docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for block in small_blocks(wanted, "item_id", "text", block_bytes):
        terms_by_item: dict[int | None, set[str]] = {}
        for row in block.select("item_id", terms_of("text").alias("terms")).collect():
            terms_by_item.setdefault(row["item_id"], set()).update(row["terms"])
        ids = [k for k, held in terms_by_item.items() if held]
        terms = sorted(set().union(*terms_by_item.values()))
        if terms:
            out = out.unionByName(_rank_block(source, ids, [terms_by_item[k] for k in ids], terms, top))
    return out


def _rank_block(source: DataFrame, ids: list[int | None], held: list[set[str]], terms: list[str], top: int) -> DataFrame:
    spark = source.sparkSession
    counts = stored(
        source.mapInArrow(_count_terms(terms), "doc_id bigint, size bigint, terms array<int>, times array<bigint>"),
        "term-counts",
    )
    n_docs, n_terms = counts.agg(F.count("*"), F.sum("size")).first()
    frequency = np.zeros(len(terms), dtype=np.int64)
    for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = n
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * df + 1))) for df in frequency.tolist()], dtype=np.int64)
    place = {term: k for k, term in enumerate(terms)}
    holders: list[list[int]] = [[] for _ in terms]
    for item, own in enumerate(held):
        for term in own:
            holders[place[term]].append(item)
    best = counts.mapInArrow(
        _best_documents(weights, holders, len(ids), n_docs, n_terms or 1, top), "item bigint, doc_id bigint, score bigint"
    )
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    names = spark.createDataFrame(list(enumerate(ids)), "item bigint, item_id bigint")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .join(names, "item")
        .select("item_id", "rank", "doc_id", "score")
    )
