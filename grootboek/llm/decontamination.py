"""Finding benchmark items inside training documents, edited copies included.

The word n-grams of the items serve as seeds. Wherever a document holds one,
the passage around it is aligned with the item by the Smith-Waterman method,
whose score falls only a little for each changed, added or dropped word. Common
n-grams are seeds too: edits can leave any single one as all that is intact.
An alignment scores no more than the item's words that the passage has, so
passages that lack too many of them are passed over first.

Benchmarks are searched for in blocks of items. What is sent to the tasks is
one block, however many items there are, and every block meets all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .words import gram_hashes, mix, slices, split_words, within

LEAK_COLUMNS = ["doc_id", "item_id", "score", "first_word", "n_words"]
_CELLS = 1 << 21


@dataclass
class ItemBlock:
    """Benchmark items: ids, words (``bounds`` delimits the items) and seeds sorted by hash."""

    ids: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_place: np.ndarray

    @classmethod
    def of(cls, ids: list[int], texts: list[str | None], n: int) -> ItemBlock:
        split = split_words(pa.array(texts, pa.string()))
        grams = gram_hashes(split.hashes, n)
        at = np.flatnonzero(within(split.bounds, n, len(grams)))
        at = at[np.argsort(grams[at], kind="stable")]
        item = split.text_of()[at]
        place = at - split.bounds[item]
        return cls(np.array(ids, dtype=np.int64), split.hashes, split.bounds, grams[at], item, place)


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman scores of pairs of word sequences, and where in the passage each alignment ends.

    A matching word counts 1; a changed, added or dropped word costs 1.
    """
    size, width = max(map(len, items)), max(map(len, passages))
    item = np.zeros((len(items), size), dtype=np.uint64)
    known = np.zeros((len(items), size), dtype=bool)
    text = np.zeros((len(items), width), dtype=np.uint64)
    for k, (a, b) in enumerate(zip(items, passages, strict=True)):
        item[k, : len(a)], known[k, : len(a)], text[k, : len(b)] = a, True, b
    filled = np.arange(width) < np.array([len(b) for b in passages])[:, None]
    place = np.arange(width + 1, dtype=np.int32)
    row = np.zeros((len(items), width + 1), dtype=np.int32)
    best, end = np.zeros(len(items), dtype=np.int32), np.zeros(len(items), dtype=np.int64)
    for k in range(size):
        same = (text == item[:, k, None]) & known[:, k, None] & filled
        new = row - 1
        new[:, 1:] = np.maximum(new[:, 1:], row[:, :-1] + np.where(same, 1, -1).astype(np.int32))
        np.maximum(new, 0, out=new)
        # A dropped passage word costs 1 for each step to the right.
        row = np.maximum.accumulate(new + place, axis=1) - place
        top = row.max(axis=1)
        better = top > best
        end[better] = row[better].argmax(axis=1)
        best = np.maximum(best, top)
    return best, end


def words_found(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """How many words of each item stand anywhere in its passage: as much as their alignment can score."""

    def keys(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        pair = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        return pair, mix(np.concatenate(parts) + mix(pair.astype(np.uint64)))

    (pair, wanted), (_, given) = keys(items), keys(passages)
    given.sort()
    at = np.minimum(np.searchsorted(given, wanted), len(given) - 1)
    return np.bincount(pair[given[at] == wanted], minlength=len(items))


def _passages(words: np.ndarray, bounds: np.ndarray, block: ItemBlock, n: int) -> Iterator[tuple[int, int, int, int]]:
    """Text, item and word range of every passage that holds a seed of the item."""
    grams = gram_hashes(words, n)
    low = np.searchsorted(block.seeds, grams, side="left")
    found = np.flatnonzero(block.seeds[np.minimum(low, len(block.seeds) - 1)] == grams)
    found = found[within(bounds, n, len(grams))[found]]
    if not len(found):
        return
    low = low[found]
    count = np.searchsorted(block.seeds, grams[found], side="right") - low
    seed = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    place = np.repeat(found, count)
    text = np.searchsorted(bounds, place, side="right") - 1
    item = block.seed_item[seed]
    start = place - block.seed_place[seed]
    order = np.lexsort((start, item, text))
    text, item, start = text[order], item[order], start[order]
    length = np.diff(block.bounds)[item]
    slack = length // 4 + 4
    new = np.ones(len(start), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (start[1:] - start[:-1] > slack[1:])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    lo = np.maximum(start[first] - slack[first], bounds[text[first]])
    hi = np.minimum(start[last] + length[last] + slack[last], bounds[text[first] + 1])
    yield from zip(text[first].tolist(), item[first].tolist(), lo.tolist(), hi.tolist(), strict=True)


def _score_texts(texts: pa.Array, block: ItemBlock, n: int, min_score: float) -> dict[tuple[int, int], tuple]:
    """The best alignment of each text and item that reaches the score: (score, first word, words)."""
    split = split_words(texts)
    out: dict[tuple[int, int], tuple] = {}
    waiting: list[tuple[int, int, int, int]] = []

    def flush() -> None:
        items = [block.words[block.bounds[i] : block.bounds[i + 1]] for _, i, _, _ in waiting]
        passages = [split.hashes[lo:hi] for _, _, lo, hi in waiting]
        share = words_found(items, passages) / np.array([len(words) for words in items])
        likely = np.flatnonzero(share >= min_score).tolist()
        held = [waiting[k] for k in likely]
        waiting.clear()
        if not held:
            return
        items = [items[k] for k in likely]
        scores, ends = align(items, [passages[k] for k in likely])
        for (text, item, lo, _), words, score, end in zip(held, items, scores.tolist(), ends.tolist(), strict=True):
            share = score / len(words)
            if share >= min_score and share > out.get((text, item), (0,))[0]:
                first = max(0, end - len(words)) + lo - int(split.bounds[text])
                out[text, item] = (share, first, min(end, len(words)))

    for passage in sorted(_passages(split.hashes, split.bounds, block, n), key=lambda p: p[3] - p[2]):
        if waiting and (len(waiting) + 1) * (passage[3] - passage[2]) > _CELLS:
            flush()
        waiting.append(passage)
    if waiting:
        flush()
    return out


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    n: int = 3,
    min_score: float = 0.5,
    block_items: int = 20_000,
) -> DataFrame:
    """Rows ``doc_id, item_id, score, first_word, n_words`` for every document that holds an item.

    ``score`` is the alignment score as a share of the item's words: 1 for a
    verbatim copy, and 2 less per item for each share of words that changed.
    A copy is found if at least ``n`` consecutive words of it are unchanged. A to
    Z match in either case.

    Null and empty texts match nothing, and neither do items of fewer than
    ``n`` words. Equal items are reported each. Repeated documents give
    repeated rows. An empty table on either side gives no rows.
    """
    schema = "doc_id bigint, item_id bigint, score double, first_word bigint, n_words bigint"
    source = docs.select(F.col(doc_id).cast("long").alias(doc_id), F.col(text).alias(text))
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text"))
    blocks = -(-items.count() // block_items)
    out = docs.sparkSession.createDataFrame([], schema)
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).orderBy("id", "text").collect()
        block = ItemBlock.of([r["id"] for r in rows], [r["text"] for r in rows], n)
        if len(block.seeds):
            found = source.mapInArrow(_aligner(block, n, min_score), schema)
            out = found if blocks == 1 else out.unionByName(found)
    return out


def _aligner(block: ItemBlock, n: int, min_score: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(1)):
                found = _score_texts(batch.column(1)[lo:hi], block, n, min_score)
                if found:
                    text, item = np.array(list(found)).T
                    score, first, words = zip(*found.values(), strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(text + lo)),
                            pa.array(block.ids[item]),
                            pa.array(score, pa.float64()),
                            pa.array(first, pa.int64()),
                            pa.array(words, pa.int64()),
                        ],
                        names=LEAK_COLUMNS,
                    )

    return search


def drop_leaking(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows in whose text ``find_leaks`` finds an item, whatever else has their id."""
    rows = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    found = find_leaks(rows, benchmark, doc_id="_key", **options)
    leaks = stored(found.select(F.col("doc_id").alias("_key")).distinct(), "leaking-documents")
    return rows.join(leaks, "_key", "left_anti").select(*docs.columns)
