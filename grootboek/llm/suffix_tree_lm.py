"""Scoring documents with a probabilistic suffix tree and whole-word counts.

The tree predicts the next byte of a text from the longest context it knows.
Contexts have different lengths: one is kept when it is frequent enough and
when what follows it differs clearly from what follows its own suffix. As a
context must hold a fixed share of the corpus, the tree has a bounded number of
nodes whatever the corpus size, and can be sent to every task.

What is too rare for the tree is remembered by word. The count of every word of
the corpus is kept, however large the vocabulary gets, and a word's probability
is the mean of its share of all tokens and of what the tree gives its bytes.
Counts of a bounded number of frequent words are sent to every task; only the
other words of a text have to meet their counts in a join.

Texts are read as words, each followed by one separator, and an end mark, so
scores are log-probabilities of word sequences. The baseline is smoothed word
frequencies alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .words import Words, slices, split_words

END = 255  # never occurs in UTF-8
_SPACE = 32
_SEGMENT = 1024
_U = np.uint64
_END_WORD = _U(0x656E64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_stream(words: Words, pad: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as bytes to predict, and where each text and each word begins.

    A text is ``pad`` end marks (the context of its first byte), its words with
    one separator after each, and an end mark.
    """
    lengths = words.ends - words.starts
    texts = len(words.bounds) - 1
    owner = words.text_of()
    first = np.cumsum(lengths + 1) - lengths - 1 + (owner + 1) * pad + owner
    total = int(lengths.sum()) + len(lengths) + texts * (pad + 1)
    stream = np.full(total, END, dtype=np.uint8)
    edge = np.zeros(total + 1, dtype=np.int8)
    edge[first] += 1
    edge[first + lengths] -= 1
    from_edge = np.zeros(len(words.data) + 1, dtype=np.int8)
    np.add.at(from_edge, words.starts, 1)
    np.add.at(from_edge, words.ends, -1)
    stream[np.cumsum(edge[:-1], dtype=np.int8) > 0] = _LOWER[words.data[np.cumsum(from_edge[:-1], dtype=np.int8) > 0]]
    stream[first + lengths] = _SPACE
    sizes = np.bincount(owner, lengths + 1, texts).astype(np.int64) + pad + 1
    return stream, np.concatenate([[0], np.cumsum(sizes)]), first


def _grams(stream: np.ndarray, bounds: np.ndarray, depth: int) -> np.ndarray:
    """Every predicted byte with the ``depth`` bytes before it, packed into an integer."""
    packed = np.zeros(len(stream) - depth, dtype=np.uint64)
    for k in range(depth + 1):
        packed = (packed << _U(8)) | stream[k : len(stream) - depth + k]
    keep = np.ones(len(stream) + 1, dtype=bool)
    for k in range(depth):
        keep[bounds[:-1] + k] = False
    return packed[keep[depth:-1]]


def _runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a sorted array and how often each occurs."""
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, dtype=np.int64)
    return ordered[first], np.diff(np.append(first, len(ordered)))


def _by_length(grams: np.ndarray, depth: int, rare: float) -> Iterator[pa.RecordBatch]:
    """Rows ``length, gram, n``; contexts seen less than ``rare`` times pass their counts on to their suffix."""
    for length in range(depth, -1, -1):
        if not len(grams):
            return
        grams.sort()
        key, count = _runs(grams)
        first = np.flatnonzero(np.append(True, key[1:] >> _U(8) != key[:-1] >> _U(8)))
        total = np.repeat(np.add.reduceat(count, first), np.diff(np.append(first, len(key))))
        keep = (total >= rare) | (length == 0)
        kept, n = key[keep].view(np.int64), count[keep]
        for lo in range(0, len(kept), 100_000):
            part = [pa.array(x[lo : lo + 100_000]) for x in (kept, n)]
            same = pa.array(np.full(len(part[0]), length, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([same, *part], names=["length", "gram", "n"])
        grams = grams[np.repeat(~keep, count)] & _U((1 << (8 * length)) - 1)


def _count_grams(depth: int, min_share: float, most: int = 1 << 23):
    """Count what follows each context, over stretches of text with about ``most`` bytes.

    A context too rare in its stretch to matter is counted as its longest suffix
    that is not. So every byte of every text counts, while memory and what a
    stretch sends stay bounded.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []
        for batch in batches:
            for lo, hi in slices(batch.column(0)):
                found.append(_grams(*byte_stream(split_words(batch.column(0)[lo:hi]), depth)[:2], depth))
                size = sum(map(len, found))
                if size >= most:
                    stretch, found = np.concatenate(found), []
                    yield from _by_length(stretch, depth, size * min_share / 2)
        if found:
            yield from _by_length(np.concatenate(found), depth, sum(map(len, found)) * min_share / 2)

    return run


@dataclass
class SuffixTree:
    """The tree as an automaton: for each state and symbol, the next state and the symbol's log10 probability.

    ``symbols`` maps bytes to symbols; bytes that never occurred share one.
    """

    depth: int
    symbols: np.ndarray
    step: np.ndarray
    score: np.ndarray
    contexts: int

    def score_tokens(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The log10 probability of every word with its separator, and of every text's end."""
        stream, bounds, first = byte_stream(words, self.depth)
        # The state depends on the last `depth` bytes only, so the stream can be
        # walked in many segments at once, each starting that much earlier.
        rows = -(-len(stream) // _SEGMENT)
        padded = np.full(self.depth + rows * _SEGMENT, END, dtype=np.uint8)
        padded[self.depth : self.depth + len(stream)] = stream
        padded, width = self.symbols[padded], int(self.symbols.max()) + 1
        at = np.arange(rows) * _SEGMENT
        state = np.zeros(rows, dtype=np.int32)
        found = np.empty((_SEGMENT, rows), dtype=np.float32)
        for k in range(self.depth + _SEGMENT):
            cell = state * width + padded[at + k]
            if k >= self.depth:
                np.take(self.score, cell, out=found[k - self.depth])
            state = np.take(self.step, cell)
        sums = np.concatenate([[0], np.cumsum(found.T.ravel()[: len(stream)], dtype=np.float64)])
        own = sums[first + words.ends - words.starts + 1] - sums[first]
        return own, sums[bounds[1:]] - sums[bounds[1:] - 1]

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """The log10 probability of every text."""
        words = split_words(texts)
        own, ends = self.score_tokens(words)
        return np.bincount(words.text_of(), own, len(ends)) + ends


def _grow(followers: pa.Table, depth: int, min_gain: float) -> SuffixTree:
    """Keep the contexts that pass the divergence test and turn them into an automaton.

    ``followers`` has ``length, context, next, n``. A kept context mixes what
    followed it with the prediction of its longest kept suffix, which weighs as
    much as the context has different followers.
    """
    length, context, follower, n = (followers[c].to_numpy() for c in ("length", "context", "next", "n"))
    if not len(n):
        return SuffixTree(depth, np.zeros(256, dtype=np.int32), np.zeros(1, dtype=np.int32), np.full(1, -np.log10(256)), 0)
    order = np.lexsort((context, length))
    length, context, follower, n = (x[order] for x in (length, context, follower, n))
    seen = np.unique(follower)
    symbols = np.full(256, len(seen), dtype=np.int32)
    symbols[seen] = np.arange(len(seen))
    width = len(seen) + 1
    chances = {b"": np.full(width, 1 / 256)}
    cuts = np.flatnonzero((np.diff(length, prepend=-1) != 0) | (np.diff(context, prepend=0) != 0))
    for lo, hi in zip(cuts.tolist(), [*cuts[1:].tolist(), len(n)], strict=True):
        size = int(length[lo])
        name = int(context[lo]).to_bytes(8, "big")[8 - size :]
        suffix = name[1:]
        while suffix not in chances:
            suffix = suffix[1:]
        symbol, count = symbols[follower[lo:hi]], n[lo:hi]
        total, usual = count.sum(), chances[suffix]
        if not size or (count * np.log(count / total / usual[symbol])).sum() >= min_gain * len(count):
            mixed = usual * len(count)
            mixed[symbol] += count
            chances[name] = (mixed / (total + len(count))).astype(np.float32)
    # Every beginning of a kept context is a state too, so that it can be reached.
    states = sorted({c[:k] for c in chances for k in range(len(c) + 1)}, key=lambda c: (len(c), c))
    number = {c: k for k, c in enumerate(states)}
    longer: dict[int, list[tuple[int, int]]] = {}
    for name, k in number.items():
        if name:
            longer.setdefault(number[name[:-1]], []).append((symbols[name[-1]], k))
    step = np.zeros((len(states), width), dtype=np.int32)
    score = np.zeros((len(states), width), dtype=np.float32)
    for name, k in number.items():
        if name:
            suffix = name[1:]
            while suffix not in number:
                suffix = suffix[1:]
            step[k], score[k] = step[number[suffix]], score[number[suffix]]
        if name in chances:
            score[k] = np.log10(chances[name])
        for symbol, state in longer.get(k, ()):
            step[k, symbol] = state
    return SuffixTree(depth, symbols, step.ravel(), score.ravel(), len(chances))


def train_suffix_tree(
    texts: DataFrame, text: str = "text", depth: int = 7, min_share: float = 5e-6, min_gain: float = 4.0
) -> SuffixTree:
    """Learn a tree from all texts; contexts are ``depth`` bytes long at most (7 or fewer).

    A context must precede ``min_share`` of all bytes, which bounds the tree by
    ``depth / min_share`` nodes, and describing its followers by their own
    frequencies must gain ``min_gain`` nats for each different follower. Null
    texts count as empty. Without any text every byte is equally likely.
    """
    grams = stored(
        texts.select(text)
        .mapInArrow(_count_grams(depth, min_share), "length int, gram bigint, n bigint")
        .groupBy("length", "gram")
        .agg(F.sum("n").alias("n")),
        "context-counts",
    )
    total = grams.agg(F.sum("n")).first()[0] or 0
    before = F.shiftrightunsigned("gram", 8)
    followers = (
        grams.select("gram", "n", F.explode(F.sequence(F.lit(0), F.col("length"))).alias("length"))
        .groupBy(
            "length",
            before.bitwiseAND(F.expr("shiftleft(1L, length * 8) - 1")).alias("context"),
            F.col("gram").bitwiseAND(255).cast("int").alias("next"),
        )
        .agg(F.sum("n").alias("n"))
    )
    followers = stored(followers, "context-followers")
    frequent = followers.groupBy("length", "context").agg(F.sum("n").alias("all")).where(F.col("all") >= total * min_share)
    return _grow(followers.join(frequent, ["length", "context"]).drop("all").toArrow(), depth, min_gain)


def _tokens(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of some texts, and their hashes followed by one for each text's end."""
    words = split_words(texts)
    return words, np.concatenate([words.hashes, np.full(len(texts), _END_WORD)])


def _count_words(most: int = 1 << 22):
    """Rows ``word, n`` for stretches of about ``most`` tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def counted() -> Iterator[pa.RecordBatch]:
            both = np.concatenate(waiting)
            both.sort()
            word, n = _runs(both)
            for lo in range(0, len(word), 100_000):
                part = [word.view(np.int64)[lo : lo + 100_000], n[lo : lo + 100_000]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in part], names=["word", "n"])

        for batch in batches:
            for lo, hi in slices(batch.column(0)):
                waiting.append(_tokens(batch.column(0)[lo:hi])[1])
                if sum(map(len, waiting)) >= most:
                    yield from counted()
                    waiting.clear()
        if waiting:
            yield from counted()

    return run


def _score_texts(tree: SuffixTree, words: np.ndarray, counts: np.ndarray, n_train: int):
    """Score every text as far as its words are among the frequent ``words``; list the others.

    An unlisted word stands in ``others`` with its probability by the tree in ``by_tree``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for lo, hi in slices(batch.column(2)):
                texts = hi - lo
                split, hashes = _tokens(batch.column(2)[lo:hi])
                by_tree = np.concatenate(tree.score_tokens(split))
                owner = np.concatenate([split.text_of(), np.arange(texts)])
                place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                known = words[place] == hashes
                n = counts[place[known]]
                base = np.bincount(owner[known], np.log10(n + 0.1), texts)
                both = np.logaddexp(np.log(n / n_train), by_tree[known] * np.log(10)) - np.log(2)
                score = np.bincount(owner[known], both / np.log(10), texts)
                rest = np.flatnonzero(~known)
                rest = rest[np.argsort(owner[rest], kind="stable")]
                ends = pa.array(np.searchsorted(owner[rest], np.arange(texts + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row + np.arange(texts)),
                        *(batch.column(k)[lo:hi] for k in (0, 1)),
                        pa.array(np.bincount(owner, minlength=texts)),
                        pa.array(np.bincount(owner[known], minlength=texts)),
                        pa.array(base, pa.float64()),
                        pa.array(score, pa.float64()),
                        pa.ListArray.from_arrays(ends, pa.array(hashes[rest].view(np.int64))),
                        pa.ListArray.from_arrays(ends, pa.array(by_tree[rest])),
                    ],
                    names=["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "score", "others", "by_tree"],
                )
                row += texts

    return run


_SCORED = (
    "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base double, score double, "
    "others array<bigint>, by_tree array<double>"
)


def score_documents(
    df: DataFrame, doc_id: str, text: str, held_out: F.Column, frequent: int = 500_000, **tree_options
) -> DataFrame:
    """Rows ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    Both models learn from the rows where ``held_out`` is false. ``n_tokens``
    counts words and the end of the text, ``n_known`` those that occur among the
    ``train_tokens`` learnt from. ``base_score`` is the log10 probability by word
    frequency, 0.1 added to every count; ``score`` is that of the tree and the
    whole-word counts. The counts of ``frequent`` words are sent to every task;
    this changes the work, not the result.

    Null texts count as empty, a null ``held_out`` as false. Rows that repeat an
    id or a text are scored each. Without anything to learn from, every byte is
    equally likely and no word is known. An empty table gives an empty table.
    """
    source = df.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    learnt = source.where(~F.col("held_out")).select("text")
    counts = stored(
        learnt.mapInArrow(_count_words(), "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    n_train, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(frequent).toArrow()
    words, times = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(words)
    # A word that no text has keeps the list from being empty.
    words, times = (words[order], times[order]) if len(order) else (np.zeros(1, dtype=np.uint64), np.ones(1))

    tree = train_suffix_tree(learnt, "text", **tree_options)
    scored = stored(source.mapInArrow(_score_texts(tree, words, times, max(n_train, 1)), _SCORED), "partial-scores")
    others = scored.select("row", F.explode(F.arrays_zip("others", "by_tree")).alias("at")).select(
        "row", F.col("at.others").alias("word"), (F.col("at.by_tree") * F.lit(float(np.log(10)))).alias("by_tree")
    )
    by_count = F.log(F.col("n") / max(n_train, 1))
    both = F.greatest(by_count, "by_tree") + F.log1p(F.exp(-F.abs(by_count - F.col("by_tree"))))
    rest = (
        others.join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.count("n").alias("more_known"),
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("more_base"),
            F.sum((F.coalesce(both, "by_tree") - F.lit(float(np.log(2)))) / F.lit(float(np.log(10)))).alias("more_score"),
        )
    )

    def whole(part: str, more: str) -> F.Column:
        return F.col(part) + F.coalesce(more, F.lit(0))

    per_token = float(np.log10(n_train + 0.1 * (n_distinct + 1)))
    return scored.drop("others", "by_tree").join(rest, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        whole("n_known", "more_known").alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (whole("base", "more_base") - F.col("n_tokens") * per_token).alias("base_score"),
        whole("score", "more_score").alias("score"),
    )
