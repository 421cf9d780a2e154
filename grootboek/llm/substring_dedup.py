"""Removing every passage that also stands somewhere else.

A passage of ``length`` words is looked for with full-text indexes. Comparing
every document with the index of every shard would cost the square of the
corpus, so text is dealt to shards by content: each run of ``length`` words is
anchored at the rarest-looking short phrase inside it, and equal runs have equal
anchors. Anchors that occur once cannot lie in a repeated run and end there.
The text around the others goes to the shard of its anchor, is indexed there,
and is streamed through the index, which tells how often each run occurs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .fm_index import FMIndex
from .storage import stored
from .words import Words, distinct, gram_hashes, slices, split_words

_PHRASE = 8


def anchors(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each run of ``length`` words, the place of its anchor; and the hash of the phrase at every place."""
    phrase = min(_PHRASE, length)
    hashes = gram_hashes(words, phrase)
    width = length - phrase + 1
    best, span = np.arange(len(hashes)), 1
    while span < width and len(best):
        step = min(span, width - span)
        left, right = best[: len(best) - step], best[step:]
        best = np.where(hashes[right] < hashes[left], right, left)
        span += step
    return best, hashes


def _words_of(words: Words, text: int) -> list[bytes]:
    # Without an argument, split() cuts at the same six characters as split_words.
    return words.data[words.offsets[text] : words.offsets[text + 1]].tobytes().split()


def _checksum(kept: Iterable[bytes]) -> str:
    return sha256(b" ".join(kept)).hexdigest()


def _survey(length: int):
    """Per text its checksum as it stands and the anchors of all its runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(2)):
                words = split_words(batch.column(2)[lo:hi], lower=False)
                sums, found = [], []
                for k, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)):
                    sums.append(_checksum(_words_of(words, k)))
                    place, hashes = anchors(words.hashes[a:b], length) if b - a >= length else (np.zeros(0, int),) * 2
                    found.append(hashes[distinct(place)].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c)[lo:hi] for c in (0, 1)),
                        pa.array(np.diff(words.bounds)),
                        pa.array(sums),
                        pa.array(found, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "key", "n_words", "sha256", "anchors"],
                )

    return run


def _cut(length: int):
    """Cut out the text around each repeated anchor; very common anchors give one piece per run of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(1)):
                words = split_words(batch.column(1)[lo:hi], lower=False)
                shared, common = (batch.column(c)[lo:hi].to_pylist() for c in (2, 3))
                rows: list[tuple] = []
                for k, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)):
                    if b - a < length:
                        continue
                    own = words.hashes[a:b]
                    place, hashes = anchors(own, length)
                    first = np.flatnonzero(np.diff(place, prepend=-1))
                    last = np.append(first[1:], len(place)) - 1
                    anchor = hashes[place[first]].view(np.int64)
                    wanted = np.isin(anchor, np.array(shared[k], dtype=np.int64))
                    single = np.isin(anchor, np.array(common[k], dtype=np.int64))
                    for s, e, route, alone in zip(
                        first[wanted].tolist(), last[wanted].tolist(), anchor[wanted].tolist(), single[wanted].tolist(), strict=True
                    ):
                        for x, y in [(s, e)] if not alone else [(i, i) for i in range(s, e + 1)]:
                            piece = own[x : y + length].tobytes()
                            name = int.from_bytes(blake2b(piece, digest_size=8).digest(), "little", signed=True)
                            rows.append((k + lo, x, name, name if alone else route, piece))
                if rows:
                    text, start, name, route, piece = zip(*rows, strict=True)
                    _, new = np.unique(np.array(name), return_index=True)
                    told = np.zeros(len(name), dtype=bool)
                    told[new] = True
                    at = pa.array(text)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(at),
                            pa.array(start, pa.int32()),
                            pa.array(name, pa.int64()),
                            pa.array(route, pa.int64()),
                            # Equal pieces of a batch are sent once.
                            pa.array([_pack(p) if t else None for p, t in zip(piece, told.tolist(), strict=True)], pa.binary()),
                        ],
                        names=["key", "start", "piece", "route", "words"],
                    )

    return run


def _pack(words: bytes) -> bytes:
    """Keep five bytes of each word's hash."""
    return np.frombuffer(words, dtype=np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpack(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(b"".join(packed), dtype=np.uint8).reshape(-1, 5)
    wide = np.zeros((len(raw), 8), dtype=np.uint8)
    wide[:, :5] = raw
    return wide.view(np.uint64).ravel(), np.concatenate([[0], np.cumsum([len(p) // 5 for p in packed])])


def _search(length: int):
    """Index a shard's pieces, stream them through the index and report where runs occur again."""

    def run(table: pa.Table) -> pa.Table:
        words, bounds = _unpack(table["words"].to_pylist())
        found = FMIndex(words, bounds, length).occurrences(table["times"].to_numpy())
        pieces, starts, ends = [], [], []
        for piece, times in zip(table["piece"].to_pylist(), found, strict=True):
            edge = np.flatnonzero(np.diff(times > 1, prepend=False, append=False))
            for a, b in zip(edge[::2].tolist(), edge[1::2].tolist(), strict=True):
                pieces.append(piece)
                starts.append(a)
                ends.append(b - 1 + length)
        return pa.table(
            {"piece": pa.array(pieces, pa.int64()), "from": pa.array(starts, pa.int32()), "to": pa.array(ends, pa.int32())}
        )

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi in slices(batch.column(1)):
            words = split_words(batch.column(1)[lo:hi], lower=False)
            spans = batch.column(2)[lo:hi].to_pylist()
            removed, sums = [], []
            for k, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)):
                edges = np.zeros(b - a + 1, dtype=np.int64)
                np.add.at(edges, [s["from"] for s in spans[k]], 1)
                np.add.at(edges, [s["to"] for s in spans[k]], -1)
                keep = np.cumsum(edges[:-1]) == 0
                removed.append(int((~keep).sum()))
                sums.append(_checksum(compress(_words_of(words, k), keep.tolist())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[lo:hi], pa.array(removed, pa.int64()), pa.array(sums)], names=["key", "removed", "rest"]
            )


def remove_repeated_passages(
    df: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 35, common: int = 100_000
) -> DataFrame:
    """Rows ``doc_id, n_words, n_removed, kept_sha256`` for every row of ``df``.

    A word is removed when it lies in a run of ``length`` words that also
    starts at another place of the corpus, in the same text or another; all
    copies go, the first one too. ``kept_sha256`` is the checksum of the words
    that are left, joined by single spaces.

    Null and empty texts have no words. Rows that repeat a text lose all of it
    if it has ``length`` words. An empty table gives an empty table. Anchors that
    occur more than ``common`` times are spread over many shards.
    """
    source = df.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.xxhash64(doc_id, F.coalesce(text, F.lit(""))).alias("key"),
        F.col(text).alias("text"),
    )
    survey = stored(
        source.mapInArrow(
            _survey(length), "doc_id bigint, key bigint, n_words bigint, sha256 string, anchors array<bigint>"
        ),
        "passage-anchors",
    )
    each = survey.select("key", F.explode("anchors").alias("anchor"))
    again = each.groupBy("anchor").count().where("count > 1")
    shared = (
        each.join(again, "anchor")
        .groupBy("key")
        .agg(
            F.collect_set("anchor").alias("shared"),
            F.collect_set(F.when(F.col("count") > common, F.col("anchor"))).alias("common"),
        )
    )
    suspects = stored(source.drop("doc_id").join(shared, "key"), "passage-suspects")
    pieces = stored(
        suspects.mapInArrow(_cut(length), "key bigint, start int, piece bigint, route bigint, words binary"),
        "passage-pieces",
    )
    n_words = pieces.agg(F.sum(F.length("words"))).first()[0] or 0
    shards = max(16, n_words // 5 // 500_000)
    distinct = pieces.groupBy("piece", "route").agg(
        F.count(F.lit(1)).alias("times"), F.first("words", ignorenulls=True).alias("words")
    )
    found = (
        distinct.withColumn("shard", F.pmod(F.xxhash64("route"), F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(_search(length), "piece bigint, from int, to int")
    )
    spans = (
        pieces.join(found, "piece")
        .groupBy("key")
        .agg(F.collect_list(F.struct((F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))).alias("spans"))
    )
    changed = (
        suspects.select("key", "text")
        .join(spans, "key")
        .mapInArrow(_remove, "key bigint, removed bigint, rest string")
        .dropDuplicates(["key"])
    )
    return survey.join(changed, "key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("rest", "sha256").alias("kept_sha256"),
    )
