"""Token ids of a corpus in files that give access to any token.

Ids are stored as directly addressable codes. The first level holds the low
byte of every id; a bitmap marks the ids that go on, and the next level holds
the next byte of just those. Counting marks up to a position tells where an id
goes on, and a directory of running counts makes that quick. So any token is
read without decoding what stands before it, at little more than the entropy of
the id lengths.

The files are Parquet tables with one row per block of documents, in document
order, so they can lie in any store that Spark reaches. Their pages are not
compressed: a range of tokens is cut from a block's bytes as they are.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .words import distinct, raw_text, slices, span_hashes

_DIRECTORY_BITS = 512
_ROW_GROUP = 1 << 24
_WHITE = " \t\n\v\f\r"
_SPACE = np.isin(np.arange(256), list(_WHITE.encode()))
_LETTER_OR_DIGIT = np.array([k < 128 and chr(k).isalnum() for k in range(256)])
# Without the apostrophe, which some tokenizers join with the word before it.
_MARK = np.isin(np.arange(256), list(b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'))
_RARE_SPACE = re.compile(r"[^\S\x20\x09-\x0D]")


@dataclass
class DirectCodes:
    """One list of non-negative integers: a byte per level, with bitmaps and directories between levels."""

    levels: list[bytes]
    marks: list[bytes]
    directories: list[bytes]

    @classmethod
    def of(cls, ids: np.ndarray) -> DirectCodes:
        out = cls([], [], [])
        rest = ids.astype(np.uint32)
        while True:
            out.levels.append((rest & 255).astype(np.uint8).tobytes())
            rest >>= 8
            more = rest > 0
            if not more.any():
                return out
            ones = np.add.reduceat(more, np.arange(0, len(more), _DIRECTORY_BITS), dtype=np.uint32)
            out.marks.append(np.packbits(more).tobytes())
            out.directories.append((np.cumsum(ones, dtype=np.uint32) - ones).tobytes())
            rest = rest[more]

    def read(self, start: int, stop: int, level: int = 0) -> np.ndarray:
        """The integers from ``start`` up to ``stop``."""
        out = np.frombuffer(self.levels[level], dtype=np.uint8, count=stop - start, offset=start).astype(np.uint32)
        if level < len(self.marks) and stop > start:
            first = start // _DIRECTORY_BITS
            marks = np.frombuffer(self.marks[level], dtype=np.uint8)
            bits = np.unpackbits(marks[first * _DIRECTORY_BITS // 8 : (stop + 7) // 8])
            skipped = start - first * _DIRECTORY_BITS
            before = int(np.frombuffer(self.directories[level], dtype=np.uint32)[first]) + int(bits[:skipped].sum())
            more = np.flatnonzero(bits[skipped : skipped + stop - start])
            out[more] |= self.read(before, before + len(more), level + 1) << 8
        return out


class TextEncoder:
    """Encodes texts, calling the tokenizer only once for each distinct word.

    A byte-level tokenizer never joins a character with white space after it,
    nor a letter or digit with a punctuation mark after it, so a text cut at
    those places is encoded correctly piece by piece. Texts with unusual space
    characters or the tokenizer's special tokens are encoded whole.
    """

    def __init__(self, tokenizer_file: str, end_id: int, max_pieces: int = 2_000_000) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        special = {k: t.content.encode() for k, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = re.compile(b"|".join(map(re.escape, special.values())) or rb"(?!)")
        # In the vocabulary every byte is written as one character.
        self.token_bytes = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, dtype=np.int64)
        for token, k in self.tokenizer.get_vocab().items():
            self.token_bytes[k] = len(special.get(k, token))
        self.end_id = end_id
        self.max_pieces = max_pieces
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.place = np.zeros(0, dtype=np.int64)
        # Piece 0 is the end of a text.
        self.first = np.zeros(1, dtype=np.int64)
        self.size = np.ones(1, dtype=np.int64)
        self.ids = np.full(1, self.end_id, dtype=np.uint32)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and the number per text."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, size.sum()), size

    def _joined_ids(self, words: list[str], together: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces that begin with white space and end without, in half the time.

        Many are encoded as one text; the lengths of the tokens tell where each piece ends.
        """
        ids, _ = self._ids(["".join(words[k : k + together]) for k in range(0, len(words), together)])
        ends = np.cumsum([len(w.encode()) for w in words], dtype=np.int64)
        upto = np.cumsum(self.token_bytes[ids])
        last = np.searchsorted(upto, ends)
        if len(upto) and last[-1] < len(upto) and np.array_equal(upto[last], ends):
            return ids, np.diff(last, prepend=-1)
        return self._ids(words)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        joins = np.array([p[0] in _WHITE and not p[-1].isspace() for p in pieces])
        hashes = np.concatenate([hashes[joins], hashes[~joins]])
        parts = (
            self._joined_ids([p for p, j in zip(pieces, joins, strict=True) if j]),
            self._ids([p for p, j in zip(pieces, joins, strict=True) if not j]),
        )
        ids, size = (np.concatenate(x) for x in zip(*parts, strict=True))
        new = len(self.size) + np.arange(len(size))
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.ids = np.concatenate([self.ids, ids])
        known, place = np.concatenate([self.known, hashes]), np.concatenate([self.place, new])
        order = np.argsort(known, kind="stable")
        self.known, self.place = known[order], place[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, an end id after each, and the number of ids per text."""
        data, offsets = raw_text(texts)
        space = np.ones(len(data) + 1, dtype=bool)
        space[1:] = _SPACE[data]
        cut = space[1:] & ~space[:-1]
        cut[1:] |= _MARK[data[1:]] & _LETTER_OR_DIGIT[data[:-1]]
        # 0x1C to 0x1F, and the lead bytes of wider space characters.
        suspects = np.flatnonzero(((data >= 0x1C) & (data <= 0x1F)) | np.isin(data, (0xC2, 0xE1, 0xE2, 0xE3)))
        for k in distinct(np.searchsorted(offsets, suspects, side="right") - 1).tolist():
            if _RARE_SPACE.search(data[offsets[k] : offsets[k + 1]].tobytes().decode()):
                cut[offsets[k] : offsets[k + 1]] = False
        for found in self.special.finditer(data):
            k = np.searchsorted(offsets, found.start(), side="right") - 1
            cut[offsets[k] : offsets[k + 1]] = False
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes = span_hashes(data, starts, ends, lower=False)

        words, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(words) > self.max_pieces:
            self._forget()
        at = np.minimum(np.searchsorted(self.known, words), max(len(self.known) - 1, 0))
        new = np.flatnonzero(self.known[at] != words) if len(self.known) else np.arange(len(words))
        if len(new):
            spans = zip(starts[sample[new]].tolist(), ends[sample[new]].tolist(), strict=True)
            self._learn(words[new], [data[a:b].tobytes().decode() for a, b in spans])
        pieces = self.place[np.searchsorted(self.known, words)][which]

        bounds = np.searchsorted(starts, offsets)
        pieces = np.insert(pieces, bounds[1:], 0)
        bounds = bounds + np.arange(len(bounds))
        size = self.size[pieces]
        upto = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(self.first[pieces] - upto[:-1], size) + np.arange(upto[-1])]
        return ids, np.diff(upto[bounds])


# One encoder per worker process, so that later tasks know the words of earlier ones.
_ENCODERS: dict[tuple[str, int], TextEncoder] = {}
_BLOCKS = (
    "part int, block int, tokens bigint, doc_id array<bigint>, n_tokens array<bigint>, "
    "levels array<binary>, marks array<binary>, directories array<binary>"
)


def write_token_files(
    df: DataFrame, path: str, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text", end_id: int = 0
) -> None:
    """Encode every text and write the ids in ascending order of ``doc_id`` to a new folder.

    Null and empty texts give just ``end_id``. Rows with equal ids stand next to
    each other in the order of their texts, null ids first. An empty table gives
    an empty file. ``tokenizer_file`` must be readable on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = tokenizer_file, end_id
        encoder = _ENCODERS[key] = _ENCODERS.get(key) or TextEncoder(*key)
        part, block = TaskContext.get().partitionId(), 0
        for batch in batches:
            for lo, hi in slices(batch.column(1), 1 << 22):
                ids, sizes = encoder.encode(batch.column(1)[lo:hi])
                codes = DirectCodes.of(ids)
                keys = batch.column(0)[lo:hi].to_pylist()
                row = [part, block, len(ids), keys, sizes, codes.levels, codes.marks, codes.directories]
                types = [pa.int32(), pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 2, *[pa.list_(pa.binary())] * 3]
                names = ["part", "block", "tokens", "doc_id", "n_tokens", "levels", "marks", "directories"]
                columns = [pa.array([value], kind) for value, kind in zip(row, types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=names)
                block += 1

    (
        df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, _BLOCKS)
        .write.option("compression", "none")
        .option("parquet.block.size", _ROW_GROUP)
        .parquet(path)
    )


def _block_starts(blocks: DataFrame) -> DataFrame:
    """Rows ``part, block, tokens, start``: how many ids each block has, and how many stand before it."""
    sizes = blocks.select("part", "block", "tokens")
    # Few rows per part first, so that no task has to order all blocks.
    parts = sizes.groupBy("part").agg(F.sum("tokens").alias("all"))
    offsets = parts.select("part", (F.sum("all").over(Window.orderBy("part")) - F.col("all")).alias("offset"))
    running = F.sum("tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("tokens")
    starts = sizes.withColumn("within", running).join(offsets, "part")
    return starts.select("part", "block", "tokens", (F.col("offset") + F.col("within")).alias("start"))


def read_tokens(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """The ids from position ``start`` up to ``stop`` of the whole corpus, as rows ``start, ids``.

    Each row holds the ids of one block, from its own ``start`` on. Only files
    and row groups that hold such blocks are read, and only the range itself is
    decoded. Positions beyond the last token give nothing.
    """
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    starts = _block_starts(blocks).where((F.col("start") < stop) & (F.col("start") + F.col("tokens") > start))
    place = F.struct("part", "block")
    first, last = starts.agg(F.min(place), F.max(place)).first() if start < stop else (None, None)
    if first is None:
        return spark.createDataFrame([], "start bigint, ids array<bigint>")
    held = blocks.where(F.col("part").between(first["part"], last["part"]))
    if first["part"] == last["part"]:
        held = held.where(F.col("block").between(first["block"], last["block"]))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes = DirectCodes(row["levels"], row["marks"], row["directories"])
                lo, hi = max(start - row["start"], 0), min(stop - row["start"], row["tokens"])
                columns = [[row["start"] + lo], [codes.read(lo, hi)]]
                types = pa.int64(), pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["start", "ids"]
                )

    return (
        held.drop("tokens")
        .join(starts, ["part", "block"])
        .select("start", "tokens", "levels", "marks", "directories")
        .mapInArrow(decode, "start bigint, ids array<bigint>")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows ``doc_id, start, n_tokens, ids_crc32`` for every document in the files.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of the document's ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    starts = _block_starts(blocks).select("part", "block", "start")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes = DirectCodes(row["levels"], row["marks"], row["directories"])
                upto = np.concatenate([[0], np.cumsum(row["n_tokens"], dtype=np.int64)])
                sums = [
                    crc32(codes.read(a, b).astype("<u4").tobytes())
                    for a, b in zip(upto[:-1].tolist(), upto[1:].tolist(), strict=True)
                ]
                columns = row["doc_id"], upto[:-1] + row["start"], row["n_tokens"], sums
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    return blocks.join(starts, ["part", "block"]).select(
        "start", "doc_id", "n_tokens", "levels", "marks", "directories"
    ).mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
