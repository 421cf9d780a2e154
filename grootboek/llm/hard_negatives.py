"""Hard negatives for contrastive training, found with rotated one-bit codes.

Vectors are turned by a random rotation, which spreads their length evenly over
all components. A vector's code keeps one bit of each component, its sign, and
the vector's alignment with that code vector is stored beside it. What the code
leaves over is coded the same way, for a few levels.

An anchor is cut into bit planes, so its inner product with a code is a sum of
popcounts. By the Cauchy-Schwarz inequality the true product lies within
``|anchor| * |rest|`` of this estimate, where the rest is what no level covers.
That interval is certain: rows whose interval misses the scores in question are
out, and only the others are scored with their whole vectors. So the result
equals that of scoring every pair.

Rows and anchors are dealt into groups of bounded size, and every group of
anchors meets every group of rows in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

SCALE = 256
_CODED = "vec_id bigint, label bigint, is_anchor boolean, part int, vector binary, bits binary, along binary, lengths binary"


def rotation(size: int, seed: int = 1) -> np.ndarray:
    """A random rotation of vectors of ``size`` components into the next multiple of 64."""
    width = -(-max(size, 1) // 64) * 64
    turned, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))
    return turned[:size]


@dataclass
class Codes:
    """One-bit codes of many vectors.

    ``bits[i, k]`` is the code of vector ``i`` at level ``k``, ``along[i, k]`` its
    alignment there; ``lengths[i]`` has the length of the vector and of its rest.
    """

    bits: np.ndarray
    along: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, turn: np.ndarray, levels: int) -> Codes:
        rest = vectors @ turn
        unit = 1 / np.sqrt(turn.shape[1])
        bits, along = [], []
        for _ in range(levels):
            positive = rest > 0
            bits.append(np.packbits(positive, axis=1, bitorder="little").view(np.uint64))
            along.append(np.abs(rest).sum(axis=1) * unit)
            rest = rest - np.where(positive, unit, -unit) * along[-1][:, None]
        lengths = np.stack([np.linalg.norm(vectors, axis=1), np.linalg.norm(rest, axis=1)], axis=1)
        return cls(np.stack(bits, axis=1), np.stack(along, axis=1), lengths)

    def estimate(self, anchor: np.ndarray, turn: np.ndarray, planes: int) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products with ``anchor``, and how far each can be off at most."""
        turned = anchor @ turn
        low, high = turned.min(), turned.max()
        step = (high - low) / ((1 << planes) - 1) or 1.0
        cell = np.rint((turned - low) / step).astype(np.uint8)
        rounded = low + step * cell
        plane = [np.packbits((cell >> k) & 1, bitorder="little").view(np.uint64) for k in range(planes)]
        found = np.zeros(len(self.bits))
        for level in range(self.bits.shape[1]):
            steps, ones = np.zeros(len(self.bits), dtype=np.int32), np.zeros(len(self.bits), dtype=np.int32)
            for word in range(self.bits.shape[2]):
                bits = self.bits[:, level, word]
                ones += np.bitwise_count(bits)
                for k in range(planes):
                    steps += np.bitwise_count(bits & plane[k][word]).astype(np.int32) << k
            found += self.along[:, level] * (2 * (low * ones + step * steps) - rounded.sum())
        length, rest = self.lengths.T
        # The anchor's own rounding adds to the interval, as does that of floating-point sums.
        off = np.linalg.norm(anchor) * (rest + 1e-9 * length) + np.linalg.norm(turned - rounded) * (length + rest)
        return found / np.sqrt(len(turned)), off


@dataclass
class Rows:
    """The rows of one group: ids, labels, whole vectors and codes."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    codes: Codes

    @classmethod
    def of(cls, table: pa.Table, size: int, levels: int) -> Rows:
        def flat(name: str, dtype: type) -> np.ndarray:
            return np.frombuffer(b"".join(table[name].to_pylist()), dtype=dtype)

        n = len(table)
        codes = Codes(
            flat("bits", np.uint64).reshape(n, levels, -1),
            flat("along", np.float64).reshape(n, levels),
            flat("lengths", np.float64).reshape(n, 2),
        )
        return cls(table["vec_id"].to_numpy(), table["label"].to_numpy(), flat("vector", np.int64).reshape(n, size), codes)

    def best(
        self, anchor: np.ndarray, among: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], low: float, high: float, top: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``top`` best rows ``among`` some that score from ``low`` to ``high``.

        ``bounds`` has the least and the greatest score that each row can have.
        """
        least, greatest = bounds
        among = among[(least[among] <= high) & (greatest[among] >= low)]
        certain = among[(greatest[among] <= high) & (least[among] >= low)]
        if len(certain) > top:
            # The scores of any rows known to be in range are a limit that the best ones must reach.
            likely = certain[np.argpartition(least[certain], -top)[-top:]]
            among = among[greatest[among] >= (self.vectors[likely] @ anchor).min()]
        scores = self.vectors[among] @ anchor
        inside = (scores >= low) & (scores <= high)
        among, scores = among[inside], scores[inside]
        order = np.lexsort((self.ids[among], -scores))[:top]
        return among[order], scores[order]


def _encoder(size: int, turn: np.ndarray, levels: int, parts: int):
    """Whole-number vectors with their codes, dealt evenly into ``parts``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = TaskContext.get().partitionId()
        for batch in batches:
            vectors = np.zeros((len(batch), size), dtype=np.int64)
            column = batch.column(3)
            lengths = np.diff(column.offsets.to_numpy())
            row = np.repeat(np.arange(len(batch)), lengths)
            place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            vectors[row, place] = np.floor(SCALE * column.flatten().to_numpy().astype(np.float64))
            codes = Codes.of(vectors.astype(np.float64), turn, levels)
            part = (done + np.arange(len(batch))) % parts
            done += len(batch)
            packed = [[row.tobytes() for row in x] for x in (vectors, codes.bits, codes.along, codes.lengths)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(part, pa.int32()), *(pa.array(x, pa.binary()) for x in packed)],
                names=["vec_id", "label", "is_anchor", "part", "vector", "bits", "along", "lengths"],
            )

    return encode


def mine_hard_negatives(
    df: DataFrame,
    anchor: Column,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 10,
    share: tuple[int, int] = (30, 90),
    levels: int = 4,
    planes: int = 6,
    group_rows: int = 16_384,
    group_anchors: int = 1024,
) -> DataFrame:
    """Rows ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows where ``anchor`` holds. An anchor's positives are the
    ``positives`` best other rows of its label. Its negatives, for each of them,
    are the ``negatives`` best rows of other labels whose score lies between the
    given percentages of the positive's: close enough to be hard, and not so
    close that they may be positives with a wrong label. The score is the inner
    product of the vectors, each component times 256 and rounded down; equal
    scores rank by id.

    Rows with a null id, label or vector, or with a component that is null or
    not finite, take no part. Shorter vectors count as filled up with zeros.
    Rows that repeat an id count each, but not for the anchor with that id; of
    anchors that repeat an id one counts. Inner products must fit 64 bits.
    An anchor without positives, and an empty table, give no rows.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = df.select(
        F.col(vec_id).cast("long").alias("vec_id"),
        F.col(label).cast("long").alias("label"),
        F.coalesce(anchor, F.lit(False)).alias("is_anchor"),
        F.col(vector).cast("array<double>").alias("vector"),
    ).where(usable & ~odd)
    n, n_anchors, size = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    size = max(size or 0, 1)
    parts, blocks = max(1, -(-n // group_rows)), max(1, -(-n_anchors // group_anchors))
    turn = rotation(size)
    coded = stored(rows.mapInArrow(_encoder(size, turn, levels, parts), _CODED), "vector-codes")

    all_blocks = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    all_parts = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    dealt_rows = coded.select("vec_id", "label", "part", "vector", "bits", "along", "lengths", all_blocks.alias("block"))
    anchors = (
        coded.where("is_anchor")
        .groupBy(F.col("vec_id").alias("anchor_id"))
        .agg(F.min(F.struct("label", "vector")).alias("own"))
        .select("anchor_id", "own.*", F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int").alias("block"))
    )

    def meet(asking: DataFrame, answer, schema: str) -> DataFrame:
        """Let every group of anchors meet every group of rows."""
        return (
            asking.withColumn("part", all_parts)
            .groupBy("block", "part")
            .cogroup(dealt_rows.groupBy("block", "part"))
            .applyInArrow(answer, schema)
        )

    def opened(asking: pa.Table, table: pa.Table) -> Iterator[tuple[dict, np.ndarray, Rows, tuple]]:
        """Each anchor with its vector, the rows it meets, and the bounds of their scores."""
        if not len(table):
            return
        group = Rows.of(table, size, levels)
        for row in asking.to_pylist():
            own = np.frombuffer(row["vector"], dtype=np.int64)
            found, off = group.codes.estimate(own.astype(np.float64), turn, planes)
            yield row, own, group, (found - off - 0.5, found + off + 0.5)

    def find_positives(asking: pa.Table, table: pa.Table) -> pa.Table:
        out = []
        for row, own, group, bounds in opened(asking, table):
            same = np.flatnonzero((group.labels == row["label"]) & (group.ids != row["anchor_id"]))
            at, scores = group.best(own, same, bounds, -np.inf, np.inf, positives)
            out += zip([row["anchor_id"]] * len(at), group.ids[at].tolist(), scores.tolist(), strict=True)
        return _table(out, ["anchor_id", "positive_id", "positive_score"])

    def find_negatives(asking: pa.Table, table: pa.Table) -> pa.Table:
        out = []
        for row, own, group, bounds in opened(asking, table):
            other = np.flatnonzero(group.labels != row["label"])
            for positive in row["positives"]:
                score = positive["positive_score"]
                low, high = -(-share[0] * score // 100), share[1] * score // 100
                at, scores = group.best(own, other, bounds, low, high, negatives)
                same = [(row["anchor_id"], positive["place"], positive["positive_id"], score)] * len(at)
                out += [(*a, *b) for a, b in zip(same, zip(group.ids[at].tolist(), scores.tolist(), strict=True), strict=True)]
        return _table(out, ["anchor_id", "place", "positive_id", "positive_score", "negative_id", "negative_score"])

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (
        meet(anchors, find_positives, "anchor_id bigint, positive_id bigint, positive_score bigint")
        .withColumn("place", F.row_number().over(best).cast("long"))
        .where(F.col("place") <= positives)
        .groupBy("anchor_id")
        .agg(F.collect_list(F.struct("place", "positive_id", "positive_score")).alias("positives"))
    )
    found = meet(
        anchors.join(chosen, "anchor_id"),
        find_negatives,
        "anchor_id bigint, place bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint",
    )
    hardest = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    return (
        found.withColumn("rank", F.row_number().over(hardest))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )


def _table(rows: list[tuple[int, ...]], names: list[str]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)
