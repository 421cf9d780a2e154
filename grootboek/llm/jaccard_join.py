"""Exact Jaccard similarity join of documents on word shingles.

Documents with equal shingle sets form one class, and one set stands for the
class. Each set is listed in an inverted index under its rarest shingles only:
two sets that are similar enough must share one of those. The index lists are
then worked through by the relations between sets:

* list entries carry the position of the shingle in the set, and entries that
  cannot reach the needed overlap from there on are skipped;
* sets are first compared with a few neighbours in each list. What is learnt
  about one set then holds for its whole group: entries whose group is settled
  are skipped as a block, and only pairs across groups are still compared.

So a group of thousands of near copies costs a few comparisons per member, not
one for every pair. Whole sets are only sent to pairs that a small sketch of
both sets leaves in question.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .storage import stored, working_folder
from .words import distinct, gram_hashes, mix, slices, split_words

_U = np.uint64
_SKETCH_BITS = 20
_CHUNK = 1 << 14
_LONG = 2000


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles; a shorter text is a single shingle."""
    words = split_words(texts)
    grams = gram_hashes(words.hashes, n)
    for lo, hi in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if hi - lo >= n:
            yield distinct(grams[lo : hi - n + 1])
        elif hi > lo:
            yield mix(gram_hashes(words.hashes[lo:hi], hi - lo) + _U(hi - lo))
        else:
            yield np.zeros(0, dtype=np.uint64)


def _signature(shingles: np.ndarray) -> int:
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def sketch(shingles: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls into each of 2 to 4 places per shingle."""
    places = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & _U(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """At least so many shingles are in only one of the two sets with these sketches."""
    x, y = (np.frombuffer(s, dtype=np.uint64) for s in (a, b))
    width = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(s.reshape(-1, width)) for s in (x, y))
    return int(np.bitwise_count(x ^ y).sum())


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> _U(64 - _SKETCH_BITS)).astype(np.int64)


def _measure(n: int):
    """Per text its set size, signature and sketch, and per task how many sets hold a shingle of each hash bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load = np.zeros(1 << _SKETCH_BITS, dtype=np.uint32)
        names = ["doc_id", "n_shingles", "signature", "sketch", "chunk", "load"]
        for batch in batches:
            for lo, hi in slices(batch.column(1)):
                sets = list(shingle_sets(batch.column(1)[lo:hi], n))
                np.add.at(load, _bucket(np.concatenate(sets)), 1)
                sizes = pa.array([len(s) for s in sets], pa.int64())
                signatures = pa.array([_signature(s) if len(s) else None for s in sets], pa.int64())
                sketches = pa.array([sketch(s) if len(s) else None for s in sets], pa.binary())
                none = pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[lo:hi], sizes, signatures, sketches, *none], names=names
                )
        chunks = load.reshape(-1, _CHUNK)
        held = np.flatnonzero(chunks.any(axis=1))
        if len(held):
            none = [*[pa.nulls(len(held), pa.int64())] * 3, pa.nulls(len(held), pa.binary())]
            data = pa.array([chunks[k].tobytes() for k in held], pa.binary())
            yield pa.RecordBatch.from_arrays([*none, pa.array(held, pa.int32()), data], names=names)

    return run


def _sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            counts = np.frombuffer(data, dtype=np.uint32)
            total[chunk] = total[chunk] + counts if chunk in total else counts
    if total:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array([v.tobytes() for v in total.values()], pa.binary())],
            names=["chunk", "load"],
        )


_BLOB = "bucket int, common boolean, shingle binary, signature binary, size binary, place binary, part binary"
_POSTING = "shingle bigint, signature bigint, size int, place int, part int"
_TYPES = {"shingle": np.int64, "signature": np.int64, "size": np.int32, "place": np.int32, "part": np.int32}


def _index(n: int, percent: int, load: np.ndarray, buckets: int):
    """List each set under its rarest shingles, packed by shingle; common shingles are spread by set."""
    usual = float(load.mean())
    common_from = usual + 10 * usual**0.5 + 500

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            found: list[tuple] = []
            for lo, hi in slices(batch.column(1)):
                for shingles in shingle_sets(batch.column(1)[lo:hi], n):
                    if not len(shingles) or (signature := _signature(shingles)) in seen:
                        continue
                    seen.add(signature)
                    size = len(shingles)
                    prefix = size - -(-size * percent // 100) + 1
                    counts = load[_bucket(shingles)]
                    order = np.argsort(counts, kind="stable")[:prefix]
                    found.append((shingles[order], counts[order], signature, size))
            if not found:
                continue
            lengths = [len(f[0]) for f in found]
            entry = {
                "shingle": np.concatenate([f[0] for f in found]),
                "signature": np.repeat(np.array([f[2] for f in found], dtype=np.int64), lengths),
                "size": np.repeat(np.array([f[3] for f in found], dtype=np.int32), lengths),
                "place": np.concatenate([np.arange(k, dtype=np.int32) for k in lengths]),
            }
            counts = np.concatenate([f[1] for f in found])
            common = counts > common_from
            spread = mix(entry["signature"].view(np.uint64))
            entry["part"] = np.where(common, spread % (counts // 256 + 1).astype(np.uint64), 0).astype(np.int32)
            bucket = np.where(common, spread, mix(entry["shingle"])) % _U(buckets)
            key = bucket.astype(np.int64) * 2 + common
            order = np.argsort(key, kind="stable")
            cuts = np.flatnonzero(np.diff(key[order], prepend=-1))
            ends = np.append(cuts[1:], len(order))
            columns = [pa.array((key[order][cuts] // 2).astype(np.int32)), pa.array(key[order][cuts] % 2 == 1)]
            for name, values in entry.items():
                values = values.astype(_TYPES[name], copy=False)[order]
                columns.append(
                    pa.array(
                        [
                            b"" if name == "part" and not key[order[a]] % 2 else values[a:b].tobytes()
                            for a, b in zip(cuts.tolist(), ends.tolist(), strict=True)
                        ],
                        pa.binary(),
                    )
                )
            yield pa.RecordBatch.from_arrays(
                columns, names=["bucket", "common", "shingle", "signature", "size", "place", "part"]
            )

    return run


def _shared(table: pa.Table) -> pa.Table:
    """Unpack a bucket and keep the entries whose shingle occurs in another set too."""
    parts = []
    for common in (False, True):
        rows = table.filter(pc.equal(table["common"], common))
        entry = {k: np.frombuffer(b"".join(rows[k].to_pylist()), dtype=t) for k, t in _TYPES.items()}
        if not common:
            order = np.lexsort((entry["signature"], entry["shingle"]))
            entry = {k: v[order] for k, v in entry.items() if k != "part"}
            new_list = np.diff(entry["shingle"], prepend=0) != 0
            new_list[:1] = True
            new_set = new_list | (np.diff(entry["signature"], prepend=0) != 0)
            lists = np.cumsum(new_list) - 1
            sets = np.bincount(lists[new_set]) if len(lists) else lists
            keep = new_set & (sets[lists] > 1) if len(lists) else new_set
            entry = {k: v[keep] for k, v in entry.items()}
            entry["part"] = np.zeros(keep.sum(), dtype=np.int32)
        parts.append(pa.table(entry))
    return pa.concat_tables(parts)


def _can_reach(a: str, b: str, percent: int) -> Column:
    """Can two entries of a list still reach the overlap, given sizes and positions?"""
    size_a, size_b, at_a, at_b = (F.col(f"{x}.{f}").cast("long") for f in ("size", "place") for x in (a, b))
    left = F.least(size_a - at_a, size_b - at_b)
    return left * (100 + percent) >= (size_a + size_b) * percent


def _in_question(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that can be similar enough by the sketches of their sets."""

    @F.pandas_udf("long")
    def apart(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([least_difference(x, y) for x, y in zip(a, b, strict=True)], dtype="int64")

    first, second = (sketches.toDF(x, f"size_{x}", f"sketch_{x}") for x in ("a", "b"))
    return (
        pairs.join(first, "a")
        .join(second, "b")
        .where(apart("sketch_a", "sketch_b") * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent))
        .select("a", "b")
    )


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets have an intersection of ``percent`` of their union."""
    first, second = (
        sets.select(
            F.col("signature").alias(x),
            F.col("size").alias(f"size_{x}"),
            F.col("shingles").alias(f"set_{x}"),
            F.col("long_shingles").alias(f"long_{x}"),
        )
        for x in ("a", "b")
    )
    # Long sets have whole hashes; sets that are similar enough have at least one kind in common.
    shared = F.coalesce(
        F.when(F.col("long_a").isNotNull() & F.col("long_b").isNotNull(), F.size(F.array_intersect("long_a", "long_b"))),
        F.when(F.col("set_a").isNotNull() & F.col("set_b").isNotNull(), F.size(F.array_intersect("set_a", "set_b"))),
    )
    return (
        pairs.join(first, "a")
        .join(second, "b")
        .where(shared * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent)
        .select("a", "b")
    )


def _neighbour_pairs(postings: DataFrame, percent: int, reach: int) -> DataFrame:
    """Pairs of sets that stand near each other in some list; common lists are cut into parts."""
    near = Window.partitionBy("shingle", "part").orderBy(F.xxhash64("signature"), "signature").rowsBetween(1, reach)
    entry = F.struct("signature", "size", "place")
    return (
        postings.select(entry.alias("x"), F.collect_list(entry).over(near).alias("near"))
        .select("x", F.explode("near").alias("y"))
        .where((F.col("x.signature") != F.col("y.signature")) & _can_reach("x", "y", percent))
        .select(
            F.least("x.signature", "y.signature").alias("a"), F.greatest("x.signature", "y.signature").alias("b")
        )
        .distinct()
    )


def _cross_pairs(postings: DataFrame, groups: DataFrame, percent: int, folder: str, memory: int = 8) -> DataFrame:
    """Pairs of sets that share a list but no group.

    In each list the largest group is never paired with itself. A pair is
    reported at the first shingle it shares: entries remember the ``memory``
    shingles before them, and a pair that has one of those in common is known.
    """
    grouped = postings.join(groups.withColumnRenamed("node", "signature"), "signature", "left").withColumn(
        "group", F.coalesce("root", "signature")
    )
    lists = (
        grouped.groupBy("shingle", "group")
        .count()
        .groupBy("shingle")
        .agg(F.max_by("group", "count").alias("main"), F.count(F.lit(1)).alias("groups"))
        .where(F.col("groups") > 1)
        .select("shingle", "main")
    )
    before = Window.partitionBy("signature").orderBy("place").rowsBetween(-memory, -1)
    entries = stored(
        grouped.join(lists, "shingle").select(
            "shingle", "main", "group", "signature", "size", "place", F.collect_list("shingle").over(before).alias("known")
        ),
        "entries",
        folder,
    )
    x = entries.where(F.col("group") != F.col("main")).alias("x")
    y = entries.alias("y")
    return (
        x.join(
            y,
            (F.col("x.shingle") == F.col("y.shingle"))
            & (F.col("x.group") != F.col("y.group"))
            & ((F.col("y.group") == F.col("y.main")) | (F.col("x.signature") < F.col("y.signature")))
            & _can_reach("x", "y", percent)
            & ~F.arrays_overlap("x.known", "y.known"),
        )
        .select(F.least("x.signature", "y.signature").alias("a"), F.greatest("x.signature", "y.signature").alias("b"))
        .distinct()
    )


def link_near_duplicates(
    df: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80, reach: int = 16
) -> DataFrame:
    """Rows ``doc_id, n_shingles, component_id`` for every row of ``df``.

    Two documents are linked when their sets of distinct ``n``-word shingles
    have an intersection of at least ``percent`` of their union; A to Z match in
    either case. ``component_id`` is the smallest id that links lead to. A text
    of fewer than ``n`` words is one shingle. A null or empty text has no
    shingles and is its own component. Ids must be integers; rows that repeat
    an id share their component if their texts are alike. An empty table gives
    an empty table.

    Sets are told apart by 64-bit signatures. Overlaps are counted on 32-bit
    shingle hashes, and on 64-bit ones for sets of 2,000 shingles or more: that
    miscounts one pair in a thousand by one shingle at most.
    """
    source = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(0)):
                sets = [s for s in shingle_sets(batch.column(0)[lo:hi], n) if len(s)]
                short = [
                    (s & _U(0xFFFFFFFF)).astype(np.uint32).view(np.int32) if len(s) * percent <= _LONG * 100 else None
                    for s in sets
                ]
                columns = [
                    pa.array([_signature(s) for s in sets], pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(short, pa.list_(pa.int32())),
                    pa.array([s.view(np.int64) if len(s) >= _LONG else None for s in sets], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["signature", "size", "shingles", "long_shingles"])

    with working_folder(df.sparkSession, "similarity-join") as folder:
        measured = stored(
            source.mapInArrow(
                _measure(n), "doc_id bigint, n_shingles bigint, signature bigint, sketch binary, chunk int, load binary"
            ),
            "measures",
            folder,
        )
        documents = measured.where(F.col("chunk").isNull()).select("doc_id", "n_shingles", "signature")
        chunks = measured.where(F.col("chunk").isNotNull()).select("chunk", "load")
        load = np.zeros(1 << _SKETCH_BITS, dtype=np.uint32)
        for row in chunks.repartition("chunk").mapInArrow(_sum_chunks, "chunk int, load binary").collect():
            load[row["chunk"] * _CHUNK : (row["chunk"] + 1) * _CHUNK] = np.frombuffer(row["load"], dtype=np.uint32)

        shingles = documents.agg(F.sum("n_shingles")).first()[0] or 0
        buckets = max(16, shingles * (100 - percent) // 100 // 500_000)
        postings = stored(
            source.mapInArrow(_index(n, percent, load, buckets), _BLOB).groupBy("bucket").applyInArrow(_shared, _POSTING),
            "postings",
            folder,
        )
        sketches = stored(
            measured.where(F.col("signature").isNotNull())
            .join(postings.select("signature").distinct(), "signature", "left_semi")
            .select("signature", "n_shingles", "sketch")
            .dropDuplicates(["signature"]),
            "sketches",
            folder,
        )

        def similar(pairs: DataFrame, name: str) -> DataFrame:
            """The similar ones of some pairs; only sets that are still in question are made again and sent on."""
            pairs = stored(_in_question(pairs, sketches, percent), f"{name}-pairs", folder)
            asked = pairs.select(F.explode(F.array("a", "b")).alias("signature")).distinct()
            wanted = documents.join(asked, "signature", "left_semi").groupBy("signature").agg(F.min("doc_id").alias("doc_id"))
            sets = stored(
                source.join(wanted.select("doc_id"), "doc_id", "left_semi")
                .select("text")
                .mapInArrow(sets_of, "signature bigint, size bigint, shingles array<int>, long_shingles array<bigint>"),
                f"{name}-sets",
                folder,
            )
            return stored(_similar(pairs, sets, percent), f"{name}-links", folder)

        near = similar(_neighbour_pairs(postings, percent, reach), "near")
        groups = stored(connected_components(near), "groups", folder)
        far = similar(_cross_pairs(postings, groups, percent, folder), "far")
        groups = connected_components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(far))
        member = documents.join(groups, F.col("signature") == F.col("node"), "left").select(
            "doc_id", "n_shingles", F.coalesce("root", "signature").alias("group")
        )
        member = stored(member, "join-members")

    smallest = member.where(F.col("group").isNotNull()).groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return member.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(df: DataFrame, **options) -> DataFrame:
    """Of each group of near duplicates, keep one row with the smallest id; columns stay as they are.

    Rows are told apart by id and text, so other texts under the same id stay.
    """
    rows = df.withColumn("_key", F.xxhash64("doc_id", "text"))
    members = stored(link_near_duplicates(rows, doc_id="_key", **options), "group-members")
    members = members.groupBy(F.col("doc_id").alias("_key"), "component_id").agg(F.count(F.lit(1)).alias("rows"))
    members = members.join(rows.select("_key", "doc_id").distinct(), "_key")
    # A group of one row has nothing to drop, and most groups are such.
    groups = members.groupBy("component_id").agg(
        F.sum("rows").alias("all"), F.min(F.struct("doc_id", "_key")).alias("first")
    )
    shared = groups.where(F.col("all") > 1)
    dealt = members.join(shared, "component_id").select(
        "_key", (F.col("_key") == F.col("first._key")).alias("_first"), (F.col("rows") > 1).alias("_repeated")
    )
    dealt = stored(dealt.where(~F.col("_first") | F.col("_repeated")), "dropped-members")
    repeated = rows.join(dealt.where("_first").select("_key"), "_key", "left_semi").dropDuplicates(["_key"])
    return rows.join(dealt.select("_key"), "_key", "left_anti").unionByName(repeated).select(*df.columns)
