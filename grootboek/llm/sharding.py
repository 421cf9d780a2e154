"""Uniform shuffle of a table into shards whose sizes are exact.

Rows lie in blocks. How many rows each block sends to each piece of a shard is
drawn first, from the multivariate hypergeometric law that a uniform shuffle
follows. Every block then permutes its rows and deals them out by those
counts, and every piece permutes what it received. No row has to wait for a
global sort, and every shard has exactly the size that was asked for.
"""

from __future__ import annotations

import json
import math
import random
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


_MOST_PARTS = 1024


def _log_choose(n: int, k: int) -> float:
    return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken without replacement are good.

    Inverts the distribution from its mode outwards, which takes about one
    standard deviation of steps at any size of the population.
    """
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    at_mode = math.exp(_log_choose(good, mode) + _log_choose(bad, draws - mode) - _log_choose(good + bad, draws))
    while True:
        left = rng.random() - at_mode
        if left <= 0:
            return mode
        up, down, p_up, p_down = mode, mode, at_mode, at_mode
        while (up < high and p_up > 1e-18) or (down > low and p_down > 1e-18):
            if up < high:
                p_up *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
                up += 1
                left -= p_up
                if left <= 0:
                    return up
            if down > low:
                p_down *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
                down -= 1
                left -= p_down
                if left <= 0:
                    return down


def communication_matrix(rows: list[int], columns: list[int], seed: int) -> list[list[int]]:
    """Counts with the given row and column sums, distributed as under a uniform shuffle."""
    rng, left, out = random.Random(seed), list(columns), []
    for size in rows:
        total, need, row = sum(left), size, []
        for k, room in enumerate(left):
            total -= room
            n = hypergeometric(rng, room, total, need)
            row.append(n)
            left[k] -= n
            need -= n
        out.append(row)
    return out


def even_sizes(total: int, parts: int) -> list[int]:
    """Sizes that add up to ``total`` and differ by one at most."""
    return [total // parts + (k < total % parts) for k in range(parts)]


def _parts(rows: int, rows_at_once: int, fewest: int, most: int) -> int:
    """A power of two of parts with ``rows_at_once`` rows or less, within limits."""
    parts = fewest
    while parts * rows_at_once < rows and parts * 2 <= most:
        parts *= 2
    return parts


def shuffle_into_shards(
    df: DataFrame,
    key: str | Column,
    shards: int,
    seed: int = 0,
    rows_at_once: int = 500_000,
) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... within the shard) to every row.

    Shard sizes differ by one row at most. ``key`` spreads the rows over the
    blocks and seeds the permutations, so it should tell rows apart; null keys
    and repeated rows are allowed and are dealt out like any other row. The
    result depends on keys and seed alone, not on how the input is partitioned.
    An empty table gives an empty table. Columns called ``shard`` or ``slot``
    are replaced.

    Blocks and pieces hold about ``rows_at_once`` rows, so their number grows
    with the table, up to 1024 of each. The driver draws a count for each block
    and piece and sends them to the tasks: a million numbers at most, unless
    there are more than 128 shards, of which each has 8 pieces.
    """
    key = F.col(key) if isinstance(key, str) else key
    df = df.drop("shard", "slot")
    own = set(map(str.lower, df.columns))
    block, order, rank, part, cuts = (_unused(own, n) for n in ("_block", "_order", "_rank", "_part", "_cuts"))
    hashed = F.xxhash64(key, F.lit(seed))

    finest = dict(df.groupBy(F.pmod(hashed, F.lit(_MOST_PARTS)).cast("int")).count().collect())
    total = sum(finest.values())
    blocks = _parts(total, rows_at_once, 128, _MOST_PARTS)
    pieces = _parts(total // shards, rows_at_once, 8, _MOST_PARTS // shards)
    block_of = F.pmod(hashed, F.lit(blocks)).cast("int")
    counts = Counter()
    for k, n in finest.items():
        counts[k % blocks] += n
    shard_sizes = even_sizes(total, shards)
    piece_sizes = [n for size in shard_sizes for n in even_sizes(size, pieces)]
    matrix = communication_matrix([counts[b] for b in range(blocks)], piece_sizes, seed)
    ends = [[sum(row[: k + 1]) for k in range(len(row))] for row in matrix]
    starts = [sum(piece_sizes[k - k % pieces : k]) for k in range(len(piece_sizes))]

    spark = df.sparkSession
    dealt = spark.range(1).select(
        F.posexplode(F.from_json(F.lit(json.dumps(ends)), "array<array<bigint>>")).alias(block, cuts)
    )
    mixed = df.withColumn(block, block_of).withColumn(order, F.xxhash64(key, F.lit(seed), F.lit("block")))
    ranked = mixed.withColumn(rank, F.row_number().over(Window.partitionBy(block).orderBy(order)))
    sent = ranked.join(F.broadcast(dealt), block).withColumn(
        part, F.size(F.filter(F.col(cuts), lambda end: end < F.col(rank)))
    )
    received = Window.partitionBy(part).orderBy(order)
    offset = F.element_at(F.from_json(F.lit(json.dumps(starts)), "array<bigint>"), F.col(part) + 1)
    return (
        sent.drop(cuts, rank, block)
        .withColumn(order, F.xxhash64(F.col(order), F.lit("piece")))
        .withColumn("slot", offset + F.row_number().over(received) - 1)
        .withColumn("shard", F.floor(F.col(part) / pieces).cast("int"))
        .select(*df.columns, "shard", "slot")
    )


def _unused(taken: set[str], name: str) -> str:
    while name in taken:
        name += "_"
    return name
