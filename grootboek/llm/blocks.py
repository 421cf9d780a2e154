"""Cutting a table into blocks that are small enough to send to every task."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def small_blocks(rows: DataFrame, key: str, text: str, max_bytes: int) -> Iterator[DataFrame]:
    """Parts of ``rows`` whose ``text`` has ``max_bytes`` or less; rows with equal keys stay together.

    The parts are measured before use. Only a single key can exceed the limit.
    """
    count = 1
    while True:
        block = F.pmod(F.xxhash64(key), F.lit(count))
        sizes = rows.groupBy(block.alias("block")).agg(
            F.sum(F.coalesce(F.octet_length(text), F.lit(0))).alias("bytes"), F.countDistinct(key).alias("keys")
        )
        over = sizes.agg(F.max(F.when(F.col("keys") > 1, F.col("bytes"))), F.sum("bytes")).first()
        if (over[0] or 0) <= max_bytes:
            break
        count = max(2 * count, -(-over[1] // max_bytes))
    for k in range(count):
        yield rows.where(block == k) if count > 1 else rows
