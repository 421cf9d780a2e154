"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """One row ``(node, root)`` for every node of ``links(a, b)``; the root is the component's smallest node.

    Each round links every node's neighbours to the smallest of them, first
    upwards, then downwards, until all components are stars. Only minima are
    gathered per node, so a node with very many links does no harm. Nodes
    linked with themselves alone are their own root.
    """
    # `high` is linked with the smaller or equal `low`.
    pairs = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    pairs, state = stored(pairs, "links"), None
    while True:
        new_state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if new_state == state:
            break
        state = new_state
        both = pairs.unionByName(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        least = least.select("high", F.least("high", "least").alias("least"))
        # Every larger neighbour moves to the node's smallest one.
        large = (
            both.where(F.col("low") >= F.col("high"))
            .join(least, "high")
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .distinct()
        )
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high")
        pairs = stored(
            small.select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(small.select("high", F.col("least").alias("low")))
            .distinct(),
            "links",
        )
    return pairs.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
