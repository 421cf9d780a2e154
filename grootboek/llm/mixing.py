"""Mixing sources to target weights by hash thresholds.

A document's hash decides where it stands in its source. Token counts are
summed per source and hash bucket; the bucket in which a source's budget runs
out is split into finer buckets until the budget is met closely. A document is
taken when its hash lies below its source's threshold, so nothing is sorted,
and a larger budget takes everything a smaller one took.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

_BITS = 60


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int, share: float = 1.0) -> DataFrame:
    """Give every source of ``(source, source_size)`` its target.

    Weights repeat over the sources in code point order, null last. The targets
    share ``share`` of all sizes. A target stops at ``max_repeats`` times its
    source's size, and the others share the excess by weight: the level at
    which that ends is found from running sums over the sources in the order
    in which they reach their limit.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1
    )
    limit = F.col("source_size") * F.lit(max_repeats)
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(onwards)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit", limit.cast("double"))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(share))
        .withColumn("level", level)
        .withColumn("open", F.col("level") * F.col("weight") < F.col("limit"))
        # Behind the first source that stays open, running levels only fall.
        .withColumn("level", F.max(F.when(F.col("open"), F.col("level"))).over(everything))
        .select(
            "source",
            "source_size",
            F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.col("limit")).alias("target"),
        )
    )


def mix_sources(
    df: DataFrame,
    source: str,
    key: str | Column,
    size: str | Column,
    weights: Sequence[float],
    max_repeats: int = 3,
    share: float = 1.0,
    seed: int = 0,
    bucket_bits: int = 12,
    levels: int = 3,
    broadcast_rows: int = 20_000,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``: how often the mix takes each row.

    Every row of a source is taken ``floor(target / source_size)`` times; what
    is then missing comes from the rows whose hash lies below the source's
    threshold. Each of the ``levels`` passes splits one bucket per source into
    ``2 ** bucket_bits`` finer ones. The taken total misses the target by half
    of one document at most, unless documents share a key.

    Null sources form a source of their own, null sizes count as 0, equal keys
    are taken together, and an empty table gives an empty table. The per-source
    table is broadcast only up to ``broadcast_rows`` sources and joined by
    shuffle beyond.
    """
    key = F.col(key) if isinstance(key, str) else key
    size = F.col(size) if isinstance(size, str) else size
    place = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 64 - _BITS)
    narrow = stored(
        df.select(
            F.col(source).alias("source"),
            place.alias("place"),
            F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        ),
        "mix-sizes",
    )
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = stored(
        source_targets(sizes, weights, max_repeats, share)
        .withColumn(
            "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
        )
        .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("threshold", F.lit(0).cast("long")),
        "mix-targets",
    )
    small = plan.count() <= broadcast_rows

    def joined(rows: DataFrame, per_source: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(per_source) if small else per_source, "match")

    match = F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"))
    narrow = narrow.withColumn("match", match).drop("source")
    for level in range(1, levels + 1):
        shift = _BITS - level * bucket_bits
        inside = joined(narrow, plan.select(match.alias("match"), "threshold")).where(
            F.shiftright("place", shift + bucket_bits) == F.shiftright("threshold", shift + bucket_bits)
        )
        buckets = inside.groupBy("match", F.shiftright("place", shift).alias("bucket")).agg(F.sum("size").alias("size"))
        running = Window.partitionBy("match").orderBy("bucket")
        edge = (
            buckets.withColumn("upto", F.sum("size").over(running))
            .join(plan.select(match.alias("match"), F.col("budget").alias("left")), "match")
            .groupBy("match")
            .agg(
                F.min(F.when(F.col("upto") > F.col("left"), F.struct("bucket", "size", "upto"))).alias("edge"),
                F.max("bucket").alias("last"),
            )
        )
        step = F.lit(1).cast("long") * (1 << shift)
        over = F.col("edge.upto") - F.col("edge.size")
        last = level == levels
        # The last boundary bucket is taken whole when that comes nearer to the budget.
        take = F.lit(last) & (F.col("edge.upto") - F.col("budget") < F.col("budget") - over)
        plan = stored(
            plan.withColumn("match", match)
            .join(edge, "match", "left")
            .withColumn(
                "threshold",
                F.when(F.col("edge").isNotNull(), (F.col("edge.bucket") + take.cast("long")) * step).otherwise(
                    F.coalesce((F.col("last") + 1) * step, F.col("threshold"))
                ),
            )
            .withColumn("budget", F.col("budget") - F.coalesce(over, F.lit(0)))
            .drop("match", "edge", "last"),
            "mix-thresholds",
        )
    kept = [c for c in df.columns if c.lower() not in ("size", "source_size", "target", "copies")]
    found = plan.select(match.alias("_match"), F.struct("source_size", "target", "whole", "threshold").alias("_plan"))
    own = F.struct(F.col(source).isNull().alias("none"), F.coalesce(source, F.lit("")).alias("name"))
    copies = F.col("_plan.whole") + (F.col("_place") < F.col("_plan.threshold")).cast("int")
    rows = df.select(
        *kept, F.coalesce(size.cast("long"), F.lit(0)).alias("_size"), place.alias("_place"), own.alias("_match")
    )
    return rows.join(F.broadcast(found) if small else found, "_match").select(
        *kept,
        F.col("_size").alias("size"),
        "_plan.source_size",
        "_plan.target",
        F.least(copies, F.lit(max_repeats)).cast("int").alias("copies"),
    )
