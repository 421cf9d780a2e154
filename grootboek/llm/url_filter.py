"""Filtering web pages by URL.

Rules on hosts and paths decide the pages they fit. The other pages are judged
by a logistic regression on hashed character n-grams of host and path, trained
on pages whose verdict is known.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for ``site`` and its subdomains, on paths that start as in ``site``: ``net/es/``."""

    verdict: str
    site: str

    @property
    def host(self) -> str:
        return self.site.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.site.partition("/")[2]


def host_of(url: Column) -> Column:
    """The host with A to Z lower-cased; empty for null and for URLs without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment; empty for null and for URLs without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of ``site`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<site:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.site), r.site)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.site).alias("site"), F.lit(rule.verdict).alias("verdict"))).otherwise(
            found
        )
    return found


def character_grams(host: Column, path: Column, sizes: Sequence[int] = (3, 4)) -> Column:
    """All character n-grams of host and path; ``^`` and ``$`` mark their ends."""
    lists = []
    for mark, part in (("h", host), ("p", path)):
        text = F.concat(F.lit("^"), part, F.lit("$"))
        for n in sizes:
            starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
            lists.append(F.transform(starts, _gram_at(F.lit(mark), text, n)))
    return F.concat(*lists)


def _gram_at(mark: Column, text: Column, n: int) -> Callable[[Column], Column]:
    return lambda start: F.concat(mark, F.substring(text, start, F.lit(n)))


def _features(df: DataFrame, buckets: int) -> DataFrame:
    grams = df.withColumn("_grams", character_grams(F.col("host"), F.col("path")))
    return HashingTF(numFeatures=buckets, binary=True, inputCol="_grams", outputCol="_features").transform(grams)


def train_url_model(
    labelled: DataFrame, max_rows: int = 20_000, buckets: int = 4096, seed: int = 0
) -> LogisticRegressionModel | None:
    """Fit the regression on ``(host, path, verdict)``; None if only one verdict occurs.

    Of each verdict, at most ``max_rows / 2`` distinct URLs are used, picked by
    hash, so the table that is trained on stays small whatever the input.
    """
    order = F.xxhash64("host", "path", F.lit(seed))
    distinct = labelled.select("host", "path", "verdict").distinct()
    sides = [
        distinct.where(F.col("verdict") == v).orderBy(order, "host", "path").limit(max_rows // 2)
        for v in ("allow", "block")
    ]
    rows = _features(sides[0].unionByName(sides[1]), buckets).withColumn(
        "label", (F.col("verdict") == "block").cast("double")
    )
    rows = rows.select("_features", "label").persist()
    counts = dict(rows.groupBy("label").count().collect())
    model = None
    if len(counts) == 2:
        rows = rows.withColumn(
            "weight", F.when(F.col("label") == 1, F.lit(0.5 / counts[1.0])).otherwise(0.5 / counts[0.0]) * sum(counts.values())
        )
        model = LogisticRegression(
            featuresCol="_features", labelCol="label", weightCol="weight", regParam=1e-3, maxIter=30
        ).fit(rows)
    rows.unpersist()
    return model


def judge_urls(
    pages: DataFrame, url: str, rules: Sequence[UrlRule], max_rows: int = 20_000, buckets: int = 4096, cut: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` to every row.

    A rule decides where one fits; ``rule`` is null elsewhere, and the model
    decides there: ``block`` when its probability reaches ``cut``. The pages
    that the rules decide are its labelled examples. If they hold one verdict
    only, the other pages get that verdict; if there are none, they are allowed.
    Null and malformed URLs have an empty host and path and are judged by the
    model too. Columns with those names are replaced.
    """
    added = ("host", "path", "rule", "verdict", "block_score")
    kept = [c for c in pages.columns if c.lower() not in added]
    parts = pages.select(*kept, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    parts = parts.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    labelled = parts.where(F.col("_rule").isNotNull()).select("host", "path", F.col("_rule.verdict").alias("verdict"))
    model = train_url_model(labelled, max_rows, buckets)
    if model is None:
        only = labelled.select("verdict").first()
        scored = parts.withColumn("block_score", F.lit(float(only is not None and only[0] == "block")))
    else:
        scored = (
            model.setProbabilityCol("_probability")
            .setRawPredictionCol("")
            .setPredictionCol("")
            .transform(_features(parts, buckets))
            .withColumn("block_score", vector_to_array("_probability")[1])
        )
    by_model = F.when(F.col("block_score") >= cut, F.lit("block")).otherwise("allow")
    return scored.select(
        *kept,
        "host",
        "path",
        F.col("_rule.site").alias("rule"),
        F.coalesce("_rule.verdict", by_model).alias("verdict"),
        "block_score",
    )
