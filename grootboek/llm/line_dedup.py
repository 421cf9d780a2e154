"""Deleting runs of lines that stand earlier in the corpus.

Every line that holds a word becomes a number, and all suffixes of all
documents' line sequences are ordered by prefix doubling: ranks by the first
line give ranks by the first two, these give ranks by the first four, and so on.
A group of suffixes that share their first lines is an interval of the suffix
array with a longest common prefix of at least that many lines.

A run counts by its words, whatever its number of lines: short lines, such as
headings or brackets in program code, recur by chance. The shortest runs with
enough words are looked up at every line, reaching forwards from it and
backwards to it. Together those that repeat make up the maximal repeated runs.
Two runs of equal length are the same if they begin with the same power of two
of lines and end with the same, so ranks for powers of two suffice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .words import WORD_PATTERN

_BUCKETS = 4096


def _repeated_ranks(names: DataFrame, bucket: Column) -> DataFrame:
    """New ranks for the names ``(rank, next)`` that more than one suffix has.

    A suffix's rank is the number of smaller suffixes: that of its group, plus
    the members of the group with a smaller ``next``. Counts are summed up by
    ``bucket``, which must rise with ``next``, then inside each bucket, so one
    very common line does not end up in one task.
    """
    counts = names.groupBy("rank", "next").count().withColumn("bucket", bucket)
    buckets = counts.groupBy("rank", "bucket").agg(F.sum("count").alias("all"))
    below = F.sum("all").over(Window.partitionBy("rank").orderBy("bucket")) - F.col("all")
    buckets = buckets.select("rank", "bucket", below.alias("below"))
    inside = F.sum("count").over(Window.partitionBy("rank", "bucket").orderBy("next")) - F.col("count")
    return (
        counts.withColumn("inside", inside)
        .where(F.col("count") > 1)
        .join(buckets, ["rank", "bucket"])
        .select("rank", "next", (F.col("rank") + F.col("below") + F.col("inside")).alias("new_rank"))
    )


def _refined(suffixes: DataFrame, bucket: Column) -> DataFrame:
    """Suffixes with the ranks of their names ``rank, next``; null for names that only one has."""
    ranks = _repeated_ranks(suffixes.where(F.col("rank").isNotNull() & F.col("next").isNotNull()), bucket)
    kept = [c for c in suffixes.columns if c not in ("rank", "next")]
    return stored(suffixes.join(ranks, ["rank", "next"], "left").select(*kept, F.col("new_rank").alias("rank")), "line-ranks")


def _named_runs(suffixes: DataFrame, size: int, most: int) -> DataFrame:
    """Runs of ``size`` to ``2 * size - 1`` lines (``most`` at most), named by the ranks of their first and last ``size`` lines."""
    order = Window.partitionBy("key").orderBy("place")
    lengths = range(size, min(2 * size - 1, most) + 1)

    def run(length: str, start: int, first: Column, last: Column) -> Column:
        named = F.struct(F.col(length).alias("length"), (F.col("place") - start).alias("place"), first.alias("first"), last.alias("last"))
        return F.when(first.isNotNull() & last.isNotNull(), named)

    def shifted(lines: int) -> Column:
        return F.lead("rank", lines).over(order) if lines else F.col("rank")

    ahead = [F.when(F.col("ahead") == n, run("ahead", 0, F.col("rank"), shifted(n - size))) for n in lengths]
    behind = [F.when(F.col("behind") == n, run("behind", n - 1, shifted(1 - n), shifted(1 - size))) for n in lengths]
    both = F.array_distinct(F.array_compact(F.array(F.coalesce(*ahead), F.coalesce(*behind))))
    return suffixes.select("key", "doc_id", both.alias("runs")).select("key", "doc_id", F.explode("runs").alias("run")).select("key", "doc_id", "run.*")


def _later_copies(runs: DataFrame) -> DataFrame:
    """The runs that also stand earlier, by document id and line."""
    name, at = ["length", "first", "last"], F.struct("doc_id", "key", "place")
    earliest = runs.groupBy(*name).agg(F.min(at).alias("_first"), F.max(at).alias("_last")).where(F.col("_first") != F.col("_last"))
    return runs.join(earliest, name).where(at != F.col("_first")).select("key", F.struct("place", "length").alias("run"))


def repeated_lines(df: DataFrame, min_words: int) -> DataFrame:
    """Rows ``key, n_lines, removed`` for the documents ``(key, doc_id, text)``.

    ``removed`` lists the numbers of the lines in runs that start earlier too,
    by document id and line. Runs have ``min_words`` words, or are all lines of
    a document that has one.
    """
    lines = F.transform(
        F.split("text", "\n"),
        lambda line, at: F.struct(
            at.alias("line"), F.xxhash64(line).alias("next"), F.regexp_count(line, F.lit(WORD_PATTERN)).alias("words")
        ),
    )
    documents = stored(
        df.select("key", "doc_id", F.filter(lines, lambda x: x["words"] > 0).alias("lines")).dropDuplicates(["key"]),
        "line-numbers",
    )

    def enough(part: Column) -> Column:
        """How many of these lines it takes to have the words; null if all are too few."""
        none = F.struct(F.lit(0).alias("lines"), F.lit(0).alias("words"))
        full = F.aggregate(
            part,
            none,
            lambda a, x: F.when(a["words"] >= min_words, a).otherwise(
                F.struct((a["lines"] + 1).alias("lines"), (a["words"] + x["words"]).alias("words"))
            ),
        )
        return F.get(F.filter(F.array(full), lambda a: a["words"] >= min_words), F.lit(0))["lines"]

    alone = F.when(F.size("lines") == 1, 1)
    reach = F.transform(
        "lines",
        lambda line, at: F.struct(
            line["next"].alias("next"),
            F.coalesce(alone, enough(F.slice("lines", at + 1, min_words))).alias("ahead"),
            enough(F.reverse(F.slice("lines", F.greatest(at - min_words + 1, F.lit(0)) + 1, F.least(at + 1, F.lit(min_words))))).alias("behind"),
        ),
    )
    suffixes = documents.select("key", "doc_id", F.posexplode(reach).alias("place", "at")).select(
        "key", "doc_id", "place", "at.ahead", "at.behind", F.lit(0).cast("long").alias("rank"), "at.next"
    )
    # Top bits first, as signed numbers, so that buckets rise with the hash.
    suffixes = _refined(suffixes, F.shiftright("next", 52))
    total = suffixes.count()
    runs, size = _named_runs(suffixes, 1, min_words), 1
    while 2 * size <= min_words:
        later = F.lead("rank", size).over(Window.partitionBy("key").orderBy("place"))
        suffixes = _refined(suffixes.withColumn("next", later), F.floor(F.col("next") * _BUCKETS / max(total, 1)))
        size *= 2
        runs = runs.unionByName(_named_runs(suffixes, size, min_words))
    covered = _later_copies(runs).groupBy("key").agg(F.collect_set("run").alias("runs"))
    places = F.array_distinct(
        F.flatten(F.transform("runs", lambda run: F.sequence(run["place"], run["place"] + run["length"] - 1)))
    )
    return documents.join(covered, "key", "left").select(
        "key",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.transform(places, lambda at: F.get("lines", at)["line"]), F.array().cast("array<int>")).alias("removed"),
    )


def delete_repeated_lines(df: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 15) -> DataFrame:
    """``df`` with later copies of line runs deleted from ``text``, and ``n_lines`` and ``n_removed``.

    A run of lines with ``min_words`` or more words in all, or a single such
    line, is deleted where the same lines stand earlier: in a document with a
    smaller id, or further up in the same one. So is the only line of a document.
    Lines are cut at line feeds and must be equal in every character. Lines
    without a word are no part of runs and stay; ``n_lines`` leaves them out.

    Null texts stay null and have no lines. Rows that repeat id and text count
    as one document and get the same result. Documents with a null id come
    first. An empty table gives an empty table. Columns called ``n_lines`` or
    ``n_removed`` are replaced.
    """
    kept = [c for c in df.columns if c.lower() not in ("n_lines", "n_removed")]
    key = F.xxhash64(doc_id, F.coalesce(text, F.lit("")))
    source = df.select(key.alias("key"), F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    found = stored(repeated_lines(source, min_words), "repeated-lines").select(
        F.col("key").alias("_key"), F.struct("n_lines", "removed").alias("_found")
    )
    lines = F.filter(F.split(F.col(text), "\n"), lambda line, at: ~F.array_contains("_found.removed", at))
    cleaned = F.when(F.size("_found.removed") > 0, F.array_join(lines, "\n")).otherwise(F.col(text))
    return (
        df.select(*kept)
        .withColumn("_key", key)
        .join(found, "_key")
        .withColumn(text, cleaned)
        .select(*kept, "_found.n_lines", F.size("_found.removed").cast("long").alias("n_removed"))
    )
