"""Quality rules for documents, and a verdict on the hosts they come from.

Every document is measured against plain rules. Failures are then counted per
host. A host with few documents says little about itself, so its failure rate
is drawn towards the rate that is usual among all hosts: the strength of that
pull is a beta prior fitted to the hosts at hand. Documents of hosts whose
shrunken rate is too high are rejected along with those that fail themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import distinct, gram_hashes, slices, span_hashes, split_words, within

SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
# Every byte but the continuation bytes of UTF-8 begins a code point.
_CODE_POINT = (np.arange(256) & 0xC0) != 0x80


def _repeated(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: is it found twice or more in its text, and is it there earlier."""
    order = np.lexsort((keys, owner))
    same = (keys[order][1:] == keys[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    twice, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:][same]] = True
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice, later


def measure_texts(texts: pa.Array, window: int = 8) -> dict[str, np.ndarray]:
    """The rule measures of every text, as listed in ``MEASURES``."""
    words = split_words(texts, lower=False)
    n = len(words.bounds) - 1
    owner = words.text_of()

    points = np.concatenate([[0], np.cumsum(_CODE_POINT[words.data])])
    word_chars = np.bincount(owner, points[words.ends] - points[words.starts], n)
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[words.data])])

    # Lines are cut at line feeds and at the ends of texts; a line counts if it holds a word.
    cuts = distinct(np.concatenate([np.flatnonzero(words.data == 10) + 1, words.offsets]))
    held = np.diff(np.searchsorted(words.starts, cuts)) > 0
    starts, ends = cuts[:-1][held], cuts[1:][held]
    ends = ends - (words.data[ends - 1] == 10)
    line_owner = np.searchsorted(words.offsets, starts, side="right") - 1
    _, later = _repeated(span_hashes(words.data, starts, ends, lower=False), line_owner)

    grams = gram_hashes(words.hashes, window)
    inside = np.flatnonzero(within(words.bounds, window, len(grams)))
    twice, _ = _repeated(grams[inside], owner[inside])
    cover = np.zeros(len(owner) + 1, dtype=np.int64)
    np.add.at(cover, inside[twice], 1)
    np.add.at(cover, inside[twice] + window, -1)
    covered = np.cumsum(cover[:-1]) > 0

    return {
        "n_words": np.diff(words.bounds),
        "word_chars": word_chars.astype(np.int64),
        "n_symbols": symbols[words.offsets[1:]] - symbols[words.offsets[:-1]],
        "n_dup_lines": np.bincount(line_owner[later], minlength=n),
        "n_repeat_words": np.bincount(owner[covered], minlength=n),
    }


def with_measures(df: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add the measures to every row; a null text has no words and measures 0 throughout.

    Columns named like a measure are replaced. Memory follows the longest text.
    """
    kept = [c for c in df.columns if c.lower() not in MEASURES and (keep_text or c != text)]
    source = df.select(*kept, F.col(text).alias("_measured"))
    schema = df.select(*kept).schema
    for name in MEASURES:
        schema = schema.add(name, "long")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(len(kept))):
                part = batch.slice(lo, hi - lo)
                found = measure_texts(part.column(len(kept)))
                columns = part.columns[: len(kept)] + [pa.array(found[m], pa.int64()) for m in MEASURES]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, *MEASURES])

    return source.mapInArrow(measure, schema)


def breaks_rules(min_words: int = 20, max_repeat_percent: int = 30) -> F.Column:
    """True for rows that are too short or repeat themselves too much."""
    return (F.col("n_words") < min_words) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent
    )


def host_verdicts(judged: DataFrame, host: str, failed: str, max_rate: float) -> DataFrame:
    """One row per host: documents, failures, shrunken failure rate and whether the host is rejected.

    The beta prior has the mean failure rate of the hosts and a strength fitted
    to how much their rates differ beyond chance (method of moments). Null
    hosts count as one host. With a single host the prior has the weight of one
    document.
    """
    hosts = judged.groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col(failed).cast("long")).alias("n_failed")
    )
    n, rate = F.col("n_docs"), F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg(
        (F.sum("n_failed") / F.sum(n)).alias("mean"),
        F.count(F.lit(1)).alias("k"),
        F.sum(n).alias("total"),
        F.sum(n * rate * rate).alias("squares"),
        F.sum(n * n).alias("n_squares"),
    )
    # Spread of the rates between hosts, less what sampling alone would give.
    within_hosts = F.col("mean") * (1 - F.col("mean"))
    between = (F.col("squares") - F.col("total") * F.col("mean") ** 2 - (F.col("k") - 1) * within_hosts) / (
        F.col("total") - F.col("n_squares") / F.col("total")
    )
    strength = F.when(
        (F.col("k") > 1) & (within_hosts > 0),
        F.greatest(F.lit(1.0), within_hosts / F.greatest(between, within_hosts / 1e6) - 1),
    ).otherwise(1.0)
    prior = prior.select("mean", strength.alias("strength"))
    shrunken = (F.col("n_failed") + F.col("mean") * F.col("strength")) / (n + F.col("strength"))
    # The prior is a single row, so this join pairs each host with one row.
    return (
        hosts.join(F.broadcast(prior), F.lit(True))
        .withColumn("failure_rate", shrunken)
        .withColumn("host_rejected", F.col("failure_rate") > max_rate)
        .drop("mean", "strength")
    )


def judge_by_host(df: DataFrame, host: str, failed: str, max_rate: float = 0.6) -> DataFrame:
    """Add ``failure_rate`` of the row's host and ``kept``: false for failed rows and rejected hosts.

    A host is rejected when more than ``max_rate`` of its documents are expected
    to fail: beyond that, passing documents are the exception and mostly
    near misses. ``df`` is read twice, so pass a stored table.
    """
    df = df.drop("failure_rate", "kept")
    verdicts = host_verdicts(df, host, failed, max_rate).select(
        F.col("host").alias("_host"), "failure_rate", F.col("host_rejected").alias("_rejected")
    )
    return (
        df.join(verdicts, F.col(host).eqNullSafe(F.col("_host")), "left")
        .withColumn("kept", ~F.col(failed) & ~F.col("_rejected"))
        .select(*df.columns, "failure_rate", "kept")
    )
