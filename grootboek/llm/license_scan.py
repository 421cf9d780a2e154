"""Finding licence statements in documents by ordered signature rules.

A text is looked at closely only if it holds the keyword of some rule. There,
the rules of each keyword are tried on the words around its every occurrence.
Detections that share words are resolved: one that lies within a longer one
goes, and otherwise the rule that comes first wins.

Everything is a column expression over the document's own row, so nothing is
shuffled, however often one statement occurs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .lexical_search import TERM_PATTERN
from .license_rules import signatures

REACH = 24  # words before and after a keyword; longer than any rule
COLUMNS = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _spelt(words: Column) -> Column:
    return F.replace(words, F.lit("licenc"), F.lit("licens"))


def _blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def holds_keyword(text: Column, keywords: set[str]) -> Column:
    """True for every text with one of the keywords; short ones count as the end of a word only."""
    short = "|".join(sorted(k for k in keywords if len(k) <= 3))
    long = sorted(k for k in keywords if len(k) > 3 and not any(o != k and o in k for o in keywords if len(o) > 3))
    found = _with(F.lower(text), lambda low: reduce(or_, [F.contains(low, F.lit(k)) for k in long]))
    return found | text.rlike(f"(?i)(?:{short})(?![0-9a-z])")


def _places(words: Column, phrase: str) -> Column:
    """Where the words of a phrase stand one after another."""

    def starts(word: Column, at: Column) -> Column:
        same = word == phrase.split()[0]
        for k, other in enumerate(phrase.split()[1:], 1):
            same &= F.get(words, at + k) == other
        return F.when(same, at)

    return F.array_compact(F.transform(words, starts))


def _detection(words: Column, at: Column, rules: dict[str, list[tuple[int, str, str]]]) -> Column:
    """The longest match of any rule around the keyword ``at``, of equal ones the first rule's; null if none matches."""
    keyword = _spelt(F.get(words, at))
    before = F.array_join(F.slice(words, F.greatest(at - REACH, F.lit(0)) + 1, F.least(at, F.lit(REACH))), " ")
    after = F.array_join(F.slice(words, at + 2, REACH), " ")
    text = F.concat(F.lit(" "), _spelt(before), F.lit(" ="), keyword, F.lit(" "), _spelt(after), F.lit(" "))

    def tried(near: Column) -> Column:
        cases = F.when(F.lit(False), None)
        for name, own in rules.items():
            matches = [
                F.struct(F.regexp_extract(near, f" {pattern}(?= )", 0).alias("match"), F.lit(-place).alias("priority"), F.lit(label).alias("label"))
                for place, label, pattern in own
            ]
            cases = cases.when(near.contains(f" ={name} "), F.array(*matches))
        return cases

    def measured(x: Column) -> Column:
        first = at + 1 - _blanks(F.substring_index(x["match"], "=", 1))
        size = _blanks(x["match"])
        return F.struct(size.alias("size"), x["priority"].alias("priority"), first.alias("first"), at.alias("at"), x["label"].alias("label"))

    return F.array_max(F.transform(F.filter(_with(text, tried), lambda x: x["match"] != ""), measured))


def _beats(other: Column, own: Column) -> Column:
    last, own_last = (x["first"] + x["size"] - 1 for x in (other, own))
    apart = (last < own["first"]) | (other["first"] > own_last)
    around = (other["first"] <= own["first"]) & (last >= own_last)
    inside = (other["first"] >= own["first"]) & (last <= own_last)
    equal = (other["priority"] == own["priority"]) & (other["at"] < own["at"])
    earlier = (other["priority"] > own["priority"]) | equal
    return F.when(apart, False).when(around & ~inside, True).when(inside & ~around, False).otherwise(earlier)


def scan_licenses(df: DataFrame, phrases: dict[str, str], text: str = "text") -> DataFrame:
    """``df`` with the licences that each text states.

    ``phrases`` maps plain phrases to labels. ``n_base`` counts the places where
    one stands, ``first_word`` and ``last_word`` are the first and last of them,
    and ``base_labels`` names those found. ``labels`` adds what the signature
    rules detect. ``score`` tells how clear the statement is: half a point is
    missing for a detection of one word, and half as much for each further word.

    Words are runs of letters, digits and characters beyond ASCII, numbered
    from 0; A to Z match in either case. Null and empty texts have no words, no
    places (null), empty labels and a score of 0. Rows are judged on their own,
    so repeated ones get equal results, and an empty table stays empty. Columns
    of ``df`` with a name of the results are replaced.
    """
    rules: dict[str, list[tuple[int, str, str]]] = {}
    for place, (keyword, label, pattern) in enumerate(signatures()):
        rules.setdefault(keyword, []).append((place, label, pattern))
    spellings = {*rules, *(k.replace("licens", "licenc") for k in rules), *(phrase.split()[-1] for phrase in phrases)}
    full = F.coalesce(F.col(text), F.lit(""))
    lower = F.translate(full, _CAPITALS, _CAPITALS.lower())
    words = F.when(holds_keyword(full, spellings), F.regexp_extract_all(lower, F.lit(TERM_PATTERN), F.lit(0)))

    kept = [c for c in df.columns if c.lower() not in COLUMNS]
    looked_at = df.select(
        *kept,
        F.regexp_count(full, F.lit(TERM_PATTERN)).cast("long").alias("n_words"),
        F.coalesce(words, F.array().cast("array<string>")).alias("_words"),
    )
    hits = F.array_compact(F.transform("_words", lambda word, at: F.when(_spelt(word).isin(sorted(rules)), at)))
    found = looked_at.select(
        *kept,
        "n_words",
        F.array(*[F.struct(F.lit(label).alias("label"), _places(F.col("_words"), phrase).alias("places")) for phrase, label in phrases.items()]).alias("_base"),
        F.array_compact(F.transform(hits, lambda at: _detection(F.col("_words"), at, rules))).alias("_found"),
    )
    # A detection holds its keyword, so those that share words are no further apart in the list than rules reach.
    def near(at: Column) -> Column:
        return F.slice("_found", F.greatest(at - 2 * REACH, F.lit(0)) + 1, 4 * REACH + 1)

    resolved = found.select(
        *kept,
        "n_words",
        F.flatten(F.transform("_base", lambda x: x["places"])).alias("_places"),
        F.array_sort(F.array_distinct(F.transform(F.filter("_base", lambda x: F.size(x["places"]) > 0), lambda x: x["label"]))).alias("_labels"),
        F.filter("_found", lambda own, at: ~F.exists(near(at), lambda other: _beats(other, own))).alias("_found"),
    )
    every = F.array_sort(F.array_distinct(F.concat("_labels", F.transform("_found", lambda x: x["label"]))))
    longest = F.array_max(F.transform("_found", lambda x: x["size"]))
    return resolved.select(
        *kept,
        "n_words",
        F.size("_places").cast("long").alias("n_base"),
        F.array_min("_places").cast("long").alias("first_word"),
        F.array_max("_places").cast("long").alias("last_word"),
        F.array_join("_labels", ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        F.coalesce(1 - F.pow(F.lit(0.5), longest), F.lit(0.0)).alias("score"),
    )
