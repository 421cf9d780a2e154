"""String expressions used to build counterparty text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_words(text: Column | str, n: int = 3) -> Column:
    """The first ``n`` whitespace-separated words of ``text`` joined by single
    spaces; '' when it has none, null when ``text`` is null.

    ``regexp_extract_all`` on non-space runs avoids the leading empty token
    that ``split`` gives for text starting with a space.
    """
    words = F.regexp_extract_all(_col(text), F.lit(r"(?U)\S+"), 0)
    return F.array_join(F.slice(words, 1, n), " ")


def drop_first_and_last(text: Column | str) -> Column:
    """``text`` without its first and last character ('' when shorter than 2)."""
    t = _col(text)
    return F.when(F.length(t) >= 2, F.substring(t, F.lit(2), F.length(t) - 2)).otherwise(
        F.when(t.isNotNull(), F.lit(""))
    )


def strip_chars(text: Column | str, chars: str) -> Column:
    """Remove every character in ``chars`` from both ends of ``text``."""
    return F.btrim(_col(text), F.lit(chars))
