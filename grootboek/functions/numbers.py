"""Numeric expressions: parsing bank amount text and exact rounded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal_point(text: Column | str) -> Column:
    """Signed decimal text with a point (``-4.20``, ``+12``, `` 7.5 ``) as a
    decimal(18,2) rounded half-even; null when it is anything else or too large."""
    t = F.trim(_col(text))
    ok = t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    return F.when(ok, F.bround(t.try_cast("decimal(38,10)"), 2).try_cast(MONEY))


def parse_printed_amount(text: Column | str) -> Column:
    """Printed statement amount (``1.234,56``): '.' groups thousands, ',' is the
    decimal point. Null when the result is not a number."""
    t = _col(text)
    value = F.replace(F.replace(t, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    ok = value.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$")
    return F.when(ok, F.bround(value.try_cast("decimal(38,10)"), 2).try_cast(MONEY))


def ratio_2dp(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` rounded half-even to 2 decimals, as a double;
    null when the denominator is 0 or null.

    Both sides are money (2 decimals). Dividing as decimal(20,2) keeps 18
    digits of scale, so the half-even rounding is exact for any sum of cents
    below 10^18.
    """
    n = _col(numerator).cast("decimal(20,2)")
    d = _col(denominator).cast("decimal(20,2)")
    return F.when(d != 0, F.bround(n / d, 2).cast("double"))


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Unrounded fraction as a double; null when the denominator is 0 or null."""
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return F.when(d != 0, n / d)
