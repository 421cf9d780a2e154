"""Column expressions for year-scoped category periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from grootboek.config import OPEN_END_YEAR


def end_year_int(end_year: Column | str = "end_year") -> Column:
    """End year as an int: null, '' or 'None' (trimmed) is open (9999); other
    text is read as an integer, and text that is not one becomes null."""
    raw = F.trim(F.col(end_year) if isinstance(end_year, str) else end_year)
    return F.when(raw.isNull() | raw.isin("", "None"), F.lit(OPEN_END_YEAR)).otherwise(
        raw.try_cast("int")
    )


def valid_in(year: Column | int, begin: Column | str = "begin_year", end: Column | None = None) -> Column:
    """True when the period [begin, end] holds ``year``; a null begin never does."""
    y = year if isinstance(year, Column) else F.lit(year)
    b = F.col(begin) if isinstance(begin, str) else begin
    e = end_year_int() if end is None else end
    return F.coalesce((b <= y) & (y <= e), F.lit(False))
