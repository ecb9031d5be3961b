"""Column expressions used across the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A ticker carries its game date as "-YYMONDD", e.g. "-25FEB09".
TICKER_DATE_PATTERN = r"-(\d{2}[A-Z]{3}\d{2})"

# Two-digit years from this value up belong to the 1900s, the usual strptime pivot.
TWO_DIGIT_YEAR_PIVOT = 69


def ticker_date(ticker: Column) -> Column:
    """Date held by the first ``-YYMONDD`` group of a ticker, or NULL.

    No match, an unknown month or an impossible day (``FEB30``) all give NULL
    rather than an error, so one bad ticker affects only its own row.
    """
    raw = F.regexp_extract(ticker, TICKER_DATE_PATTERN, 1)
    yy = F.substring(raw, 1, 2)
    century = F.when(yy.cast("int") >= TWO_DIGIT_YEAR_PIVOT, F.lit("19")).otherwise(F.lit("20"))
    text = F.concat(century, raw)
    return F.when(raw != "", F.try_to_date(text, "yyyyMMMdd"))


def pct(numerator: Column, denominator: Column) -> Column:
    """``100 * n / d`` rounded half up to two places, as a double; NULL when ``d`` is 0.

    Computed in exact integer arithmetic, floor((20000 n + d) / (2 d)) / 100, so
    Spark and other engines agree on every boundary case.
    """
    n = numerator.cast("long")
    d = denominator.cast("long")
    num = F.lit(20000).cast("long") * n + d
    den = F.lit(2).cast("long") * d
    floor_div = ((num - F.pmod(num, den)) / den).cast("long")
    return F.when(d != 0, floor_div.cast("double") / F.lit(100.0))


def head_before_comma(text: Column) -> Column:
    """Text before the first comma, trimmed: 'Sponsor Hall, City' -> 'Sponsor Hall'."""
    return F.trim(F.substring_index(text, ",", 1))


def json_integer_text(text: Column) -> Column:
    """True when a string is an optionally signed run of digits."""
    return text.rlike(r"^[+-]?[0-9]+$")


def is_state(state: Column, *values: str) -> Column:
    """Case-insensitive membership test for a feed status."""
    return F.upper(state).isin([v.upper() for v in values])
