"""Lenient number parsing and arithmetic that return null where ANSI mode would raise."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    regexp_substr,
    rint,
    try_divide,
    when,
)

from martwright.functions import ColumnOrName, as_column

# Digits with an optional sign and fraction. A plain cast would also accept "nan", "Infinity", "1e3" and "12d".
PLAIN_DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"

# Metrics are rounded to this many decimals before threshold checks, so summation order cannot change a classification.
COMPARISON_DECIMALS = 9


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a plain decimal number as a double; return null for any other text."""
    return regexp_substr(text, lit(rf"^{PLAIN_DECIMAL}\z")).cast("double")


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an integer, including spreadsheet-style values such as ``19.0``; return null for any other text."""
    return regexp_substr(text, lit(r"^[+-]?[0-9]++(?=(?:\.0*+)?\z)")).try_cast("bigint")


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast the value to a double; return null if it is infinite or NaN."""
    value = as_column(value).cast("double")
    return when(F.abs(value) < float("inf"), value)


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round to ``COMPARISON_DECIMALS`` places to remove floating-point noise."""
    return F.round(value, COMPARISON_DECIMALS)


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Apply banker's rounding to the scaled floating-point value, matching NumPy and pandas."""
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale


def rate(numerator: ColumnOrName, denominator: ColumnOrName, per: float) -> Column:
    """Return ``numerator`` per ``per`` units of ``denominator``; null if the denominator is null or zero."""
    return try_divide(as_column(numerator) * float(per), denominator)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``; null if the denominator is null or zero."""
    return rate(numerator, denominator, 100)


def percent_change(before: ColumnOrName, after: ColumnOrName) -> Column:
    """Return the percentage change from ``before`` to ``after``; null if ``before`` is null or zero."""
    return percent(as_column(after) - as_column(before), before)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or 0 where the ratio is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def age_decade(age: ColumnOrName) -> Column:
    """Bucket an age from 1 to 100 by decade, as a string such as ``'20'``; return null for any other value."""
    age = as_column(age)
    return when(age.between(1, 100), (floor(age / 10) * 10).cast("string"))
