"""Lenient date parsing and calendar fields that do not depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    regexp_replace,
    regexp_substr,
    sequence,
    to_date,
    trunc,
    weekday,
    when,
)

from martwright.functions import ColumnOrName, as_column

# Date formats for ``parse_date``: regexes with capture groups for year, month and day.
ISO_DATE = "([0-9]{4})-([0-9]{2})-([0-9]{2})"
SLASHED_DATE = "([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})"
COMPACT_DATE = "([0-9]{4})([0-9]{2})([0-9]{2})"


def parse_date(text: ColumnOrName, date_pattern: str = ISO_DATE) -> Column:
    """Parse a date matching ``date_pattern``; return null for non-matching text and invalid dates."""
    pattern = rf"^(?!0000){date_pattern}\z"
    return when(
        as_column(text).rlike(pattern), regexp_replace(text, pattern, "$1-$2-$3")
    ).try_cast("date")


def extract_year(text: ColumnOrName) -> Column:
    """Extract the first four-digit sequence starting with 19 or 20 as an integer."""
    return regexp_substr(text, lit("(?:19|20)[0-9]{2}")).cast("int")


def in_period(timestamp: str, start: date, end: date) -> Column:
    """Check whether a TIMESTAMP_NTZ column is between ``start`` (inclusive) and ``end`` (exclusive).

    Unlike a filter on ``year(...)``, a range predicate on the raw column is pushed down to the Parquet scan.
    """
    return expr(
        f"{timestamp} >= TIMESTAMP_NTZ '{start}' AND {timestamp} < TIMESTAMP_NTZ '{end}'"
    )


def in_year(timestamp: str, year: int) -> Column:
    """Check whether a TIMESTAMP_NTZ column falls in the given calendar year."""
    return in_period(timestamp, date(year, 1, 1), date(year + 1, 1, 1))


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(timestamp), "month")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the week."""
    return trunc(to_date(timestamp), "week")


def hour_start(timestamp: str) -> Column:
    """Truncate a TIMESTAMP_NTZ column to the hour; ``date_trunc`` would convert it through the session time zone."""
    return expr(
        f"cast(to_date({timestamp}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp}))"
    )


def is_weekend(timestamp: ColumnOrName) -> Column:
    """Check whether the day is a Saturday or a Sunday."""
    return weekday(timestamp) >= 5


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole wall-clock seconds between two TIMESTAMP_NTZ columns."""
    return (as_column(end) - as_column(start)).cast("bigint")


def month_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of month start dates from ``start`` to ``end``, inclusive."""
    return sequence(start, end, expr("INTERVAL 1 MONTH"))
