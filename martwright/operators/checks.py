"""Data checks that fail the job. For tests that record failures without stopping the job, see ``datatests``."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

MAX_ERROR_EXAMPLES = 3


class DataError(ValueError):
    """Raised when the data violates a constraint that the job depends on."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], label: str
) -> None:
    """Raise ``DataError`` if any required column is missing."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise DataError(f"{label} lacks required columns: {', '.join(missing)}")


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``DataError`` with a few example rows if ``violations`` is not empty."""
    examples = violations.take(MAX_ERROR_EXAMPLES)
    if examples:
        raise DataError(f"{message}, for example: {[row.asDict() for row in examples]}")


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate keys, with their row count in ``copies``. Nulls are treated as equal."""
    return df.groupBy(*key).agg(count("*").alias("copies")).where("copies > 1")


def require_unique(df: DataFrame, key: Sequence[str], label: str) -> None:
    """Raise ``DataError`` if there are duplicate keys."""
    require_no_violations(
        find_duplicate_keys(df, key), f"{label} repeats its key ({', '.join(key)})"
    )


def require_invariants(df: DataFrame, label: str, **invariants: str) -> None:
    """Raise ``DataError`` if a named aggregate SQL predicate, such as ``count(*) = 6``, is false. Runs in one pass."""
    results = df.selectExpr(
        *(f"{predicate} AS {name}" for name, predicate in invariants.items())
    ).first()
    violated = [name for name in invariants if results[name] is False]
    if violated:
        raise DataError(f"{label} breaks its invariants: {', '.join(violated)}")
