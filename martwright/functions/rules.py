"""Expressions that label rows using rule tables, buckets and value mappings."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when

from martwright.functions import ColumnOrName, as_column

UNKNOWN = "unknown"


def first_matching_rule(
    rules: Iterable[tuple[str, str | int]], default: str | int | None = None
) -> Column:
    """Return the code of the first matching ``(SQL predicate, code)`` rule, or ``default`` if none matches."""
    branches = " ".join(
        f"WHEN {predicate} THEN {_sql_literal(code)}" for predicate, code in rules
    )
    return expr(f"CASE {branches} ELSE {_sql_literal(default)} END")


def case_when(cases: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Build a CASE WHEN expression like ``first_matching_rule``, but from Column conditions and results."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first)).otherwise(
        default
    )


def holds(predicate: str) -> Column:
    """Evaluate a SQL predicate as a boolean flag, treating null as false."""
    return expr(f"coalesce({predicate}, false)")


def bucketize(
    value: ColumnOrName,
    edges: Sequence[float],
    labels: Sequence[str],
    right_closed: bool = False,
) -> Column:
    """Return the label of the bucket between consecutive ``edges`` that contains the value; null if out of range."""
    value = as_column(value)
    conditions = [
        (
            (value > low) & (value <= high)
            if right_closed
            else (value >= low) & (value < high)
        )
        for low, high in pairwise(edges)
    ]
    return case_when(zip(conditions, labels, strict=True))


def recode(
    value: ColumnOrName, mapping: Mapping, keep_unmapped: bool = False
) -> Column:
    """Replace values using ``mapping``; unmapped values become null unless ``keep_unmapped`` is set."""
    value = as_column(value)
    return case_when(
        ((value == old, new) for old, new in mapping.items()),
        value if keep_unmapped else None,
    )


def fill_unknown(value: ColumnOrName) -> Column:
    """Cast to string and fill nulls with ``'unknown'``, so missing values appear as their own segment."""
    return coalesce(as_column(value).cast("string"), lit(UNKNOWN))


def _sql_literal(value: str | int | None) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "NULL" if value is None else str(value)
