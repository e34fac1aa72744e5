"""Statistics and rules over short numeric arrays, such as a customer's twelve monthly totals."""

import json

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_position,
    array_repeat,
    from_json,
    least,
    lit,
    size,
    sort_array,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from martwright.functions import ColumnOrName, as_column


def values_above(values: ColumnOrName, threshold: ColumnOrName) -> Column:
    """Return the elements strictly above ``threshold``, preserving order."""
    return F.filter(values, lambda value: value > as_column(threshold))


def positions_at_or_above(values: ColumnOrName, threshold: ColumnOrName) -> Column:
    """Return the 1-based positions of the elements at or above ``threshold``."""
    return array_compact(
        transform(
            values, lambda value, index: when(value >= as_column(threshold), index + 1)
        )
    )


def binarize(values: ColumnOrName, threshold: float) -> Column:
    """Map each element to 1 if it is at or above ``threshold``, otherwise 0."""
    return transform(values, lambda value: (value >= threshold).cast("int"))


def apply_floor_and_capped_bonus(
    values: ColumnOrName, floor: int, bonus_from: int, bonus: int, ceiling: int
) -> Column:
    """Raise elements below ``floor`` to it; add ``bonus`` to those of at least ``bonus_from``, up to ``ceiling``."""

    def adjust(value: Column) -> Column:
        with_bonus = least(value + bonus, lit(ceiling))
        return (
            when(value < floor, floor)
            .when(value >= bonus_from, with_bonus)
            .otherwise(value)
        )

    return transform(values, adjust)


def constant_array(values: np.ndarray) -> Column:
    """Build one literal from a vector or matrix. The optimiser parses it once; ``lit`` would send every element."""
    return from_json(
        lit(json.dumps(values.tolist())),
        f"{'array<' * values.ndim}double{'>' * values.ndim}",
    )


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product of two vectors."""
    return _array_sum(zip_with(left, right, lambda a, b: a * b))


def squared_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the squared Euclidean distance between two vectors."""
    return _array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def sample_std(values: ColumnOrName) -> Column:
    """Return the sample standard deviation of the elements, or null if there are fewer than two."""
    means = array_repeat(try_divide(_array_sum(values), size(values)), size(values))
    return when(
        size(values) > 1, sqrt(squared_distance(values, means) / (size(values) - 1))
    )


def argmax(values: ColumnOrName) -> Column:
    """Return the 0-based index of the first occurrence of the maximum."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def top_two_margin(values: ColumnOrName) -> Column:
    """Return the difference between the largest and second-largest elements."""
    return array_max(values) - sort_array(values, asc=False)[1]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
