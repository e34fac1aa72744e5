"""Aggregate expressions. All support map-side partial aggregation and use a fixed-size buffer."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    covar_samp,
    expr,
    lit,
    skewness,
    sqrt,
    stddev_pop,
    try_divide,
    var_samp,
    when,
)

from martwright.functions import ColumnOrName, as_column

_FLOAT_TOLERANCE = 1e-13


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the non-null values, optionally only on rows matching ``where``; return 0 if there are none."""
    return coalesce(
        F.sum(value if where is None else when(where, as_column(value))), lit(0)
    )


def pivot_sum_array(
    pivot_col: str, pivot_values: Iterable[int], value: str = "1"
) -> Column:
    """Return an array with the sum of the SQL expression ``value`` for each pivot value, or 0 where it is absent."""
    sums = ", ".join(
        f"coalesce(sum(if({pivot_col} = {pivot_value}, {value}, 0)), 0)"
        for pivot_value in pivot_values
    )
    return expr(f"array({sums})")


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the mean of ``value`` weighted by ``weight``, over the rows where both are non-null."""
    value = as_column(value)
    weight = as_column(weight)
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def is_constant(value: ColumnOrName) -> Column:
    """Check whether all non-null values are equal within floating-point tolerance."""
    max_value = F.max(value).cast("double")
    return max_value - F.min(value) <= F.abs(max_value) * _FLOAT_TOLERANCE


def sample_variance(value: ColumnOrName) -> Column:
    """Return the sample variance; exactly 0 for a constant, where merging partial moments can leave rounding error."""
    return var_samp(value) * (~is_constant(value)).cast("int")


def population_std(value: ColumnOrName) -> Column:
    """Return the population standard deviation; exactly 0 for a constant column."""
    return stddev_pop(value) * (~is_constant(value)).cast("int")


def adjusted_skew(value: ColumnOrName) -> Column:
    """Return the skewness adjusted for sample size; 0 for a constant column and null for fewer than three values."""
    n = count(value).cast("double")
    skew = when(is_constant(value), 0.0).otherwise(
        skewness(value) * try_divide(sqrt(n * (n - 1)), n - 2)
    )
    return when(n >= 3, skew)


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return Pearson's r over the non-null pairs; null if either column is constant, where ``corr`` would raise."""
    x, y = as_column(x), as_column(y)
    std_product = sqrt(
        sample_variance(when(y.isNotNull(), x))
        * sample_variance(when(x.isNotNull(), y))
    )
    # Round so that a perfect correlation is exactly 1 or -1.
    return F.round(try_divide(covar_samp(x, y), std_product), 14)
