"""Tail probabilities of test statistics.

Spark has no error, beta or gamma function, so these run as Arrow UDFs. They are intended for small, aggregated
results. A null or non-finite statistic returns null, and p-values below ``MIN_P_VALUE`` are reported as 0.
"""

import math
from collections.abc import Callable
from itertools import count

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, lit, when

from martwright.functions import ColumnOrName, as_column

MIN_P_VALUE = 1e-12


def normal_tail(z: float) -> float:
    """Return the two-sided tail probability of the standard normal distribution."""
    return math.erfc(abs(z) / math.sqrt(2))


def f_tail(statistic: float, numerator_df: float, denominator_df: float) -> float:
    """Return the upper-tail probability of the F distribution."""
    x = denominator_df / (denominator_df + numerator_df * statistic)
    return incomplete_beta(x, denominator_df / 2, numerator_df / 2)


def chi_square_tail(statistic: float, dof: float) -> float:
    """Return the chi-square upper-tail probability, using the finite series for integer degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half_stat, is_odd = statistic / 2, int(dof) % 2
    powers = (step + is_odd / 2 for step in range(int(dof) // 2))
    series = sum(
        math.exp(power * math.log(half_stat) - half_stat - math.lgamma(power + 1))
        for power in powers
    )
    return series + is_odd * math.erfc(math.sqrt(half_stat))


def incomplete_beta(x: float, a: float, b: float) -> float:
    """Evaluate the regularised incomplete beta function by continued fraction (Abramowitz and Stegun 26.5.8)."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):
        return 1 - _beta_continued_fraction(1 - x, b, a)
    return _beta_continued_fraction(x, a, b)


def _beta_continued_fraction(x: float, a: float, b: float) -> float:
    fraction = 1.0
    numerator_ratio = 1.0
    denominator_ratio = 0.0
    for step in count(1):
        m = step // 2
        term = (
            x
            * (-(a + m) * (a + b + m) if step % 2 else m * (b - m))
            / ((a + step - 1) * (a + step))
        )
        denominator_ratio = 1 / (1 + term * denominator_ratio or 1e-300)
        numerator_ratio = 1 + term / numerator_ratio or 1e-300
        fraction *= numerator_ratio * denominator_ratio
        if abs(numerator_ratio * denominator_ratio - 1) < 1e-14:
            break
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) / (a * fraction)


def _p_value(tail_fn: Callable[..., float], *args: ColumnOrName) -> Column:
    def evaluate(values: list[float | None]) -> float | None:
        if not all(value is not None and math.isfinite(value) for value in values):
            return None
        p = min(tail_fn(*values), 1.0)
        return p if p >= MIN_P_VALUE else 0.0

    @arrow_udf("double")
    def p_value(rows: pa.Array) -> pa.Array:
        return pa.array([evaluate(values) for values in rows.to_pylist()], pa.float64())

    return p_value(array(*args).cast("array<double>"))


def normal_p_value(z: ColumnOrName) -> Column:
    """Return the two-sided p-value of a standard normal statistic."""
    return _p_value(normal_tail, z)


def t_test_p_value(t: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the two-sided p-value of a t statistic; the degrees of freedom may be fractional."""
    return f_test_p_value(F.pow(t, 2), lit(1), dof)


def f_test_p_value(
    statistic: ColumnOrName, numerator_df: ColumnOrName, denominator_df: ColumnOrName
) -> Column:
    """Return the upper-tail p-value of an F statistic."""
    return _p_value(f_tail, statistic, numerator_df, denominator_df)


def chi_square_p_value(statistic: ColumnOrName, dof: int) -> Column:
    """Return the upper-tail p-value of a chi-square statistic."""
    return _p_value(chi_square_tail, statistic, lit(dof))


def correlation_p_value(r: ColumnOrName, n: ColumnOrName) -> Column:
    """Return the two-sided p-value of a correlation over ``n`` pairs, using Student's t; null if ``n`` is below 3."""
    n = as_column(n)
    return _p_value(
        incomplete_beta, 1 - F.pow(r, 2), when(n > 2, (n - 2) / 2), lit(0.5)
    )
