"""Exact quantiles and ranks for groups of any size, and approximate quantiles for when an estimate is enough."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    when,
)

from martwright.operators.joins import lookup_join
from martwright.operators.ordered import add_running_totals

IQR_MULTIPLIER = 1.5


class Distribution:
    """Cumulative frequency table of a column's distinct values within each group.

    Spark's exact ``percentile`` collects all distinct values of a group in one task. This class aggregates counts per
    value first, which makes repeated values cheap, and then ranks the values with a distributed running total.

    ``table`` has the group columns, the value column, ``ties`` (rows with that value), ``below`` (rows with a smaller
    value) and ``value_count`` (non-null rows in the group). ``weight`` optionally names a column of frequency weights.
    """

    def __init__(
        self,
        df: DataFrame,
        value: str,
        by: Sequence[str] = (),
        weight: str | None = None,
    ):
        self.value, self.by = value, list(by)
        frequency = F.sum(weight) if weight else count("*")
        counts = (
            df.where(isnotnull(value)).groupBy(*by, value).agg(frequency.alias("ties"))
        )
        self.table = add_running_totals(counts, by, [value], ["ties"]).selectExpr(
            *by,
            value,
            "ties",
            "ties_running - ties AS below",
            "ties_total AS value_count",
        )

    def quantiles(self, **probabilities: float) -> DataFrame:
        """Return ``value_count`` and a linearly interpolated quantile for each ``name=probability``, per group."""
        exprs = []
        for name, probability in probabilities.items():
            position = f"{float(probability)!r}D * (value_count - 1)"
            low = self._value_at(f"floor({position})")
            high = self._value_at(f"ceil({position})")
            exprs.append(f"{low} + ({high} - {low}) * max({position} % 1) AS `{name}`")
        return self._per_group(exprs)

    def lower_median(self, name: str) -> DataFrame:
        """Return ``value_count`` and the median per group, taking the lower middle value if the count is even."""
        return self.values_at(**{name: "(value_count - 1) div 2"})

    def values_at(self, **indices: str) -> DataFrame:
        """Return ``value_count`` and the value at each zero-based index in sort order, per group.

        Each index is a SQL expression that may reference ``value_count``.
        """
        return self._per_group(
            [f"{self._value_at(index)} AS `{name}`" for name, index in indices.items()]
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Join ``ties``, ``below`` and ``value_count`` onto ``df`` so that ranks can be derived from them."""
        return lookup_join(df, self.table, [*self.by, self.value])

    def fences(self, iqr_multiplier: float = IQR_MULTIPLIER) -> DataFrame:
        """Return each group's quartiles and Tukey fences, ``iqr_multiplier`` times the IQR below Q1 and above Q3."""
        return self.quantiles(q1=0.25, median=0.5, q3=0.75).selectExpr(
            "*",
            f"q1 - {iqr_multiplier} * (q3 - q1) AS lower_fence",
            f"q3 + {iqr_multiplier} * (q3 - q1) AS upper_fence",
        )

    def box_stats(self) -> DataFrame:
        """Return box plot statistics per group: quartiles, whiskers and the count of outliers beyond the fences."""
        within_fences = col(self.value).between(col("lower_fence"), col("upper_fence"))
        return (
            lookup_join(self.table.drop("value_count"), self.fences(), self.by)
            .groupBy(*self.by, "value_count", "q1", "median", "q3")
            .agg(
                F.min(when(within_fences, col(self.value))).alias("lower_whisker"),
                F.max(when(within_fences, col(self.value))).alias("upper_whisker"),
                F.sum(when(within_fences, 0).otherwise(col("ties"))).alias(
                    "outlier_count"
                ),
            )
        )

    def _value_at(self, index: str) -> str:
        return f"max(if(below <= {index}, cast(`{self.value}` AS DOUBLE), NULL))"

    def _per_group(self, exprs: Sequence[str]) -> DataFrame:
        return self.table.groupBy(*self.by).agg(
            F.max("value_count").alias("value_count"), *map(expr, exprs)
        )


def approximate_quantiles(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles with a single-pass mergeable sketch, returning one row per group and probability.

    ``quantile_value`` is an observed value with a rank error of at most ``value_count / accuracy``.
    """
    probabilities = list(probabilities)
    return (
        df.where(isnotnull(value))
        .groupBy(*by)
        .agg(
            count("*").alias("value_count"),
            percentile_approx(value, probabilities, accuracy).alias("_values"),
        )
        .select(
            "*",
            inline(arrays_zip(lit(probabilities), "_values")).alias(
                "probability", "quantile_value"
            ),
        )
        .select(*by, "probability", "value_count", "quantile_value")
    )
