"""Missing value imputation and outlier detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
)

from martwright.functions.rules import holds
from martwright.operators.joins import lookup_join
from martwright.operators.ordered import first_per_key
from martwright.operators.quantiles import IQR_MULTIPLIER, Distribution
from martwright.operators.reshape import melt_numeric_columns
from martwright.runtime import materialize


def fill_nulls_from_corrections(
    df: DataFrame, corrections: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fill nulls from a correction table and add a ``<column>_patched`` flag for each column.

    Non-null values are never overwritten. If a key has several corrections, the smallest non-null value is used.
    """
    aliases = {column: f"_fix_{column}" for column in columns}
    grouped = corrections.dropna(subset=list(key)).groupBy(*key)
    joined = lookup_join(
        df,
        grouped.agg(*(F.min(column).alias(alias) for column, alias in aliases.items())),
        key,
    )
    flags = {
        f"{column}_patched": isnull(column) & isnotnull(alias)
        for column, alias in aliases.items()
    }
    values = {column: coalesce(column, alias) for column, alias in aliases.items()}
    return joined.withColumns(flags | values).drop(*aliases.values())


def mode_by_group(
    df: DataFrame, column: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return the most frequent non-null value in each group, breaking ties by the smallest value."""
    frequency = F.sum(weight) if weight else count("*")
    counts = (
        df.where(isnotnull(column))
        .groupBy(*by, column)
        .agg(frequency.alias("_frequency"))
    )
    return first_per_key(counts, by, [desc("_frequency"), column]).drop("_frequency")


def column_quantiles(
    df: DataFrame, columns: Sequence[str], *probabilities: float
) -> dict[str, tuple[float, ...]]:
    """Compute exact interpolated quantiles of several columns in one pass. All-null columns are omitted."""
    levels = {
        f"q{index}": probability for index, probability in enumerate(probabilities)
    }
    quantiles = Distribution(
        melt_numeric_columns(df, [], columns), "value", ["feature"]
    ).quantiles(**levels)
    return {
        row.feature: tuple(row[name] for name in levels) for row in quantiles.collect()
    }


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the exact interpolated median of each column. All-null columns are omitted."""
    return {
        column: median
        for column, (median,) in column_quantiles(df, columns, 0.5).items()
    }


def impute_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with each column's mode. The columns must have the same data type."""
    values = df.unpivot([], list(columns), "feature", "value")
    modes = dict(mode_by_group(values, "value", ["feature"]).collect())
    return df.fillna(modes) if modes else df


def impute_group_medians(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    sentinels: Sequence[float] = (),
) -> DataFrame:
    """Fill each column's nulls with the group median, falling back to the global median if the group has no values.

    ``sentinels`` are special codes, such as one for "withheld". They are left unchanged and excluded from the medians.
    """
    # Count each value twice: once in its own group and once in the null scope, which represents the whole table.
    scoped = df.withColumn("_scope", explode(array(struct(*by), lit(None))))
    values = melt_numeric_columns(scoped, ["_scope"], columns).where(
        ~col("value").isin(*sentinels)
    )
    aliases = {column: f"_median_{column}" for column in columns}
    medians = materialize(
        Distribution(values, "value", ["_scope", "feature"])
        .quantiles(median=0.5)
        .groupBy("_scope")
        .agg(
            *(
                expr(f"max(if(feature = '{column}', median, NULL)) AS {alias}")
                for column, alias in aliases.items()
            )
        )
    )
    global_medians = medians.where("_scope IS NULL")
    imputed = {
        column: coalesce(column, alias, global_medians.select(alias).scalar())
        for column, alias in aliases.items()
    }
    joined = lookup_join(df.withColumn("_scope", struct(*by)), medians, ["_scope"])
    return joined.withColumns(imputed).select(*df.columns)


def flag_iqr_outliers(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    iqr_multiplier: float = IQR_MULTIPLIER,
    plausible: tuple[float, float] | None = None,
) -> DataFrame:
    """Add ``is_outlier``, true for values strictly more than ``iqr_multiplier`` IQRs outside the quartiles.

    Values within the ``plausible`` bounds are treated as valid, however rare, and are never flagged.
    """
    fences = (
        Distribution(df, column, by)
        .fences(iqr_multiplier)
        .select(*by, "lower_fence", "upper_fence")
    )
    valid_ranges = [("lower_fence", "upper_fence"), *([plausible] if plausible else [])]
    is_outlier = holds(
        " AND ".join(
            f"`{column}` NOT BETWEEN {low} AND {high}" for low, high in valid_ranges
        )
    )
    return (
        lookup_join(df, fences, by)
        .withColumn("is_outlier", is_outlier)
        .drop("lower_fence", "upper_fence")
    )
