"""Data profiling: column statistics, histograms and outcome rates."""

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    pmod,
    sqrt,
    stack,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import DataType, NumericType

from martwright.functions import ColumnOrName
from martwright.functions.aggregates import adjusted_skew, sample_variance, total
from martwright.functions.rules import fill_unknown
from martwright.functions.text import strip
from martwright.operators.joins import lookup_join
from martwright.operators.quantiles import Distribution
from martwright.operators.reshape import (
    melt,
    melt_numeric_columns,
    create_small_dataframe,
    union_all,
)
from martwright.operators.sampling import SEED
from martwright.runtime import checkpoint

SUMMARY_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# Approximate maximum number of distinct values counted by one task.
DISTINCT_PER_TASK = 1_000_000

# A value is a hot key if it occurs at least _FREQUENT_COUNT times in a random sample of about _PROBED_ROWS rows.
_FREQUENT_COUNT, _PROBED_ROWS = 50, 10_000


def count_nulls(df: DataFrame) -> DataFrame:
    """Return ``null_count`` and ``row_count`` for each column, computed in a single pass."""
    counts = df.agg(
        count("*").alias("row_count"),
        *(F.expr(f"count_if(`{c}` IS NULL) AS `{c}`") for c in df.columns),
    )
    return counts.unpivot("row_count", df.columns, "column_name", "null_count")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type, null count, blank string count, exact distinct count and zero rate.

    Cells are unpivoted to rows with one value column per data type, so values keep their original type. Counts are
    pre-aggregated before the shuffle, except for high-cardinality columns whose distinct values would not fit in a task.
    """
    data_types = list(dict.fromkeys(field.dataType for field in df.schema))
    value_columns = {dtype: f"as_{index}" for index, dtype in enumerate(data_types)}
    row_count = df.count()
    high_cardinality = _find_high_cardinality_columns(df, row_count)
    count_dfs = (
        [_count_high_cardinality_values(df, high_cardinality, value_columns, row_count)]
        if high_cardinality
        else []
    )
    if low_cardinality := [name for name in df.columns if name not in high_cardinality]:
        count_dfs.append(
            _unpivot_cells(df, low_cardinality, value_columns)
            .groupBy("column_position", *value_columns.values())
            .count()
        )
    value_counts = union_all(count_dfs)

    is_null = F.expr(
        " AND ".join(f"{column} IS NULL" for column in value_columns.values())
    )
    is_zero = [
        col(column) == 0
        for dtype, column in value_columns.items()
        if isinstance(dtype, NumericType)
    ]
    is_blank = [
        strip(column) == ""
        for dtype, column in value_columns.items()
        if dtype.simpleString() == "string"
    ]
    column_stats = value_counts.groupBy("column_position").agg(
        F.sum("count").alias("row_count"),
        total("count", is_null).alias("null_count"),
        total("count", coalesce(*is_blank, lit(False))).alias("blanks"),
        total("count", coalesce(*is_zero, lit(False))).alias("zeros"),
        count_if(~is_null).alias("distinct_count"),
    )
    return (
        describe_schema(df)
        .join(column_stats, "column_position", "left")
        .fillna(0)
        .selectExpr(
            "column_name",
            "column_position",
            "data_type",
            "row_count",
            "null_count",
            "try_divide(null_count, row_count) AS null_rate",
            "if(data_type = 'string', blanks, NULL) AS blank_count",
            "distinct_count",
            "if(is_numeric, try_divide(zeros, row_count), NULL) AS zero_rate",
        )
    )


def _unpivot_cells(
    df: DataFrame, columns: Collection[str], value_columns: Mapping[DataType, str]
) -> DataFrame:
    """Unpivot ``columns`` to one row per cell, with its ``column_position`` and its value in the column for its type."""
    stack_args = (
        expr
        for position, field in enumerate(df.schema, 1)
        if field.name in columns
        for expr in (
            lit(position),
            *(
                (
                    col(f"`{field.name}`")
                    if dtype == field.dataType
                    else lit(None).cast(dtype)
                )
                for dtype in value_columns
            ),
        )
    )
    return df.select(
        stack(lit(len(columns)), *stack_args).alias(
            "column_position", *value_columns.values()
        )
    )


def _find_high_cardinality_columns(df: DataFrame, row_count: int) -> dict[str, int]:
    """Return approximate distinct counts for the columns that exceed an even share of ``DISTINCT_PER_TASK``."""
    threshold = DISTINCT_PER_TASK / len(df.columns)
    if row_count <= threshold:
        return {}
    estimates = df.select(
        *(approx_count_distinct(xxhash64(f"`{name}`"), 0.1) for name in df.columns)
    ).first()
    return {
        name: estimate
        for name, estimate in zip(df.columns, estimates, strict=True)
        if estimate > threshold
    }


def _count_high_cardinality_values(
    df: DataFrame,
    cardinalities: Mapping[str, int],
    value_columns: Mapping[DataType, str],
    row_count: int,
) -> DataFrame:
    """Return the ``count`` of each value in the given columns, hash-partitioned according to their ``cardinalities``.

    Hot keys would skew a partition, so they are pre-aggregated map-side. The cardinality estimates and the sample that
    detects hot keys only affect where a cell is counted; every cell is counted exactly once.
    """
    cells = _unpivot_cells(df, cardinalities, value_columns)
    cell_hash = xxhash64(*cells.columns)
    num_partitions = math.ceil(sum(cardinalities.values()) / DISTINCT_PER_TASK)
    sample_counts = (
        _unpivot_cells(
            df.sample(min(_PROBED_ROWS / row_count, 1.0), SEED),
            cardinalities,
            value_columns,
        )
        .groupBy(cell_hash)
        .count()
    )
    hot_keys = [
        key for key, _ in sample_counts.where(col("count") >= _FREQUENT_COUNT).collect()
    ]
    rare_cells = cells.where(~cell_hash.isin(hot_keys)).withColumn(
        "_share", pmod(cell_hash, lit(num_partitions)).cast("int")
    )
    rare_counts = (
        rare_cells.repartitionById(num_partitions, "_share")
        .groupBy("_share", *cells.columns)
        .count()
        .drop("_share")
    )
    return (
        rare_counts.union(
            cells.where(cell_hash.isin(hot_keys)).groupBy(*cells.columns).count()
        )
        if hot_keys
        else rare_counts
    )


def describe_schema(df: DataFrame) -> DataFrame:
    """Return one row per column of the DataFrame, with its position and data type."""
    columns = (
        (
            field.name,
            position,
            field.dataType.simpleString(),
            isinstance(field.dataType, NumericType),
        )
        for position, field in enumerate(df.schema, 1)
    )
    schema = (
        "column_name string, column_position int, data_type string, is_numeric boolean"
    )
    return create_small_dataframe(df.sparkSession, columns, schema)


def describe_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, standard deviation, range, exact quantiles, skew, and zero and null rates."""
    values = melt_numeric_columns(df, [], columns)
    quantiles = Distribution(values, "value", ["feature"]).quantiles(
        **SUMMARY_QUANTILES
    )
    summary_stats = values.groupBy("feature").agg(
        avg("value").alias("mean_value"),
        sqrt(sample_variance("value")).alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        adjusted_skew("value").alias("skew"),
        F.expr("count_if(value = 0) / count(*) AS zero_rate"),
        F.expr("count_if(value IS NULL) / count(*) AS missing_rate"),
    )
    return (
        create_small_dataframe(df.sparkSession, zip(columns), "feature string")
        .join(summary_stats, "feature", "left")
        .join(quantiles, "feature", "left")
        .selectExpr(
            "feature",
            "coalesce(value_count, 0) AS value_count",
            "mean_value",
            "std_value",
            "min_value",
            *SUMMARY_QUANTILES,
            "max_value",
            "skew",
            "zero_rate",
            "missing_rate",
        )
    )


def compute_histogram(
    df: DataFrame, value: str, group_keys: Sequence[str], bins: int
) -> DataFrame:
    """Return counts and densities in equal-width bins from each group's minimum to its maximum, including empty bins.

    Each bin includes its lower edge, and the last also includes the maximum. A constant group gets a range of width 1.
    """
    values = df.where(isnotnull(value))
    padding = f"if(min(`{value}`) = max(`{value}`), 0.5D, 0)"
    ranges = checkpoint(
        values.groupBy(*group_keys)
        .agg(
            F.expr(f"min(`{value}`) - {padding} AS low"),
            F.expr(f"max(`{value}`) + {padding} AS high"),
            count("*").alias("group_count"),
        )
        .withColumn("width", F.expr(f"(high - low) / {bins}"))
    )
    # Floating-point division can be off by one bin near an edge, so compare the value with the reported edge itself.
    nearest_edge = f"rint((`{value}` - low) / width)"
    bin_no = f"int(least({nearest_edge} + int(`{value}` >= low + {nearest_edge} * width), {bins}))"
    binned_values = lookup_join(values, ranges, group_keys).selectExpr(
        *ranges.columns, f"{bin_no} AS bin_no", "1 AS held"
    )
    empty_bins = ranges.selectExpr(
        "*", f"explode(sequence(1, {bins})) AS bin_no", "0 AS held"
    )
    return (
        binned_values.unionByName(empty_bins)
        .groupBy(*ranges.columns, "bin_no")
        .agg(F.sum("held").alias("value_count"))
        .selectExpr(
            *group_keys,
            "bin_no",
            "low + (bin_no - 1) * width AS lower_edge",
            f"if(bin_no = {bins}, high, low + bin_no * width) AS upper_edge",
            "value_count",
            "value_count / (group_count * width) AS density",
        )
    )


def compute_rate_by_factor(
    df: DataFrame, outcome: str, factors: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Return the rate of a boolean ``outcome`` at each level of each factor, and its lift over the overall rate."""
    levels = {name: fill_unknown(level) for name, level in factors.items()}
    counts = checkpoint(
        melt(df, [outcome], levels, "factor", "factor_level")
        .groupBy("factor", "factor_level")
        .agg(count("*").alias("row_count"), count_if(outcome).alias("outcome_count"))
    )
    overall_rate = counts.selectExpr("sum(outcome_count) / sum(row_count)").scalar()
    return counts.withColumns(
        {"rate": F.expr("outcome_count / row_count"), "overall_rate": overall_rate}
    ).withColumn("lift", try_divide("rate", "overall_rate"))


def with_share(
    counts: DataFrame, count_column: str, group_keys: Sequence[str], share_column: str
) -> DataFrame:
    """Add each aggregated row's share of its group's total, without sorting a whole group in a single task."""
    counts = checkpoint(counts)
    totals = counts.groupBy(*group_keys).agg(F.sum(count_column).alias("_total"))
    return (
        lookup_join(counts, totals, group_keys)
        .withColumn(share_column, try_divide(count_column, "_total"))
        .drop("_total")
    )
