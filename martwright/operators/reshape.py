"""Reshaping helpers: union DataFrames, convert between wide and long format, and densify sparse tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.functions import ColumnOrName, as_column
from martwright.operators.joins import attach_scalars


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as settings or model parameters.

    The rows are passed through Arrow so that tasks can read them without a Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union named DataFrames like ``union_all``, adding each row's source name in the leading column ``tag_col``."""
    return union_all(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def count_per_table(tables: Mapping[str, DataFrame], *count_exprs: str) -> DataFrame:
    """Evaluate SQL counts of non-null values for each named table, including empty ones, in a single aggregation."""
    tagged = union_tagged(tables, "table_name")
    table_names = create_small_dataframe(
        tagged.sparkSession, zip(tables), "table_name string"
    )
    return (
        union_all([tagged, table_names])
        .groupBy("table_name")
        .agg(*map(expr, count_exprs))
    )


def melt(
    df: DataFrame,
    id_cols: Sequence[ColumnOrName],
    values: Mapping[str, ColumnOrName],
    var_name: str,
    value_name: str,
) -> DataFrame:
    """Unpivot to one row per input row and labelled expression in a single scan, keeping null values."""
    entries = (
        struct(lit(label).alias(var_name), as_column(column).alias(value_name))
        for label, column in values.items()
    )
    return df.select(*id_cols, inline(array(*entries)))


def melt_numeric_columns(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    var_name: str = "feature",
) -> DataFrame:
    """Unpivot numeric columns, with the column name in ``var_name`` and its value, cast to double, in ``value``."""
    stack_args = ", ".join(
        f"'{column}', cast(`{column}` AS DOUBLE)" for column in columns
    )
    return df.selectExpr(
        *id_cols, f"stack({len(columns)}, {stack_args}) AS (`{var_name}`, value)"
    )


def cross_join_values(df: DataFrame, output_col: str, values: Iterable) -> DataFrame:
    """Repeat every row once per literal in ``values``, storing the literal in ``output_col``."""
    return df.withColumn(output_col, explode(lit(list(values))))


def densify(df: DataFrame, by: Sequence[str], period_col: str) -> DataFrame:
    """Return a row for every combination of group and observed period, with nulls where the input has no data.

    The list of periods is broadcast to every task, so ``period_col`` must be a low-cardinality calendar unit. Keys
    must not be null.
    """
    periods = df.agg(collect_set(period_col).alias("_periods"))
    grid = attach_scalars(df.select(*by).distinct(), periods).select(
        explode("_periods").alias(period_col), *by
    )
    return grid.join(df, [period_col, *by], "left")


def crosstab(
    df: DataFrame, by: Sequence[str], pivot_col: str, values: Sequence
) -> DataFrame:
    """Count rows per group, with one column for each listed value of ``pivot_col``, including zero counts."""
    return df.groupBy(*by).agg(
        *(count_if(col(pivot_col) == value).alias(str(value)) for value in values)
    )
