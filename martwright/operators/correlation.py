"""Rank and linear correlations that avoid single-partition sorts and pairwise row expansion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, regr_count, when

from martwright.functions.aggregates import pearson, weighted_mean
from martwright.functions.pvalues import correlation_p_value
from martwright.operators.joins import lookup_join
from martwright.operators.ordered import add_running_totals
from martwright.operators.quantiles import Distribution
from martwright.operators.reshape import (
    melt,
    melt_numeric_columns,
    create_small_dataframe,
    union_tagged,
)
from martwright.runtime import checkpoint, repartition_for_compute

_PAIR_SCHEMA = "pair int, feature_a string, feature_b string"


def compute_pearson_tests(
    df: DataFrame, target: str, variables: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute Pearson's r and its two-sided p-value between ``target`` and each variable, excluding nulls pairwise."""
    return (
        melt_numeric_columns(df, [*by, target], variables, "variable")
        .groupBy(*by, "variable")
        .agg(
            regr_count(target, "value").alias("pair_count"),
            pearson(target, "value").alias("r"),
        )
        .withColumn("p_value", correlation_p_value("r", "pair_count"))
    )


def compute_rank_correlations(
    df: DataFrame, key: str, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute Spearman's ``rho`` and ``pair_count`` for each ``(feature_a, feature_b)`` column pair in each group.

    ``key`` identifies a row within its group. Each pair is ranked separately over the rows where both values are
    non-null, and ties get their average rank. To avoid copying the data per pair, a column's values are counted once
    per paired column that contains nulls, and one additional count is shared by all paired columns without nulls.
    """
    columns = list(dict.fromkeys(column for pair in pairs for column in pair))
    null_counts = df.selectExpr(
        *(f"count_if(`{column}` IS NULL)" for column in columns)
    ).first()
    columns_with_nulls = [
        column
        for column, null_count in zip(columns, null_counts, strict=True)
        if null_count
    ]
    rank_index = {
        column: (
            columns_with_nulls.index(column) + 1 if column in columns_with_nulls else 0
        )
        for column in columns
    }
    count_exprs = {
        f"_n{index}": F.count(paired_column)
        for index, paired_column in enumerate(["*", *columns_with_nulls])
    }

    value_counts = (
        melt_numeric_columns(df, [*by, *columns_with_nulls], columns)
        .where("value IS NOT NULL")
        .groupBy(*by, "feature", "value")
        .agg(*(count.alias(name) for name, count in count_exprs.items()))
    )
    average_ranks_sql = ", ".join(
        f"{name}_running - ({name} - 1) / 2" for name in count_exprs
    )
    ranks = add_running_totals(
        value_counts, [*by, "feature"], ["value"], list(count_exprs)
    ).selectExpr(*by, "feature", "value", f"array({average_ranks_sql}) AS ranks")
    # Each group holds one entry per column, so the collect_list size is bounded.
    ranked_df = (
        lookup_join(
            melt_numeric_columns(
                repartition_for_compute(df, *by, key), [*by, key], columns
            ),
            ranks,
            [*by, "feature", "value"],
        )
        .groupBy(*by, key)
        .agg(expr("sort_array(collect_list(struct(feature, ranks))).ranks AS ranks"))
    )
    column_index = {column: index for index, column in enumerate(sorted(columns))}
    pair_indices_sql = ", ".join(
        f"array({column_index[a]}, {rank_index[b]}, {column_index[b]}, {rank_index[a]})"
        for a, b in pairs
    )
    pair_rows = ((pair_id, *pair) for pair_id, pair in enumerate(pairs))
    return (
        ranked_df.selectExpr(
            *by, "ranks", f"posexplode(array({pair_indices_sql})) AS (pair, at)"
        )
        .selectExpr(*by, "pair", "ranks[at[0]][at[1]] AS a", "ranks[at[2]][at[3]] AS b")
        .groupBy(*by, "pair")
        .agg(regr_count("a", "b").alias("pair_count"), pearson("a", "b").alias("rho"))
        .join(
            create_small_dataframe(df.sparkSession, pair_rows, _PAIR_SCHEMA),
            "pair",
            "inner" if by else "right",
        )
        .selectExpr(
            *by,
            "feature_a",
            "feature_b",
            "coalesce(pair_count, 0) AS pair_count",
            "rho",
        )
    )


def compute_join_correlations(
    left: DataFrame, right: DataFrame, on: str, by: Sequence[str]
) -> DataFrame:
    """Correlate ``left.value`` with ``right.value`` over all row pairs that a join on ``on`` would produce.

    The many-to-many join is never materialized. Each value is weighted by its number of matching rows, and the two
    sides are independent within a join key, so only the per-key means contribute to the covariance. ``by`` lists
    columns of ``right``. The result has one row per group with at least one match: ``common_keys``, ``pair_count``,
    ``pearson_r`` and ``spearman_rho``.
    """
    left_counts = left.dropna().groupBy(on, "value").agg(F.count("*").alias("copies"))
    right_counts = (
        right.dropna().groupBy(*by, on, "value").agg(F.count("*").alias("copies"))
    )
    match_count = F.sum("copies").alias("partners")
    sides = {
        "x": left_counts.join(right_counts.groupBy(*by, on).agg(match_count), on),
        "y": lookup_join(
            right_counts, left_counts.groupBy(on).agg(match_count), [on], "inner"
        ),
    }
    weighted_df = checkpoint(
        union_tagged(sides, "side").selectExpr(
            *by, "side", on, "value", "copies * partners AS weight"
        )
    )

    ranked_df = Distribution(weighted_df, "value", [*by, "side"], "weight").locate(
        weighted_df
    )
    means = weighted_df.groupBy(*by, "side").agg(
        weighted_mean("value", "weight").alias("mean")
    )
    centred_exprs = {
        "pearson_r": expr("if(ties = value_count, 0, value - mean)"),
        "spearman_rho": expr("below + (ties - value_count) / 2"),
    }
    key_stats = (
        melt(
            lookup_join(ranked_df, means, [*by, "side"]),
            [*by, on, "side", "weight"],
            centred_exprs,
            "method",
            "centred",
        )
        .groupBy(*by, "method", on)
        .agg(
            expr("sum(if(side = 'x', weight, 0)) AS pairs"),
            *(
                expr(f"sum(if(side = '{side}', weight * centred, 0)) AS sum_{side}")
                for side in sides
            ),
            *(
                expr(
                    f"sum(if(side = '{side}', weight * centred * centred, 0)) AS squares_{side}"
                )
                for side in sides
            ),
        )
    )
    method_stats = key_stats.groupBy(*by, "method").agg(
        F.count("*").alias("common_keys"),
        F.sum("pairs").alias("pair_count"),
        expr(
            "round(try_divide(sum(sum_x * sum_y / pairs), sqrt(sum(squares_x) * sum(squares_y))), 14) AS r"
        ),
    )
    return method_stats.groupBy(*by, "common_keys", "pair_count").agg(
        *map(_correlation_for_method, centred_exprs)
    )


def _correlation_for_method(method: str) -> Column:
    return F.max(when(col("method") == method, col("r"))).alias(method)
