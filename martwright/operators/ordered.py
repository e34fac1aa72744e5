"""Order-dependent operators that avoid processing a large group in a single task.

A plain window function sorts each group in one task. Here a large group is split into contiguous partitions that are
processed independently, and one summary row per partition carries state across the boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    isnotnull,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from martwright.functions import ColumnOrName
from martwright.runtime import checkpoint

FILL_BLOCK_ROWS = 16_384


def top_k(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, numbered from 1 in ``rank_col``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit before the shuffle,
    so a skewed group shuffles only ``k`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(f"`{rank_col}` <= {k}")


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``key``, keeping the first row by ``order_by``."""
    return top_k(df, key, order_by, 1, "_position").drop("_position")


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weights: Sequence[str],
) -> DataFrame:
    """Add ``<weight>_running``, the cumulative sum including the current row, and ``<weight>_total``, the group total.

    ``order_by`` must be unique within a group and weights must not be null. Range partitioning balances the partitions
    regardless of skew; the checkpoint fixes its sampled boundaries for both consumers below and for retried tasks.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_by, *order_by).withColumns(
            {
                "_group": struct(*group_by) if group_by else lit(0),
                "_slice": spark_partition_id(),
            }
        )
    )
    partition_window = Window.partitionBy("_group", "_slice")
    running_window = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    windows = {"running": running_window, "total": partition_window}
    sums = {
        f"{weight}_{suffix}": F.sum(weight).over(window)
        for weight in weights
        for suffix, window in windows.items()
    }
    num_partitions = partitioned_df.rdd.getNumPartitions()
    if num_partitions <= 1:
        return partitioned_df.withColumns(sums).drop("_group", "_slice")
    return (
        partitioned_df.repartitionById(num_partitions, "_slice")
        .withColumns(sums)
        .join(
            broadcast(_sum_other_partitions(partitioned_df, weights)),
            ["_group", "_slice"],
            "left",
        )
        .withColumns(
            {name: expr(f"{name} + coalesce({name}_elsewhere, 0)") for name in sums}
        )
        .select(*df.columns, *sums)
    )


def _sum_other_partitions(
    partitioned_df: DataFrame, weights: Sequence[str]
) -> DataFrame:
    """For each group and partition, sum the group's weights in preceding partitions and in all other partitions.

    Only groups that span a partition boundary are returned. Each boundary splits at most one group, so the result has
    at most two rows per partition.
    """
    ordered_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        partitioned_df.groupBy("_group", "_slice")
        .agg(*(F.sum(weight).alias(weight) for weight in weights))
        .select(
            "_group",
            "_slice",
            count("*").over(group_window).alias("_slices"),
            *(
                F.sum(weight)
                .over(preceding_window)
                .alias(f"{weight}_running_elsewhere")
                for weight in weights
            ),
            *(
                (F.sum(weight).over(group_window) - col(weight)).alias(
                    f"{weight}_total_elsewhere"
                )
                for weight in weights
            ),
        )
        .where("_slices > 1")
    )


def add_row_numbers(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    row_number_col: str,
    group_size_col: str | None = None,
) -> DataFrame:
    """Number the rows of each group from 1 by ``order_by``, and optionally add the group size."""
    numbered_df = add_running_totals(
        df.withColumn("_row", lit(1)), group_by, order_by, ["_row"]
    )
    renames = {"_row_running": row_number_col} | (
        {"_row_total": group_size_col} if group_size_col else {}
    )
    return numbered_df.withColumnsRenamed(renames).drop("_row", "_row_total")


def forward_fill(
    df: DataFrame,
    column: str,
    group_by: Sequence[str],
    position_col: str,
    block_rows: int = FILL_BLOCK_ROWS,
) -> DataFrame:
    """Replace each null with the last preceding non-null value in its group, e.g. to expand merged spreadsheet cells.

    ``position_col`` numbers the rows of each group, so groups can be split into blocks of bounded size without a sort.
    """
    blocks_df = df.withColumn(
        "_block",
        struct(*group_by, floor(col(position_col) / block_rows).alias("_number")),
    )
    preceding_blocks_window = (
        Window.partitionBy(*(f"_block.{key}" for key in group_by))
        .orderBy("_block._number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        blocks_df.groupBy("_block")
        .agg(max_by(column, when(isnotnull(column), col(position_col))).alias("_last"))
        .select(
            "_block",
            last("_last", ignorenulls=True)
            .over(preceding_blocks_window)
            .alias("_carried"),
        )
    )
    fill_window = (
        Window.partitionBy("_block")
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_value = coalesce(
        last(column, ignorenulls=True).over(fill_window), "_carried"
    )
    return (
        blocks_df.join(carryover_df, "_block")
        .withColumn(column, filled_value)
        .drop("_block", "_carried")
    )
