"""Deterministic sampling. Random values are hashes of the row key, so retries and partitioning do not affect them."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    log2,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from martwright.functions import ColumnOrName
from martwright.operators.joins import lookup_join
from martwright.operators.ordered import add_row_numbers

SEED = 42


def uniform(key: ColumnOrName, seed: int = SEED) -> Column:
    """Return a uniform pseudo-random value in [0, 1) that depends only on the key and the seed."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)


def sample_per_group(
    df: DataFrame,
    by: Sequence[str],
    key: str,
    n: int,
    seed: int = SEED,
    group_size_col: str | None = None,
) -> DataFrame:
    """Sample exactly ``n`` rows per group, or all rows of a smaller group, numbered from 1 in ``draw_no``.

    Rows with the same ``key`` must be exact duplicates and are deduplicated. The rows with the smallest random values
    are selected, so a group's sample does not depend on other groups, and a larger sample is a superset of a smaller
    one. If ``group_size_col`` is set, the group's size is added under that name.

    To avoid sorting whole groups, the random values are counted in narrow buckets. The cumulative counts give each
    bucket's row offset and the cutoff bucket. Rows beyond the cutoff are filtered out as they are read, and each
    remaining bucket, of at most about sqrt(``n``) rows, is numbered independently.
    """
    random_value = uniform(key, seed)
    # Buckets have equal width on a log scale, so they work for groups of any size.
    bucket = floor(log2(random_value + 2.0**-53) * max(math.isqrt(n), 1)).alias("_band")
    window = Window.partitionBy(*by or [lit(0)]).orderBy("_band")
    total = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    offset = (F.sum("count").over(window) - col("count")).alias("_below")
    counts = df.select(*by, key).distinct().groupBy(*by, bucket).count()
    buckets = counts.select(
        *by, "_band", offset, total.alias(group_size_col or "_size")
    ).where(col("_below") < n)
    candidates = lookup_join(
        df.select("*", bucket), buckets, [*by, "_band"], "inner"
    ).distinct()
    rank = col("_below") + row_number().over(
        Window.partitionBy(*by, "_band").orderBy(random_value, key)
    )
    sampled = (
        candidates.withColumn("draw_no", rank)
        .where(col("draw_no") <= n)
        .drop("_band", "_below", "_size")
    )
    return sampled.withColumn(
        "draw_no", col("draw_no").cast("int" if n < 2**31 else "long")
    )


def stratified_folds(
    df: DataFrame, label_col: str, key: str, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a random zero-based ``fold`` column such that each label's counts differ by at most one across folds."""
    numbered = add_row_numbers(df, [], [label_col, uniform(key, seed), key], "_card")
    return numbered.withColumn("fold", expr(f"int(_card % {num_folds})")).drop("_card")


def compute_balanced_weights(class_sizes: dict[int, int]) -> dict[int, float]:
    """Compute class weights that give every class the same total weight, with a mean row weight of 1."""
    num_rows = sum(class_sizes.values())
    return {
        label: num_rows / (len(class_sizes) * size)
        for label, size in class_sizes.items()
    }


def count_class_sizes(df: DataFrame, label_col: str = "label") -> dict[int, int]:
    """Count the rows per class. The counts are collected to the driver, so the number of classes should be small."""
    return dict(sorted(df.groupBy(label_col).count().collect()))
