"""Poisson bootstrap for a difference in means (Chamandy et al., 2012), computing all resamples in one pass.

Each row gets a Poisson(1) weight in each resample, so the total weight of the rows that share a value is Poisson with
their count as its mean. Rows are therefore pre-aggregated by value, and a very common value, such as zero revenue,
costs only one draw per resample.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    isnotnull,
    lit,
    percentile,
    pmod,
    stddev,
    xxhash64,
)

from martwright.operators.joins import lookup_join
from martwright.operators.sampling import SEED
from martwright.operators.significance import ARMS
from martwright.runtime import repartition_for_compute, materialize

# Approximate number of distinct values from one arm that a task resamples at a time.
VALUES_PER_BLOCK = 20_000


def bootstrap_difference(
    df: DataFrame,
    value: str,
    arm: str,
    by: Sequence[str] = (),
    resamples: int = 2000,
    seed: int = SEED,
    arms: tuple[str, str] = ARMS,
) -> DataFrame:
    """Compute ``n_a``, ``n_b`` and the ``difference`` in means (B minus A) per group, with a 95% confidence interval.

    ``standard_error``, ``lower_95`` and ``upper_95`` are the standard deviation and percentiles of the difference over
    the resamples that include both arms. Null values are ignored. If an arm is empty, all metrics but the counts are
    null. Draws depend only on the values and the seed, not on row order or partitioning.
    """
    valid_rows = df.where(col(arm).isin(*arms) & isnotnull(value))
    arm_keys = [*by, (col(arm) == arms[1]).alias("is_b")]
    counts = materialize(
        valid_rows.groupBy(*arm_keys, col(value).cast("double").alias("value")).agg(
            count("*").alias("n")
        )
    )

    def mean_sql(condition: str) -> str:
        return f"try_divide(sum(if({condition}, total, 0)), sum(if({condition}, n, 0)))"

    difference = expr(f"{mean_sql('is_b')} - {mean_sql('NOT is_b')} AS difference")
    sample_sizes = expr("coalesce(sum(if(is_b, 0, n)), 0) AS n_a"), expr(
        "coalesce(sum(if(is_b, n, 0)), 0) AS n_b"
    )
    observed = (
        counts.withColumn("total", expr("value * n"))
        .groupBy(*by)
        .agg(*sample_sizes, difference)
    )
    differences = (
        _resampled_totals(counts, by, resamples, seed)
        .groupBy(*by, "resample")
        .agg(difference)
    )
    # Each group has only one row per resample here, so exact percentiles are cheap.
    ci_bounds = percentile("difference", 0.025).alias("lower_95"), percentile(
        "difference", 0.975
    ).alias("upper_95")
    return lookup_join(
        observed,
        differences.groupBy(*by).agg(
            stddev("difference").alias("standard_error"), *ci_bounds
        ),
        by,
    )


def _resampled_totals(
    counts: DataFrame, by: Sequence[str], resamples: int, seed: int
) -> DataFrame:
    """Return the sampled row count (``n``) and sum (``total``) per resample for each block of an arm's values."""
    arm_keys = [*by, "is_b"]

    def resample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("value")
        values = block["value"].to_numpy()
        frequencies = block["n"].to_numpy()
        rng = np.random.default_rng(block["block"][0].as_py() % 2**64)
        draws = (rng.poisson(frequencies) for _ in range(resamples))
        sizes, totals = zip(*((weights.sum(), weights @ values) for weights in draws))
        key_columns = {name: block[name].take([0] * resamples) for name in arm_keys}
        return pa.table(
            key_columns | {"resample": range(resamples), "n": sizes, "total": totals}
        )

    block_counts = counts.groupBy(*arm_keys).agg(
        ceil(count("*") / VALUES_PER_BLOCK).alias("blocks")
    )
    block_id = xxhash64(lit(seed), *arm_keys, pmod(xxhash64("value"), "blocks"))
    schema = counts.selectExpr(
        *arm_keys, "0L AS resample", "n", "value AS total"
    ).schema.toNullable()
    partitioned = repartition_for_compute(
        lookup_join(counts, block_counts, arm_keys).withColumn("block", block_id),
        "block",
    )
    return partitioned.groupBy("block").applyInArrow(resample_block, schema)
