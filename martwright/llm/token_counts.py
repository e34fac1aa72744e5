"""Exact token statistics computed from a small histogram of document lengths in tokens.

A corpus of T tokens has fewer than sqrt(2 T) + 1 distinct lengths. The histogram and its suffix sums are enough to
compute totals, quantiles and truncation at context limits without rescanning the documents.
"""

from collections.abc import Sequence
from decimal import Decimal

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
    lit,
    when,
)

from martwright.operators.ordered import add_running_totals


def length_histogram(token_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per distinct ``n_tokens`` in ``token_counts``, within each group defined by ``by``.

    - ``n_docs``: number of documents of exactly this length.
    - ``docs_at_least``, ``tokens_at_least``: suffix sums of documents and tokens over this length and above.
    - ``total_docs``, ``total_tokens``: totals for the group.
    - ``share_at_most``: fraction of documents that fit in a context of this length (the empirical CDF).
    - ``truncated_tokens``: tokens remaining if every document is truncated to this length.

    Duplicate rows are counted. A null length is treated as 0, a null group key forms its own group, and empty input
    gives empty output. Counts are partially aggregated before the shuffle, so skewed lengths or groups add no cost.
    """
    group_cols = [f"group_{i}" for i in range(len(by))]
    lengths = token_counts.select(
        *by, coalesce(col("n_tokens").cast("long"), lit(0))
    ).toDF(*group_cols, "n_tokens")
    counts = lengths.groupBy(*group_cols, "n_tokens").agg(
        count("*").alias("docs"), F.sum("n_tokens").alias("tokens")
    )
    return add_running_totals(
        counts, group_cols, [desc("n_tokens")], ["docs", "tokens"]
    ).select(
        *(col(group_col).alias(name) for group_col, name in zip(group_cols, by)),
        "n_tokens",
        col("docs").alias("n_docs"),
        col("docs_running").alias("docs_at_least"),
        col("tokens_running").alias("tokens_at_least"),
        col("docs_total").alias("total_docs"),
        col("tokens_total").alias("total_tokens"),
        expr("(docs_total - docs_running + docs) / docs_total").alias("share_at_most"),
        expr("tokens_total - tokens_running + n_tokens * docs_running").alias(
            "truncated_tokens"
        ),
    )


def length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Return the smallest ``n_tokens`` that covers at least each given fraction of the documents.

    ``probabilities`` range from 0 to 1 and are returned in the ``share`` column. An empty histogram gives no rows.
    """
    decimal_probabilities = array(*(lit(Decimal(str(p))) for p in probabilities))
    return (
        histogram.withColumn("share", explode(decimal_probabilities))
        .where("total_docs - docs_at_least + n_docs >= share * total_docs")
        .groupBy(*by, col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncated_totals(
    histogram: DataFrame, context_limits: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``docs_cut``, ``tokens_kept`` and ``tokens_lost`` after truncating to each ``context_limit``.

    These are derived from the suffix sums at the first length above the limit, so the limit itself need not occur in
    the histogram. An empty histogram gives no rows.
    """

    def total_above_limit(suffix_sum_col: str):
        return F.max(
            when(col("n_tokens") > col("context_limit"), col(suffix_sum_col)).otherwise(
                0
            )
        )

    tokens_lost = total_above_limit("tokens_at_least") - col(
        "context_limit"
    ) * total_above_limit("docs_at_least")
    return (
        histogram.withColumn(
            "context_limit", explode(lit(list(context_limits)).cast("array<long>"))
        )
        .groupBy(*by, "context_limit")
        .agg(
            total_above_limit("docs_at_least").alias("docs_cut"),
            (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )
    )
