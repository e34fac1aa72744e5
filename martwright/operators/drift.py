"""Feature drift detection between a baseline and a new batch using the population stability index (PSI)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, ln, try_divide, when

from martwright.operators.joins import lookup_join
from martwright.operators.quantiles import Distribution
from martwright.operators.reshape import melt_numeric_columns, create_small_dataframe
from martwright.runtime import materialize

# The conventional threshold for actionable drift, and the floor applied to each bin's share.
PSI_THRESHOLD = 0.25
MIN_BIN_SHARE = 0.0001


def compute_psi(
    baseline: DataFrame,
    batch: DataFrame,
    features: Sequence[str],
    bins: int = 10,
    threshold: float = PSI_THRESHOLD,
) -> DataFrame:
    """Return baseline and batch counts and shares per ``feature`` and ``bin_no``, including empty bins.

    Bin edges are the baseline's exact quantiles, and upper edges are inclusive. Bin 0 holds nulls and NaN, so a change
    in the missing rate also counts as drift. ``psi`` and ``is_drifted`` are repeated on every row of a feature, and
    are null if either input is empty.
    """
    baseline_values, batch_values = (
        melt_numeric_columns(df, [], features).selectExpr(
            "feature", "nanvl(value, NULL) AS value", f"{is_new} AS is_new"
        )
        for df, is_new in ((baseline, False), (batch, True))
    )
    edge_positions = {
        f"edge_{i}": f"({i} * value_count - 1) div {bins}" for i in range(1, bins)
    }
    quantiles = Distribution(baseline_values, "value", ["feature"]).values_at(
        **edge_positions
    )
    features_df = create_small_dataframe(
        baseline.sparkSession, zip(features), "feature string"
    )
    edges = materialize(
        features_df.join(quantiles, "feature", "left").select(
            "feature", array(*edge_positions).alias("edges")
        )
    )

    bin_no = expr(
        "nvl2(value, 1 + size(filter(edges, edge -> edge < value)), 0) AS bin_no"
    )
    count_exprs = count_if(~col("is_new")).alias("baseline_count"), count_if(
        "is_new"
    ).alias("new_count")
    bin_counts = (
        lookup_join(baseline_values.union(batch_values), edges, ["feature"])
        .groupBy("feature", bin_no)
        .agg(*count_exprs)
    )
    feature_window = Window.partitionBy("feature")
    shares = {
        f"{group}_share": try_divide(
            f"{group}_count", F.sum(f"{group}_count").over(feature_window)
        )
        for group in ("baseline", "new")
    }
    expected, actual = (
        when(col(share) < MIN_BIN_SHARE, MIN_BIN_SHARE).otherwise(col(share))
        for share in shares
    )
    return (
        edges.withColumn("bin_no", expr(f"explode(sequence(0, {bins}))"))
        .selectExpr("feature", "bin_no", "get(edges, bin_no - 1) AS upper_edge")
        .join(bin_counts, ["feature", "bin_no"], "left")
        .fillna(0, ["baseline_count", "new_count"])
        .withColumns(shares)
        .withColumn(
            "psi",
            F.sum((actual - expected) * ln(actual / expected)).over(feature_window),
        )
        .withColumn("is_drifted", col("psi") > threshold)
    )
