"""Jobs that analyse the pricing experiment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from martwright.operators.bootstrap import bootstrap_difference
from martwright.operators.checks import require_unique
from martwright.operators.reshape import melt, create_small_dataframe
from martwright.operators.sampling import SEED
from martwright.operators.significance import (
    levene_test,
    mann_whitney_test,
    build_scorecard,
)
from martwright.plans.experiments import analysis
from martwright.plans.experiments.exports import count_export_issues, read_exports
from martwright.runtime import checkpoint, run_in_parallel, materialize
from martwright.sources.warehouse import Warehouse


def ab_scorecard(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a scorecard of ten metrics from the raw exports, with differences between arms and significance tests."""
    exports = read_exports(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    units, _ = run_in_parallel(
        spark,
        [
            lambda: checkpoint(analysis.build_unit_table(exports)),
            lambda: warehouse.write("export_issues", count_export_issues(exports)),
        ],
    )
    require_unique(units, ["user_id"], "the unit table")
    return build_scorecard(units, "arm", analysis.METRICS)


def ab_export_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the duplicate rows, nulls and unknown codes in each raw export."""
    return count_export_issues(read_exports(spark, source_dir))


def ab_arm_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that gender, age band and user type are balanced across the arms."""
    return analysis.compute_arm_balance(read_exports(spark, source_dir))


def ab_unit_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build one analysis row per enrolled user from the activity, payment, subscription and inquiry exports."""
    return analysis.build_unit_table(read_exports(spark, source_dir))


def ab_variance_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run Levene's test for equal revenue variance across the arms, for all users and for paying users."""
    revenue_exprs = {
        name: expr(metric.value) for name, metric in analysis.REVENUE_METRICS.items()
    }
    units = checkpoint(
        ab_unit_table(spark, source_dir).select("user_id", "arm", "revenue")
    )
    test_results = levene_test(
        melt(units, ["user_id", "arm"], revenue_exprs, "metric", "value"),
        "value",
        "arm",
        ["metric"],
    )
    return (
        create_small_dataframe(spark, zip(revenue_exprs), "metric string")
        .join(test_results, "metric", "left")
        .fillna(0, ["n_a", "n_b"])
    )


def ab_revenue_bootstrap(
    spark: SparkSession, source_dir: str, resamples: int = 2000, seed: int = SEED
) -> DataFrame:
    """Test the revenue difference non-parametrically, with a Mann-Whitney U test and a bootstrap confidence interval.

    Most users pay nothing and the rest pay one of a few prices, which violates the normality assumption of the
    scorecard's t-test.
    """
    revenue_exprs = {
        name: expr(metric.value) for name, metric in analysis.REVENUE_METRICS.items()
    }
    values = materialize(
        melt(
            ab_unit_table(spark, source_dir), ["arm"], revenue_exprs, "metric", "value"
        )
    )
    rank_test_input = values.selectExpr(
        "metric", "round(value, 6) AS value", "arm = 'B' AS is_treated"
    )
    return (
        create_small_dataframe(spark, zip(revenue_exprs), "metric string")
        .join(
            bootstrap_difference(values, "value", "arm", ["metric"], resamples, seed),
            "metric",
            "left",
        )
        .join(
            mann_whitney_test(rank_test_input, "value", "is_treated", ["metric"]),
            "metric",
            "left",
        )
        .fillna(0, ["n_a", "n_b"])
        .select(
            "metric",
            "n_a",
            "n_b",
            "difference",
            "u_statistic",
            "rank_biserial",
            "p_value",
            "standard_error",
            "lower_95",
            "upper_95",
        )
    )


def ab_daily_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute daily click and conversion rates for each arm."""
    return analysis.compute_daily_rates(read_exports(spark, source_dir))


def ab_novelty_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check for a novelty effect by comparing the treatment effect in the first and second weeks."""
    return analysis.compare_weekly_rates(ab_daily_rates(spark, source_dir))


def ab_segment_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the arms within gender, age and device segments."""
    exports = read_exports(spark, source_dir)
    return analysis.compute_segment_metrics(analysis.build_unit_table(exports), exports)
