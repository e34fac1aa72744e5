"""Facility-level models: master records, period metrics, benchmarks and peer rankings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    expr,
    isnull,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from martwright.functions.numbers import (
    round_for_comparison,
    percent,
    percent_change,
    round_half_even,
)
from martwright.functions.rules import bucketize, case_when, first_matching_rule
from martwright.functions.text import match_key
from martwright.operators.cleaning import column_quantiles
from martwright.operators.joins import lookup_join
from martwright.operators.quantiles import Distribution
from martwright.operators.reconcile import match_records
from martwright.plans.lockers.periods import LATEST_PERIOD
from martwright.plans.lockers.sheets import OPERATING, REMOVED, unpivot_periods
from martwright.runtime import checkpoint

LIFECYCLE_RULES = [
    (
        f"source_match_status = 'matched' AND operation_status = '{OPERATING}'",
        "current_matched_operating",
    ),
    (
        f"source_match_status = 'matched' AND operation_status = '{REMOVED}'",
        "current_status_conflict",
    ),
    ("source_match_status = 'location_only'", "current_location_only"),
    (
        f"source_match_status = 'metrics_only' AND operation_status = '{OPERATING}'",
        "metrics_operating_not_current",
    ),
    (
        f"source_match_status = 'metrics_only' AND operation_status = '{REMOVED}'",
        "historical_removed",
    ),
    ("true", "other"),
]

_DISPERSION_RULES = [
    ("facility_count < 5", "few"),
    ("cv >= 0.5", "high"),
    ("cv >= 0.3", "medium"),
    ("true", "low"),
]
_IMPLICATION_RULES = [
    ("dispersion_type = 'few'", "check_individually"),
    ("dispersion_type = 'high'", "treat_separately"),
    ("cv < 0.3 AND rounded_mean < 9", "broad_underuse"),
    ("true", "monitor"),
]


def master(locations: DataFrame, histories: DataFrame) -> DataFrame:
    """Build one master record per facility, matching the registry to the sheets on district and normalised address.

    The sheet ID takes precedence because it is stable over time. Registry names and addresses take precedence
    because they are more recent. Every ID from either source appears exactly once.
    """
    address_key = match_key("address").alias("address_key")
    registry_df = locations.select(
        "locker_id", "district", "locker_name", "address", address_key
    )
    history_df = histories.select(
        "locker_stat_id",
        "district",
        "facility_name",
        "address",
        "operation_status",
        "locker_count",
        "usage_period_count",
        address_key,
    )
    pairs = match_records(
        registry_df,
        history_df,
        ["district", "address_key"],
        "locker_id",
        "locker_stat_id",
    )
    return (
        pairs.toDF("registry", "history")
        .selectExpr(
            "coalesce(history.locker_stat_id, registry.locker_id) AS facility_entity_id",
            "registry.locker_id",
            "history.locker_stat_id",
            "coalesce(registry.district, history.district) AS district",
            "coalesce(registry.locker_name, history.facility_name) AS facility_name",
            "coalesce(registry.address, history.address) AS address",
            "history.locker_count",
            "history.usage_period_count",
            "history.operation_status",
            "registry IS NOT NULL AS is_current",
            """CASE WHEN history IS NULL THEN 'location_only' WHEN registry IS NULL THEN 'metrics_only'
                    ELSE 'matched' END AS source_match_status""",
        )
        .withColumn("facility_analysis_status", first_matching_rule(LIFECYCLE_RULES))
        .drop("operation_status")
    )


def period_metrics(histories: DataFrame, master_records: DataFrame) -> DataFrame:
    """Return the panel with each facility's master status and flags for the comparisons each row is valid for."""
    status = master_records.select(
        "locker_stat_id", "is_current", "facility_analysis_status"
    )
    return unpivot_periods(histories.join(status, "locker_stat_id", "left")).selectExpr(
        "locker_stat_id",
        "period",
        "district",
        "period_label",
        "if(is_partial_year, 'partial_year', 'full_year') AS period_completeness",
        "is_current",
        "facility_analysis_status",
        "locker_count",
        "usage_count",
        "monthly_avg_usage",
        "occupancy_rate_pct",
        "usage_per_locker",
        "monthly_usage_per_locker",
        "usage_count IS NOT NULL AS usable_for_monthly_comparison",
        "usage_count IS NOT NULL AND NOT is_partial_year AS usable_for_annual_comparison",
        "data_quality_status != 'ok' AS has_quality_issue",
    )


def benchmark_facilities(histories: DataFrame) -> DataFrame:
    """Index each non-removed facility against the overall medians (100) and classify it by size and efficiency."""
    latest = unpivot_periods(histories.where("removed_year IS NULL"), [LATEST_PERIOD])
    active_df = latest.withColumnRenamed("monthly_usage_per_locker", "efficiency")
    index_columns = {
        "locker_count": "locker_count_index",
        "monthly_avg_usage": "usage_index",
        "efficiency": "efficiency_index",
    }
    quantiles = column_quantiles(active_df, list(index_columns), 0.25, 0.5, 0.75)
    quartiles = {
        name: [lit(value).cast("double") for value in quantiles.get(name, [None] * 3)]
        for name in index_columns
    }
    medians = {name: median for name, (_, median, _) in quartiles.items()}

    q1, _, q3 = map(round_for_comparison, quartiles["efficiency"])
    size = when(
        col("locker_count") < round_for_comparison(medians["locker_count"]), "small"
    ).otherwise("large")
    profile_rules = [
        (isnull("efficiency"), "check_data"),
        (round_for_comparison("efficiency") >= q3, concat(size, lit("_high"))),
        (round_for_comparison("efficiency") <= q1, concat(size, lit("_low"))),
    ]
    missing_data_rules = [
        ("monthly_avg_usage IS NULL", "no_usage"),
        ("occupancy_rate_pct IS NULL", "no_occupancy"),
    ]
    return active_df.select(
        "locker_stat_id",
        "district",
        "efficiency",
        *(
            percent(measure, medians[measure]).alias(index)
            for measure, index in index_columns.items()
        ),
        case_when(profile_rules, "middle").alias("profile_type"),
        first_matching_rule(missing_data_rules, "observed").alias("data_status"),
    )


def rank_within_district(metrics: DataFrame) -> DataFrame:
    """Rank current facilities within each district by their efficiency in the latest period."""
    peers = checkpoint(
        metrics.where(
            f"period = '{LATEST_PERIOD.name}' AND is_current AND monthly_usage_per_locker IS NOT NULL"
        ).select(
            "locker_stat_id",
            "district",
            round_for_comparison("monthly_usage_per_locker").alias("efficiency"),
        )
    )
    distribution = Distribution(peers, "efficiency", ["district"])
    medians = distribution.quantiles(district_median=0.5).drop("value_count")
    status = bucketize(
        "percentile_in_district",
        [0, 0.25, 0.75, 1],
        ["low", "middle", "high"],
        right_closed=True,
    )
    return (
        distribution.locate(lookup_join(peers, medians, ["district"]))
        .selectExpr(
            "locker_stat_id",
            "district",
            "efficiency",
            "value_count AS peer_count",
            "district_median",
            "value_count - below - ties + 1 AS rank_in_district",
            "(below + (ties + 1) / 2) / value_count AS percentile_in_district",
        )
        .withColumns(
            {
                "vs_median_pct": percent_change("district_median", "efficiency"),
                "relative_status": status,
            }
        )
    )


def summarize_performance(rankings: DataFrame, decisions: DataFrame) -> DataFrame:
    """Summarise each district's efficiency dispersion, top and bottom facilities, and suggested follow-up."""
    coefficient_of_variation = try_divide(stddev_samp("efficiency"), avg("efficiency"))
    return (
        rankings.groupBy("district")
        .agg(
            count("*").alias("facility_count"),
            *(
                expr(f"count_if(relative_status = '{tier}') AS {tier}_count")
                for tier in ("high", "middle", "low")
            ),
            *(
                expr(f"100 * avg(int(relative_status = '{tier}')) AS {tier}_share_pct")
                for tier in ("high", "low")
            ),
            avg("efficiency").alias("mean_efficiency"),
            F.max("district_median").alias("median_efficiency"),
            expr("max(efficiency) - min(efficiency) AS max_min_gap"),
            round_half_even(coefficient_of_variation, 2).alias("cv"),
            expr(
                "min(struct(-efficiency, locker_stat_id)).locker_stat_id AS top_facility_id"
            ),
            expr(
                "min(struct(efficiency, locker_stat_id)).locker_stat_id AS bottom_facility_id"
            ),
            round_half_even(avg("efficiency"), 2).alias("rounded_mean"),
        )
        .withColumn("dispersion_type", first_matching_rule(_DISPERSION_RULES))
        .withColumn("implication", first_matching_rule(_IMPLICATION_RULES))
        .drop("rounded_mean")
        .join(decisions.select("district", "final_action_code"), "district", "left")
    )
