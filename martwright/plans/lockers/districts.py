"""District-level metrics: demand and supply, quadrant classification and utilisation correlations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, row_number

from martwright.functions.numbers import round_for_comparison
from martwright.functions.pvalues import correlation_p_value
from martwright.functions.rules import first_matching_rule, holds
from martwright.operators.correlation import compute_rank_correlations
from martwright.operators.joins import attach_scalars
from martwright.operators.quantiles import Distribution
from martwright.operators.reshape import (
    cross_join_values,
    melt_numeric_columns,
    create_small_dataframe,
)
from martwright.plans.lockers.periods import LATEST_PERIOD
from martwright.plans.lockers.sheets import unpivot_periods
from martwright.runtime import checkpoint

MIN_COVERAGE_PCT = 80
HIGH_COVERAGE_PCT = 90

DIAGNOSTIC_GROUP_RULES = [
    ("high_pressure IS NULL", "DATA_CHECK"),
    ("high_pressure AND high_utilization", "EXPANSION_CANDIDATE"),
    ("high_utilization", "HIGH_UTILIZATION"),
    ("high_pressure", "LOCATION_REVIEW"),
    ("true", "LOW_UTILIZATION"),
]

UTILIZATION_FACTORS = (
    "one_person_total",
    "pressure",
    "facilities_per_10k",
    "usage_per_10k",
    "age_20_39",
    "age_20_39_share_pct",
    "long_term_change_pct",
)

_QUADRANT_AXES = ("pressure", "utilization")


def demand_supply(
    demand: DataFrame, master: DataFrame, histories: DataFrame
) -> DataFrame:
    """Join each district's household count to its current facility totals, latest usage and data coverage.

    Pressure is households per facility. Utilisation is monthly usage per locker, computed over the facilities with
    non-null usage.
    """
    latest_usage = unpivot_periods(histories, [LATEST_PERIOD]).selectExpr(
        "locker_stat_id AS facility_entity_id", "usage_count", "occupancy_rate_pct"
    )
    supply = (
        master.where("is_current")
        .join(latest_usage, "facility_entity_id", "left")
        .groupBy("district")
        .agg(
            count("*").alias("current_facility_count"),
            expr(
                "count_if(facility_analysis_status = 'current_status_conflict') AS status_conflict_count"
            ),
            F.sum("locker_count").alias("known_locker_count"),
            expr(f"sum(usage_count) / {LATEST_PERIOD.months} AS monthly_usage"),
            expr(
                "sum(if(usage_count IS NOT NULL, locker_count, NULL)) AS observed_lockers"
            ),
            expr("100 * count(usage_count) / count(*) AS usage_coverage_pct"),
            expr(
                "100 * count(occupancy_rate_pct) / count(*) AS occupancy_coverage_pct"
            ),
            expr("100 * count(locker_count) / count(*) AS locker_count_coverage_pct"),
        )
    )
    total_columns = [
        "current_facility_count",
        "status_conflict_count",
        "known_locker_count",
        "monthly_usage",
    ]
    return (
        demand.join(supply, "district", "left")
        .fillna(0, total_columns)
        .selectExpr(
            "district",
            "one_person_total",
            *total_columns,
            "try_divide(one_person_total, current_facility_count) AS pressure",
            "try_divide(monthly_usage, observed_lockers) AS utilization",
            "try_divide(10000 * current_facility_count, one_person_total) AS facilities_per_10k",
            "try_divide(10000 * known_locker_count, one_person_total) AS slots_per_10k",
            "try_divide(10000 * monthly_usage, one_person_total) AS usage_per_10k",
            "usage_coverage_pct",
            "occupancy_coverage_pct",
            "locker_count_coverage_pct",
        )
    )


def find_facilities_without_demand(master: DataFrame, demand: DataFrame) -> DataFrame:
    """Return the current facilities excluded from ``demand_supply`` because their district has no household row."""
    return master.where("is_current").join(demand, "district", "left_anti")


def assign_diagnostic_groups(
    measures: DataFrame, min_coverage_pct: float = MIN_COVERAGE_PCT
) -> DataFrame:
    """Assign each district a quadrant, split at median pressure and utilisation, and a data confidence level.

    Districts with usage coverage below ``min_coverage_pct`` get no quadrant and are excluded from the medians.
    """
    eligible = measures.where(f"usage_coverage_pct >= {min_coverage_pct}").dropna(
        subset=_QUADRANT_AXES
    )
    axis_values = melt_numeric_columns(
        eligible, ["district"], _QUADRANT_AXES, "axis"
    ).withColumn("level", round_for_comparison("value"))
    ranked = (
        Distribution(axis_values, "level", ["axis"])
        .locate(axis_values)
        .selectExpr(
            "district",
            "axis",
            "below / greatest(value_count - 1, 1) AS percentile",
            "2 * (below + ties) >= value_count AS is_high",
            "if(is_high AND 2 * below < value_count, value, NULL) AS median",
        )
    )
    alias_templates = {
        "percentile": "{}_percentile",
        "is_high": "high_{}",
        "median": "{}_median",
    }
    pivoted = checkpoint(
        ranked.groupBy("district").agg(
            *(
                expr(
                    f"max(if(axis = '{axis}', {column}, NULL)) AS {template.format(axis)}"
                )
                for column, template in alias_templates.items()
                for axis in _QUADRANT_AXES
            )
        )
    )
    median_columns = [f"{axis}_median" for axis in _QUADRANT_AXES]
    medians = pivoted.agg(*(F.min(column).alias(column) for column in median_columns))
    coverage_columns = ("usage_coverage_pct", "locker_count_coverage_pct")
    confidence_rules = [
        (" AND ".join(f"{column} >= {threshold}" for column in coverage_columns), label)
        for threshold, label in (
            (HIGH_COVERAGE_PCT, "high"),
            (min_coverage_pct, "medium"),
        )
    ]
    caution_condition = f"least({', '.join(coverage_columns)}) < {min_coverage_pct} OR status_conflict_count > 0"
    return (
        attach_scalars(
            measures.join(pivoted.drop(*median_columns), "district", "left"), medians
        )
        .withColumn(
            "diagnostic_group_code", first_matching_rule(DIAGNOSTIC_GROUP_RULES)
        )
        .withColumns(
            {
                "data_confidence": first_matching_rule(confidence_rules, "low"),
                "has_data_caution": holds(caution_condition),
            }
        )
        .drop("high_pressure", "high_utilization")
    )


def compute_utilization_correlations(
    measures: DataFrame,
    demand: DataFrame,
    trends: DataFrame,
    min_coverage_pct: float = MIN_COVERAGE_PCT,
) -> DataFrame:
    """Compute each factor's Spearman correlation with utilisation, for all districts and those with enough coverage."""
    factors = (
        measures.join(demand.drop("one_person_total"), "district", "left")
        .join(trends, "district", "left")
        .select(
            "district",
            "usage_coverage_pct",
            *(
                round_for_comparison(column).alias(column)
                for column in ("utilization", *UTILIZATION_FACTORS)
            ),
        )
    )
    scopes = ("all", "reliable")
    scoped_factors = cross_join_values(checkpoint(factors), "scope", scopes).where(
        f"scope = 'all' OR usage_coverage_pct >= {min_coverage_pct}"
    )
    correlations = compute_rank_correlations(
        scoped_factors,
        "district",
        [(name, "utilization") for name in UTILIZATION_FACTORS],
        ["scope"],
    )
    variables = create_small_dataframe(
        measures.sparkSession, zip(UTILIZATION_FACTORS), "variable string"
    )
    # An unpartitioned window is safe here because its input has only one row per factor.
    strength_window = Window.orderBy(
        F.round(F.abs("rho_all"), 12).desc_nulls_last(), "variable"
    )
    return (
        variables.join(correlations, expr("variable = feature_a"), "left")
        .groupBy("variable")
        .agg(
            *(
                expr(f"max(if(scope = '{scope}', pair_count, 0)) AS n_{scope}")
                for scope in scopes
            ),
            *(
                expr(
                    f"max(if(scope = '{scope}' AND pair_count >= 3, rho, NULL)) AS rho_{scope}"
                )
                for scope in scopes
            ),
        )
        .withColumns(
            {
                f"p_{scope}": correlation_p_value(f"rho_{scope}", f"n_{scope}")
                for scope in scopes
            }
        )
        .select(
            "variable",
            *(
                f"{statistic}_{scope}"
                for scope in scopes
                for statistic in ("n", "rho", "p")
            ),
            expr("rho_reliable - rho_all AS rho_difference"),
            row_number().over(strength_window).alias("strength_rank"),
        )
    )
