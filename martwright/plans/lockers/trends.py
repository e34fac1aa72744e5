"""Usage trends, computed on a balanced panel so that openings and closures are not mistaken for changes in demand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lag, try_divide

from martwright.functions.numbers import round_for_comparison, percent_change
from martwright.functions.rules import first_matching_rule
from martwright.operators.joins import lookup_join
from martwright.operators.quantiles import Distribution
from martwright.operators.reshape import melt
from martwright.plans.lockers.periods import FULL_YEARS, LATEST_PERIOD, PERIODS, Period
from martwright.plans.lockers.sheets import unpivot_periods

STABLE_BAND_PCT = 5
_CONFIDENCE_RULES = [
    ("balanced_facility_count >= 8", "high"),
    ("balanced_facility_count >= 5", "medium"),
]


def filter_balanced_panel(histories: DataFrame) -> DataFrame:
    """Return the facilities that have usage data in every period."""
    return histories.where(f"usage_period_count = {len(PERIODS)}")


def overall_trend(histories: DataFrame) -> DataFrame:
    """Compute the balanced panel's totals, means and medians per period, with period-over-period changes."""
    facility_periods = unpivot_periods(filter_balanced_panel(histories))
    totals = facility_periods.groupBy("period").agg(
        count("*").alias("balanced_facility_count"),
        F.sum("usage_count").alias("total_usage"),
        avg("monthly_avg_usage").alias("avg_monthly_usage"),
        F.expr(
            "try_divide(sum(monthly_avg_usage), sum(locker_count)) AS usage_per_locker"
        ),
    )
    measures = {
        "median_monthly_usage": "monthly_avg_usage",
        "median_usage_per_locker": "monthly_usage_per_locker",
    }
    medians = (
        Distribution(
            melt(facility_periods, ["period"], measures, "measure", "value"),
            "value",
            ["period", "measure"],
        )
        .lower_median("median")
        .groupBy("period")
        .pivot("measure", list(measures))
        .max("median")
    )
    period_window = Window.orderBy(
        "period"
    )  # Safe without partitioning: the input has one row per period.
    change_cols = {
        "usage_change_pct": "avg_monthly_usage",
        "efficiency_change_pct": "usage_per_locker",
    }
    return totals.join(medians, "period").withColumns(
        {
            name: percent_change(lag(measure).over(period_window), measure)
            for name, measure in change_cols.items()
        }
    )


def district_trends(
    histories: DataFrame, stable_band_pct: float = STABLE_BAND_PCT
) -> DataFrame:
    """Compute each district's mean usage per period and classify its long-term and recent changes.

    The long-term change compares the first and last full years; the recent change compares the last two.
    A null change is classified as stable.
    """
    first_year, *_, previous_year, last_year = FULL_YEARS

    def change_since(period: Period) -> Column:
        return round_for_comparison(
            percent_change(f"usage_{period.name}", f"usage_{last_year.name}")
        )

    def classify(change_col: str) -> Column:
        rules = [
            (f"{change_col} >= {stable_band_pct}", "positive"),
            (f"{change_col} <= -{stable_band_pct}", "negative"),
        ]
        return first_matching_rule(rules, "stable")

    return (
        filter_balanced_panel(histories)
        .where("district IS NOT NULL")
        .groupBy("district")
        .agg(
            count("*").alias("balanced_facility_count"),
            *(
                _mean_monthly_usage(period).alias(f"usage_{period.name}")
                for period in PERIODS
            ),
            *map(_monthly_usage_per_locker, (first_year, last_year)),
        )
        .withColumns(
            {
                "long_term_change_pct": change_since(first_year),
                "recent_change_pct": change_since(previous_year),
            }
        )
        .withColumns(
            {
                "long_term_signal": classify("long_term_change_pct"),
                "recent_signal": classify("recent_change_pct"),
            }
        )
        .withColumn(
            "trend_confidence", first_matching_rule(_CONFIDENCE_RULES, "limited")
        )
    )


def compute_efficiency_changes(histories: DataFrame) -> DataFrame:
    """Compute each district's usage per locker in the first and last full years and the latest period.

    The percent change compares the first and last full years.
    """
    first_year, *_, last_year = FULL_YEARS
    change_pct = percent_change(
        f"efficiency_{first_year.name}", f"efficiency_{last_year.name}"
    )
    return (
        filter_balanced_panel(histories)
        .where("district IS NOT NULL")
        .groupBy("district")
        .agg(
            count("*").alias("balanced_facility_count"),
            *map(_monthly_usage_per_locker, (first_year, last_year, LATEST_PERIOD)),
        )
        .withColumn("efficiency_change_pct", round_for_comparison(change_pct))
    )


def build_usage_trend_rows(histories: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return facility-period rows enriched with the district's decision and its mean usage in each period.

    District means cover all facilities, not just the balanced panel.
    """
    with_district = histories.where("district IS NOT NULL")
    mean_exprs = {
        f"district_usage_{period.name}": _mean_monthly_usage(period)
        for period in PERIODS
    }
    decision_cols = ["diagnostic_group_code", "final_action_code"]
    districts = (
        with_district.groupBy("district")
        .agg(*(expr.alias(name) for name, expr in mean_exprs.items()))
        .join(decisions.select("district", *decision_cols), "district", "left")
    )
    return unpivot_periods(
        lookup_join(with_district, districts, ["district"])
    ).selectExpr(
        "locker_stat_id",
        "period",
        "district",
        "facility_name",
        "year(period_end) AS usage_year",
        "usage_count",
        "monthly_avg_usage",
        *mean_exprs,
        *decision_cols,
    )


def _mean_monthly_usage(period: Period) -> Column:
    return F.expr(f"avg(usage.{period.cell}) / {period.months}")


def _monthly_usage_per_locker(period: Period) -> Column:
    """Return monthly usage per locker. Facilities with a null locker count contribute only to the numerator."""
    monthly_usage = F.sum(f"usage.{period.cell}") / period.months
    return try_divide(monthly_usage, F.sum("locker_count")).alias(
        f"efficiency_{period.name}"
    )
