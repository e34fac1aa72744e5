"""Build gap-free monthly time series from sales records, plus descriptive reports on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lag,
    lead,
    lit,
    make_date,
    struct,
    year,
)

from martwright.functions.aggregates import weighted_mean
from martwright.functions.dates import month_range
from martwright.functions.numbers import round_for_comparison, percent_change
from martwright.functions.rules import case_when
from martwright.operators.checks import find_duplicate_keys
from martwright.operators.correlation import compute_rank_correlations
from martwright.operators.datatests import derived_from
from martwright.operators.forecasting.diagnostics import select_seasonal_period
from martwright.operators.forecasting.search import HORIZON
from martwright.operators.joins import attach_scalars
from martwright.operators.profiling import with_share
from martwright.operators.reshape import union_tagged
from martwright.runtime import checkpoint

SERIES_KEY = ["series_level", "series_name"]
IS_TOTAL = "series_level = 'total'"
MARKET_FACTORS = ("bev_share", "premium_share", "gdp_growth", "fuel_price_index")
MEASURES = ("units", "revenue", "avg_price", *MARKET_FACTORS)
MIN_SEASON_MONTHS = 24

_SERIES_MEMBERSHIP_EXPR = """inline(array(
    ('total' AS series_level, 'all' AS series_name),
    ('region' AS series_level, region_name AS series_name),
    ('model' AS series_level, model_name AS series_name)))"""


def monthly_series(sales: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Aggregate sales into totals and unit-weighted factors per series and month, over the table's full date range.

    Months without sales have null measures. The input is scanned once, and only for the requested ``measures``;
    the calendar and the series keys are derived from the aggregates.
    """
    month_start = make_date("sale_year", "sale_month", lit(1))
    dated_sales = sales.where("sale_month BETWEEN 1 AND 12").withColumn(
        "month_start", month_start
    )
    aggregates = checkpoint(
        dated_sales.selectExpr("*", _SERIES_MEMBERSHIP_EXPR)
        .groupBy(*SERIES_KEY, "month_start")
        .agg(
            F.sum("units_sold").alias("units"),
            F.sum("revenue_eur").alias("revenue"),
            expr("try_divide(sum(revenue_eur), sum(units_sold)) AS avg_price"),
            *(
                weighted_mean(factor, "units_sold").alias(factor)
                for factor in MARKET_FACTORS
            ),
        )
        .select(*SERIES_KEY, "month_start", *measures)
    )
    calendar = aggregates.agg(
        month_range(F.min("month_start"), F.max("month_start")).alias("months")
    )
    date_spine = attach_scalars(
        aggregates.select(*SERIES_KEY).distinct(), calendar
    ).selectExpr(*SERIES_KEY, "explode_outer(months) month_start")
    return date_spine.join(aggregates, [*SERIES_KEY, "month_start"], "left")


def add_change_metrics(monthly: DataFrame) -> DataFrame:
    """Add the MoM and YoY change in units, the three-month moving average, and the train/validation/test split."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("month_start")
    lagged_units = {
        months: lag("units", months).over(series_window) for months in (1, 2, 12)
    }
    splits = [
        (lead("month_start", years * HORIZON).over(series_window).isNull(), name)
        for years, name in enumerate(("test", "validation"), 1)
    ]
    return monthly.withColumns(
        {
            "mom_pct": percent_change(lagged_units[1], "units"),
            "yoy_pct": percent_change(lagged_units[12], "units"),
            "moving_avg_3": (col("units") + lagged_units[1] + lagged_units[2]) / 3,
            "split_name": case_when(splits, "train"),
        }
    )


def build_unit_arrays(monthly: DataFrame) -> DataFrame:
    """Return one row per series with its ``first_month`` and monthly units as ``values``, filling gaps with 0."""
    return monthly.groupBy(*SERIES_KEY).agg(
        F.min("month_start").alias("first_month"),
        expr(
            "sort_array(collect_list((month_start, double(coalesce(units, 0)) AS units))).units AS values"
        ),
    )


def exclude_test_year(
    series: DataFrame, min_months: int = MIN_SEASON_MONTHS
) -> DataFrame:
    """Remove the test year from each series, dropping series left with fewer than ``min_months`` months."""
    eligible_series = series.where(f"size(values) >= {HORIZON + min_months}")
    return eligible_series.withColumn(
        "values", expr(f"slice(values, 1, greatest(size(values) - {HORIZON}, 0))")
    )


def add_seasonal_period(series: DataFrame) -> DataFrame:
    """Add the seasonal ``period``, selected without the test year. Series too short to show seasonality are dropped."""
    history = exclude_test_year(series.withColumn("all_values", col("values")))
    selected_periods = select_seasonal_period(
        history, SERIES_KEY, keep=["first_month", "all_values"]
    ).where("is_selected")
    return selected_periods.selectExpr(
        *SERIES_KEY, "first_month", "all_values AS values", "period"
    )


def source_issues(sales: DataFrame, monthly: DataFrame) -> DataFrame:
    """Count duplicate keys, revenues that do not match units times price, and months missing from a series."""
    issues = {
        "repeated_keys": find_duplicate_keys(
            sales, ["region_name", "model_name", "sale_year", "sale_month"]
        ),
        "revenue_mismatches": sales.where(
            ~derived_from("revenue_eur", "units_sold * avg_price_eur", 0.005)
        ),
        "missing_months": monthly.where("units IS NULL"),
    }
    return union_tagged(
        {name: df.selectExpr("count(*) AS occurrences") for name, df in issues.items()},
        "issue",
    )


def yearly_growth(monthly: DataFrame) -> DataFrame:
    """Compute each series' yearly units and revenue, their growth rates, and its share of units within its level."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("sale_year")
    measures = ("units", "revenue")
    yearly = (
        monthly.groupBy(*SERIES_KEY, year("month_start").alias("sale_year"))
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
        .withColumns(
            {
                f"{name}_growth_pct": percent_change(
                    lag(name).over(series_window), name
                )
                for name in measures
            }
        )
    )
    return with_share(yearly, "units", ["series_level", "sale_year"], "units_share")


def factor_correlations(monthly: DataFrame) -> DataFrame:
    """Compute the Spearman correlation of each series' units with each factor, on levels and on YoY changes.

    A correlation that appears only in levels is usually spurious, caused by a shared trend rather than the factor.
    """
    factors = ["revenue", "avg_price", *MARKET_FACTORS]
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("month_start")
    measures = ["units", *factors]
    columns_by_basis = {
        "level": [col(name).cast("double") for name in measures],
        "yoy_change": [
            percent_change(lag(name, 12).over(series_window), name) for name in measures
        ],
    }
    basis_structs = array(
        *(
            struct(
                lit(basis).alias("basis"),
                *(
                    round_for_comparison(x).alias(name)
                    for x, name in zip(columns, measures)
                ),
            )
            for basis, columns in columns_by_basis.items()
        )
    )
    stacked_df = monthly.withColumn("rows", basis_structs).select(
        *SERIES_KEY, "month_start", inline("rows")
    )
    correlations = compute_rank_correlations(
        stacked_df,
        "month_start",
        [("units", factor) for factor in factors],
        [*SERIES_KEY, "basis"],
    )
    return correlations.selectExpr(
        *SERIES_KEY, "basis", "feature_b AS factor", "pair_count AS months", "rho"
    )
