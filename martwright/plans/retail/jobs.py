"""Jobs that process shop orders from Parquet or CSV input."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.profiling import count_nulls
from martwright.plans.retail import summaries
from martwright.plans.retail.orders import impute_and_enrich_orders, parse_orders
from martwright.runtime import run_in_parallel, materialize
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse


def shop_orders_clean(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw orders, report and impute missing values, and derive name, email and calendar columns."""
    typed_orders = _load_typed_orders(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    orders, _ = run_in_parallel(
        spark,
        [
            lambda: impute_and_enrich_orders(typed_orders),
            lambda: warehouse.write("orders_missing_values", count_nulls(typed_orders)),
        ],
    )
    return orders


def shop_monthly_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate orders by month and channel, zero-filling combinations with no orders."""
    return summaries.summarize_by_month_and_channel(
        _load_clean_orders(spark, source_dir)
    )


def shop_age_city_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize customers and spending by city and age band, excluding outlier order amounts."""
    return summaries.summarize_by_age_and_city(_load_clean_orders(spark, source_dir))


def shop_amount_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute box plot statistics of order amounts per city and channel."""
    return summaries.compute_amount_box_stats(_load_clean_orders(spark, source_dir))


def shop_coupon_targets(
    spark: SparkSession, source_dir: str, year: int = 2024
) -> DataFrame:
    """Select customers for a coupon based on their monthly spending in the given year."""
    return summaries.select_coupon_targets(_load_clean_orders(spark, source_dir), year)


def shop_spend_points(
    spark: SparkSession, source_dir: str, year: int = 2024
) -> DataFrame:
    """Convert each customer's monthly spending to points, applying a floor, a bonus and a ceiling."""
    return summaries.compute_spend_points(_load_clean_orders(spark, source_dir), year)


def order_loss_by_factor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the rate of lost orders across channel, city, coupon, age, amount and weekday."""
    return summaries.compute_loss_rate_by_factor(_load_clean_orders(spark, source_dir))


def order_risk_stacking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the risk conditions each order meets and estimate the monthly loss at each risk level."""
    return summaries.summarize_risk_levels(_load_clean_orders(spark, source_dir))


def _load_typed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    # Materialize so that the median computation and the imputation do not each repeat the deduplication.
    return materialize(parse_orders(read_table(spark, source_dir, "shop_orders")))


def _load_clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return impute_and_enrich_orders(_load_typed_orders(spark, source_dir))
