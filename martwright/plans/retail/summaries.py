"""Sales summaries and lost-order analysis over the cleaned orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    transform,
)

from martwright.functions.aggregates import total, pivot_sum_array
from martwright.functions.arrays import (
    binarize,
    apply_floor_and_capped_bonus,
    positions_at_or_above,
    values_above,
)
from martwright.functions.rules import UNKNOWN, bucketize, holds, fill_unknown
from martwright.operators.cleaning import flag_iqr_outliers
from martwright.operators.joins import lookup_join
from martwright.operators.profiling import compute_rate_by_factor, with_share
from martwright.operators.quantiles import Distribution
from martwright.operators.reshape import densify

LARGE_AMOUNT_THRESHOLD = 1500
MONTHLY_SPEND_THRESHOLD = 10_000
YEARLY_SPEND_THRESHOLD = 30_000
HIGH_RISK_COUNT = 3
AMOUNT_PER_POINT = 100
POINT_RULES = {"floor": 60, "bonus_from": 90, "bonus": 5, "ceiling": 100}

_AGE_EDGES = (18, 30, 45, 60, 65)
_AGE_LABELS = ("18-29", "30-44", "45-59", "60-64")

_LOSS_FACTORS = {
    "channel": "channel",
    "city": "city",
    "coupon": "nvl2(coupon_code, 'yes', 'no')",
    "age": "CASE WHEN age <= 40 THEN 'to_40' WHEN age > 40 THEN 'over_40' END",
    "amount": f"CASE WHEN amount >= {LARGE_AMOUNT_THRESHOLD} THEN 'large' WHEN amount < {LARGE_AMOUNT_THRESHOLD} THEN 'small' END",
    "weekday": "order_dayofweek",
}
_RISK_CONDITIONS = (
    "channel = 'online'",
    f"amount >= {LARGE_AMOUNT_THRESHOLD}",
    "coupon_code IS NULL",
    "first_lost_date < order_date",
)


def summarize_by_month_and_channel(orders: DataFrame) -> DataFrame:
    """Aggregate orders by month and channel, zero-filling combinations with no orders."""
    aggregated = (
        orders.dropna(subset=["order_yearmonth", "channel"])
        .groupBy("order_yearmonth", "channel")
        .agg(
            count("*").alias("order_count"),
            F.sum("amount").alias("total_amount"),
            avg("amount").alias("avg_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            expr(
                f"count_if(status = 'completed' AND amount >= {LARGE_AMOUNT_THRESHOLD}) AS large_completed"
            ),
            expr(
                "count_if(coupon_code IS NOT NULL AND status IS DISTINCT FROM 'refunded') AS kept_with_coupon"
            ),
        )
    )
    shares = with_share(aggregated, "order_count", ["order_yearmonth"], "order_share")
    dense = densify(shares, ["channel"], "order_yearmonth")
    return dense.fillna(
        0,
        [
            "order_count",
            "total_amount",
            "large_completed",
            "kept_with_coupon",
            "order_share",
        ],
    )


def summarize_by_age_and_city(orders: DataFrame) -> DataFrame:
    """Summarize customers and spending by city and age band, counting outlier amounts separately."""
    age_band = coalesce(bucketize("age", _AGE_EDGES, _AGE_LABELS), lit("other"))
    return (
        flag_iqr_outliers(orders, "amount")
        .groupBy(fill_unknown("city").alias("city"), age_band.alias("age_band"))
        .agg(
            count_if("is_outlier").alias("outliers"),
            expr("count_if(NOT is_outlier) AS order_count"),
            expr("count(DISTINCT if(is_outlier, NULL, customer_name)) AS customers"),
            total("amount", ~col("is_outlier")).alias("total_amount"),
            expr("avg(if(is_outlier, NULL, amount)) AS avg_amount"),
        )
    )


def compute_amount_box_stats(orders: DataFrame) -> DataFrame:
    """Compute box plot statistics of order amounts per city and channel."""
    group_keys = ["city", "channel"]
    filled_orders = orders.fillna(UNKNOWN, group_keys)
    box_stats = (
        Distribution(filled_orders, "amount", group_keys)
        .box_stats()
        .withColumnRenamed("median", "median_amount")
    )
    order_counts = filled_orders.groupBy(*group_keys).agg(
        count("*").alias("order_count")
    )
    return order_counts.join(box_stats.drop("value_count"), group_keys, "left")


def compute_monthly_spending(orders: DataFrame, year: int) -> DataFrame:
    """Compute monthly and total spending on completed orders in ``year`` for each non-null customer name."""
    return (
        orders.where(
            f"status = 'completed' AND customer_name IS NOT NULL AND year(order_date) = {year}"
        )
        .groupBy("customer_name")
        .agg(
            pivot_sum_array("month(order_date)", range(1, 13), "amount").alias(
                "monthly_spend"
            ),
            F.sum("amount").alias("total_spend"),
        )
    )


def compute_spend_points(orders: DataFrame, year: int) -> DataFrame:
    """Convert each customer's monthly spending to integer points, before and after the floor, bonus and ceiling."""
    points = transform("monthly_spend", lambda spend: floor(spend / AMOUNT_PER_POINT))
    return (
        compute_monthly_spending(orders, year)
        .select("customer_name", points.alias("raw_points"))
        .withColumn(
            "adjusted_points", apply_floor_and_capped_bonus("raw_points", **POINT_RULES)
        )
        .withColumn(
            "total_points",
            expr("aggregate(adjusted_points, 0L, (total, points) -> total + points)"),
        )
    )


def select_coupon_targets(
    orders: DataFrame,
    year: int,
    monthly_threshold: int = MONTHLY_SPEND_THRESHOLD,
    yearly_threshold: int = YEARLY_SPEND_THRESHOLD,
) -> DataFrame:
    """Select customers whose completed orders reach the monthly or yearly threshold, with monthly spend statistics."""
    return (
        compute_monthly_spending(orders, year)
        .where(
            f"array_max(monthly_spend) >= {monthly_threshold} OR total_spend >= {yearly_threshold}"
        )
        .withColumns(
            {
                "big_months": binarize("monthly_spend", monthly_threshold),
                "mean_spend": expr("total_spend / 12"),
            }
        )
        .withColumns(
            {
                "min_spend": array_min("monthly_spend"),
                "max_spend": array_max("monthly_spend"),
                "above_mean": values_above("monthly_spend", "mean_spend"),
                "strong_months": positions_at_or_above("monthly_spend", "mean_spend"),
            }
        )
    )


def label_lost_orders(orders: DataFrame) -> DataFrame:
    """Drop orders with a null status and flag cancelled or refunded orders as ``is_lost``."""
    return orders.where("status IS NOT NULL").withColumn(
        "is_lost", expr("status IN ('cancelled', 'refunded')")
    )


def compute_loss_rate_by_factor(orders: DataFrame) -> DataFrame:
    """Compute the lost-order rate at each level of each factor and compare it with the overall rate."""
    factors = {name: expr(expression) for name, expression in _LOSS_FACTORS.items()}
    column_renames = {
        "row_count": "order_count",
        "outcome_count": "lost_count",
        "rate": "loss_rate",
    }
    return compute_rate_by_factor(
        label_lost_orders(orders), "is_lost", factors
    ).withColumnsRenamed(column_renames)


def summarize_risk_levels(orders: DataFrame) -> DataFrame:
    """Aggregate orders, actual losses and expected loss by month and number of risk conditions met."""
    dated_orders = label_lost_orders(orders).where("order_date IS NOT NULL")
    first_lost_dates = (
        dated_orders.where("is_lost AND customer_name IS NOT NULL")
        .groupBy("customer_name")
        .agg(F.min("order_date").alias("first_lost_date"))
    )
    risk_count = sum(holds(condition).cast("int") for condition in _RISK_CONDITIONS)
    risk_window = Window.partitionBy(
        "risk_count"
    )  # Each partition holds only one aggregated row per month.
    loss_rate = F.sum("lost_count").over(risk_window) / F.sum("order_count").over(
        risk_window
    )
    return (
        lookup_join(dated_orders, first_lost_dates, ["customer_name"])
        .withColumn("risk_count", risk_count)
        .groupBy("order_yearmonth", "risk_count")
        .agg(
            expr(f"risk_count >= {HIGH_RISK_COUNT} AS is_high_risk"),
            count("*").alias("order_count"),
            count_if("is_lost").alias("lost_count"),
            total("amount").alias("total_amount"),
            total("amount", col("is_lost")).alias("lost_amount"),
        )
        .withColumn("expected_loss", col("total_amount") * loss_rate)
    )
