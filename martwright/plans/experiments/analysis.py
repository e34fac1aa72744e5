"""The experiment's unit table, metrics and breakdowns. Exact duplicate export rows are always counted once."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
)

from martwright.functions.rules import bucketize, fill_unknown
from martwright.operators.ordered import first_per_key
from martwright.operators.reshape import crosstab, melt, melt_numeric_columns
from martwright.operators.significance import ARMS, ProportionMetric, MeanMetric
from martwright.plans.experiments.exports import INQUIRY_TYPES, PLANS, Exports

FIRST_DAY = date(2026, 1, 15)
END_OF_FIRST_WEEK = date(2026, 1, 21)
LAST_DAY = date(2026, 1, 28)

_IS_SUBSCRIBER = "subscription_type IS NOT NULL"

REVENUE_METRICS = {
    "arpu": MeanMetric("revenue"),
    "arppu": MeanMetric("if(revenue > 0, revenue, NULL)"),
}
METRICS = REVENUE_METRICS | {
    "conversion": ProportionMetric(_IS_SUBSCRIBER),
    "yearly_conversion": ProportionMetric("subscription_type = 'yearly'"),
    "monthly_conversion": ProportionMetric("subscription_type = 'monthly'"),
    "click_rate": ProportionMetric("clicks_monthly + clicks_yearly", "visits"),
    "yearly_click_rate": ProportionMetric("clicks_yearly", "visits"),
    "monthly_click_rate": ProportionMetric("clicks_monthly", "visits"),
    "cancellation": ProportionMetric("unsubscribed_date IS NOT NULL", _IS_SUBSCRIBER),
    "refund_inquiry": ProportionMetric(
        f"{_IS_SUBSCRIBER} AND refund_inquiries > 0", _IS_SUBSCRIBER
    ),
}

_ACTIVITY_SUM_COLUMNS = ("visits", "clicks_monthly", "clicks_yearly")
_AGE_EDGES = (1, 20, 30, 40, 50, 60, 101)
_AGE_LABELS = ("10s", "20s", "30s", "40s", "50s", "60s+")


def build_unit_table(
    exports: Exports,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    everyone: bool = False,
) -> DataFrame:
    """Build one row per enrolled user. Each export is reduced to one row per user first, to avoid join fan-out.

    Revenue includes only successful payments, and inquiries are counted only within the experiment window. If
    ``everyone`` is true, members not enrolled in the experiment are included too.
    """
    inquiry_filter = f"feed = 'inquiry' AND record_date BETWEEN DATE '{first_day}' AND DATE '{last_day}'"
    inquiry_aggs = {
        f"{inquiry_type}_inquiries": f"count_if({inquiry_filter} AND inquiry_type = '{inquiry_type}')"
        for inquiry_type in INQUIRY_TYPES
    }
    usage_aggs = {
        name: f"sum(if(feed = 'activity', {name}, 0))" for name in _ACTIVITY_SUM_COLUMNS
    }
    usage_aggs["revenue"] = (
        "sum(if(feed = 'payment' AND payment_status = 'success', amount, 0))"
    )
    totals = (
        exports.feed("activity", "payment", "inquiry")
        .distinct()
        .groupBy("user_id")
        .agg(
            *(
                F.expr(f"{expr} AS {name}")
                for name, expr in (usage_aggs | inquiry_aggs).items()
            )
        )
    )
    subscriptions = exports.feed("subscription").where(
        col("subscription_type").isin(*PLANS)
    )
    latest_first = [
        desc_nulls_last("record_date"),
        desc("subscription_type"),
        asc_nulls_last("unsubscribed_date"),
    ]
    latest_subscriptions = first_per_key(
        subscriptions, ["user_id"], latest_first
    ).selectExpr(
        "user_id",
        "subscription_type",
        "record_date AS subscribed_date",
        "unsubscribed_date",
    )
    return (
        (exports.members if everyone else exports.enrolled)
        .join(totals, "user_id", "left")
        .join(latest_subscriptions, "user_id", "left")
        .fillna(0, [*usage_aggs, *inquiry_aggs])
        .selectExpr(
            "user_id",
            "arm",
            "user_type",
            "gender",
            "age",
            *usage_aggs,
            *latest_subscriptions.columns[1:],
            *inquiry_aggs,
        )
    )


def compute_daily_rates(exports: Exports) -> DataFrame:
    """Compute click rates (per visit) and conversion rates (per active user) by day and arm."""
    conversion_conditions = {"conversion_rate": "true"} | {
        f"{plan}_conversion_rate": f"subscription_type <=> '{plan}'"
        for plan in reversed(PLANS)
    }
    user_days = (
        exports.feed("activity", "subscription")
        .where("record_date IS NOT NULL")
        .distinct()
        .groupBy("record_date", "user_id")
        .agg(
            F.expr("any(feed = 'activity') AS is_active"),
            *(
                F.expr(f"coalesce(sum(if(feed = 'activity', {name}, 0)), 0) AS {name}")
                for name in _ACTIVITY_SUM_COLUMNS
            ),
            *(
                F.expr(f"any(feed = 'subscription' AND {condition}) AS {rate}")
                for rate, condition in conversion_conditions.items()
            ),
        )
    )
    return (
        user_days.join(exports.enrolled.select("user_id", "arm"), "user_id")
        .groupBy("record_date", "arm")
        .agg(
            count_if("is_active").alias("active_users"),
            F.sum("visits").alias("visits"),
            F.expr(
                "try_divide(sum(clicks_monthly + clicks_yearly), sum(visits)) AS click_rate"
            ),
            *(
                F.expr(
                    f"try_divide(sum(clicks_{plan}), sum(visits)) AS {plan}_click_rate"
                )
                for plan in reversed(PLANS)
            ),
            *(
                F.expr(f"try_divide(count_if({rate}), count_if(is_active)) AS {rate}")
                for rate in conversion_conditions
            ),
        )
        .where("active_users > 0")
    )


def compare_weekly_rates(
    daily_rates: DataFrame, end_of_first_week: date = END_OF_FIRST_WEEK
) -> DataFrame:
    """Compare the arms' unweighted mean daily rates in and after week 1; a shrinking gap suggests a novelty effect."""
    rate_cols = [
        "click_rate",
        "conversion_rate",
        "yearly_conversion_rate",
        "monthly_conversion_rate",
    ]
    week_no = f"if(record_date <= DATE '{end_of_first_week}', 1, 2) AS week_no"
    return (
        melt_numeric_columns(daily_rates, [week_no, "arm"], rate_cols, "metric")
        .groupBy("week_no", "metric")
        .agg(
            *(
                F.expr(f"avg(if(arm = '{arm}', value, NULL)) AS value_{arm.lower()}")
                for arm in ARMS
            )
        )
        .withColumn("difference", F.expr("value_b - value_a"))
    )


def compute_arm_balance(exports: Exports) -> DataFrame:
    """Count users per arm by gender, age band and user type; an imbalance suggests a randomisation problem."""
    dimensions = {
        "gender": "gender",
        "age": bucketize("age", _AGE_EDGES, _AGE_LABELS),
        "user_type": "user_type",
    }
    segments = {name: fill_unknown(column) for name, column in dimensions.items()}
    members = melt(exports.enrolled, ["arm"], segments, "dimension", "segment")
    return crosstab(members, ["dimension", "segment"], "arm", ARMS).selectExpr(
        "dimension", "segment", "A AS users_a", "B AS users_b", "B / (A + B) AS share_b"
    )


def compute_segment_metrics(units: DataFrame, exports: Exports) -> DataFrame:
    """Compute the main metrics per arm by gender, age and device segment; a user counts once per device used."""
    unit_cols = ["user_id", "arm", "revenue", "subscription_type", "refund_inquiries"]
    dimensions = {"gender": "gender", "age": bucketize("age", _AGE_EDGES, _AGE_LABELS)}
    devices = (
        exports.feed("activity")
        .selectExpr("user_id", "'device' AS dimension", "device AS segment")
        .distinct()
    )
    memberships = melt(
        exports.enrolled, ["user_id"], dimensions, "dimension", "segment"
    ).unionByName(devices)
    return (
        memberships.where("segment IS NOT NULL")
        .join(units.select(*unit_cols), "user_id")
        .groupBy("dimension", "segment", "arm")
        .agg(
            count("*").alias("users"),
            count("subscription_type").alias("subscribers"),
            avg("revenue").alias("arpu"),
            F.expr("count(subscription_type) / count(*) AS conversion_rate"),
            F.expr(
                "count_if(subscription_type = 'yearly') / count(*) AS yearly_conversion_rate"
            ),
            F.expr(
                f"avg(if({_IS_SUBSCRIBER}, int(refund_inquiries > 0), NULL)) AS refund_inquiry_rate"
            ),
        )
    )
