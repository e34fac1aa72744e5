"""Metrics that depend on the event types and properties in this app's tracking plan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    lit,
    to_date,
    try_divide,
    when,
)

from martwright.functions.dates import seconds_between
from martwright.functions.json import json_field, parse_object
from martwright.functions.numbers import parse_decimal, parse_integer
from martwright.functions.rules import fill_unknown
from martwright.operators.activity import deduplicate_events
from martwright.operators.joins import lookup_join
from martwright.operators.paths import get_first_events, sessionize
from martwright.operators.reshape import melt
from martwright.runtime import checkpoint

PLACEMENT_ATTRIBUTES = ("area", "index", "badge", "discount_pct")

# A signed-up user counts towards a rate if any of their daily rows meets its condition.
_WITHIN_FIRST_24_HOURS = "BETWEEN signed_up_at AND signed_up_at + INTERVAL 24 HOURS"
_MILESTONE_CONDITIONS = {
    "activation_rate": f"first_play {_WITHIN_FIRST_24_HOURS} OR last_play {_WITHIN_FIRST_24_HOURS}",
    "return_rate": "datediff(day, signed_up_at) BETWEEN 1 AND 7",
    "paid_rate": "last_purchase >= signed_up_at",
    "referral_rate": "last_invite >= signed_up_at",
}


def compute_growth_by_channel(events: DataFrame) -> DataFrame:
    """Compute acquisition, activation, retention, revenue and referral metrics by first-touch channel."""
    milestones = checkpoint(_compute_user_milestones(events))
    users = (
        get_first_events(events, "channel")
        .join(milestones, "user_id", "left")
        .join(_compute_user_cost_and_revenue(events, milestones), "user_id", "left")
        .fillna(0, ["cost", "amount"])
    )
    return users.groupBy(fill_unknown("channel").alias("channel")).agg(
        count("*").alias("visitors"),
        count("signed_up_at").alias("signups"),
        expr("count(signed_up_at) / count(*) AS signup_rate"),
        expr("try_divide(sum(cost), count(signed_up_at)) AS acquisition_cost"),
        *(
            expr(f"try_divide(count_if({rate}), count(signed_up_at)) AS {rate}")
            for rate in _MILESTONE_CONDITIONS
        ),
        expr("try_divide(sum(amount), count_if(paid_rate)) AS revenue_per_payer"),
    )


def _compute_user_milestones(events: DataFrame) -> DataFrame:
    """Compute each signed-up user's first sign-up time and milestone flags from daily aggregates.

    A 24-hour window covers the end of one day and the start of the next, so if it contains any play, it also contains
    a day's last or first play. Checking only those two is therefore sufficient.
    """

    def agg_event_time(agg_func: str, event_type: str, alias: str) -> Column:
        return expr(
            f"{agg_func}(if(event_type = '{event_type}', event_at, NULL)) AS {alias}"
        )

    return (
        events.groupBy("user_id", to_date("event_at").alias("day"))
        .agg(
            agg_event_time("min", "sign_up", "signed_up_at"),
            agg_event_time("min", "play", "first_play"),
            *(
                agg_event_time("max", event_type, f"last_{event_type}")
                for event_type in ("play", "purchase", "invite")
            ),
        )
        .withColumn(
            "signed_up_at", F.min("signed_up_at").over(Window.partitionBy("user_id"))
        )
        .where("signed_up_at IS NOT NULL")
        .groupBy("user_id", "signed_up_at")
        .agg(
            *(
                expr(f"any({condition}) AS {rate}")
                for rate, condition in _MILESTONE_CONDITIONS.items()
            )
        )
    )


def _compute_user_cost_and_revenue(
    events: DataFrame, milestones: DataFrame
) -> DataFrame:
    """Sum each user's acquisition cost and post-sign-up revenue, the only growth metrics that need deduplication."""
    monetary_events = deduplicate_events(
        events.where("event_type IN ('landing', 'purchase')"),
        "user_id",
        "event_type",
        "event_at",
        "props",
    )
    return (
        lookup_join(
            monetary_events, milestones.select("user_id", "signed_up_at"), ["user_id"]
        )
        .withColumn("stated", parse_object("props", "cost: string, amount: string"))
        .withColumns(
            {name: parse_decimal(f"stated.{name}") for name in ("cost", "amount")}
        )
        .groupBy("user_id")
        .agg(
            expr("sum(if(event_type = 'landing', cost, 0)) AS cost"),
            expr(
                "sum(if(event_type = 'purchase' AND event_at >= signed_up_at, amount, 0)) AS amount"
            ),
        )
    )


def compute_click_through_rates(
    events: DataFrame, attributes: Sequence[str] = PLACEMENT_ATTRIBUTES
) -> DataFrame:
    """Compute the click-through rate per placement attribute value, parsing each distinct ``props`` only once."""
    placements = (
        deduplicate_events(
            events.where("event_type IN ('impression', 'click')"), "event_type", "props"
        )
        .groupBy("props")
        .agg(
            expr("count_if(event_type = 'impression') AS impressions"),
            expr("count_if(event_type = 'click') AS click_count"),
        )
        .withColumn(
            "placement",
            parse_object(
                "props", ", ".join(f"`{name}`: string" for name in attributes)
            ),
        )
    )
    attribute_exprs = {
        name: fill_unknown(col("placement")[name]) for name in attributes
    }
    return (
        melt(
            placements,
            ["impressions", "click_count"],
            attribute_exprs,
            "attribute",
            "attribute_value",
        )
        .groupBy("attribute", "attribute_value")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.sum("click_count").alias("click_count"),
        )
        .withColumn("ctr", try_divide("click_count", "impressions"))
    )


def compute_visit_metrics(events: DataFrame) -> DataFrame:
    """Compute visit frequency, dwell time and scroll depth per user."""
    scroll_depth = when(
        expr("event_type = 'scroll'"),
        parse_integer(json_field("props", "scroll_depth")).try_cast("int"),
    )
    unique_events = deduplicate_events(
        events, "user_id", "event_at", scroll_depth.alias("depth")
    ).withColumn("event_count", lit(1))
    return (
        sessionize(unique_events, {"event_count": F.sum, "depth": F.max})
        .withColumn("dwell", seconds_between("visit_start", "visit_end"))
        .groupBy("user_id")
        .agg(
            count("*").alias("visits"),
            count_distinct(to_date("visit_start")).alias("visit_days"),
            avg("event_count").alias("events_per_visit"),
            avg("dwell").alias("avg_dwell_seconds"),
            F.max("dwell").alias("max_dwell_seconds"),
            avg("depth").alias("avg_scroll_depth"),
            F.max("depth").alias("max_scroll_depth"),
        )
    )


def compute_follow_up_conversion(
    events: DataFrame, start_type: str, follow_up_types: Sequence[str]
) -> DataFrame:
    """Compute the conversion rate and mean time from a user's first ``start_type`` event to each follow-up type."""
    start_times = (
        events.where(col("event_type") == start_type)
        .groupBy("user_id")
        .agg(F.min("event_at").alias("start"))
    )
    follow_up_events = events.where(col("event_type").isin(*follow_up_types)).select(
        "user_id", "event_type", "event_at"
    )
    seconds_to_convert = (
        lookup_join(follow_up_events, start_times, ["user_id"], "inner")
        .where("event_at >= start")
        .groupBy("user_id")
        .pivot("event_type", list(follow_up_types))
        .agg(F.min(seconds_between("start", "event_at")))
    )
    return (
        melt(
            start_times.join(seconds_to_convert, "user_id", "left"),
            [],
            {name: name for name in follow_up_types},
            "follow_up",
            "wait",
        )
        .groupBy("follow_up")
        .agg(
            count("*").alias("starters"),
            count("wait").alias("converted"),
            expr("count(wait) / count(*) AS conversion"),
            expr("avg(wait) / 3600 AS avg_hours_to_convert"),
        )
    )
