"""User activity metrics: active users, engagement, retention and lifecycle.

Events have ``event_id``, ``user_id``, ``event_at`` and ``event_type`` columns. To limit skew from very active accounts,
each operator first aggregates a user's events on the map side to one row per calendar period.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    lag,
    lit,
    to_date,
    when,
    zeroifnull,
)

from martwright.functions import ColumnOrName
from martwright.functions.dates import month_range, month_start, week_start
from martwright.functions.rules import fill_unknown
from martwright.operators.reshape import melt
from martwright.runtime import checkpoint

# 2^13 HyperLogLog registers give a standard error of about 1.2%.
SKETCH_BITS = 13

# Bitmask of the active days in a month, one bit per day.
_ACTIVE_DAYS_BITMASK_SQL = "bit_or(shiftleft(1, day(event_at) - 1))"


def deduplicate_events(events: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``event_id`` and the given columns and drop duplicate events. Only these columns are shuffled."""
    return events.select("event_id", *columns).distinct()


def explode_segments(
    df: DataFrame, id_columns: Sequence[str], dimensions: Sequence[str]
) -> DataFrame:
    """Unpivot each row into one (``dimension``, ``segment``) row per dimension column, plus one for 'all'."""
    segments = {"all": lit("all")} | {name: fill_unknown(name) for name in dimensions}
    return melt(df, id_columns, segments, "dimension", "segment")


def active_users(events: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute exact DAU, calendar-month MAU and stickiness per segment. Duplicate events do not affect the result."""
    group_keys = ["month_start", "dimension", "segment"]
    active_days = events.groupBy(
        month_start("event_at").alias("month_start"), "user_id", *dimensions
    ).agg(expr(f"{_ACTIVE_DAYS_BITMASK_SQL} AS days"))
    daily_counts = ", ".join(f"sum(bit_get(days, {day}))" for day in range(31))
    return (
        explode_segments(active_days, ["month_start", "user_id", "days"], dimensions)
        .groupBy(*group_keys, "user_id")
        .agg(bit_or("days").alias("days"))
        .groupBy(*group_keys)
        .agg(count("*").alias("mau"), expr(f"array({daily_counts}) AS daily"))
        .selectExpr("*", "posexplode(daily) AS (day_index, dau)")
        .where("dau > 0")
        .selectExpr(
            "date_add(month_start, day_index) AS activity_date",
            "dimension",
            "segment",
            "dau",
            "mau",
            "dau / mau AS stickiness",
        )
    )


def trailing_active_users(events: DataFrame, windows: Mapping[str, int]) -> DataFrame:
    """Compute each active day's exact event count and approximate distinct users per ``name: days`` trailing window.

    One HyperLogLog sketch is built per day; the windows merge these fixed-size sketches without rescanning the events.
    """
    daily = (
        deduplicate_events(events, "user_id", to_date("event_at").alias("day"))
        .groupBy("day")
        .agg(
            count("*").alias("event_count"),
            hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        )
    )
    estimates = (
        expr(
            f"hll_sketch_estimate(hll_union_agg(if(age < {days}, users, NULL))) AS {name}"
        )
        for name, days in windows.items()
    )
    return (
        daily.selectExpr(
            "*", f"explode(sequence(0, {max(windows.values()) - 1})) AS age"
        )
        .groupBy(date_add("day", "age").alias("activity_date"))
        .agg(expr("max(if(age = 0, event_count, NULL)) AS event_count"), *estimates)
        .where("event_count IS NOT NULL")
    )


def monthly_engagement(events: DataFrame) -> DataFrame:
    """Compute adoption (share of monthly active users) and usage frequency per month and event type."""
    per_user = (
        deduplicate_events(events, "user_id", "event_at", "event_type")
        .groupBy(month_start("event_at").alias("month_start"), "event_type", "user_id")
        .agg(
            count("*").alias("events"),
            expr(f"bit_count({_ACTIVE_DAYS_BITMASK_SQL}) AS days_used"),
        )
    )
    # A null event type is the rollup over all types, so the same aggregation also yields monthly active users.
    per_type = checkpoint(
        per_user.withColumn("event_type", expr("explode(array(event_type, NULL))"))
        .groupBy("month_start", "event_type")
        .agg(
            F.sum("events").alias("event_count"),
            count_distinct("user_id").alias("users"),
            avg("days_used").alias("avg_days_used"),
        )
    )
    monthly_active = per_type.where("event_type IS NULL").selectExpr(
        "month_start", "users AS active"
    )
    return (
        per_type.where("event_type IS NOT NULL")
        .join(monthly_active, "month_start")
        .selectExpr(
            "month_start",
            "event_type",
            "event_count",
            "users",
            "users / active AS adoption",
            "event_count / users AS frequency",
            "avg_days_used",
        )
    )


def weekly_retention(
    events: DataFrame, start_type: str, return_conditions: Mapping[str, Column]
) -> DataFrame:
    """Build the weekly cohort retention triangle for each named condition in ``return_conditions``.

    A user's cohort is the week of their first ``start_type`` event, and only strictly later events count as returns.
    Weeks with no returning users are zero-filled, up to the week of the latest event.
    """
    user_weeks = events.groupBy("user_id", week_start("event_at").alias("week")).agg(
        F.min(when(col("event_type") == start_type, col("event_at"))).alias("started"),
        *(
            F.max(when(condition, col("event_at"))).alias(f"last_{name}")
            for name, condition in return_conditions.items()
        ),
    )
    cohort_counts = checkpoint(
        user_weeks.withColumn(
            "started", F.min("started").over(Window.partitionBy("user_id"))
        )
        .groupBy(week_start("started").alias("cohort_week"), "week")
        .agg(
            count("*").alias("seen"),
            *(
                expr(f"count_if(last_{name} > started) AS `{name}`")
                for name in return_conditions
            ),
        )
    )
    triangle = (
        cohort_counts.where("week = cohort_week")
        .select(
            "cohort_week",
            col("seen").alias("cohort_size"),
            cohort_counts.agg(F.max("week")).scalar().alias("last_week"),
        )
        .selectExpr(
            "cohort_week",
            "cohort_size",
            "explode(sequence(cohort_week, last_week, INTERVAL 7 DAYS)) AS week",
        )
        .join(cohort_counts, ["cohort_week", "week"], "left")
    )
    retained = {name: zeroifnull(name) for name in return_conditions}
    unpivoted = melt(
        triangle,
        ["cohort_week", "week", "cohort_size"],
        retained,
        "return_event",
        "retained_users",
    )
    return unpivoted.selectExpr(
        "cohort_week",
        "return_event",
        "int(datediff(week, cohort_week) / 7) AS week_offset",
        "cohort_size",
        "retained_users",
        "retained_users / cohort_size AS retention",
    )


def monthly_lifecycle(events: DataFrame) -> DataFrame:
    """Count new, current, resurrected and dormant users for every month from the first event to the last."""
    user_window = Window.partitionBy("user_id").orderBy("month_start")
    active_counts = checkpoint(
        events.select("user_id", month_start("event_at").alias("month_start"))
        .distinct()
        .withColumn("before", lag("month_start").over(user_window))
        .groupBy("month_start")
        .agg(
            expr("count_if(before IS NULL) AS new_users"),
            expr("count_if(add_months(before, 1) = month_start) AS current_users"),
            expr("count_if(add_months(before, 1) < month_start) AS resurrected_users"),
        )
    )
    count_columns = ["new_users", "current_users", "resurrected_users"]
    calendar = active_counts.agg(
        month_range(F.min("month_start"), F.max("month_start")).alias("months")
    )
    previous_month = active_counts.selectExpr(
        "add_months(month_start, 1) AS month_start",
        f"{' + '.join(count_columns)} AS active_before",
    )
    return (
        calendar.select(explode("months").alias("month_start"))
        .join(active_counts, "month_start", "left")
        .join(previous_month, "month_start", "left")
        .fillna(0)
        .selectExpr(
            "month_start",
            *count_columns,
            "active_before - current_users AS dormant_users",
        )
    )
