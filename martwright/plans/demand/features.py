"""Hourly demand time series and feature engineering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, to_date, zeroifnull

from martwright.functions.dates import hour_start, is_weekend
from martwright.functions.rules import fill_unknown
from martwright.operators.activity import deduplicate_events
from martwright.operators.cleaning import mode_by_group
from martwright.runtime import checkpoint

DAY_PARTS = ("dawn", "morning", "afternoon", "evening")
SEASONS = ("winter", "spring", "summer", "autumn")
RUSH_HOURS = (7, 8, 9, 17, 18, 19)


def build_hourly_demand(events: DataFrame) -> DataFrame:
    """Return one row per hour from the first event to the last, with its play count and that day's weather."""
    timestamped_events = events.where("event_at IS NOT NULL")
    hour = hour_start("event_at").alias("hour_start")
    observed = checkpoint(
        deduplicate_events(
            timestamped_events,
            hour,
            expr("event_type = 'play' AS is_play"),
            "weather",
            "temp_c",
        )
        .groupBy("hour_start", "weather")
        .agg(
            count("*").alias("events"),
            count_if("is_play").alias("demand"),
            F.max("temp_c").alias("temp_c"),
        )
        .withColumn("day", to_date("hour_start"))
    )
    calendar = (
        observed.selectExpr("min(hour_start) AS first", "max(hour_start) AS last")
        .selectExpr("*", "explode(sequence(date(first), date(last))) AS day")
        .selectExpr("*", "explode(sequence(0, 23)) AS hour_no")
        .withColumn(
            "hour_start",
            expr("cast(day AS TIMESTAMP_NTZ) + make_dt_interval(0, hour_no)"),
        )
        .where("hour_start BETWEEN first AND last")
    )
    return (
        calendar.join(
            observed.groupBy("day").agg(F.max("temp_c").alias("temp_c")), "day", "left"
        )
        .join(
            mode_by_group(observed, "weather", ["day"], weight="events"), "day", "left"
        )
        .join(
            observed.groupBy("hour_start").agg(F.sum("demand").alias("demand")),
            "hour_start",
            "left",
        )
        .select(
            "hour_start",
            zeroifnull("demand").alias("demand"),
            fill_unknown("weather").alias("weather"),
            "temp_c",
        )
    )


def with_features(hourly_demand: DataFrame) -> DataFrame:
    """Add the calendar and temperature features used to predict demand."""
    return hourly_demand.withColumn("is_weekend", is_weekend("hour_start")).selectExpr(
        "hour_start",
        "demand",
        "hour(hour_start) AS hour_no",
        "month(hour_start) AS month_no",
        f"array{DAY_PARTS}[hour_no div 6] AS day_part",
        "is_weekend",
        f"hour_no IN {RUSH_HOURS} AS is_rush_hour",
        "is_rush_hour AND NOT is_weekend AS is_commute",
        f"array{SEASONS}[month_no % 12 div 3] AS season",
        "weather",
        "temp_c",
        "try_cast(floor(temp_c / 5) * 5D AS INT) AS temp_bin",
        "temp_c <= 0 AS is_freezing",
    )
