"""Event sequence analysis: funnels, user journeys and sessionization.

Events have ``event_id``, ``user_id``, ``event_at`` and ``event_type`` columns, and are ordered by time, then id. No
operator here sorts or collects all the events of a single user.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    lit,
    posexplode,
)

from martwright.functions.dates import seconds_between
from martwright.operators.activity import explode_segments, deduplicate_events
from martwright.operators.joins import lookup_join
from martwright.operators.ordered import first_per_key, add_running_totals, top_k
from martwright.operators.reshape import union_all
from martwright.runtime import checkpoint

EVENT_ORDER = ["event_at", "event_id"]
VISIT_TIMEOUT = timedelta(minutes=30)

Aggregators = Mapping[str, Callable[[str], Column]]

_IS_LATER_EVENT = (
    "event_at > reached_at OR event_at = reached_at AND event_id > reached_id"
)


def get_first_events(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each user's first event as ``reached_at`` and ``reached_id``, along with its ``extra_columns``."""
    first_events = first_per_key(
        events.select("user_id", *EVENT_ORDER, *extra_columns), ["user_id"], EVENT_ORDER
    )
    return first_events.withColumnsRenamed(
        {"event_at": "reached_at", "event_id": "reached_id"}
    )


def compute_funnel(
    events: DataFrame,
    steps: Sequence[str],
    conversion_window: timedelta,
    dimensions: Sequence[str] = (),
) -> DataFrame:
    """Count the users who reach each funnel step in order, overall and by the segment of their first step.

    Step 1 is a user's first event of that type. Each later step is the first event of its type after the previous step
    and at most ``conversion_window`` after step 1. Each step reads only its own events, for users still in the funnel.
    """

    def get_step_events(step: str) -> DataFrame:
        return events.where(col("event_type") == step)

    entry_events = get_first_events(get_step_events(steps[0]), *dimensions).withColumn(
        "deadline", col("reached_at") + lit(conversion_window)
    )
    users_by_step = [entry_events]
    for step in steps[1:]:
        users_by_step[-1] = checkpoint(users_by_step[-1])
        candidates = lookup_join(
            get_step_events(step).select("user_id", *EVENT_ORDER),
            users_by_step[-1],
            ["user_id"],
            "inner",
        )
        events_in_window = candidates.where(
            f"({_IS_LATER_EVENT}) AND event_at <= deadline"
        )
        users_by_step.append(
            get_first_events(events_in_window, *dimensions, "deadline")
        )

    user_steps = union_all(
        users.withColumn("step_no", lit(step_no))
        for step_no, users in enumerate(users_by_step, 1)
    )
    step_counts = array(
        *(count_if(col("step_no") == step_no) for step_no in range(1, len(steps) + 1))
    )
    return (
        explode_segments(user_steps, ["step_no"], dimensions)
        .groupBy("dimension", "segment")
        .agg(step_counts.alias("counts"))
        .select("*", posexplode(lit(list(steps))).alias("step", "step_name"))
        .selectExpr(
            "dimension",
            "segment",
            "step + 1 AS step_no",
            "step_name",
            "counts[step] AS users",
            "counts[step] / counts[0] AS conversion",
            "1 - try_divide(counts[step], get(counts, step - 1)) AS drop_off",
        )
    )


def rank_journeys(events: DataFrame, start_type: str, depth: int) -> DataFrame:
    """Rank journeys by user count. A journey is a user's first ``start_type`` event and up to ``depth`` next events."""
    start_events = get_first_events(events.where(col("event_type") == start_type))
    candidates = lookup_join(
        events.select("user_id", "event_type", *EVENT_ORDER),
        start_events,
        ["user_id"],
        "inner",
    )
    journey_events = deduplicate_events(
        candidates.where(f"{_IS_LATER_EVENT} OR event_id = reached_id"),
        "user_id",
        "event_type",
        "event_at",
    )
    journey_counts = (
        top_k(journey_events, ["user_id"], EVENT_ORDER, depth + 1, "step")
        .groupBy("user_id")
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(step, event_type))).event_type, ' > ') AS journey"
            )
        )
        .groupBy("journey")
        .agg(count("*").alias("users"), lit(1).alias("paths"))
    )
    return add_running_totals(
        journey_counts, [], [desc("users"), "journey"], ["users", "paths"]
    ).selectExpr(
        "journey",
        "users",
        "users / users_total AS user_share",
        "paths_running AS journey_rank",
    )


def build_partial_visits(
    events: DataFrame, aggregators: Aggregators, timeout: timedelta = VISIT_TIMEOUT
) -> DataFrame:
    """Pre-aggregate each user's events in tumbling windows of length ``timeout``, too short to span two visits.

    ``aggregators`` maps each measure column to the aggregate function that merges it, such as ``F.sum``. Each user has
    at most one row per window regardless of event count, and most of the aggregation happens before the shuffle.
    """
    elapsed_seconds = seconds_between(expr("TIMESTAMP_NTZ '0001-01-01'"), "event_at")
    return (
        events.groupBy(
            "user_id",
            floor(elapsed_seconds / int(timeout.total_seconds())).alias("_slot"),
        )
        .agg(
            F.min("event_at").alias("visit_start"),
            F.max("event_at").alias("visit_end"),
            *_combined(aggregators),
        )
        .drop("_slot")
    )


def merge_partial_visits(
    partial_visits: DataFrame,
    aggregators: Aggregators,
    timeout: timedelta = VISIT_TIMEOUT,
) -> DataFrame:
    """Merge each user's partial visits, which may overlap. Inactivity longer than ``timeout`` starts a new visit."""
    user_window = Window.partitionBy("user_id").orderBy("visit_start", "visit_end")
    max_previous_end = F.max("visit_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_visits.withColumn(
            "_opens", col("visit_start") > max_previous_end + lit(timeout)
        )
        .withColumn("_visit", count_if("_opens").over(user_window))
        .groupBy("user_id", "_visit")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            *_combined(aggregators),
        )
        .drop("_visit")
    )


def sessionize(
    events: DataFrame, aggregators: Aggregators, timeout: timedelta = VISIT_TIMEOUT
) -> DataFrame:
    """Return one row per user and visit, with ``visit_start``, ``visit_end`` and the aggregated measures."""
    return merge_partial_visits(
        build_partial_visits(events, aggregators, timeout), aggregators, timeout
    )


def _combined(aggregators: Aggregators) -> list[Column]:
    return [
        agg_func(measure).alias(measure) for measure, agg_func in aggregators.items()
    ]
