"""Streaming jobs that compute daily active users and visits from the event log.

Each event is counted exactly once, however often it is redelivered or late it arrives, which rules out a watermark.
The queries are therefore stateless: they deduplicate against a persisted store, reading only each batch's periods.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, expr, lit, sequence, to_date
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.dates import seconds_between
from martwright.functions.rules import fill_unknown
from martwright.operators.paths import (
    VISIT_TIMEOUT,
    merge_partial_visits,
    build_partial_visits,
)
from martwright.operators.reshape import union_all
from martwright.runtime import checkpoint
from martwright.sources.events import filter_attributed_events
from martwright.sources.files import list_file_names, touch
from martwright.streaming.landing import LandingZone
from martwright.streaming.table import ChangeSet, DeduplicationStore, UpsertTable

_DAILY_KEY = ["activity_date", "platform"]
_COUNT_AGGREGATIONS = {"event_count": F.sum, "plays": F.sum}


def start_activity_stream(
    spark: SparkSession, landing: LandingZone, output_dir: str, unit: str = "day"
) -> StreamingQuery:
    """Start a stream that maintains event, play and exact active user counts per day and platform.

    Counts are updated incrementally. A second deduplication store tracks the users seen per day and platform, so each
    batch adds only its new events and new users to the stored counts.
    """
    table = _build_activity_table(spark, output_dir, unit)
    schema = "activity_date date, platform string, user_id bigint"
    user_dedup_store = DeduplicationStore(
        spark, f"{table.path}_users", schema, table.time, unit
    )

    def build_count_changes(events: DataFrame, batch_id: int) -> ChangeSet:
        new_events = (
            _build_event_dedup_store(table)
            .admit(batch_id, events)
            .withColumn("activity_date", to_date("event_at"))
        )
        new_users = user_dedup_store.admit(
            batch_id, new_events.select(*_DAILY_KEY, "user_id")
        )
        stored_counts = table.read(table.periods_of(new_events).__contains__)
        increments = new_events.selectExpr(
            *_DAILY_KEY, "1L AS event_count", "plays"
        ), new_users.selectExpr(*_DAILY_KEY, "1L AS dau")
        sum_exprs = (F.sum(name).alias(name) for name in (*_COUNT_AGGREGATIONS, "dau"))
        totals = checkpoint(
            union_all([stored_counts, *increments]).groupBy(*_DAILY_KEY).agg(*sum_exprs)
        )
        return ChangeSet(removed=totals.select(*_DAILY_KEY), added=totals)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        table.apply(batch_id, lambda: build_count_changes(events, batch_id))

    return landing.start(
        _read_event_stream(spark, landing), process_batch, f"{table.path}_progress"
    )


def read_activity(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the daily activity table, with one row per day and platform."""
    return _build_activity_table(spark, output_dir).read()


def start_visits_stream(
    spark: SparkSession,
    landing: LandingZone,
    output_dir: str,
    unit: str = "day",
    user_buckets: int = 4,
) -> StreamingQuery:
    """Start a stream that sessionizes events into visits per user, including visits that are still open.

    A late event may extend a visit or merge two. Partitioning by end period and user bucket keeps such rewrites small.
    """
    table = _build_visit_table(spark, output_dir, unit, user_buckets)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        table.apply(
            batch_id,
            lambda: _merge_visits(
                _build_event_dedup_store(table).admit(batch_id, events), table
            ),
        )

    return landing.start(
        _read_event_stream(spark, landing), process_batch, f"{table.path}_progress"
    )


def read_visits(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the visits table, with one row per user and visit."""
    return _build_visit_table(spark, output_dir).read()


def _read_event_stream(spark: SparkSession, landing: LandingZone) -> DataFrame:
    plays = expr("bigint(event_type <=> 'play') AS plays")
    events = filter_attributed_events(landing.read(spark, "app_events"))
    return events.select(
        "event_id",
        "user_id",
        "event_at",
        fill_unknown("platform").alias("platform"),
        plays,
    )


def _build_event_dedup_store(table: UpsertTable) -> DeduplicationStore:
    schema = "event_id bigint, user_id bigint, event_at timestamp_ntz, platform string, plays bigint"
    return DeduplicationStore(
        table.spark, f"{table.path}_events", schema, "event_at", table.unit
    )


def _merge_visits(new_events: DataFrame, table: UpsertTable) -> ChangeSet:
    """Build the change set that merges each user's new events with the stored visits within the visit timeout."""
    window_start = F.min("event_at") - lit(VISIT_TIMEOUT)
    window_end = F.max("event_at") + lit(VISIT_TIMEOUT)
    merge_windows = new_events.groupBy("user_id", to_date("event_at")).agg(
        window_start.alias("since"), window_end.alias("until")
    )
    max_visit_hours = _read_max_visit_hours(table)
    candidate_visits = table.read_partitions(
        _find_candidate_partitions(new_events, table, max_visit_hours)
    ).drop("period", "bucket")
    overlaps_window = expr(
        "user_id = visitor AND visit_end >= since AND visit_start <= until"
    )
    affected_visits = checkpoint(
        candidate_visits.join(
            merge_windows.withColumnRenamed("user_id", "visitor"),
            overlaps_window,
            "left_semi",
        )
    )
    partial_visits = build_partial_visits(
        new_events.withColumn("event_count", lit(1)), _COUNT_AGGREGATIONS
    )
    merged_visits = checkpoint(
        merge_partial_visits(
            affected_visits.unionByName(partial_visits), _COUNT_AGGREGATIONS
        )
    )
    touch(
        table.spark,
        f"{table.path}_longest/{max(max_visit_hours, _compute_max_visit_hours(merged_visits))}",
    )
    return ChangeSet(
        removed=affected_visits.select("user_id", "visit_end"), added=merged_visits
    )


def _find_candidate_partitions(
    new_events: DataFrame, table: UpsertTable, max_visit_hours: int
) -> set[tuple[date, int]]:
    """Return the ``(period, bucket)`` partitions that may hold a visit that a new event merges into.

    Such a visit ends at most one timeout before the event, and at most one timeout plus its own duration after it.
    """
    visit_end_bounds = col("event_at") - lit(VISIT_TIMEOUT), col("event_at") + lit(
        VISIT_TIMEOUT + timedelta(hours=max_visit_hours)
    )
    days = explode(sequence(*map(to_date, visit_end_bounds))).alias(table.time)
    return set(
        map(
            tuple,
            new_events.select(days, table.bucket)
            .select(table.period, "bucket")
            .distinct()
            .collect(),
        )
    )


def _read_max_visit_hours(table: UpsertTable) -> int:
    """Return an upper bound on the duration of stored visits, in hours.

    The bound is recorded as the name of a marker file, which is written before any longer visit is stored.
    """
    marker_names = list_file_names(table.spark, f"{table.path}_longest")
    return (
        max(map(int, marker_names))
        if marker_names
        else _compute_max_visit_hours(table.read())
    )


def _compute_max_visit_hours(visits: DataFrame) -> int:
    return (
        visits.agg(
            ceil(F.max(seconds_between("visit_start", "visit_end")) / 3600)
        ).first()[0]
        or 0
    )


def _build_activity_table(
    spark: SparkSession, output_dir: str, unit: str = "day"
) -> UpsertTable:
    schema = "activity_date date, platform string, event_count bigint, plays bigint, dau bigint"
    return UpsertTable(
        spark, f"{output_dir}/daily_activity", schema, "activity_date", unit
    )


def _build_visit_table(
    spark: SparkSession, output_dir: str, unit: str = "day", user_buckets: int = 1
) -> UpsertTable:
    schema = "user_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz, event_count bigint, plays bigint"
    return UpsertTable(
        spark,
        f"{output_dir}/visits",
        schema,
        "visit_end",
        unit,
        "user_id",
        user_buckets,
    )
