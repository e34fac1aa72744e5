"""Product analytics jobs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from martwright.operators import activity, paths
from martwright.operators.sampling import SEED, sample_per_group
from martwright.plans.product import metrics
from martwright.sources.events import read_attributed_events
from martwright.sources.tables import read_table

ONBOARDING_STEPS = ("sign_up", "main_screen", "play", "favorite")
ONBOARDING_WINDOW = timedelta(hours=24)
FOLLOW_UP_ACTIONS = ("favorite", "follow_playlist", "purchase", "invite")


def active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute daily and monthly active users and stickiness, overall and by platform, plan and channel."""
    return activity.active_users(
        read_attributed_events(spark, source_dir), ["platform", "plan_type", "channel"]
    )


def active_users_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate daily, trailing 7-day and trailing 30-day active users when exact counts are too expensive."""
    return activity.trailing_active_users(
        read_attributed_events(spark, source_dir), {"dau": 1, "wau": 7, "mau": 30}
    )


def event_stratified_sample(
    spark: SparkSession, source_dir: str, size: int = 5000, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible stratified sample of ``size`` events per type, so that rare types are represented.

    Duplicates do not increase an event's selection probability. ``type_events`` is the total number of events of
    each type, for reweighting the sample.
    """
    events = read_table(spark, source_dir, "app_events").select(
        "event_type", "event_id", "user_id", "event_at"
    )
    sampled = sample_per_group(
        events, ["event_type"], "event_id", size, seed, "type_events"
    )
    return sampled.select(
        "event_type", "draw_no", "event_id", "user_id", "event_at", "type_events"
    )


def event_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare event types by adoption and usage frequency among active users."""
    return activity.monthly_engagement(read_attributed_events(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build weekly retention triangles for sign-up cohorts, based on any event and on play events."""
    return_conditions = {"any": lit(True), "play": expr("event_type = 'play'")}
    return activity.weekly_retention(
        read_attributed_events(spark, source_dir), "sign_up", return_conditions
    )


def user_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each month's users as new, current, resurrected or dormant."""
    return activity.monthly_lifecycle(read_attributed_events(spark, source_dir))


def onboarding_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure ordered funnel conversion from sign-up to first favourite, overall and by channel and platform."""
    events = read_attributed_events(spark, source_dir)
    return paths.compute_funnel(
        events, ONBOARDING_STEPS, ONBOARDING_WINDOW, ["channel", "platform"]
    )


def first_play_follow_ups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare conversion to each follow-up action after a user's first play, to identify retention drivers."""
    return metrics.compute_follow_up_conversion(
        read_attributed_events(spark, source_dir), "play", FOLLOW_UP_ACTIONS
    )


def signup_journeys(spark: SparkSession, source_dir: str, depth: int = 4) -> DataFrame:
    """Rank the paths that users take right after signing up."""
    return paths.rank_journeys(
        read_attributed_events(spark, source_dir), "sign_up", depth
    )


def growth_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report acquisition, activation, retention, revenue and referral per acquisition channel."""
    return metrics.compute_growth_by_channel(read_attributed_events(spark, source_dir))


def placement_ctr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute click-through rates by screen area, position, badge and discount, including anonymous events."""
    return metrics.compute_click_through_rates(
        read_table(spark, source_dir, "app_events")
    )


def visit_depth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessionize each user's events and report visit frequency, dwell time and scroll depth."""
    return metrics.compute_visit_metrics(read_attributed_events(spark, source_dir))
