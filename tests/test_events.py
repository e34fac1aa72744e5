"""Test event analytics edge cases: tied timestamps, session timeouts, conversion windows and empty months."""

from datetime import date, datetime, timedelta

import pandas as pd

from martwright.plans.product import jobs
from martwright.plans.quality.jobs import event_tracking_audit
from martwright.plans.quality.tracking import TrackingPlan
from tests.support import keyed, rows, run_spec_sql, write_source

START = datetime(2024, 1, 31, 23, 40)


def write_event_log(output_dir, *events: tuple) -> str:
    """Write each (event_id, user_id, seconds after START, event_type, props) tuple twice to exercise deduplication."""
    records = [
        {
            "event_id": event_id,
            "user_id": user_id,
            "event_at": START + timedelta(seconds=offset_seconds),
            "received_at": START,
            "event_type": event_type,
            "props": props,
        }
        for event_id, user_id, offset_seconds, event_type, props in events
    ]
    return write_source(output_dir, "app_events", records * 2)


def test_gap_of_exactly_thirty_minutes_does_not_split_session(spark, tmp_path):
    source = write_event_log(
        tmp_path,
        (1, 1, 0, "scroll", '{"scroll_depth":40}'),
        (2, 1, 1800, "scroll", '{"scroll_depth":99'),
        (3, 1, 3600, "play", '{"scroll_depth":80}'),
        (4, 1, 5401, "play", None),
    )
    assert rows(jobs.visit_depth(spark, source)) == [
        (1, 2, 2, 2.0, 1800.0, 3600, 40.0, 40)
    ]


def test_funnel_enforces_step_order_and_conversion_window(spark, tmp_path):
    def make_funnel_events(user_id: int, *offsets: int) -> list[tuple]:
        return [
            (10 * user_id + i, user_id, offset, event_type, None)
            for i, (offset, event_type) in enumerate(
                zip(offsets, jobs.ONBOARDING_STEPS)
            )
        ]

    at_window_end = make_funnel_events(1, 0, 0, 0, 86400)
    after_window = make_funnel_events(2, 0, 1, 2, 86401)
    out_of_order = make_funnel_events(3, 0, 9, 5, 20)
    tied_with_lower_id = [(41, 4, 0, "sign_up", None), (40, 4, 0, "main_screen", None)]
    source = write_event_log(
        tmp_path, *at_window_end, *after_window, *out_of_order, *tied_with_lower_id
    )
    overall = jobs.onboarding_funnel(spark, source).where("dimension = 'all'")
    assert rows(overall, "step_no", "users") == [(1, 4), (2, 3), (3, 2), (4, 1)]
    assert (
        keyed(jobs.signup_journeys(spark, source), "journey_rank")[2].journey
        == "sign_up"
    )


def test_growth_metrics_count_only_activity_after_sign_up(spark, tmp_path):
    source = write_event_log(
        tmp_path,
        (1, 1, -9, "landing", '{"cost":30}'),
        (2, 1, -5, "purchase", '{"amount":99}'),
        (3, 1, 0, "sign_up", None),
        (4, 1, 0, "purchase", '{"amount":7}'),
        (5, 1, 86400, "play", None),
        (6, 1, 86900, "play", None),
        (7, 2, -1, "play", None),
        (8, 2, 0, "sign_up", None),
        (9, 2, 86401, "play", None),
        (10, 3, 0, "landing", '{"cost":10}'),
        (11, 3, 5, "invite", None),
    )
    assert rows(jobs.growth_metrics(spark, source)) == [
        ("unknown", 3, 2, 2 / 3, 20.0, 0.5, 1.0, 0.5, 0.0, 7.0)
    ]


def test_lifecycle_includes_empty_months(spark, tmp_path):
    source = write_event_log(
        tmp_path,
        (1, 1, 0, "play", None),
        (2, 1, 3600, "play", None),
        (3, 1, 70 * 86400, "play", None),
    )
    assert rows(jobs.user_lifecycle(spark, source)) == [
        (date(2024, 1, 1), 1, 0, 0, 0),
        (date(2024, 2, 1), 0, 1, 0, 0),
        (date(2024, 3, 1), 0, 0, 0, 1),
        (date(2024, 4, 1), 0, 0, 1, 0),
    ]


def test_activity_engagement_retention_and_follow_ups_match_hand_computed_values(
    spark, tmp_path
):
    seconds_per_day = 86400
    source = write_event_log(
        tmp_path,
        (1, 1, 0, "sign_up", None),
        (2, 1, 0, "play", None),
        (3, 1, 14 * seconds_per_day, "favorite", None),
        (4, 2, seconds_per_day, "sign_up", None),
        (5, 2, seconds_per_day + 1, "play", None),
        (6, 2, seconds_per_day + 1, "play", None),
        (7, 2, 2 * seconds_per_day, "play", None),
        (8, None, 30 * seconds_per_day, "play", None),
    )
    active_users = jobs.active_users(spark, source).where(
        "dimension = 'platform' AND segment = 'unknown'"
    )
    assert sorted(rows(active_users, "activity_date", "dau", "mau", "stickiness")) == [
        (date(2024, 1, 31), 1, 1, 1),
        *((date(2024, 2, day), 1, 2, 0.5) for day in (1, 2, 14)),
    ]
    assert rows(jobs.event_engagement(spark, source).where("event_type = 'play'")) == [
        (date(2024, 1, 1), "play", 1, 1, 1, 1, 1),
        (date(2024, 2, 1), "play", 3, 1, 0.5, 3, 2),
    ]
    assert rows(jobs.cohort_retention(spark, source)) == [
        (date(2024, 1, 29), activity_type, offset, 2, users, users / 2)
        for activity_type, retained_counts in {
            "any": (1, 0, 1),
            "play": (1, 0, 0),
        }.items()
        for offset, users in enumerate(retained_counts)
    ]
    follow_ups = keyed(jobs.first_play_follow_ups(spark, source), "follow_up")
    assert (follow_ups["favorite"][1:], follow_ups["invite"][1:]) == (
        (2, 1, 0.5, 14 * 24),
        (2, 0, 0, None),
    )


def test_malformed_props_map_to_unknown_placement_and_are_audited(spark, tmp_path):
    # The malformed properties are synthetic test data.
    impression_props = [
        '{"area":"top","index":0}',
        '{"area":"top","index":null}',
        '{"area":"top"},"x":1',
        "",
        "[]",
        None,
    ]
    click_props = ['{"area":"top","index":[]}', '{"area":""}']
    event_types = ["impression"] * len(impression_props) + ["click"] * len(click_props)
    source = write_event_log(
        tmp_path,
        *(
            (i, None, 0, *event)
            for i, event in enumerate(zip(event_types, impression_props + click_props))
        )
    )
    ctr_by_area = (
        jobs.placement_ctr(spark, source).where("attribute = 'area'").drop("attribute")
    )
    assert rows(ctr_by_area) == [
        ("", 0, 1, None),
        ("top", 2, 1, 0.5),
        ("unknown", 4, 0, 0),
    ]
    plan = TrackingPlan(
        always=[],
        columns={"click": ["user_id"]},
        props=dict.fromkeys(event_types, ["area", "index"]),
    )
    assert rows(event_tracking_audit(spark, source, plan).drop("received_date")) == [
        ("click", "area", 2, 1, 0, 0.5),
        ("click", "index", 2, 1, 0, 0.5),
        ("click", "user_id", 2, 2, 0, 0),
        ("impression", "area", 6, 1, 3, 2 / 6),
        ("impression", "index", 6, 2, 3, 1 / 6),
    ]


def test_approximate_active_users_are_within_tolerance(spark, rough_tables):
    events = run_spec_sql(rough_tables, "attributed_events")
    event_dates = events.event_at.dt.normalize()
    result = jobs.active_users_approx(spark, rough_tables).collect()
    assert len(result) == event_dates.nunique()
    for row in result:
        age_days = (pd.Timestamp(row.activity_date) - event_dates).dt.days
        assert row.event_count == (age_days == 0).sum()
        for estimate, window_days in ((row.dau, 1), (row.wau, 7), (row.mau, 30)):
            exact = events.user_id[age_days.between(0, window_days - 1)].nunique()
            assert abs(estimate - exact) <= max(0.05 * exact, 2)
