"""Test daily and segment A/B metrics against hand-computed values on synthetic data with duplicates and nulls."""

from datetime import date

import pytest

from martwright.plans.experiments import jobs
from tests.support import assert_same_rows, rows, write_source


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    def make_record(user_id: int, day: int | None, feed: str, **fields) -> dict:
        return {
            "user_id": user_id,
            "record_date": day and date(2026, 1, day),
            "feed": feed,
        } | fields

    source_dir = tmp_path_factory.mktemp("experiment")
    members = [(1, "A", 19), (2, "A", 999), (3, "B", 60), (4, None, 30)]
    write_source(
        source_dir,
        "members",
        (dict(zip(("user_id", "arm", "age"), member)) for member in members),
    )
    records = [
        make_record(1, 20, "activity", device="pc", visits=8, clicks_yearly=1),
        make_record(1, 20, "activity", device="phone", visits=2, clicks_monthly=2),
        make_record(1, 21, "activity", device="pc", visits=2, clicks_yearly=1),
        make_record(2, 21, "activity", device="pc"),
        make_record(3, 21, "activity", visits=1, clicks_monthly=1),
        make_record(3, 22, "activity", visits=0),
        make_record(3, None, "activity", visits=5),
        make_record(4, 20, "activity", visits=9),
        make_record(2, 20, "subscription", subscription_type="yearly"),
        make_record(2, 28, "inquiry", inquiry_type="refund"),
        make_record(1, 28, "inquiry", inquiry_type="refund"),
    ]
    return write_source(source_dir, "trial_records", records * 2)


def test_daily_rates_include_subscribers_without_same_day_activity(spark, source):
    assert rows(jobs.ab_daily_rates(spark, source)) == [
        (date(2026, 1, 20), "A", 1, 10, 0.3, 0.1, 0.2, 1, 1, 0),
        (date(2026, 1, 21), "A", 2, 2, 0.5, 0.5, 0, 0, 0, 0),
        (date(2026, 1, 21), "B", 1, 1, 1, 0, 1, 0, 0, 0),
        (date(2026, 1, 22), "B", 1, 0, None, None, None, 0, 0, 0),
    ]


def test_weekly_rate_is_unweighted_mean_of_daily_rates(spark, source):
    click_rates = (
        jobs.ab_novelty_check(spark, source)
        .where("metric = 'click_rate'")
        .drop("metric")
    )
    assert_same_rows(rows(click_rates), [(1, 0.4, 1.0, 0.6), (2, None, None, None)])


def test_segment_metrics_count_users_once_per_device_and_exclude_unknown_segments(
    spark, source
):
    assert rows(jobs.ab_segment_metrics(spark, source)) == [
        ("age", "10s", "A", 1, 0, 0, 0, 0, None),
        ("age", "60s+", "B", 1, 0, 0, 0, 0, None),
        ("device", "pc", "A", 2, 1, 0, 0.5, 0.5, 1),
        ("device", "phone", "A", 1, 0, 0, 0, 0, None),
    ]
