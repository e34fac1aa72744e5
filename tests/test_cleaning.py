"""Test cleaning, imputation and risk counting on edge-case rows. All customer data is synthetic."""

from datetime import date

from martwright.plans.members.jobs import (
    health_checkups_clean,
    health_risk_profile,
    member_grouped_imputation,
)
from martwright.plans.retail import jobs
from tests.support import read_published_table, rows, write_source


def write_orders(source_dir, *records: dict) -> str:
    """Write orders with sequential IDs, including the first one three times to exercise deduplication."""
    orders = [
        {"order_id": order_id} | record for order_id, record in enumerate(records)
    ]
    return write_source(source_dir, "shop_orders", orders[:1] * 2 + orders)


def test_imputes_missing_values_with_median_of_deduplicated_orders(spark, tmp_path):
    source_dir = write_orders(
        tmp_path,
        {
            "customer_name": "\tÉVA  de LA ",
            "email": "e@a.example@b",
            "age": 20,
            "amount": "$1,000.99",
        },
        {
            "customer_name": "bo",
            "email": "no-sign",
            "age": 31,
            "amount": " -2.5",
            "signup_date": "2024/2/30",
        },
        {"amount": "nan", "signup_date": "2024/3/7", "order_date": "2024-03-10"},
    )
    cleaned_df = jobs.shop_orders_clean(spark, source_dir)
    assert rows(
        cleaned_df,
        "order_id",
        "first_name",
        "last_name",
        "email_domain",
        "email_id_len",
        "age",
        "amount",
    ) == [
        (0, "Éva", "", "a.example", 1, 20.0, 1000),
        (1, "Bo", None, None, 7, 31.0, -2),
        (2, None, None, "N/A", 0, 25.5, 499),
    ]
    valid_signup_df = cleaned_df.where("signup_date IS NOT NULL")
    assert rows(
        valid_signup_df, "signup_date", "order_yearmonth", "order_dayofweek"
    ) == [(date(2024, 3, 7), "202403", 6)]


def test_prior_loss_risk_requires_customer_name_and_strictly_earlier_date(
    spark, tmp_path
):
    def make_order(name: str | None, day: int, status: str) -> dict:
        defaults = {"coupon_code": "C", "amount": "10"}
        return defaults | {
            "customer_name": name,
            "order_date": f"2024-01-0{day}",
            "status": status,
        }

    history = [(1, "refunded"), (1, "completed"), (2, "completed")]
    source_dir = write_orders(
        tmp_path,
        *(make_order(name, *entry) for name in ("ann", None) for entry in history),
    )
    risk_levels_df = jobs.order_risk_stacking(spark, source_dir)
    assert rows(
        risk_levels_df, "risk_count", "order_count", "lost_count", "expected_loss"
    ) == [(0, 5, 2, 20.0), (1, 1, 0, 0.0)]


def test_withheld_age_sentinel_is_preserved_and_excluded_from_medians(spark, tmp_path):
    people = [("f", 20), ("f", 25), (None, None), ("m", 999), ("m", None), ("x", 60)]
    records = [
        {"user_id": user_id, "gender": gender, "age": age}
        for user_id, (gender, age) in enumerate(people)
    ]
    imputed_df = member_grouped_imputation(
        spark, write_source(tmp_path, "members", records)
    )
    assert rows(imputed_df.where("user_id BETWEEN 2 AND 4")) == [
        (2, "f", None, 22.5, True, True),
        (3, "m", None, 999.0, False, False),
        (4, "m", None, 25.0, False, True),
    ]


def test_spend_points_apply_floor_bonus_and_cap(spark, tmp_path):
    monthly_spend = enumerate([5999, 6100, 8999, 9000, 9600, 50_000, -50], 1)
    customer = {"customer_name": "ann", "status": "completed"}
    source_dir = write_orders(
        tmp_path,
        *(
            customer | {"order_date": f"2024-0{month}-01", "amount": str(amount)}
            for month, amount in monthly_spend
        ),
    )
    adjusted_points = [60, 61, 89, 95, 100, 100, *[60] * 6]
    expected = (
        "Ann",
        [59, 61, 89, 90, 96, 500, -1, *[0] * 5],
        adjusted_points,
        sum(adjusted_points),
    )
    assert rows(jobs.shop_spend_points(spark, source_dir)) == [expected]


def test_imputes_invalid_readings_and_keeps_outliers(spark, tmp_path):
    people = [
        ("f", 90, 9.9),
        ("f", 100, 1.0),
        ("m", 102, 0.5),
        ("m", 104, 9.9),
        ("x", 700, None),
        (None, 999, None),
    ]
    columns = "gender", "glucose", "sight_left"
    records = [
        dict(zip(columns, person), checkup_id=checkup_id)
        for checkup_id, person in enumerate(people)
    ]
    source_dir = write_source(tmp_path, "health_checkups", records + records[2:])
    cleaned_df = health_checkups_clean(spark, source_dir, str(tmp_path / "out")).where(
        "checkup_id > 2"
    )
    expected = [("f", 95, 0.75, 1, 0), ("m", 104, 9.9, 0, 0), ("x", 700, 0.75, 0, 1)]
    assert rows(cleaned_df, *columns, "blanked_count", "extreme_count") == expected
    report_df = read_published_table(spark, tmp_path / "out", "checkup_outliers")
    assert rows(report_df.where("impossible + extreme > 0")) == [("glucose", 1, 2)]
    profile_df = health_risk_profile(spark, source_dir).where(
        "factor_level = 'f|unknown'"
    )
    assert rows(profile_df) == [
        ("gender_age", "f|unknown", 3, None, None, None, 95, None, 2 / 3, 1 / 3, 0)
    ]
