"""Schemas and readers for the raw tables, each stored under its name as a Parquet or CSV file or directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.operators.checks import require_columns
from martwright.runtime import run_in_parallel
from martwright.sources.csv import read_csv
from martwright.sources.files import exists

SCHEMAS = {
    "web_fetches": """
        fetch_id bigint, feed string, subject string, page_key string, url string, fetched_at timestamp_ntz,
        http_status int, body string""",
    "locker_sheets": """
        city string, sheet string, row_no bigint, district string, facility_name string, address string,
        operation_status string, installed_year string, removed_year string, locker_count string,
        y2021 string, y2022 string, y2023 string, y2024 string, y2025 string, y2026_h1 string""",
    "household_rows": "city string, row_no bigint, area_name string, age_group string, households string",
    "district_shapes": "district_code string, district string, geometry_wkt string",
    "app_events": """
        event_id bigint, user_id bigint, event_at timestamp_ntz, received_at timestamp_ntz, event_type string,
        song_id bigint, platform string, plan_type string, channel string, weather string, temp_c double,
        props string""",
    "song_catalog": """
        song_id bigint, song_title string, duration_seconds int, album_id bigint, album_title string,
        release_date date, artist_id bigint, artist_name string""",
    "members": "user_id bigint, username string, user_type string, arm string, gender string, age int",
    "trial_records": """
        user_id bigint, feed string, record_date date, device string, visits int, clicks_monthly int,
        clicks_yearly int, subscription_type string, amount double, payment_status string, unsubscribed_date date,
        inquiry_type string""",
    "shop_orders": """
        order_id bigint, customer_name string, email string, age int, city string, channel string, status string,
        coupon_code string, amount string, signup_date string, order_date string""",
    "card_holders": """
        cust_id string, balance double, balance_frequency double, purchases double, oneoff_purchases double,
        installments_purchases double, cash_advance double, purchases_frequency double,
        oneoff_purchases_frequency double, purchases_installments_frequency double, cash_advance_frequency double,
        cash_advance_trx int, purchases_trx int, credit_limit double, payments double, minimum_payments double,
        prc_full_payment double, tenure int""",
    "emotion_posts": "post_id bigint, split_name string, post_text string, label int",
    "vehicle_months": """
        region_name string, model_name string, sale_year int, sale_month int, units_sold bigint,
        avg_price_eur double, revenue_eur double, bev_share double, premium_share double, gdp_growth double,
        fuel_price_index double""",
    "health_checkups": """
        checkup_id bigint, gender string, age_band int, height_cm int, weight_kg int, waist_cm double,
        sight_left double, sight_right double, systolic int, diastolic int, glucose int, smoking string,
        drinking string""",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the declared columns from ``<name>.parquet``, falling back to ``<name>.csv``. Raises on a missing column."""
    parquet_path = f"{source_dir}/{name}.parquet"
    csv_path = f"{source_dir}/{name}.csv"
    if exists(spark, csv_path) and not exists(spark, parquet_path):
        return read_csv(spark, csv_path, SCHEMAS[name])
    df = spark.read.parquet(parquet_path)
    declared_columns = StructType.fromDDL(SCHEMAS[name]).names
    require_columns(df.columns, declared_columns, name)
    return df.selectExpr(*declared_columns)


def read_tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    """Open several tables concurrently, since each requires a file listing and a footer read."""
    return run_in_parallel(
        spark, (partial(read_table, spark, source_dir, name) for name in names)
    )
