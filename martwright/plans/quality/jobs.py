"""Data quality jobs for the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.datatests import (
    TableTests,
    accepted_values,
    find_violations,
    derived_from,
    in_range,
    not_null,
    summarize_test_results,
)
from martwright.operators.profiling import profile_columns
from martwright.operators.reconcile import symmetric_difference
from martwright.operators.reshape import union_tagged
from martwright.plans.films import charts
from martwright.plans.quality.tracking import (
    APP_TRACKING_PLAN,
    TrackingPlan,
    audit_tracking,
)
from martwright.sources.fetches import (
    audit_requests,
    get_current_fetches,
    get_earliest_good_fetches,
)
from martwright.sources.tables import read_table, read_tables
from martwright.sources.warehouse import Warehouse

PROFILED_TABLES = ("card_holders", "shop_orders", "vehicle_months", "app_events")
AMOUNT_TOLERANCE = 0.005


def fetch_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the failures, current fetch and number of rows received for each collected request."""
    return audit_requests(read_table(spark, source_dir, "web_fetches"))


def chart_revision_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the chart rows that differ between the earliest successful fetches and the current fetches."""
    fetches = read_table(spark, source_dir, "web_fetches")
    compare_cols = [
        "market",
        "chart_date",
        "movie_code",
        "chart_rank",
        "audience",
        "sales_amount",
        "shows",
    ]
    versions = {
        "first": get_earliest_good_fetches(fetches, charts.CHART_FEED),
        "current": get_current_fetches(fetches, charts.CHART_FEED),
    }
    return symmetric_difference(
        {
            version: charts.parse_chart_rows(df).select(*compare_cols)
            for version, df in versions.items()
        }
    )


def event_tracking_audit(
    spark: SparkSession, source_dir: str, plan: TrackingPlan = APP_TRACKING_PLAN
) -> DataFrame:
    """Validate the event log against its tracking plan, reporting missing or unparseable required attributes by day."""
    return audit_tracking(read_table(spark, source_dir, "app_events"), plan)


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each column of the analysis tables: data type and null, blank, distinct and zero counts."""
    profiles = map(profile_columns, read_tables(spark, source_dir, *PROFILED_TABLES))
    return union_tagged(dict(zip(PROFILED_TABLES, profiles, strict=True)), "table_name")


def source_contract_tests(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the data tests on the analysis tables, write the failing rows and return a summary of the results."""
    members, trial_records, vehicle_months, card_holders = read_tables(
        spark, source_dir, "members", "trial_records", "vehicle_months", "card_holders"
    )
    purchases_total_check = derived_from(
        "purchases", "oneoff_purchases + installments_purchases", AMOUNT_TOLERANCE
    )
    suites = [
        TableTests(
            "members",
            members,
            unique={"member_id_unique": ["user_id"]},
            expect={
                "member_gender_not_null": not_null("gender"),
                "member_arm_accepted": accepted_values("arm", ["A", "B"]),
                "member_age_range": in_range("age", 1, 100),
            },
        ),
        TableTests(
            "trial_records",
            trial_records,
            unique={"trial_row_unique": trial_records.columns},
            expect={"trial_date_not_null": not_null("record_date")},
        ),
        TableTests(
            "vehicle_months",
            vehicle_months,
            unique={
                "vehicle_grain_unique": [
                    "region_name",
                    "model_name",
                    "sale_year",
                    "sale_month",
                ]
            },
            expect={
                "vehicle_units_not_null": not_null("units_sold"),
                "vehicle_revenue_derived": derived_from(
                    "revenue_eur", "units_sold * avg_price_eur", AMOUNT_TOLERANCE
                ),
            },
        ),
        TableTests(
            "card_holders",
            card_holders,
            expect={"card_purchases_derived": purchases_total_check},
        ),
    ]
    return summarize_test_results(
        suites,
        Warehouse(spark, output_dir).write(
            "source_violations", find_violations(suites)
        ),
    )
