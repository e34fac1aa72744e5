"""Build, test and publish the locker warehouse."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from martwright.operators.datatests import (
    TableTests,
    accepted_values,
    find_violations,
    in_range,
    not_null,
    summarize_test_results,
)
from martwright.plans.lockers import (
    decisions,
    districts,
    facilities,
    registry,
    sheets,
    trends,
)
from martwright.plans.lockers.models import LockerModels
from martwright.plans.lockers.periods import PERIODS
from martwright.sources.database import Database, write_relation
from martwright.sources.tables import read_tables
from martwright.sources.warehouse import Warehouse, count_rows_and_keys

SOURCE_TABLES = ("web_fetches", "locker_sheets", "household_rows", "district_shapes")


class TableSpec(NamedTuple):
    """A model's published table name, primary key and non-nullable non-key columns."""

    name: str
    key: tuple[str, ...]
    required: tuple[str, ...] = ()


TABLE_SPECS = {
    "locations": TableSpec(
        "staging_locations", ("locker_id",), ("district", "locker_name", "address")
    ),
    "histories": TableSpec(
        "staging_histories", ("locker_stat_id",), ("district", "facility_name")
    ),
    "panel": TableSpec(
        "staging_panel", ("locker_stat_id", "period"), ("period_end", "months_observed")
    ),
    "household_ages": TableSpec(
        "staging_household_ages", ("district", "age_group"), ("households",)
    ),
    "demand": TableSpec("staging_demand", ("district",), ("one_person_total",)),
    "boundaries": TableSpec("staging_boundaries", ("district_code",), ("district",)),
    "master": TableSpec(
        "intermediate_master", ("facility_entity_id",), ("facility_name", "is_current")
    ),
    "period_metrics": TableSpec(
        "intermediate_period_metrics",
        ("locker_stat_id", "period"),
        ("facility_analysis_status",),
    ),
    "demand_supply": TableSpec(
        "mart_demand_supply", ("district",), ("current_facility_count",)
    ),
    "diagnosis": TableSpec(
        "mart_diagnosis", ("district",), ("diagnostic_group_code", "data_confidence")
    ),
    "overall_trend": TableSpec(
        "mart_overall_trend", ("period",), ("avg_monthly_usage",)
    ),
    "district_trends": TableSpec(
        "mart_district_trends", ("district",), ("trend_confidence",)
    ),
    "decisions": TableSpec(
        "mart_decisions",
        ("district",),
        ("final_action_code", "action_tier", "decision_rationale"),
    ),
    "dashboard": TableSpec(
        "mart_dashboard", ("district",), ("final_action_code", "wkt_degrees")
    ),
}


class PublishedModels(LockerModels):
    """Locker models that are materialized by writing them to an open warehouse release and reading them back."""

    def __init__(self, release: Warehouse, source_dir: str):
        super().__init__(release.spark, source_dir)
        self.release = release
        # Open all sources up front so that a missing column fails the build before anything is written.
        self.source = dict(
            zip(
                SOURCE_TABLES,
                read_tables(self.spark, source_dir, *SOURCE_TABLES),
                strict=True,
            )
        ).get

    def keep(
        self, name: str, build: Callable[[], DataFrame], shared: bool = False
    ) -> DataFrame:
        """Write a model, or reuse it if an earlier attempt at this release already staged it."""
        table_name = TABLE_SPECS[name].name
        if self.release.is_staged(table_name):
            return self.release.read(table_name)
        return write_relation(
            self.release,
            table_name,
            build(),
            "view" if table_name.startswith("staging_") else "table",
        )


def build_warehouse(
    warehouse: Warehouse, source_dir: str, database: str, build_id: str | None = None
) -> DataFrame:
    """Build all models, write the data test results and load counts, and return the dashboard table.

    Everything is written in a single release, so the marts never mix data from two builds. The outputs are then
    registered in the catalog under ``database``: the staging layer as views and the rest as tables.
    """
    with warehouse.release(build_id) as release:
        models = PublishedModels(release, source_dir)
        models.prepare("locations", "histories", "demand", "boundaries")
        models.prepare("master", "district_trends")
        models.prepare("dashboard", "panel", "period_metrics", "overall_trend")

        suites = [*build_table_tests(models), build_row_count_tests(models)]
        loaded_tables = {
            spec.name: (getattr(models, model_name), spec.key)
            for model_name, spec in TABLE_SPECS.items()
        }
        reports = {
            "test_violations": find_violations(suites),
            "load_counts": count_rows_and_keys(loaded_tables),
        }
        violations, _ = release.write_all(**reports)
        release.write("test_results", summarize_test_results(suites, violations))
    target_db = Database(warehouse, database)
    target_db.attach([*loaded_tables, *reports, "test_results"])
    return target_db.table(TABLE_SPECS["dashboard"].name)


def build_table_tests(models: LockerModels) -> list[TableTests]:
    """Build the uniqueness, not-null, accepted-value and business rule tests for each table."""
    rules = _build_business_rules()
    return [
        TableTests(
            spec.name,
            getattr(models, model_name),
            expect={
                f"{column}_not_null": not_null(column)
                for column in spec.key + spec.required
            }
            | rules.get(model_name, {}),
            unique={"key_unique": spec.key},
        )
        for model_name, spec in TABLE_SPECS.items()
    ]


def build_row_count_tests(models: LockerModels) -> TableTests:
    """Build row count reconciliation tests to check that no layer drops or duplicates upstream rows."""
    panel_with_district = trends.filter_balanced_panel(models.histories).where(
        "district IS NOT NULL"
    )
    count_checks = {
        "master_keeps_registry": (models.master, "count(locker_id)", models.locations),
        "master_keeps_histories": (
            models.master,
            "count(locker_stat_id)",
            models.histories,
        ),
        "metrics_keep_panel": (models.period_metrics, "count(*)", models.panel),
        "trends_keep_balanced_panel": (
            models.district_trends,
            "nvl(sum(balanced_facility_count), 0)",
            panel_with_district,
        ),
        "dashboard_keeps_districts": (models.dashboard, "count(*)", models.demand),
    }
    count_diffs = models.spark.range(1).select(
        *(
            (
                target.selectExpr(count_expr).scalar()
                - source.selectExpr("count(*)").scalar()
            ).alias(name)
            for name, (target, count_expr, source) in count_checks.items()
        )
    )
    return TableTests(
        "source_counts",
        count_diffs,
        expect={name: col(name) == 0 for name in count_checks},
    )


def _build_business_rules() -> dict[str, dict[str, Column]]:
    def is_rule_outcome(column: str, rules: list[tuple[str, str]]) -> Column:
        return accepted_values(column, (outcome for _, outcome in rules))

    coverage_condition = f"usage_coverage_pct >= {districts.MIN_COVERAGE_PCT} OR diagnostic_group_code = 'DATA_CHECK'"
    return {
        "locations": {
            "latitude_range": in_range("latitude", *registry.LATITUDE_RANGE),
            "longitude_range": in_range("longitude", *registry.LONGITUDE_RANGE),
            "quality_status_accepted": accepted_values(
                "quality_status", ["original", "corrected"]
            ),
        },
        "histories": {
            "status_accepted": accepted_values(
                "operation_status", [sheets.OPERATING, sheets.REMOVED]
            )
        },
        "panel": {
            "period_accepted": accepted_values(
                "period", (period.name for period in PERIODS)
            ),
            "occupancy_range": in_range("occupancy_rate_pct", 0, 100),
        },
        "demand": {"bands_add_up": expr("reconciliation_difference = 0")},
        "boundaries": {"shape_valid": col("is_valid")},
        "master": {
            "match_accepted": accepted_values(
                "source_match_status", ["matched", "location_only", "metrics_only"]
            ),
            "status_accepted": is_rule_outcome(
                "facility_analysis_status", facilities.LIFECYCLE_RULES
            ),
        },
        "demand_supply": {"coverage_range": in_range("usage_coverage_pct", 0, 100)},
        "diagnosis": {
            "group_accepted": is_rule_outcome(
                "diagnostic_group_code", districts.DIAGNOSTIC_GROUP_RULES
            ),
            "low_coverage_held_back": expr(coverage_condition),
        },
        "decisions": {
            "action_accepted": accepted_values(
                "final_action_code", (rule.action for rule in decisions.FINAL_RULES)
            ),
            "evidence_accepted": is_rule_outcome(
                "evidence_strength", decisions.EVIDENCE_RULES
            ),
            "caution_accepted": is_rule_outcome(
                "primary_caution", decisions.CAUTION_RULES
            ),
            "tier_1_has_evidence": expr(
                "action_tier != 1 OR evidence_strength != 'limited'"
            ),
            "tier_1_signals_agree": expr("action_tier != 1 OR NOT has_signal_conflict"),
        },
    }
