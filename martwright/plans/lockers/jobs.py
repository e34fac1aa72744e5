"""Locker warehouse jobs. Each builds its dependencies from the raw tables and publishes its own layer."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, current_date, lit

from martwright.operators.checks import (
    find_duplicate_keys,
    require_invariants,
    require_no_violations,
    require_unique,
)
from martwright.operators.quantiles import approximate_quantiles
from martwright.operators.reconcile import compare_sides
from martwright.operators.reshape import melt_numeric_columns
from martwright.plans.lockers import (
    decisions,
    districts,
    facilities,
    households,
    registry,
    revisions,
    sheets,
    trends,
)
from martwright.plans.lockers.boundaries import build_map_geometry
from martwright.plans.lockers.build import build_warehouse
from martwright.plans.lockers.models import LockerModels
from martwright.plans.lockers.periods import PERIODS
from martwright.runtime import checkpoint, run_in_parallel
from martwright.sources.tables import read_table
from martwright.sources.warehouse import (
    Warehouse,
    register_temp_view,
    count_rows_and_keys,
)


def locker_warehouse_build(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    build_id: str | None = None,
    database: str = "lockers",
) -> DataFrame:
    """Build, test and publish the full warehouse as a database, and return the district dashboard table.

    Data test failures are recorded but do not drop rows. An interrupted build leaves the previous build intact.
    Rerun with the same ``build_id`` to resume without rebuilding completed tables.
    """
    return build_warehouse(Warehouse(spark, output_dir), source_dir, database, build_id)


def locker_build_reconcile(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the warehouse from both the earliest and the current fetches, and return the differences.

    To compare two builds that are already stored, use ``revisions.compare_builds``.
    """
    models = LockerModels(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    builds = [
        Warehouse(spark, warehouse.path(name))
        for name in ("first_build", "current_build")
    ]
    model_versions = [models.before_refetches(), models]
    run_in_parallel(
        spark,
        (
            partial(revisions.write_build, *pair)
            for pair in zip(model_versions, builds, strict=True)
        ),
    )
    with warehouse.release() as release:
        differences = release.write(
            "build_differences", revisions.compare_builds(*builds)
        )
        release.write("build_verdicts", revisions.summarize_differences(differences))
    return differences


def locker_registry_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Parse landed registry pages into one row per locker and quarantine invalid entries."""
    entries = checkpoint(
        registry.parse_registry_entries(read_table(spark, source_dir, "web_fetches"))
    )
    run_date_col = lit(run_date).cast("date") if run_date else current_date()
    with Warehouse(spark, output_dir).release() as release:
        locations, _ = release.write_all(
            locker_locations=registry.locations(entries).withColumn(
                "run_date", run_date_col
            ),
            registry_quarantine=entries.where("reject_reason IS NOT NULL"),
        )
        require_unique(locations, ["locker_id"], "locker_locations")
    return locations.drop("run_date")


def locker_sheets_clean(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and deduplicate the occupancy and usage spreadsheets into one row per sheet and facility."""
    parsed_df = checkpoint(
        sheets.parse_sheet_rows(read_table(spark, source_dir, "locker_sheets"))
    )
    cleaned_df = checkpoint(sheets.clean_sheets(parsed_df))
    tables = {
        f"{name}_sheet": cleaned_df.where(col("sheet") == name)
        for name in sheets.SHEET_NAMES
    }
    Warehouse(spark, output_dir).write_all(
        **tables, sheet_issues=sheets.sheet_issues(parsed_df)
    )
    return cleaned_df


def sheet_reconcile(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List facilities that appear in only one sheet or whose attributes differ between the sheets."""
    flags = {
        "status_differs": "operation_status",
        "installed_year_differs": "installed_year",
        "removed_year_differs": "removed_year",
        "locker_count_differs": "locker_count",
    }
    joined_df = sheets.join_sheets(LockerModels(spark, source_dir).clean_sheets)
    name_exprs = (
        f"coalesce(occupancy.{name}, usage.{name}) AS {name}"
        for name in ("district", "facility_name")
    )
    diff_df = compare_sides(joined_df, *sheets.SHEET_NAMES, flags).selectExpr(
        "locker_stat_id", *name_exprs, "presence", *flags
    )
    with Warehouse(spark, output_dir).release() as release:
        differences = release.write("sheet_differences", diff_df)
        counts = differences.agg(
            *(count_if(flag).alias(column) for flag, column in flags.items())
        )
        release.write(
            "sheet_difference_counts",
            counts.unpivot([], counts.columns, "column_name", "differences"),
        )
    return differences


def locker_panel_build(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reshape both sheets into one facility-by-period panel, with an audit table of their conflicts."""
    models = LockerModels(spark, source_dir)
    panel, _ = Warehouse(spark, output_dir).write_all(
        locker_panel=models.panel,
        source_conflicts=sheets.source_conflicts(models.histories),
    )
    return panel


def usage_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate quantiles of monthly usage, per facility and per locker, for each period."""
    panel = sheets.unpivot_periods(
        sheets.build_facility_histories(LockerModels(spark, source_dir).clean_sheets)
    )
    values = melt_numeric_columns(
        panel, ["period"], ["monthly_avg_usage", "monthly_usage_per_locker"], "measure"
    )
    return approximate_quantiles(
        values, "value", ["period", "measure"], [0.01, 0.25, 0.5, 0.75, 0.99]
    )


def household_demand_bands(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the household statistics and aggregate their age groups into demand bands per district."""
    with Warehouse(spark, output_dir).release() as release:
        age_counts = release.write(
            "household_ages", LockerModels(spark, source_dir).household_ages
        )
        return release.write(
            "household_demand", households.aggregate_demand_bands(age_counts)
        )


def household_source_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """List completeness, uniqueness and reconciliation violations in the household data; an empty result passes."""
    return households.violations(
        households.clean_household_rows(read_table(spark, source_dir, "household_rows"))
    )


def district_boundary_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the projected district shapes and publish them in degrees with area, bounds and centroid."""
    with Warehouse(spark, output_dir).release() as release:
        boundaries = release.write(
            "district_boundaries", LockerModels(spark, source_dir).boundaries
        )
        release.write(
            "invalid_shapes",
            boundaries.where("NOT is_valid").select("district_code", "district"),
        )
    return boundaries


def district_map_geometry(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each district's boundary and centroid as Well-Known Binary (WKB) for maps and spatial databases.

    Maps use the district name as the join key, so the job also reports duplicate names and missing geometries.
    """
    with Warehouse(spark, output_dir).release() as release:
        geometry = release.write(
            "district_geometry",
            build_map_geometry(read_table(spark, source_dir, "district_shapes")),
        )
        missing = geometry.where("district_geom IS NULL OR district_centroid IS NULL")
        release.write_all(
            districts_without_geometry=missing.select("district_code", "district"),
            repeated_district_names=find_duplicate_keys(
                geometry.where("district IS NOT NULL"), ["district"]
            ),
        )
    return geometry


def facility_master(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match the registry to the usage history, giving one master record per facility with its lifecycle status."""
    models = LockerModels(spark, source_dir)
    with Warehouse(spark, output_dir).release() as release:
        master = release.write("facility_master", models.master)
        registry_count, history_count = run_in_parallel(
            spark, [models.locations.count, models.histories.count]
        )
        require_invariants(
            master,
            "facility_master",
            ids_unique="count(*) = count(DISTINCT facility_entity_id)",
            registry_preserved=f"count(locker_id) = {registry_count}",
            histories_preserved=f"count(locker_stat_id) = {history_count}",
        )
    return master


def facility_period_metrics(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish comparable usage rates, master status and quality flags for each facility and period."""
    models = LockerModels(spark, source_dir)
    with Warehouse(spark, output_dir).release() as release:
        metrics = release.write("facility_period_metrics", models.period_metrics)
        require_invariants(
            metrics,
            "facility_period_metrics",
            key_unique="count(*) = count(DISTINCT locker_stat_id, period)",
            panel_preserved=f"count(*) = {models.histories.count() * len(PERIODS)}",
        )
    return metrics


def district_demand_supply(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each district's household demand with its locker supply, latest usage and data coverage."""
    models = LockerModels(spark, source_dir)
    mart, _ = Warehouse(spark, output_dir).write_all(
        district_demand_supply=models.demand_supply,
        facilities_without_demand=districts.find_facilities_without_demand(
            models.master, models.demand
        ),
    )
    return mart


def district_diagnostic(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign districts to pressure-by-utilisation quadrants, flagging those with poor data for review instead."""
    is_misclassified = f"usage_coverage_pct < {districts.MIN_COVERAGE_PCT} AND diagnostic_group_code != 'DATA_CHECK'"
    with Warehouse(spark, output_dir).release() as release:
        diagnosis = release.write(
            "district_diagnostic", LockerModels(spark, source_dir).diagnosis
        )
        require_no_violations(
            diagnosis.where(is_misclassified),
            "a district with low coverage was placed in a quadrant",
        )
    return diagnosis.selectExpr(
        "district",
        "pressure_median",
        "utilization_median",
        "diagnostic_group_code",
        "pressure_percentile",
        "utilization_percentile",
        "data_confidence",
        "has_data_caution",
    )


def balanced_panel_trend(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the usage trend using only the facilities observed in every period."""
    has_constant_count = "min(balanced_facility_count) <=> max(balanced_facility_count)"
    with Warehouse(spark, output_dir).release() as release:
        trend = release.write(
            "balanced_panel_trend", LockerModels(spark, source_dir).overall_trend
        )
        require_invariants(
            trend,
            "balanced_panel_trend",
            same_facilities_in_every_period=has_constant_count,
        )
    return trend


def district_trend(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each district's long-term and recent usage trend on the balanced panel."""
    models = LockerModels(spark, source_dir)
    expected_count = (
        trends.filter_balanced_panel(models.histories)
        .where("district IS NOT NULL")
        .count()
    )
    with Warehouse(spark, output_dir).release() as release:
        trend = release.write("district_trend", models.district_trends)
        require_invariants(
            trend,
            "district_trend",
            districts_add_up=f"nvl(sum(balanced_facility_count), 0) = {expected_count}",
        )
    return trend


def district_efficiency_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each district's change in usage per locker over the full years, along with its latest level."""
    return trends.compute_efficiency_changes(
        sheets.build_facility_histories(LockerModels(spark, source_dir).clean_sheets)
    )


def district_priority(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each district's initial recommendation and display order, before the robustness review."""
    priority = LockerModels(spark, source_dir).decisions.select(
        "district",
        "diagnostic_group_code",
        "recommended_action",
        "display_order",
        "evidence_strength",
    )
    return Warehouse(spark, output_dir).write("district_priority", priority)


def district_robustness_review(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag decisions based on borderline metrics, conflicting trends or low-quality data."""
    review = LockerModels(spark, source_dir).decisions.selectExpr(
        "district",
        "pressure_distance_pct",
        "utilization_distance_pct",
        "is_pressure_borderline",
        "is_utilization_borderline",
        "has_signal_conflict",
        "primary_caution",
        "requires_manual_review",
        "expansion_requires_extra_review",
    )
    return Warehouse(spark, output_dir).write("district_robustness_review", review)


def district_final_action(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive each district's action, priority tier and evidence strength from its quadrant and trend."""
    columns = [
        "district",
        "diagnostic_group_code",
        "final_action_code",
        "action_tier",
        "evidence_strength",
        "decision_rationale",
    ]
    decisions_df = LockerModels(spark, source_dir).decisions.select(
        *columns, "has_signal_conflict"
    )
    with Warehouse(spark, output_dir).release() as release:
        final_actions = release.write("district_final_action", decisions_df)
        release.write(
            "weak_top_tier",
            final_actions.where(
                f"action_tier = 1 AND {decisions.WEAK_EVIDENCE_CONDITION}"
            ),
        )
    return final_actions.select(*columns)


def usage_trend_view(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a dashboard view of facility-period usage with each district's yearly means and decision."""
    models = LockerModels(spark, source_dir)
    decisions_df = models.decisions
    view = register_temp_view(
        "usage_trend_view",
        trends.build_usage_trend_rows(models.histories, decisions_df),
    )
    counts = view.selectExpr(
        "count(*) AS row_count",
        "count(DISTINCT district) AS district_count",
        "count(DISTINCT period) AS period_count",
    )
    Warehouse(spark, output_dir).write("usage_trend_counts", counts)
    return view


def facility_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish a view that indexes each non-removed facility against the medians and assigns it a profile."""
    return register_temp_view(
        "facility_benchmark",
        facilities.benchmark_facilities(LockerModels(spark, source_dir).histories),
    )


def facility_peer_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank current facilities by efficiency within each district."""
    return facilities.rank_within_district(
        LockerModels(spark, source_dir).period_metrics
    )


def district_performance_summary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a per-district summary of efficiency dispersion, along with the facility-level detail."""
    models = LockerModels(spark, source_dir)
    metrics, _ = models.prepare("period_metrics", "demand")
    with Warehouse(spark, output_dir).release() as release:

        def write_facility_rankings() -> DataFrame:
            return release.write(
                "facility_performance", facilities.rank_within_district(metrics)
            )

        detail, decisions_df = run_in_parallel(
            spark, [write_facility_rankings, lambda: models.decisions]
        )
        summary = release.write(
            "district_performance",
            facilities.summarize_performance(detail, decisions_df),
        )
        release.export_csv(facility_performance=detail, district_performance=summary)
        loaded_tables = {
            "facility_performance": (detail, ["locker_stat_id"]),
            "district_performance": (summary, ["district"]),
        }
        release.write("performance_load_counts", count_rows_and_keys(loaded_tables))
    return summary


def district_utilization_correlations(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Correlate district metrics with utilisation, and check whether the results hold for high-coverage districts."""
    models = LockerModels(spark, source_dir)
    return districts.compute_utilization_correlations(
        models.demand_supply, models.demand, models.district_trends
    )
