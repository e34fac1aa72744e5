"""Write and compare builds of the locker warehouse."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from martwright.operators.reconcile import NUMERIC_TOLERANCE, diff_table_versions
from martwright.operators.reshape import create_small_dataframe, union_tagged
from martwright.plans.lockers.models import LockerModels
from martwright.sources.warehouse import Warehouse


class ComparisonSpec(NamedTuple):
    """Key columns and floating-point tolerance used to compare a table across builds."""

    key: list[str]
    tolerance: float | None = None


# District metrics need a tolerance because floating-point sums over facilities depend on summation order.
COMPARISON_SPECS = {
    "facility_master": ComparisonSpec(["facility_entity_id"]),
    "facility_period_metrics": ComparisonSpec(["locker_stat_id", "period"]),
    "district_final": ComparisonSpec(["district"], NUMERIC_TOLERANCE),
}


def write_build(models: LockerModels, warehouse: Warehouse) -> None:
    """Write the tables that ``compare_builds`` reads."""
    decisions_df = models.decisions.select(
        "district",
        "diagnostic_group_code",
        "final_action_code",
        "action_tier",
        "evidence_strength",
        "pressure",
        "utilization",
        "primary_caution",
    )
    trends_df = models.district_trends.select(
        "district",
        "long_term_signal",
        "recent_signal",
        "long_term_change_pct",
        "recent_change_pct",
    )
    warehouse.write_all(
        facility_master=models.master,
        facility_period_metrics=models.period_metrics,
        district_final=decisions_df.join(trends_df, "district", "left"),
    )


def compare_builds(first: Warehouse, current: Warehouse) -> DataFrame:
    """Return the added rows, removed rows and changed values between two stored builds, tagged by ``table_name``."""
    differences = {
        name: diff_table_versions(
            {"first": first.read(name), "current": current.read(name)}, *spec
        )
        for name, spec in COMPARISON_SPECS.items()
    }
    return union_tagged(differences, "table_name")


def summarize_differences(differences: DataFrame) -> DataFrame:
    """Count the differences for each compared table, marking tables with none as ``passed``."""
    tables = create_small_dataframe(
        differences.sparkSession, zip(COMPARISON_SPECS), "table_name string"
    )
    counts = tables.join(
        differences.groupBy("table_name").count(), "table_name", "left"
    )
    return counts.selectExpr(
        "table_name", "coalesce(count, 0) AS differences", "count IS NULL AS passed"
    )
