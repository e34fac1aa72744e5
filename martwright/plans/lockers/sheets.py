"""Clean the manually maintained occupancy and usage spreadsheets and build the facility-by-period panel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from martwright.functions.dates import extract_year
from martwright.functions.numbers import parse_decimal
from martwright.functions.text import blank_to_null, strip, surrogate_key
from martwright.operators.checks import find_duplicate_keys
from martwright.operators.ordered import first_per_key, forward_fill
from martwright.operators.reconcile import align_by_key
from martwright.operators.reshape import union_tagged
from martwright.plans.lockers.periods import PERIODS, Period

SHEET_NAMES = ("occupancy", "usage")

# Status values used in the sheets for operating and removed facilities.
OPERATING = "운영"
REMOVED = "철거"

# Placeholders used in the sheets for missing values.
DASHES = ("-", "–", "—")

_TEXT_COLUMNS = ("district", "facility_name", "address", "operation_status")
_YEAR_COLUMNS = ("installed_year", "removed_year")
_NUMERIC_COLUMNS = ("locker_count", *(period.cell for period in PERIODS))


def parse_sheet_rows(raw_df: DataFrame) -> DataFrame:
    """Forward-fill districts, drop rows without a facility name, parse typed columns and add ``locker_stat_id``."""
    normalized_df = raw_df.withColumns(
        {column: blank_to_null(strip(column), DASHES) for column in _TEXT_COLUMNS}
    )
    return (
        forward_fill(normalized_df, "district", ["city", "sheet"], "row_no")
        .where("facility_name IS NOT NULL")
        .select(
            "sheet",
            surrogate_key("STAT_", "district", "facility_name", "address").alias(
                "locker_stat_id"
            ),
            "city",
            "row_no",
            *_TEXT_COLUMNS,
            *(extract_year(column).alias(column) for column in _YEAR_COLUMNS),
            *(
                parse_decimal(strip(column)).alias(column)
                for column in _NUMERIC_COLUMNS
            ),
        )
    )


def clean_sheets(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate by sheet and facility, keeping the first row, and round ``locker_count`` to an integer."""
    deduped_df = first_per_key(
        parsed_df, ["sheet", "locker_stat_id"], ["city", "row_no"]
    )
    return deduped_df.withColumn(
        "locker_count", expr("try_cast(rint(locker_count) AS BIGINT)")
    )


def sheet_issues(parsed_df: DataFrame) -> DataFrame:
    """Find the duplicate facilities and fractional locker counts that ``clean_sheets`` silently resolves."""
    key_columns = ["sheet", "locker_stat_id"]
    issues = {
        "repeated_id": find_duplicate_keys(parsed_df, key_columns),
        "fractional_locker_count": parsed_df.where("locker_count % 1 != 0").select(
            *key_columns, "city", "row_no", "locker_count"
        ),
    }
    return union_tagged(issues, "issue")


def join_sheets(sheets: DataFrame) -> DataFrame:
    """Full outer join the ``occupancy`` and ``usage`` rows by facility, failing if either sheet has duplicate keys."""
    return align_by_key(
        sheets.drop("city", "row_no"), ["locker_stat_id"], "sheet", SHEET_NAMES
    )


def build_facility_histories(sheets: DataFrame) -> DataFrame:
    """Build one row per facility in the occupancy sheet, with period values in ``occupancy`` and ``usage`` structs.

    Marts join and filter these wide rows before unpivoting, which shuffles a sixth as many rows as the panel has.
    ``installed_year`` is set to null when the sheets disagree.
    """
    period_columns = {
        sheet: ", ".join(f"{sheet}.{period.cell}" for period in PERIODS)
        for sheet in SHEET_NAMES
    }
    years_match = "occupancy.installed_year <=> usage.installed_year"
    return (
        join_sheets(sheets)
        .where("occupancy IS NOT NULL")
        .selectExpr(
            "locker_stat_id",
            *(
                f"occupancy.{column}"
                for column in (*_TEXT_COLUMNS, "removed_year", "locker_count")
            ),
            *(
                f"{sheet}.installed_year AS {sheet}_installed_year"
                for sheet in SHEET_NAMES
            ),
            f"if({years_match}, occupancy.installed_year, NULL) AS installed_year",
            f"if({years_match}, 'ok', 'source_conflict') AS data_quality_status",
            " + ".join(f"nvl2(usage.{period.cell}, 1L, 0L)" for period in PERIODS)
            + " AS usage_period_count",
            *(f"struct({period_columns[sheet]}) AS {sheet}" for sheet in SHEET_NAMES),
        )
    )


def source_conflicts(histories: DataFrame) -> DataFrame:
    """Return the facilities whose installed year differs between the sheets, with both values."""
    return histories.where("data_quality_status = 'source_conflict'").select(
        "locker_stat_id",
        "district",
        "facility_name",
        "address",
        "occupancy_installed_year",
        "usage_installed_year",
    )


def unpivot_periods(
    histories: DataFrame, periods: Sequence[Period] = PERIODS
) -> DataFrame:
    """Unpivot to one row per facility and period, keeping null values, and add usage per month and per locker."""
    period_structs = ", ".join(
        f"""named_struct(
            'period', '{period.name}', 'period_label', '{period.label}', 'period_end', DATE '{period.end}',
            'months_observed', {period.months}, 'is_partial_year', {period.months < 12},
            'occupancy_rate_pct', 100 * occupancy.{period.cell}, 'usage_count', usage.{period.cell})"""
        for period in periods
    )
    return histories.selectExpr(
        "* EXCEPT (occupancy, usage)", f"inline(array({period_structs}))"
    ).selectExpr(
        "*",
        "usage_count / months_observed AS monthly_avg_usage",
        "try_divide(usage_count, locker_count) AS usage_per_locker",
        "try_divide(usage_count / months_observed, locker_count) AS monthly_usage_per_locker",
    )


def panel(histories: DataFrame) -> DataFrame:
    """Build the facility-by-period panel with its published schema."""
    return unpivot_periods(histories).selectExpr(
        "locker_stat_id",
        "period",
        *_TEXT_COLUMNS,
        *_YEAR_COLUMNS,
        "locker_count",
        "period_end",
        "months_observed",
        "is_partial_year",
        "occupancy_rate_pct",
        "usage_count",
        "monthly_avg_usage",
        "data_quality_status",
    )
