"""Jobs for member records and health check-ups."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.cleaning import impute_group_medians, impute_modes
from martwright.operators.profiling import count_nulls
from martwright.plans.members import checkups
from martwright.runtime import run_in_parallel, materialize
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse

AGE_WITHHELD_CODE = 999


def member_grouped_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute missing gender and user type with the mode, then missing age with the median by gender and user type."""
    categorical_cols = ["gender", "user_type"]
    members = read_table(spark, source_dir, "members")
    flagged = members.selectExpr(
        "*", "gender IS NULL AS lacked_gender", "age IS NULL AS lacked_age"
    )
    imputed = impute_group_medians(
        impute_modes(flagged, categorical_cols),
        ["age"],
        categorical_cols,
        sentinels=[AGE_WITHHELD_CODE],
    )
    return imputed.selectExpr(
        "user_id",
        *categorical_cols,
        "age",
        "lacked_gender AND gender IS NOT NULL AS gender_imputed",
        "lacked_age AND age IS NOT NULL AS age_imputed",
    )


def health_checkups_clean(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Set out-of-range check-up readings to null, keep outliers, report both and impute missing values."""
    screened = _load_screened_checkups(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    reports = {
        "checkups_missing_values": count_nulls(screened.drop("blanked", "extreme")),
        "checkup_outliers": checkups.build_outlier_report(screened),
    }
    return run_in_parallel(
        spark,
        [
            lambda: checkups.impute_missing_values(screened),
            lambda: warehouse.write_all(**reports),
        ],
    )[0]


def health_risk_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean raw check-ups and profile blood pressure and glucose risk by BMI class, gender, age and lifestyle."""
    return checkups.build_risk_profile(
        checkups.impute_missing_values(_load_screened_checkups(spark, source_dir))
    )


def _load_screened_checkups(spark: SparkSession, source_dir: str) -> DataFrame:
    # Materialize so that deduplication is not recomputed for every statistic.
    return checkups.screen_readings(
        materialize(read_table(spark, source_dir, "health_checkups").distinct())
    )
