"""Cleaning of health check-up readings, and profiles of BMI, blood pressure and glucose."""

from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    nullif,
    struct,
    when,
)

from martwright.functions.numbers import round_for_comparison, age_decade
from martwright.functions.rules import bucketize, fill_unknown
from martwright.operators.cleaning import (
    column_quantiles,
    impute_group_medians,
    impute_modes,
)
from martwright.operators.quantiles import IQR_MULTIPLIER
from martwright.operators.reshape import melt

# Asia-Pacific cut-offs for body mass index (BMI).
BMI_EDGES = (-inf, 18.5, 23, 25, inf)
BMI_CLASSES = ("underweight", "normal", "overweight", "obese")

# Physiologically plausible ranges for adults. Values outside them are treated as data entry errors.
VALID_RANGES = {
    "height_cm": (100, 230),
    "weight_kg": (25, 250),
    "waist_cm": (40, 200),
    "systolic": (60, 260),
    "diastolic": (30, 160),
    "glucose": (30, 700),
}

# Sentinel value recorded instead of visual acuity for a blind eye.
BLINDNESS_CODE = 9.9
_SIGHT_COLUMNS = ("sight_left", "sight_right")

_BMI_EXPR = "try_divide(10000 * weight_kg, height_cm * height_cm)"

# Standard clinical thresholds: blood pressure in mmHg, fasting glucose in mg/dL.
_RISK_INDICATORS = {
    "hypertension_share": "if(systolic + diastolic IS NOT NULL, systolic >= 140 OR diastolic >= 90, NULL)",
    "normal_glucose_share": "glucose < 100",
    "impaired_glucose_share": "glucose >= 100 AND glucose < 126",
    "diabetes_share": "glucose >= 126",
}


def screen_readings(checkups: DataFrame) -> DataFrame:
    """Set out-of-range readings to null and flag them in ``blanked``; flag outliers in ``extreme``.

    Both columns are structs with one flag per measure. Outliers lie outside the IQR fences of the valid readings.
    They are kept because they belong to the highest-risk people.
    """
    range_checks = {
        name: col(name).between(*bounds) for name, bounds in VALID_RANGES.items()
    }
    screened = checkups.withColumns(
        {
            "blanked": _build_flag_struct(
                {name: ~is_valid for name, is_valid in range_checks.items()}
            )
        }
        | {name: when(is_valid, col(name)) for name, is_valid in range_checks.items()}
    )
    quartiles = column_quantiles(screened, list(VALID_RANGES), 0.25, 0.75)

    def is_outlier(name: str) -> Column:
        q1, q3 = quartiles.get(name, (0, 0))
        fences = q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1)
        return ~round_for_comparison(name).between(
            *(round_for_comparison(lit(fence)) for fence in fences)
        )

    return screened.withColumn(
        "extreme", _build_flag_struct({name: is_outlier(name) for name in VALID_RANGES})
    )


def build_outlier_report(screened: DataFrame) -> DataFrame:
    """Count the out-of-range readings and outliers for each measure."""
    counts_template = (
        "(count_if(blanked.{0}) AS impossible, count_if(extreme.{0}) AS extreme) AS {0}"
    )
    totals = screened.selectExpr(*map(counts_template.format, VALID_RANGES))
    return totals.unpivot([], totals.columns, "measure", "counts").select(
        "measure", "counts.*"
    )


def impute_missing_values(screened: DataFrame) -> DataFrame:
    """Impute missing values and count each row's out-of-range readings and outliers.

    Categorical columns use the mode. Waist, blood pressure and glucose use the median by gender and age band.
    Visual acuity uses the column median, excluding ``BLINDNESS_CODE``. Height and weight are not imputed, so BMI
    is only ever derived from real measurements.
    """
    valid_acuity = screened.select(
        *(nullif(col(name), lit(BLINDNESS_CODE)).alias(name) for name in _SIGHT_COLUMNS)
    )
    acuity_exprs = {
        name: coalesce(name, lit(median))
        for name, (median,) in column_quantiles(
            valid_acuity, _SIGHT_COLUMNS, 0.5
        ).items()
    }
    mode_imputed = impute_modes(
        impute_modes(screened, ["gender", "smoking", "drinking"]), ["age_band"]
    )
    imputed = impute_group_medians(
        mode_imputed,
        ["waist_cm", "systolic", "diastolic", "glucose"],
        ["gender", "age_band"],
    )
    flag_counts = (
        sum(col(flag_col)[name].cast("int") for name in VALID_RANGES).alias(
            f"{flag_col}_count"
        )
        for flag_col in ("blanked", "extreme")
    )
    return imputed.withColumns(acuity_exprs).select(
        "checkup_id",
        "gender",
        "age_band",
        "smoking",
        "drinking",
        "height_cm",
        "weight_kg",
        "waist_cm",
        *_SIGHT_COLUMNS,
        "systolic",
        "diastolic",
        "glucose",
        *flag_counts,
    )


def build_risk_profile(cleaned: DataFrame) -> DataFrame:
    """Compute mean readings and at-risk shares, overall and by BMI class, gender, age and lifestyle."""
    base_factors = {
        name: fill_unknown(name)
        for name in ("gender", "age_band", "smoking", "drinking")
    }
    factors = base_factors | {
        "all": lit("all"),
        "bmi_class": fill_unknown(bucketize("bmi", BMI_EDGES, BMI_CLASSES)),
        "gender_age": concat_ws("|", base_factors["gender"], base_factors["age_band"]),
    }
    reading_cols = ["bmi", "systolic", "diastolic", "glucose"]
    return (
        melt(
            cleaned.withColumn("bmi", expr(_BMI_EXPR)),
            reading_cols,
            factors,
            "factor",
            "factor_level",
        )
        .groupBy("factor", "factor_level")
        .agg(
            count("*").alias("people"),
            *(avg(name).alias(f"mean_{name}") for name in reading_cols),
            *(
                expr(f"avg(int({condition})) AS {name}")
                for name, condition in _RISK_INDICATORS.items()
            ),
        )
    )


def build_bmi_profile(checkups: DataFrame) -> DataFrame:
    """Compute the count, mean BMI and share of each BMI class by gender and age decade.

    Requires ``gender``, ``age``, ``height_cm`` and ``weight_kg``. The class is unknown if height or weight is null.
    """
    partition_cols = ["gender", "age_decade"]
    # The window runs after aggregation, so each partition has one row per BMI class.
    return (
        checkups.withColumn("bmi", expr(_BMI_EXPR))
        .groupBy(
            fill_unknown("gender").alias("gender"),
            fill_unknown(age_decade("age")).alias("age_decade"),
            fill_unknown(bucketize("bmi", BMI_EDGES, BMI_CLASSES)).alias("bmi_class"),
        )
        .agg(count("*").alias("people"), avg("bmi").alias("mean_bmi"))
        .withColumn(
            "class_share",
            col("people") / F.sum("people").over(Window.partitionBy(*partition_cols)),
        )
    )


def _build_flag_struct(conditions: dict[str, Column]) -> Column:
    return struct(
        *(
            coalesce(condition, lit(False)).alias(name)
            for name, condition in conditions.items()
        )
    )
