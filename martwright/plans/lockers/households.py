"""One-person household statistics, used to measure locker demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    replace,
    rint,
    struct,
    translate,
    when,
)

from martwright.functions.aggregates import total
from martwright.functions.numbers import parse_integer, rate
from martwright.functions.rules import recode
from martwright.functions.text import strip
from martwright.operators.reshape import union_tagged
from martwright.runtime import checkpoint

# Header labels that the source files repeat as data rows.
HEADER_LABELS = {
    "area_name": "행정구역별(시군구)",
    "age_group": "연령별",
    "households": "1인가구",
}

# Age labels in the source files: total, under 20, five-year groups, and 85 and over.
TOTAL_LABEL = "합계"
AGE_BANDS = {
    "under_20": ["20세미만"],
    "age_20_39": [f"{age}~{age + 4}세" for age in range(20, 40, 5)],
    "age_40_64": [f"{age}~{age + 4}세" for age in range(40, 65, 5)],
    "age_65_plus": [*(f"{age}~{age + 4}세" for age in range(65, 85, 5)), "85세이상"],
}
AGE_GROUPS = [group for groups in AGE_BANDS.values() for group in groups]
_AGE_GROUP_CORRECTIONS = {"80~84": "80~84세"}


def clean_household_rows(raw_df: DataFrame) -> DataFrame:
    """Drop header rows and rows without an area or age group, then normalise labels and parse counts."""
    not_header = " AND ".join(
        f"{column} IS DISTINCT FROM '{label}'"
        for column, label in HEADER_LABELS.items()
    )
    return (
        raw_df.withColumns({column: strip(column) for column in HEADER_LABELS})
        .where(f"area_name != '' AND age_group != '' AND {not_header}")
        .withColumn(
            "age_group",
            recode(
                translate("age_group", "∼～", "~~"),
                _AGE_GROUP_CORRECTIONS,
                keep_unmapped=True,
            ),
        )
        .withColumn("households", parse_integer(replace("households", lit(","))))
    )


def _deduplicate_rows(df: DataFrame) -> DataFrame:
    """Keep the first row per area and age group, with the original row count for that key in ``copies``."""
    return (
        df.groupBy("area_name", "age_group")
        .agg(
            F.min(struct("city", "row_no", "households")).alias("topmost"),
            count("*").alias("copies"),
        )
        .select(
            "area_name", "age_group", "topmost.city", "topmost.households", "copies"
        )
    )


def get_district_age_counts(df: DataFrame) -> DataFrame:
    """Return one household count per district and age group, excluding city-level totals."""
    districts = _deduplicate_rows(df.where("area_name != city"))
    return districts.selectExpr(
        "city", "area_name AS district", "age_group", "households"
    )


def aggregate_demand_bands(age_counts: DataFrame) -> DataFrame:
    """Aggregate each district into a total, four age bands, two shares and the total minus the sum of the bands."""
    bands = age_counts.groupBy("district").agg(
        F.max(when(col("age_group") == TOTAL_LABEL, col("households"))).alias(
            "one_person_total"
        ),
        *(
            total("households", col("age_group").isin(groups)).alias(band)
            for band, groups in AGE_BANDS.items()
        ),
    )
    # Compute basis points in a single division so that ties stay exact and round half to even.
    shares = {
        f"{band}_share_pct": rint(rate(band, "one_person_total", 10_000)) / 100
        for band in ("age_20_39", "age_65_plus")
    }
    difference = expr(f"one_person_total - ({' + '.join(AGE_BANDS)})")
    return bands.withColumns({**shares, "reconciliation_difference": difference})


def violations(df: DataFrame) -> DataFrame:
    """Find duplicate, missing or unexpected age groups, null counts, and totals that do not reconcile."""
    deduped_df = checkpoint(_deduplicate_rows(df))
    expected = [TOTAL_LABEL, *AGE_GROUPS]
    age_group = col("age_group")
    key_columns = ["area_name", "age_group"]
    present = collect_set(when(age_group.isin(expected), age_group))
    missing = deduped_df.groupBy("area_name").agg(
        array_except(lit(expected), present).alias("groups")
    )
    issues = {
        "duplicate": deduped_df.where("copies > 1").selectExpr(
            *key_columns, "copies AS amount"
        ),
        "missing_group": missing.select(
            "area_name", explode("groups").alias("age_group")
        ),
        "unexpected_group": deduped_df.where(~age_group.isin(expected)).select(
            *key_columns
        ),
        "missing_value": deduped_df.where("households IS NULL").select(*key_columns),
        "age_total": _find_total_mismatches(
            deduped_df.where(age_group.isin(expected)),
            "area_name",
            f"age_group = '{TOTAL_LABEL}'",
        ),
        "city_total": _find_total_mismatches(
            deduped_df.where(age_group == TOTAL_LABEL), "city", "area_name = city"
        ),
    }
    return union_tagged(issues, "issue")


def _find_total_mismatches(
    df: DataFrame, group_column: str, is_total: str
) -> DataFrame:
    difference = f"max(if({is_total}, households, NULL)) - coalesce(sum(if({is_total}, NULL, households)), 0)"
    return (
        df.groupBy(col(group_column).alias("area_name"))
        .agg(lit(TOTAL_LABEL).alias("age_group"), expr(difference).alias("amount"))
        .where("amount != 0")
    )
