"""Parse and validate the registry of current locker locations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, format_number

from martwright.functions.numbers import parse_decimal
from martwright.functions.rules import first_matching_rule
from martwright.functions.text import complete_address, strip, surrogate_key, clean_text
from martwright.operators.cleaning import fill_nulls_from_corrections
from martwright.operators.ordered import first_per_key
from martwright.sources.fetches import get_current_fetches, explode_entries

REGISTRY_FEEDS = ("locker_registry", "locker_fixes")

# Bounding box of the service area, in degrees.
LATITUDE_RANGE = (37, 38)
LONGITUDE_RANGE = (126, 128)

_REJECTION_RULES = [
    ("locker_name IS NULL", "missing_name"),
    ("district IS NULL", "missing_district"),
    ("address IS NULL", "missing_address"),
    (
        f"latitude IS NULL OR latitude NOT BETWEEN {LATITUDE_RANGE[0]} AND {LATITUDE_RANGE[1]}",
        "bad_latitude",
    ),
    (
        f"longitude IS NULL OR longitude NOT BETWEEN {LONGITUDE_RANGE[0]} AND {LONGITUDE_RANGE[1]}",
        "bad_longitude",
    ),
]


def parse_registry_entries(fetches: DataFrame) -> DataFrame:
    """Parse current entries, fill nulls from the official corrections and set ``reject_reason`` on invalid rows."""
    fields = ["ADDRDETAIL", "ANSIMINM", "ANSIMIADDR", "WGSXPT", "WGSYPT"]
    # Despite their names, the feed's X field is the latitude and its Y field the longitude.
    entries = explode_entries(
        get_current_fetches(fetches, "locker_registry"),
        fields,
        keep=["subject", "fetch_id"],
    ).select(
        "fetch_id",
        "entry_no",
        col("subject").alias("city"),
        clean_text("ADDRDETAIL").alias("district"),
        clean_text("ANSIMINM").alias("locker_name"),
        clean_text("ANSIMIADDR").alias("address"),
        parse_decimal(strip("WGSXPT")).alias("latitude"),
        parse_decimal(strip("WGSYPT")).alias("longitude"),
    )
    corrections = explode_entries(
        get_current_fetches(fetches, "locker_fixes"), ["name", "district", "address"]
    ).select(
        col("subject").alias("city"),
        clean_text("name").alias("locker_name"),
        clean_text("district").alias("district"),
        clean_text("address").alias("address"),
    )
    corrected_df = fill_nulls_from_corrections(
        entries, corrections, ["city", "locker_name"], ["district", "address"]
    )
    return corrected_df.withColumn(
        "reject_reason", first_matching_rule(_REJECTION_RULES)
    )


def locations(entries: DataFrame) -> DataFrame:
    """Return one row per valid locker, keyed by name and coordinates, with the source of its district and address."""
    # Unlike Java's "%.7f", format_number rounds the exact binary value, so other tools can recompute the same ID.
    coordinates = (format_number(axis, 7) for axis in ("latitude", "longitude"))
    valid_df = entries.where("reject_reason IS NULL").select(
        surrogate_key("LKR_", "locker_name", *coordinates).alias("locker_id"),
        "city",
        "district",
        "locker_name",
        "address",
        complete_address("address", "district", "city").alias("full_address"),
        "latitude",
        "longitude",
        expr("if(district_patched, 'official_reference', 'api') AS district_source"),
        expr("if(address_patched, 'official_reference', 'api') AS address_source"),
        expr(
            "if(district_patched OR address_patched, 'corrected', 'original') AS quality_status"
        ),
    )
    order_columns = [
        "district",
        "address",
        "city",
        "district_source",
        "address_source",
        "latitude",
        "longitude",
    ]
    return first_per_key(valid_df, ["locker_id"], order_columns)
