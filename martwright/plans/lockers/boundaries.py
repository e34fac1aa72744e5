"""District boundaries for the dashboard map."""

from pyspark.sql import DataFrame

from martwright.operators.ordered import first_per_key
from martwright.operators.polygons import (
    TransverseMercator,
    encode_polygons,
    measure_polygons,
)

# EPSG:5186, the coordinate reference system of the source boundaries.
BOUNDARY_PROJECTION = TransverseMercator(
    semi_major_axis=6378137,
    inverse_flattening=298.257222101,
    origin_latitude=38,
    origin_longitude=127,
    scale=1,
    false_easting=200000,
    false_northing=600000,
)


def boundaries(shapes: DataFrame) -> DataFrame:
    """Validate and measure each district shape and reproject it to longitude/latitude."""
    return measure_polygons(
        shapes, "district_code", "geometry_wkt", BOUNDARY_PROJECTION
    )


def build_map_geometry(shapes: DataFrame) -> DataFrame:
    """Return each district's boundary and centroid as geometry values in longitude/latitude."""
    encoded = encode_polygons(
        shapes, "district_code", "geometry_wkt", BOUNDARY_PROJECTION
    )
    return encoded.withColumnsRenamed(
        {"outline": "district_geom", "centroid": "district_centroid"}
    )


def dashboard(decisions: DataFrame, district_boundaries: DataFrame) -> DataFrame:
    """Join each district's decision to the boundary and centroid of its first valid shape, if any."""
    valid_boundaries = first_per_key(
        district_boundaries.where("is_valid AND district IS NOT NULL"),
        ["district"],
        ["district_code"],
    )
    return decisions.join(valid_boundaries, "district", "left").selectExpr(
        "district",
        "diagnostic_group_code",
        "final_action_code",
        "action_tier",
        "evidence_strength",
        "one_person_total",
        "current_facility_count",
        "pressure",
        "utilization",
        "primary_caution",
        "district_code",
        "centroid_latitude",
        "centroid_longitude",
        "wkt_degrees",
    )
