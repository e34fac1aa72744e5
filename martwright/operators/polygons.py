"""Validate, measure and reproject WKT polygons with column expressions, and serialize them as WKT or WKB."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    every,
    expr,
    length,
    lit,
    posexplode_outer,
    regexp_replace,
    regexp_substr,
    size,
    split,
    transform,
    unhex,
    upper,
    when,
)

from martwright.functions import wkb
from martwright.functions.numbers import PLAIN_DECIMAL
from martwright.functions.rules import holds
from martwright.functions.text import extract_all_matches
from martwright.runtime import repartition_for_compute

_RING_PATTERN = r"\(([^()]*+)\)"
_POLYGON_PATTERN = rf"\(\s*{_RING_PATTERN}(?:\s*,\s*{_RING_PATTERN})*+\s*\)"
_NUMBER_PATTERN = f"{PLAIN_DECIMAL}(?:[eE][+-]?[0-9]{{1,2}})?"
_POINT_PATTERN = rf"\s*+{_NUMBER_PATTERN}\s++{_NUMBER_PATTERN}\s*+"
_POINT_LIST_PATTERN = rf"^{_POINT_PATTERN}(?:,{_POINT_PATTERN})*+\z"

# These match well-formed WKT after whitespace is removed and each ring is replaced with ().
_RING_LIST_PATTERN = r"\(\(\)(?:,\(\))*+\)"
_WKT_STRUCTURE_PATTERN = rf"^(?:POLYGON(?={_RING_LIST_PATTERN}\z)|MULTIPOLYGON(?=\({_RING_LIST_PATTERN}(?:,{_RING_LIST_PATTERN})*+\)\z))"

# A ring is degenerate if its area is this small relative to its squared extent. Allows for rounding in collinear points.
_DEGENERATE_AREA_TOLERANCE = 1e-10


@dataclass(frozen=True)
class TransverseMercator:
    """A transverse Mercator projection, inverted with the Krueger series, which is accurate to well under 1 mm."""

    semi_major_axis: float
    inverse_flattening: float
    origin_latitude: float
    origin_longitude: float
    scale: float
    false_easting: float
    false_northing: float

    def to_degrees(
        self, df: DataFrame, easting: str, northing: str, prefix: str = ""
    ) -> DataFrame:
        """Add ``<prefix>latitude`` and ``<prefix>longitude`` from easting and northing SQL expressions in metres."""
        n = 1 / (2 * self.inverse_flattening - 1)
        radius = (
            self.scale * self.semi_major_axis / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
        )
        rectifying_coeffs = (
            -3 * n / 2 + 9 * n**3 / 16,
            15 * n**2 / 16 - 15 * n**4 / 32,
            -35 * n**3 / 48,
            315 * n**4 / 512,
        )
        spherical_coeffs = (
            n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96 - n**4 / 360,
            n**2 / 48 + n**3 / 15 - 437 * n**4 / 1440,
            17 * n**3 / 480 - 37 * n**4 / 840,
            4397 * n**4 / 161280,
        )
        geodetic_coeffs = (
            2 * n - 2 * n**2 / 3 - 2 * n**3 + 116 * n**4 / 45,
            7 * n**2 / 3 - 8 * n**3 / 5 - 227 * n**4 / 45,
            56 * n**3 / 15 - 136 * n**4 / 35,
            4279 * n**4 / 630,
        )
        origin = math.radians(self.origin_latitude)
        origin += sum(
            coeff * math.sin(2 * j * origin)
            for j, coeff in enumerate(rectifying_coeffs, 1)
        )

        def build_series(coeffs: tuple[float, ...], term: str) -> str:
            return " + ".join(
                f"{coeff!r}D * {term.format(k=2 * j)}"
                for j, coeff in enumerate(coeffs, 1)
            )

        return (
            df.selectExpr(
                "*",
                f"({northing} - {self.false_northing}) / {radius!r}D + {origin!r}D AS _north",
                f"({easting} - {self.false_easting}) / {radius!r}D AS _east",
            )
            .selectExpr(
                "*",
                f"_north - ({build_series(spherical_coeffs, 'sin({k} * _north) * cosh({k} * _east)')}) AS _xi",
                f"_east - ({build_series(spherical_coeffs, 'cos({k} * _north) * sinh({k} * _east)')}) AS _eta",
            )
            .selectExpr("*", "asin(sin(_xi) / cosh(_eta)) AS _conformal")
            .selectExpr(
                "* EXCEPT (_north, _east, _xi, _eta, _conformal)",
                f"degrees(_conformal + {build_series(geodetic_coeffs, 'sin({k} * _conformal)')}) AS {prefix}latitude",
                f"degrees(atan2(sinh(_eta), cos(_xi))) + {self.origin_longitude} AS {prefix}longitude",
            )
        )


class _GeometryFormat(NamedTuple):
    """Serializers for an output format: ``vertices`` adds a ``text`` column, and the others combine arrays of parts."""

    vertices: Callable[[DataFrame], DataFrame]
    ring: Callable[[Column], Column]
    polygon: Callable[[Column], Column]
    shape: Callable[[Column], Column]


def measure_polygons(
    geometries: DataFrame, key: str, wkt_column: str, projection: TransverseMercator
) -> DataFrame:
    """Replace the projected ``wkt_column`` with each row's validity, planar area, centroid, bounds and WKT in degrees.

    A geometry is valid if it parses as a POLYGON or MULTIPOLYGON whose rings are all closed, have four or more points
    and enclose an area; otherwise the other outputs are null. Geometries are repartitioned once by their unique
    ``key``, exploded to vertices and re-aggregated, so no group is larger than the WKT string it came from.
    """
    passthrough_columns = [
        column for column in geometries.columns if column != wkt_column
    ]
    result_columns = [
        "geometry_type",
        "point_count",
        "area_m2",
        "centroid_latitude",
        "centroid_longitude",
        "min_latitude",
        "max_latitude",
        "min_longitude",
        "max_longitude",
        "wkt_degrees",
    ]
    point_text = expr(
        "concat_ws(' ', try_cast(longitude AS DECIMAL(12, 9)), try_cast(latitude AS DECIMAL(12, 9)))"
    )
    wkt_format = _GeometryFormat(
        lambda vertices: vertices.withColumn("text", point_text),
        _join_wkt_parts,
        _join_wkt_parts,
        _join_wkt_parts,
    )
    measured = _reproject_and_measure(
        geometries, key, wkt_column, projection, wkt_format
    )
    return _nullify_invalid(
        measured.withColumn("wkt_degrees", concat_ws(" ", "geometry_type", "text")),
        passthrough_columns,
        result_columns,
    )


def encode_polygons(
    geometries: DataFrame, key: str, wkt_column: str, projection: TransverseMercator
) -> DataFrame:
    """Replace the projected ``wkt_column`` with each row's ``outline`` and ``centroid`` as WKB in degrees.

    The outline preserves the geometry type and all parts and points in order, and their counts are also returned.
    Invalid geometries are not repaired and produce nulls; see ``measure_polygons``.
    """
    passthrough_columns = [
        column for column in geometries.columns if column != wkt_column
    ]
    wkb_format = _GeometryFormat(
        lambda vertices: wkb.with_coordinates(
            vertices, "text", "longitude", "latitude"
        ),
        wkb.ring,
        wkb.polygon,
        wkb.multipolygon,
    )
    measured = _reproject_and_measure(
        geometries, key, wkt_column, projection, wkb_format
    )
    encoded = wkb.with_coordinates(
        measured, "centroid", "centroid_longitude", "centroid_latitude"
    ).withColumns(
        {"outline": unhex("text"), "centroid": unhex(wkb.point(col("centroid")))}
    )
    result_columns = [
        "outline",
        "centroid",
        "geometry_type",
        "polygon_count",
        "ring_count",
        "point_count",
        "byte_count",
    ]
    return _nullify_invalid(
        encoded.withColumn("byte_count", length("outline")),
        passthrough_columns,
        result_columns,
    )


def _reproject_and_measure(
    geometries: DataFrame,
    key: str,
    wkt_column: str,
    projection: TransverseMercator,
    output_format: _GeometryFormat,
) -> DataFrame:
    """Return each geometry's measurements and its serialized ``text`` in degrees."""
    geometry_keys = [
        *(column for column in geometries.columns if column != wkt_column),
        "geometry_type",
    ]
    vertices = projection.to_degrees(
        _explode_vertices(
            repartition_for_compute(geometries, key), wkt_column, geometry_keys[:-1]
        ),
        "point[0]",
        "point[1]",
    )
    rings = _aggregate_rings(
        output_format.vertices(vertices), geometry_keys
    ).withColumn("text", output_format.ring(col("parts")))
    polygons = _aggregate_parts(
        rings, [*geometry_keys, "polygon_no"], "ring_no"
    ).withColumn("text", output_format.polygon(col("parts")))
    text = when(col("geometry_type") == "POLYGON", col("parts")[0]).otherwise(
        output_format.shape(col("parts"))
    )
    aggregated = _aggregate_parts(polygons, geometry_keys, "polygon_no").withColumns(
        {"text": text, "polygon_count": size("parts")}
    )
    return projection.to_degrees(
        aggregated,
        "try_divide(moment_x, area_m2)",
        "try_divide(moment_y, area_m2)",
        "centroid_",
    )


def _nullify_invalid(
    df: DataFrame, passthrough_columns: list[str], result_columns: list[str]
) -> DataFrame:
    return df.selectExpr(
        *passthrough_columns,
        "is_valid",
        *(f"if(is_valid, {column}, NULL) AS {column}" for column in result_columns),
    )


def _explode_vertices(
    geometries: DataFrame, wkt_column: str, passthrough_columns: list[str]
) -> DataFrame:
    """Return one row per vertex with its outgoing edge, relative to the ring's first point to preserve precision.

    An unparseable geometry or ring produces a single row of nulls.
    """
    wkt_structure = upper(
        regexp_replace(regexp_replace(wkt_column, _RING_PATTERN, "()"), r"\s+", "")
    )
    point_strings = split(regexp_substr("ring", lit(_POINT_LIST_PATTERN)), ",")
    points = transform(
        point_strings,
        lambda point: extract_all_matches(point, r"\S+").cast("array<double>"),
    )
    ring_keys = [*passthrough_columns, "geometry_type", "polygon_no", "ring_no"]
    return (
        geometries.withColumn(
            "geometry_type", regexp_substr(wkt_structure, lit(_WKT_STRUCTURE_PATTERN))
        )
        .select(
            *ring_keys[:-2],
            posexplode_outer(extract_all_matches(wkt_column, _POLYGON_PATTERN)).alias(
                "polygon_no", "polygon"
            ),
        )
        .select(
            *ring_keys[:-1],
            posexplode_outer(extract_all_matches("polygon", _RING_PATTERN, 1)).alias(
                "ring_no", "ring"
            ),
        )
        .withColumn("points", points)
        .selectExpr(
            *ring_keys,
            "points",
            "points[0] AS origin",
            "points[0] = element_at(points, -1) AS is_closed",
        )
        .selectExpr(
            *ring_keys,
            "origin",
            "is_closed",
            "posexplode_outer(arrays_zip(points, slice(points, 2, size(points)))) AS (point_no, edge)",
        )
        .selectExpr(
            *ring_keys,
            "origin",
            "is_closed",
            "point_no",
            "edge.points AS point",
            "edge.points[0] - origin[0] AS x",
            "edge.`1`[0] - origin[0] AS next_x",
            "edge.points[1] - origin[1] AS y",
            "edge.`1`[1] - origin[1] AS next_y",
        )
    )


def _aggregate_rings(vertices: DataFrame, geometry_keys: list[str]) -> DataFrame:
    """Compute shoelace sums per ring, signed so that exterior rings add and holes subtract in either winding order."""
    cross_product = "(x * next_y - next_x * y)"
    ring_stats = vertices.groupBy(*geometry_keys, "polygon_no", "ring_no").agg(
        expr("cast(count(*) AS INT) AS point_count"),
        expr(f"sum({cross_product}) / 2 AS area_m2"),
        expr(f"sum(((x + next_x) / 3 + origin[0]) * {cross_product}) / 2 AS moment_x"),
        expr(f"sum(((y + next_y) / 3 + origin[1]) * {cross_product}) / 2 AS moment_y"),
        expr(
            f"every(is_closed) AND abs(sum({cross_product})) > {_DEGENERATE_AREA_TOLERANCE} * max(x * x + y * y) AS is_valid"
        ),
        *(
            expr(f"{agg}({axis}) AS {agg}_{axis}")
            for axis in ("latitude", "longitude")
            for agg in ("min", "max")
        ),
        _collect_ordered_parts("point_no"),
    )
    sign = "sign(area_m2) * if(ring_no = 0, 1, -1)"
    signed_columns = {
        column: expr(f"{sign} * {column}")
        for column in ("area_m2", "moment_x", "moment_y")
    }
    is_valid = holds("is_valid AND point_count >= 4 AND geometry_type IS NOT NULL")
    return ring_stats.withColumns(
        {"is_valid": is_valid, "ring_count": lit(1), **signed_columns}
    )


def _aggregate_parts(
    parts: DataFrame, group_keys: list[str], order_column: str
) -> DataFrame:
    """Aggregate rings into polygons, or polygons into geometries."""
    return parts.groupBy(*group_keys).agg(
        *(
            F.sum(column).cast("int").alias(column)
            for column in ("point_count", "ring_count")
        ),
        *(
            F.sum(column).alias(column)
            for column in ("area_m2", "moment_x", "moment_y")
        ),
        every("is_valid").alias("is_valid"),
        *(F.min(column).alias(column) for column in ("min_latitude", "min_longitude")),
        *(F.max(column).alias(column) for column in ("max_latitude", "max_longitude")),
        _collect_ordered_parts(order_column),
    )


def _collect_ordered_parts(order_column: str) -> Column:
    return expr(f"sort_array(collect_list(struct({order_column}, text))).text AS parts")


def _join_wkt_parts(parts: Column) -> Column:
    return concat(lit("("), array_join(parts, ", "), lit(")"))
