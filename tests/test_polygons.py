"""Test polygon measures against exact arithmetic, and the inverse projection against an independent forward formula."""

import io
import math
import random
import re
import struct
from fractions import Fraction
from itertools import pairwise

import pytest

from martwright.functions import wkb
from martwright.operators.reshape import create_small_dataframe
from martwright.plans.lockers.jobs import district_boundary_load, district_map_geometry
from tests.support import keyed, read_published_table, read_source, rows, write_source


def project_to_grid(latitude: float, longitude: float) -> tuple[float, float]:
    """Project a point onto the boundary grid using Snyder's (1987) forward transverse Mercator series."""
    a, flattening = 6378137, 1 / 298.257222101
    e2 = flattening * (2 - flattening)

    def meridian_arc(phi: float) -> float:
        return a * (
            (1 - e2 / 4 - 3 * e2**2 / 64 - 5 * e2**3 / 256) * phi
            - (3 * e2 / 8 + 3 * e2**2 / 32 + 45 * e2**3 / 1024) * math.sin(2 * phi)
            + (15 * e2**2 / 256 + 45 * e2**3 / 1024) * math.sin(4 * phi)
            - 35 * e2**3 / 3072 * math.sin(6 * phi)
        )

    phi = math.radians(latitude)
    n = a / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    t = math.tan(phi) ** 2
    c = e2 / (1 - e2) * math.cos(phi) ** 2
    w = math.radians(longitude - 127) * math.cos(phi)
    easting = n * (w + (1 - t + c) * w**3 / 6 + (5 - 18 * t + t * t) * w**5 / 120)
    northing = (
        meridian_arc(phi)
        - meridian_arc(math.radians(38))
        + n * math.tan(phi) * (w**2 / 2 + (5 - t + 9 * c + 4 * c * c) * w**4 / 24)
    )
    return easting + 200000, northing + 600000


def parse_wkt_polygons(wkt: str) -> list[list[list[tuple[Fraction, ...]]]]:
    def parse_ring(ring: str) -> list[tuple[Fraction, ...]]:
        return [tuple(map(Fraction, point.split())) for point in ring.split(",")]

    return [
        list(map(parse_ring, re.findall(r"\(([^()]+)\)", part)))
        for part in re.findall(r"\(\(.*?\)\)", wkt)
    ]


def is_well_formed(wkt: str | None) -> bool:
    if wkt is None or wkt.count("(") != wkt.count(")"):
        return False
    rings = [ring for polygon in parse_wkt_polygons(wkt) for ring in polygon]
    return all(
        ring[0] == ring[-1]
        and sum(a[0] * b[1] - b[0] * a[1] for a, b in pairwise(ring))
        for ring in rings
    )


def compute_area_and_centroid(wkt: str) -> tuple[float, float, float]:
    area = x = y = 0
    for polygon in parse_wkt_polygons(wkt):
        for ring_index, ring in enumerate(polygon):
            edges = [(a, b, a[0] * b[1] - b[0] * a[1]) for a, b in pairwise(ring)]
            sign = (
                1
                if (sum(cross for *_, cross in edges) > 0) == (ring_index == 0)
                else -1
            )
            area += sign * sum(cross for *_, cross in edges) / 2
            x += sign * sum((a[0] + b[0]) * cross for a, b, cross in edges) / 6
            y += sign * sum((a[1] + b[1]) * cross for a, b, cross in edges) / 6
    return float(area), float(x / area), float(y / area)


def test_valid_shapes_round_trip_to_source_coordinates(spark, large_tables):
    source_wkt = (
        read_source(large_tables, "district_shapes")
        .set_index("district_code")
        .geometry_wkt
    )
    districts = keyed(district_boundary_load(spark, large_tables), "district_code")
    valid_rows = [row for row in districts.values() if row.is_valid]
    assert {code: row.is_valid for code, row in districts.items()} == source_wkt.map(
        is_well_formed
    ).to_dict()
    assert len(valid_rows) > 0.9 * len(districts)
    for row in valid_rows:
        wkt = source_wkt[row.district_code]
        area, *centroid = compute_area_and_centroid(wkt)
        assert row.area_m2 == pytest.approx(area, rel=1e-10)
        assert project_to_grid(
            row.centroid_latitude, row.centroid_longitude
        ) == pytest.approx(centroid, abs=1e-3)
        assert re.sub(r"[\d.]", "", row.wkt_degrees) == re.sub(r"[\d.]", "", wkt)
        grid_points, geo_points = (
            [tuple(map(float, p)) for p in re.findall(r"([\d.]+) ([\d.]+)", w)]
            for w in (wkt, row.wkt_degrees)
        )
        assert (
            max(
                math.dist(project_to_grid(lat, lon), point)
                for (lon, lat), point in zip(geo_points, grid_points)
            )
            < 1e-3
        )
        longitudes, latitudes = zip(*geo_points)
        assert row.point_count == len(grid_points)
        assert row[-5:-1] == pytest.approx(
            (min(latitudes), max(latitudes), min(longitudes), max(longitudes)), abs=1e-9
        )


def test_invalid_shapes_are_retained_and_reported(spark, tmp_path):
    square = "(0 0, 4 0, 4 4, 0 4, 0 0)"
    # Synthetic shapes that are deliberately malformed.
    malformed_shapes = [
        None,
        "POLYGON EMPTY",
        "POINT (1 2)",
        f"POLYGON ({square}",
        f"MULTIPOLYGON ({square})",
        f"POLYGON ({square}) extra",
        "POLYGON ((0 0, 4 0, 4 4, 0 4))",
        "POLYGON ((0 0, 4 0, 0 0))",
        "POLYGON ((0 0, 4 x, 4 4, 0 0))",
        "POLYGON ((200000.1 500000.1, 200000.2 500000.3, 200000.4 500000.7, 200000.1 500000.1))",
        f"POLYGON ({square}, (1 1, 2 2, 3 3, 1 1))",
    ]
    shapes = [
        *malformed_shapes,
        f" multipolygon(({square},(1 1,2 1,2 2,1 2,1 1)),((5 5,5 6,6e0 5,5.0 5)))",
    ]
    records = [
        {"district_code": f"{i:02}", "geometry_wkt": wkt}
        for i, wkt in enumerate(shapes)
    ]
    result_df = district_boundary_load(
        spark, write_source(tmp_path, "district_shapes", records), str(tmp_path / "out")
    )
    *invalid_rows, valid_row = rows(result_df)
    assert {row[2:] for row in invalid_rows} == {(False, *[None] * 10)}
    assert valid_row[2:6] == (True, "MULTIPOLYGON", 14, 15.5)
    assert (
        read_published_table(spark, tmp_path / "out", "invalid_shapes").count()
        == len(invalid_rows)
        == len(malformed_shapes)
    )


def decode(geometry: bytes) -> tuple[int, list | tuple]:
    """Decode little-endian WKB into its type code and nested coordinates, asserting that no bytes remain."""
    stream = io.BytesIO(geometry)

    def unpack(fmt: str) -> tuple:
        return struct.unpack(fmt, stream.read(struct.calcsize(fmt)))

    def read_list(read_item) -> list:
        return [read_item() for _ in range(unpack("<I")[0])]

    def read_geometry(*allowed_types: int) -> tuple[int, list | tuple]:
        byte_order, type_code = unpack("<BI")
        assert byte_order == 1 and type_code in allowed_types
        item_readers = {
            3: lambda: read_list(lambda: unpack("<dd")),
            6: lambda: read_geometry(3)[1],
        }
        return type_code, (
            unpack("<dd") if type_code == 1 else read_list(item_readers[type_code])
        )

    decoded = read_geometry(1, 3, 6)
    assert not stream.read()
    return decoded


def test_coordinates_are_encoded_as_ieee_754_doubles(spark):
    rng = random.Random(1)
    powers = [
        2.0**exponent
        for exponent in (-1074, -1023, -1022, -30, -1, 0, 1, 3, 29, 49, 1023)
    ]
    values = [
        0.0,
        *powers,
        *(
            math.nextafter(power, direction)
            for power in powers
            for direction in (0, math.inf)
        ),
    ]
    values += [
        math.nextafter(math.inf, 0),
        *(math.ldexp(rng.random(), rng.randint(-1070, 1023)) for _ in range(500)),
    ]
    pairs = [
        *((value, 0.0 - value) for value in values),
        (None, 1.0),
        (1.0, math.nan),
        (math.inf, 1.0),
    ]
    result = wkb.with_coordinates(
        create_small_dataframe(spark, pairs, "x double, y double"), "bytes", "x", "y"
    ).collect()
    expected_hex = [struct.pack("<dd", *pair).hex().upper() for pair in pairs[:-3]]
    assert [row.bytes for row in result] == [*expected_hex, None, None, None]


def test_wkb_geometries_decode_to_source_shapes(spark, rough_tables, tmp_path):
    source = read_source(rough_tables, "district_shapes").set_index("district_code")
    result_df = district_map_geometry(spark, rough_tables, str(tmp_path))
    districts = keyed(result_df, "district_code")
    assert {
        code: row.is_valid for code, row in districts.items()
    } == source.geometry_wkt.map(is_well_formed).to_dict()
    for row in filter(lambda row: row.is_valid, districts.values()):
        wkt, (type_code, coordinates) = source.geometry_wkt[row.district_code], decode(
            row.district_geom
        )
        polygons, expected = (
            coordinates if type_code == 6 else [coordinates]
        ), parse_wkt_polygons(wkt)
        assert (type_code, row.geometry_type) == (
            (6, "MULTIPOLYGON") if wkt.startswith("MULTI") else (3, "POLYGON")
        )
        assert [list(map(len, rings)) for rings in polygons] == [
            list(map(len, rings)) for rings in expected
        ]
        rings, points = sum(polygons, []), sum(sum(polygons, []), [])
        assert row[-4:] == (
            len(polygons),
            len(rings),
            len(points),
            len(row.district_geom),
        )
        assert all(ring[0] == ring[-1] for ring in rings)
        assert (
            max(
                math.dist(project_to_grid(y, x), point)
                for (x, y), point in zip(points, sum(sum(expected, []), []))
            )
            < 1e-3
        )
        type_code, (longitude, latitude) = decode(row.district_centroid)
        assert type_code == 1 and project_to_grid(latitude, longitude) == pytest.approx(
            compute_area_and_centroid(wkt)[1:], abs=1e-3
        )

    invalid_codes = {
        code for code, row in districts.items() if row[2:] == (False, *[None] * 7)
    }
    assert invalid_codes and invalid_codes == set(
        keyed(
            read_published_table(spark, tmp_path, "districts_without_geometry"),
            "district_code",
        )
    )


def test_preserves_single_part_multipolygons_and_duplicate_points_and_names(
    spark, tmp_path
):
    ring = "(200000 600000, 200400 600000, 200400 600000, 200400 600400, 200000 600000)"
    shapes = {
        "1": ("Ward", f"MULTIPOLYGON (({ring}))"),
        "2": ("Ward", f"POLYGON ({ring})"),
        "3": (None, None),
    }
    records = [
        {"district_code": code, "district": name, "geometry_wkt": wkt}
        for code, (name, wkt) in shapes.items()
    ]
    source_dir = write_source(
        tmp_path, "district_shapes", [*records, {"district_code": "4"}]
    )
    districts = keyed(
        district_map_geometry(spark, source_dir, str(tmp_path / "out")), "district_code"
    )
    assert (
        districts["1"].district_geom
        == struct.pack("<BII", 1, 6, 1) + districts["2"].district_geom
    )
    assert districts["2"][-5:] == ("POLYGON", 1, 1, 5, 9 + 4 + 5 * 16)
    assert decode(districts["2"].district_geom)[1][0][0] == pytest.approx((127, 38))
    assert rows(
        read_published_table(spark, tmp_path / "out", "repeated_district_names")
    ) == [("Ward", 2)]
