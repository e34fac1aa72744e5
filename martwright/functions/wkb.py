"""Column expressions that encode two-dimensional, little-endian Well-Known Binary (WKB).

Components are built as hex strings, which Spark can concatenate in one step. Apply ``unhex`` to the finished geometry
to get a binary value that ``st_geomfromwkb`` or any spatial database can load.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    expr,
    forall,
    isnotnull,
    lit,
    lpad,
    regexp_replace,
    size,
    when,
)

from martwright.functions.numbers import finite_or_null

# WKB byte order marker for little-endian, and WKB geometry type codes.
_LITTLE_ENDIAN = "01"
_POINT, _POLYGON, _MULTIPOLYGON = 1, 3, 6


def with_coordinates(df: DataFrame, output_col: str, x: str, y: str) -> DataFrame:
    """Add a column with the 16 hex-encoded bytes of an (x, y) pair; null unless both values are finite.

    Spark cannot reinterpret a double as bits, so its IEEE 754 representation is computed arithmetically. Scaling by a
    power of two is exact. Negative zero is encoded as zero.
    """
    temp_cols = []
    for axis, column in (("_x", x), ("_y", y)):
        value, exponent, bits = (
            f"{axis}_{suffix}" for suffix in ("value", "power", "bits")
        )
        # The logarithm of zero is undefined, so zero gets the minimum exponent, like subnormal numbers.
        estimate = f"least(greatest(floor(log2(abs({value}))), -1022), 1023)"
        # Rounding in log2 can leave the exponent off by one; check the scaled value to correct it.
        corrected = f"{exponent} + int(abs({value}) / pow(2, {exponent}) >= 2) - int(abs({value}) < pow(2, {exponent}))"
        magnitude = f"shiftleft({exponent} + 1022, 52) + bigint(abs({value}) / pow(2, {exponent}) * {2**52}D)"
        df = (
            df.withColumn(value, finite_or_null(column))
            .withColumn(exponent, expr(estimate))
            .withColumn(exponent, expr(f"greatest({corrected}, -1022)"))
            .withColumn(
                bits, expr(f"shiftleft(bigint({value} < 0), 63) | ({magnitude})")
            )
        )
        temp_cols += [value, exponent, bits]
    return df.withColumn(
        output_col,
        concat(*(_little_endian_hex(col(bits), 8) for bits in temp_cols[2::3])),
    ).drop(*temp_cols)


def point(coordinates: Column) -> Column:
    """Encode a point."""
    return _encode_geometry(_POINT, coordinates)


def ring(coordinates: Column) -> Column:
    """Encode a polygon ring from an array of coordinates whose first and last elements are equal."""
    return _with_count_prefix(coordinates)


def polygon(rings: Column) -> Column:
    """Encode a polygon from an array of its exterior ring and its holes."""
    return _encode_geometry(_POLYGON, _with_count_prefix(rings))


def multipolygon(polygons: Column) -> Column:
    """Encode a multipolygon from an array of polygons."""
    return _encode_geometry(_MULTIPOLYGON, _with_count_prefix(polygons))


def _encode_geometry(type_code: int, body: Column) -> Column:
    return concat(lit(_LITTLE_ENDIAN + type_code.to_bytes(4, "little").hex()), body)


def _with_count_prefix(parts: Column) -> Column:
    """Concatenate the parts, prefixed with their count; return null if any part is null."""
    return when(
        forall(parts, isnotnull),
        concat(_little_endian_hex(size(parts), 4), array_join(parts, "")),
    )


def _little_endian_hex(number: Column, num_bytes: int) -> Column:
    reversed_groups = "".join(f"${group}" for group in range(num_bytes, 0, -1))
    return regexp_replace(
        lpad(F.hex(number), 2 * num_bytes, "0"), "(..)" * num_bytes, reversed_groups
    )
