"""Read a directory of CSV files with mixed, undeclared encodings.

No task loads a whole file into memory. In all supported encodings, newline bytes never occur inside a multibyte
character, so Spark can split the files into lines before decoding them.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    expr,
    from_csv,
    lit,
    ltrim,
    regexp_replace,
    transform,
    try_validate_utf8,
)
from pyspark.sql.types import StructType

from martwright.functions.text import strip
from martwright.operators.checks import DataError
from martwright.operators.joins import lookup_join
from martwright.operators.ordered import first_per_key
from martwright.operators.reshape import union_all
from martwright.runtime import materialize
from martwright.sources.csv_records import (
    BYTE_ORDER_MARK,
    merge_multiline_records,
    read_lines,
    compute_record_widths,
    validate_record_widths,
)

ENCODINGS = ("utf-8", "cp949", "euc-kr")


def read_encoded_csv(
    spark: SparkSession, path: str, schema: str, encodings: Sequence[str] = ENCODINGS
) -> DataFrame:
    """Read the columns in ``schema`` from every file, adding the first ``encoding`` that decodes that entire file.

    Column order and header whitespace may differ between files. Cell values are preserved, except that empty cells
    become null. Raises if a file cannot be decoded, lacks a declared column, has an unclosed quoted cell, or has a row
    whose cell count differs from its header. UTF-8 is decoded in the JVM; only other encodings need a Python UDF.
    """
    declared_schema = StructType.fromDDL(schema)
    records = merge_multiline_records(
        union_all(_decode_files(read_lines(spark, path), encodings))
    )
    records = records.withColumn("text", regexp_replace("text", r"\r\z", "")).where(
        "text != ''"
    )
    headers = materialize(first_per_key(records, ["file"], ["place"]))
    widths = compute_record_widths(records)
    validate_record_widths(widths)
    max_width = widths.agg(F.max("most")).first()[0] or 1

    header_names = _parse_cells(
        ltrim("text", lit(BYTE_ORDER_MARK)), max_width, ignoreLeadingWhiteSpace="true"
    )
    positions = array(
        *(
            array_position(transform("names", strip), name) - 1
            for name in declared_schema.names
        )
    )
    layouts = headers.withColumn("names", header_names).select(
        "file", col("place").alias("header"), positions.alias("at")
    )
    if invalid_layout := layouts.where("array_contains(at, -1)").first():
        raise DataError(
            f"{invalid_layout.file} lacks one of the required columns {', '.join(declared_schema.names)}"
        )

    columns = (
        expr(f"nullif(cells[at[{index}]], '')").cast(field.dataType).alias(field.name)
        for index, field in enumerate(declared_schema)
    )
    data_rows = lookup_join(records, layouts, ["file"]).where("place != header")
    return data_rows.withColumn("cells", _parse_cells(col("text"), max_width)).select(
        *columns, "encoding"
    )


def _decode_files(lines: DataFrame, encodings: Sequence[str]) -> Iterator[DataFrame]:
    """Try each encoding in order, yielding the decoded lines of the files that it is the first to fully decode."""
    for encoding in encodings:
        if encoding == "utf-8":
            decoded_lines = lines.withColumn(
                "text", try_validate_utf8(col("line").cast("string"))
            )
        else:
            decoded_lines = materialize(
                lines.withColumn("text", _try_decode("line", encoding))
            )
        failed_files = materialize(
            decoded_lines.where("text IS NULL").select("file").distinct()
        )
        yield decoded_lines.join(failed_files, "file", "left_anti").drop(
            "line"
        ).withColumn("encoding", lit(encoding))
        if not (first_failure := failed_files.first()):
            return
        lines = lines.join(failed_files, "file", "left_semi")
    raise DataError(
        f"{first_failure.file} is not in any of the encodings {', '.join(encodings)}"
    )


def _try_decode(column: str, encoding: str) -> Column:
    def decode_line(line: bytes) -> str | None:
        try:
            return line.decode(encoding)
        except UnicodeDecodeError:
            return None

    @arrow_udf("string")
    def decode_udf(lines: pa.Array) -> pa.Array:
        return pa.array(
            map(decode_line, lines.to_numpy(zero_copy_only=False)), pa.string()
        )

    return decode_udf(column)


def _parse_cells(record: Column, width: int, **options: str) -> Column:
    field_names = [f"c{index}" for index in range(width)]
    parsed = from_csv(
        record,
        ", ".join(f"{name} string" for name in field_names),
        {"escape": '"', **options},
    )
    return transform(
        array(parsed), lambda cells: array(*(cells[name] for name in field_names))
    )[0]
