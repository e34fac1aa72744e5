"""Read CSV files with a header row using a declared schema, and write CSV output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

from martwright.operators.checks import require_columns
from martwright.sources.csv_records import compute_record_widths, validate_record_widths
from martwright.sources.encoded_csv import read_encoded_csv

# RFC 4180: quotes inside a cell are escaped by doubling, and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in ``schema`` from UTF-8 CSV files, matching them by header name.

    Fails on a missing column, an unparseable cell, or a row whose cell count differs from its header. Files are not
    splittable in Spark's ``multiLine`` mode, so input with line breaks inside cells is parsed by ``read_encoded_csv``
    instead.
    """
    widths = compute_record_widths(
        spark.read.text(path).selectExpr("_metadata.file_path AS file", "value AS text")
    )
    if not widths.where("is_open").isEmpty():
        return read_encoded_csv(spark, path, schema, ["utf-8"]).drop("encoding")
    validate_record_widths(widths)
    declared_schema = StructType.fromDDL(schema)
    options = CSV_OPTIONS | {"mode": "FAILFAST", "enforceSchema": False}
    header = spark.read.options(**options).csv(path).columns
    column_names = [name.strip() for name in header]
    require_columns(column_names, declared_schema.names, path)
    column_types = [
        (
            declared_schema[name].dataType
            if name in declared_schema.names
            else StringType()
        )
        for name in column_names
    ]
    file_schema = StructType(list(map(StructField, header, column_types)))
    return (
        spark.read.options(**options)
        .schema(file_schema)
        .csv(path)
        .toDF(*column_names)
        .select(*declared_schema.names)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 part files, each with a header, to a new directory. Nested columns are serialized as JSON."""
    json_columns = {
        field.name: to_json(field.name)
        for field in df.schema
        if not isinstance(field.dataType, AtomicType)
    }
    df.withColumns(json_columns).write.options(**CSV_OPTIONS).csv(path)
