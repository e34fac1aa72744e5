"""Shared test helpers for building small datasets and comparing job output with reference SQL."""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.sources.tables import SCHEMAS
from martwright.sources.warehouse import Warehouse
from martwright.specs import build_spec_sql


@contextmanager
def override_spark_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Apply session settings for the duration of a ``with`` block, then reset them to Spark's defaults."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return sorted(
        map(tuple, df.select(*columns or df.columns).collect()), key=_sort_key
    )


def keyed(df: DataFrame, *key_columns: str) -> dict:
    """Collect the rows into a dict indexed by the key columns, asserting that the key is unique."""
    collected = df.collect()
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[name] for name in key_columns)
        ): row
        for row in collected
    }
    assert len(rows_by_key) == len(collected), f"{key_columns} is not unique"
    return rows_by_key


def write_source(source_dir: Path, name: str, records: Iterable[dict]) -> str:
    """Write a raw table from partial records, filling missing columns with nulls, and return the source directory."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(
        pa.Table.from_pylist(list(records), schema), source_dir / f"{name}.parquet"
    )
    return str(source_dir)


def read_source(source_dir: str, name: str) -> pd.DataFrame:
    """Read a raw table into pandas for brute-force reference calculations."""
    return pq.read_table(f"{source_dir}/{name}.parquet").to_pandas()


def read_published_table(spark: SparkSession, output_dir: Path, name: str) -> DataFrame:
    """Read the current version of a table written by a job."""
    return Warehouse(spark, str(output_dir)).read(name)


def list_export_files(output_dir: Path, name: str) -> list[Path]:
    """List the part files of the current version of an export."""
    return sorted(
        Path(Warehouse(SparkSession.active(), str(output_dir)).location(name)).glob(
            "part-*"
        )
    )


def read_export(output_dir: Path, name: str) -> pd.DataFrame:
    """Read all part files of the current version of a CSV export into one pandas DataFrame."""
    parts = map(pd.read_csv, list_export_files(output_dir, f"{name}.csv"))
    return pd.concat([part for part in parts if len(part)], ignore_index=True)


def make_fetch_record(
    fetch_id: int,
    feed: str,
    body: object,
    subject: str = "s",
    page_key: str = "1",
    **overrides,
) -> dict:
    """Build a successful fetch record dated ``fetch_id`` minutes into 2026, JSON-encoding a non-null, non-string body."""
    return {
        "fetch_id": fetch_id,
        "feed": feed,
        "subject": subject,
        "page_key": page_key,
        "url": "https://films.example/list?page=1",
        "fetched_at": datetime(2026, 1, 1) + timedelta(minutes=fetch_id),
        "http_status": 200,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    } | overrides


def make_chart_payload(*films: dict) -> dict:
    """Build the response payload for a daily box office chart."""
    return {"boxOfficeResult": {"dailyBoxOfficeList": list(films)}}


def run_spec_sql(source_dir: str, name: str) -> pd.DataFrame:
    """Run the named SQL spec and return the result as a pandas DataFrame."""
    columns, records = run_sql(source_dir, build_spec_sql(name))
    return pd.DataFrame(records, columns=columns)


def run_sql(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over views of the tables in a source directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(
    df: DataFrame, source_dir: str, sql: str, ignore_columns: Sequence[str] = ()
) -> None:
    """Assert that ``df`` has the query's columns and rows, except ``ignore_columns``, which SQL cannot express."""
    columns, expected = run_sql(source_dir, sql)
    assert [column for column in df.columns if column not in ignore_columns] == columns
    actual = zip(*df.select(*columns).toArrow().to_pydict().values(), strict=True)
    assert_same_rows(actual, expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs contain the same rows in any order, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _values_match(a, b) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=2e-9)
    return a == b


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]
