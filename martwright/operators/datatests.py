"""Named data quality tests that record failures along with the violating rows."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from martwright.operators.checks import find_duplicate_keys
from martwright.operators.reshape import (
    count_per_table,
    create_small_dataframe,
    union_all,
)


def not_null(column: str) -> Column:
    """Expect the column to be non-null."""
    return isnotnull(column)


def accepted_values(column: str, values: Iterable) -> Column:
    """Expect the column to be one of ``values``."""
    return col(column).isin(*values)


def in_range(column: str, low: float, high: float) -> Column:
    """Expect the column to be between ``low`` and ``high``, inclusive."""
    return col(column).between(low, high)


def derived_from(column: str, formula: str, tolerance: float) -> Column:
    """Expect the column to match the SQL expression ``formula`` within ``tolerance``."""
    return F.abs(col(column) - expr(formula)) <= tolerance


@dataclass(frozen=True)
class TableTests:
    """A suite of named data quality tests for one table.

    A row fails an ``expect`` test only when the condition is false, so a null fails only ``not_null``. For a
    ``unique`` test, every row after the first with the same key counts as a failure.
    """

    table_name: str
    rows: DataFrame
    expect: Mapping[str, Column] = field(default_factory=dict)
    unique: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def violations(self) -> DataFrame:
        """Return each test's failing rows or duplicate keys, serialized as JSON. All expectations share one scan."""
        violation_dfs = [
            find_duplicate_keys(self.rows, key).select(
                lit(name).alias("test_name"),
                expr("copies - 1 AS failures"),
                _row_to_json(key),
            )
            for name, key in self.unique.items()
        ]
        if self.expect:
            failed_tests = array(
                *(when(~condition, name) for name, condition in self.expect.items())
            )
            failed_df = self.rows.withColumn("_failed", explode(failed_tests)).where(
                "_failed IS NOT NULL"
            )
            violation_dfs.append(
                failed_df.select(
                    expr("_failed AS test_name"),
                    expr("1L AS failures"),
                    _row_to_json(self.rows.columns),
                )
            )
        return union_all(violation_dfs).select(
            lit(self.table_name).alias("table_name"), "*"
        )


def find_violations(suites: Iterable[TableTests]) -> DataFrame:
    """Return ``table_name``, ``test_name``, ``failures`` and ``violating_row`` for every violation in the suites."""
    return union_all(suite.violations() for suite in suites)


def summarize_test_results(
    suites: Sequence[TableTests], violations: DataFrame
) -> DataFrame:
    """Return one row per test, passed or failed, from the (usually persisted) output of ``find_violations``."""
    tests = (
        (suite.table_name, name)
        for suite in suites
        for name in (*suite.unique, *suite.expect)
    )
    tables = {
        suite.table_name: suite.rows.selectExpr("true AS row") for suite in suites
    }
    failure_counts = violations.groupBy("table_name", "test_name").agg(
        F.sum("failures").alias("failures")
    )
    return (
        create_small_dataframe(
            violations.sparkSession, tests, "table_name string, test_name string"
        )
        .join(count_per_table(tables, "count(row) AS rows_checked"), "table_name")
        .join(failure_counts, ["table_name", "test_name"], "left")
        .fillna({"failures": 0})
        .selectExpr(
            "test_name",
            "table_name",
            "rows_checked",
            "failures",
            "failures = 0 AS passed",
        )
    )


def _row_to_json(columns: Sequence[str]) -> Column:
    return to_json(struct(*columns), {"ignoreNullFields": "false"}).alias(
        "violating_row"
    )
