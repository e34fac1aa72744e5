"""Readers and data quality checks for the experiment's raw exports."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from martwright.operators.reshape import union_all, union_tagged
from martwright.operators.significance import ARMS
from martwright.sources.csv import read_csv
from martwright.sources.files import exists
from martwright.sources.tables import read_table, read_tables

PLANS = ("monthly", "yearly")
INQUIRY_TYPES = ("refund", "receipt", "service", "stop_renewal")

FEED_SCHEMAS = {
    "activity": "user_id bigint, record_date date, device string, visits int, clicks_monthly int, clicks_yearly int",
    "payment": "user_id bigint, record_date date, subscription_type string, amount double, payment_status string",
    "subscription": "user_id bigint, record_date date, subscription_type string, unsubscribed_date date",
    "inquiry": "user_id bigint, record_date date, inquiry_type string",
}

KNOWN_CODES = {
    "arm": ARMS,
    "user_type": ("new", "returning"),
    "subscription_type": PLANS,
    "payment_status": ("success", "failed"),
    "inquiry_type": INQUIRY_TYPES,
}


class Exports(NamedTuple):
    """The members table, plus the other four exports unioned into ``records`` and tagged with a ``feed`` column."""

    members: DataFrame
    records: DataFrame

    @property
    def enrolled(self) -> DataFrame:
        """The members who were assigned to an arm."""
        return self.members.where(col("arm").isin(*ARMS))

    def feed(self, *names: str) -> DataFrame:
        """Return the records from the given feeds."""
        return self.records.where(col("feed").isin(*names))


def read_exports(spark: SparkSession, source_dir: str) -> Exports:
    """Read ``members`` and one ``<feed>.csv`` per export, falling back to the combined ``trial_records`` table."""
    if not exists(spark, f"{source_dir}/activity.csv"):
        return Exports(*read_tables(spark, source_dir, "members", "trial_records"))
    feeds = {
        feed: read_csv(spark, f"{source_dir}/{feed}.csv", schema)
        for feed, schema in FEED_SCHEMAS.items()
    }
    return Exports(
        read_table(spark, source_dir, "members"), union_tagged(feeds, "feed")
    )


def count_export_issues(exports: Exports) -> DataFrame:
    """Count each export's duplicate rows and, per column, its rows with nulls or unknown codes."""
    columns_by_feed = {
        feed: StructType.fromDDL(schema).names for feed, schema in FEED_SCHEMAS.items()
    }
    members = exports.members.withColumn("feed", lit("members"))
    return union_all(
        [
            _count_issues(members, {"members": exports.members.columns}),
            _count_issues(exports.records, columns_by_feed),
        ]
    )


def _count_issues(df: DataFrame, columns_by_feed: dict[str, list[str]]) -> DataFrame:
    checks = [("repeated_rows", "*", "sum(count - 1)")]
    for column in df.drop("feed").columns:
        checks.append(("nulls", column, f"sum(if({column} IS NULL, count, 0))"))
        if column in KNOWN_CODES:
            checks.append(
                (
                    "unknown_codes",
                    column,
                    f"sum(if({column} NOT IN {KNOWN_CODES[column]}, count, 0))",
                )
            )
    issue_structs = ", ".join(
        f"('{issue}' AS issue, '{name}' AS column_name, {count_expr} AS row_count)"
        for issue, name, count_expr in checks
    )
    in_feed_schema = " OR ".join(
        f"export = '{feed}' AND column_name IN {('*', *names)}"
        for feed, names in columns_by_feed.items()
    )
    return (
        df.groupBy(*df.columns)
        .count()
        .groupBy("feed")
        .agg(expr(f"array({issue_structs}) AS issues"))
        .selectExpr("feed AS export", "inline(issues)")
        .where(in_feed_schema)
    )
