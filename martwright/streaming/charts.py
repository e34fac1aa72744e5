"""Streaming job that updates the daily box-office chart as fetched responses arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.ordered import first_per_key
from martwright.operators.reshape import union_all
from martwright.plans.films.charts import (
    CHART_FEED,
    parse_chart_rows,
    add_market_and_chart_date,
)
from martwright.runtime import checkpoint, run_in_parallel
from martwright.sources.fetches import classify_fetches
from martwright.streaming.landing import LandingZone
from martwright.streaming.table import ChangeSet, UpsertTable

_DAILY_KEY = ["market", "chart_date"]
_COLUMNS = [
    *_DAILY_KEY,
    "movie_code",
    "title",
    "chart_rank",
    "audience",
    "sales_amount",
    "screens",
    "shows",
    "fetch_id",
]
_SCHEMA = """market string, chart_date date, movie_code string, title string, chart_rank bigint, audience bigint,
    sales_amount bigint, screens bigint, shows bigint, fetch_id bigint, fetched_at timestamp_ntz"""


def start_chart_stream(
    spark: SparkSession, landing: LandingZone, output_dir: str, unit: str = "month"
) -> StreamingQuery:
    """Start a stream that upserts each day's latest successful fetch and logs failures to ``failed_fetches``."""
    table = _build_chart_table(spark, output_dir, unit)

    def process_batch(fetches: DataFrame, batch_id: int) -> None:
        failure_writer = (
            fetches.where("outcome != 'good'").drop("entries").write.mode("overwrite")
        )
        log_failures = partial(
            failure_writer.parquet, f"{output_dir}/failed_fetches/batch={batch_id}"
        )
        run_in_parallel(
            spark,
            [
                log_failures,
                partial(
                    table.apply, batch_id, partial(_build_chart_changes, fetches, table)
                ),
            ],
        )

    fetch_stream = landing.read(spark, "web_fetches").where(col("feed") == CHART_FEED)
    return landing.start(
        classify_fetches(fetch_stream).drop("body", "payload"),
        process_batch,
        f"{table.path}_progress",
    )


def read_chart(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the chart, with one row per market, day and film from each day's latest successful fetch."""
    return (
        _build_chart_table(spark, output_dir)
        .read()
        .where("movie_code IS NOT NULL")
        .select(*_COLUMNS)
    )


def _build_chart_table(
    spark: SparkSession, output_dir: str, unit: str = "month"
) -> UpsertTable:
    return UpsertTable(spark, f"{output_dir}/daily_chart", _SCHEMA, "chart_date", unit)


def _build_chart_changes(fetches: DataFrame, table: UpsertTable) -> ChangeSet:
    """Build the change set that replaces the rows of each market and day that has a newer successful fetch.

    A sentinel row with a null ``movie_code`` records each day's source fetch, even if that fetch listed no films.
    """
    successful_fetches = add_market_and_chart_date(fetches.where("outcome = 'good'"))
    stored_fetches = table.read(
        table.periods_of(successful_fetches).__contains__
    ).where("movie_code IS NULL")
    newer_fetches = checkpoint(
        first_per_key(
            successful_fetches, _DAILY_KEY, [desc("fetched_at"), desc("fetch_id")]
        )
        .join(
            stored_fetches.selectExpr(*_DAILY_KEY, "(fetched_at, fetch_id) AS shown"),
            _DAILY_KEY,
            "left",
        )
        .where("shown IS NULL OR shown < (fetched_at, fetch_id)")
    )
    new_rows = union_all(
        [
            parse_chart_rows(newer_fetches).select(*_COLUMNS),
            newer_fetches.select(*_DAILY_KEY, "fetch_id", "fetched_at"),
        ]
    )
    return ChangeSet(
        removed=newer_fetches.select(*_DAILY_KEY), added=checkpoint(new_rows)
    )
