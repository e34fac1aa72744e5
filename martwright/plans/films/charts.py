"""Daily box-office chart parsing and derived demand metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, expr, try_divide, weekday

from martwright.functions.aggregates import total
from martwright.functions.dates import COMPACT_DATE, is_weekend, parse_date
from martwright.functions.numbers import parse_integer
from martwright.functions.text import strip
from martwright.operators.joins import lookup_join
from martwright.operators.ordered import first_per_key
from martwright.operators.quantiles import Distribution
from martwright.operators.reconcile import align_by_key
from martwright.operators.reshape import (
    cross_join_values,
    melt_numeric_columns,
    union_tagged,
)
from martwright.operators.significance import mann_whitney_test
from martwright.runtime import checkpoint
from martwright.sources.fetches import REQUEST_KEY, explode_entries

CHART_FEED = "daily_chart"

# Maps each integer output column to its field name in the feed.
NUMERIC_FIELDS = {
    "chart_rank": "rank",
    "audience": "audiCnt",
    "audience_total": "audiAcc",
    "sales_amount": "salesAmt",
    "sales_total": "salesAcc",
    "screens": "scrnCnt",
    "shows": "showCnt",
}

DAILY_MEASURES = ("audience", "shows", "audience_per_show")


def add_market_and_chart_date(fetches: DataFrame) -> DataFrame:
    """Add ``market`` and ``chart_date`` columns to the chart fetches, dropping rows with an invalid date."""
    dated_fetches = fetches.withColumns(
        {"market": col("subject"), "chart_date": parse_date("page_key", COMPACT_DATE)}
    )
    return dated_fetches.where("chart_date IS NOT NULL")


def parse_chart_rows(latest_fetches: DataFrame) -> DataFrame:
    """Parse one successful fetch per day into typed rows per market, day and film, keeping each film's first entry.

    Entries are deduplicated per request to reuse the partitioning from selecting the latest fetches.
    """
    fields = ["movieCd", "movieNm", "openDt", *NUMERIC_FIELDS.values()]
    films = explode_entries(
        add_market_and_chart_date(latest_fetches),
        fields,
        keep=[*REQUEST_KEY, "market", "chart_date", "fetch_id"],
    )
    return first_per_key(
        films.where("movieCd != ''"), [*REQUEST_KEY, "movieCd"], ["entry_no"]
    ).select(
        "market",
        "chart_date",
        col("movieCd").alias("movie_code"),
        col("movieNm").alias("title"),
        parse_date(strip("openDt")).alias("open_date"),
        *(
            parse_integer(strip(field)).alias(column)
            for column, field in NUMERIC_FIELDS.items()
        ),
        "fetch_id",
    )


def find_failed_days(classified_fetches: DataFrame) -> DataFrame:
    """Return the requested days with no successful fetch, so they can be retried."""
    return (
        classified_fetches.groupBy(col("subject").alias("market"), "page_key")
        .agg(
            count("*").alias("attempts"),
            expr("count_if(outcome = 'http_failure') AS http_failures"),
            expr("count_if(outcome = 'bad_payload') AS bad_payloads"),
            F.max("fetched_at").alias("last_attempt_at"),
        )
        .where("attempts = http_failures + bad_payloads")
    )


def reconcile_listings(cards: DataFrame, chart: DataFrame) -> DataFrame:
    """Count the titles in each source, the titles in both, and audience mismatches per listed market and day.

    The sources have no common ID, so title is used in the join key and films sharing a title are summed first.
    """
    key_columns = ["market", "chart_date", "title"]
    listings = cards.withColumn(
        "chart_date", parse_date("page_key", COMPACT_DATE)
    ).withColumnsRenamed(
        {"daily_audience": "audience", "total_audience": "audience_total"}
    )
    metrics = ("audience", "audience_total")
    sources = {
        "listing": listings.select(*key_columns, *metrics),
        "chart": chart.select(*key_columns, *metrics),
    }
    totals = (
        union_tagged(sources, "source")
        .groupBy(*key_columns, "source")
        .agg(*(F.sum(metric).alias(metric) for metric in metrics))
    )
    return (
        align_by_key(
            totals.where("title IS NOT NULL"), key_columns, "source", list(sources)
        )
        .groupBy("market", "chart_date")
        .agg(
            count("listing").alias("listed_titles"),
            count("chart").alias("chart_titles"),
            expr(
                "count_if(listing IS NOT NULL AND chart IS NOT NULL) AS common_titles"
            ),
            *(
                expr(
                    f"count_if(listing.{metric} != chart.{metric}) AS {metric}_mismatches"
                )
                for metric in metrics
            ),
        )
        .where("listed_titles > 0")
    )


def compute_exposure_efficiency(chart: DataFrame) -> DataFrame:
    """Compute audience per day, show and screen for films with at least their market's median number of shows."""
    films = checkpoint(
        chart.groupBy("market", "movie_code").agg(
            F.min("title").alias("title"),
            count("*").alias("chart_days"),
            total("audience").alias("audience"),
            total("shows").alias("shows"),
            total("screens").alias("screen_days"),
        )
    )
    medians = Distribution(films, "shows", ["market"]).quantiles(median_shows=0.5)
    return (
        lookup_join(films, medians, ["market"])
        .where("shows >= median_shows")
        .selectExpr(
            *films.columns,
            "audience / chart_days AS avg_daily_audience",
            "try_divide(audience, shows) AS audience_per_show",
            "try_divide(audience, screen_days) AS audience_per_screen_day",
            "try_divide(shows, screen_days) AS shows_per_screen_day",
        )
    )


def compute_daily_measures(
    chart: DataFrame, window_days: Sequence[int] = (14, 365)
) -> DataFrame:
    """Return each market's daily measures in long format, repeated for each trailing window that contains the day."""
    totals = (
        chart.groupBy("market", "chart_date")
        .agg(F.sum("audience").alias("audience"), F.sum("shows").alias("shows"))
        .withColumn("audience_per_show", try_divide("audience", "shows"))
        .withColumn(
            "age",
            datediff(
                F.max("chart_date").over(Window.partitionBy("market")), "chart_date"
            ),
        )
    )
    windowed = cross_join_values(totals, "window_days", window_days).where(
        "age < window_days"
    )
    return melt_numeric_columns(
        windowed, ["market", "window_days", "chart_date"], DAILY_MEASURES, "measure"
    )


def compute_weekday_means(daily_measures: DataFrame) -> DataFrame:
    """Compute the mean of each daily measure by day of the week (Monday = 0)."""
    return daily_measures.groupBy(
        "market", "window_days", "measure", weekday("chart_date").alias("weekday")
    ).agg(count("value").alias("days"), avg("value").alias("mean_value"))


def compare_weekend_to_weekday(daily_measures: DataFrame) -> DataFrame:
    """Compare weekend and weekday values of each measure by mean, ratio, Mann-Whitney U test and effect size."""
    group_columns = ["market", "window_days", "measure"]
    flagged_days = daily_measures.withColumn("on_weekend", is_weekend("chart_date"))
    value_exprs = {
        "weekend": "if(on_weekend, value, NULL)",
        "weekday": "if(on_weekend, NULL, value)",
    }
    means = flagged_days.groupBy(*group_columns).agg(
        *(
            expr(f"count({value_expr}) AS {day_type}_days")
            for day_type, value_expr in value_exprs.items()
        ),
        *(
            expr(f"avg({value_expr}) AS {day_type}_mean")
            for day_type, value_expr in value_exprs.items()
        ),
    )
    test_results = mann_whitney_test(flagged_days, "value", "on_weekend", group_columns)
    return means.withColumn("ratio", try_divide("weekend_mean", "weekday_mean")).join(
        test_results, group_columns, "left"
    )
