"""Classify landed HTTP responses, deduplicate them per request, and extract their entries.

A request is keyed by ``(feed, subject, page_key)`` and may have been fetched many times. A fetch is *good* if it has
status 200 and a body; for JSON feeds, the body must also be valid JSON that contains the feed's entry list. A request's
*current* fetch is its latest good one, so a later failure never overwrites valid data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    asc,
    col,
    count,
    desc,
    expr,
    from_json,
    inline,
    posexplode,
    struct,
    when,
)

from martwright.functions.json import parse_object
from martwright.functions.numbers import parse_integer
from martwright.functions.rules import first_matching_rule
from martwright.operators.joins import lookup_join
from martwright.operators.ordered import first_per_key
from martwright.runtime import checkpoint

REQUEST_KEY = ["feed", "subject", "page_key"]

# Path to each JSON feed's entry list. Entries stay JSON strings here, so one malformed entry cannot invalidate a page.
_ENTRY_LIST_PATHS = {
    "locker_registry": "lockerService.row",
    "locker_fixes": "fixes",
    "daily_chart": "boxOfficeResult.dailyBoxOfficeList",
    "lexicon": "entries",
}
_PAYLOAD_SCHEMA = """
    lockerService: struct<list_total_count: string, row: array<string>>,
    fixes: array<string>,
    boxOfficeResult: struct<dailyBoxOfficeList: array<string>>,
    entries: array<string>, stopwords: array<string>"""


def classify_fetches(fetches: DataFrame) -> DataFrame:
    """Add the parsed ``payload``, its ``entries`` and the ``outcome``: good, http_failure or bad_payload."""
    is_json = f"feed IN {tuple(_ENTRY_LIST_PATHS)}"
    when_clauses = " ".join(
        f"WHEN '{feed}' THEN payload.{path}" for feed, path in _ENTRY_LIST_PATHS.items()
    )
    failure_rules = [
        ("http_status IS DISTINCT FROM 200", "http_failure"),
        (f"body IS NULL OR {is_json} AND entries IS NULL", "bad_payload"),
    ]
    return (
        fetches.withColumn(
            "payload", when(expr(is_json), parse_object("body", _PAYLOAD_SCHEMA))
        )
        .withColumn("entries", expr(f"CASE feed {when_clauses} END"))
        .withColumn("outcome", first_matching_rule(failure_rules, "good"))
    )


def get_current_fetches(fetches: DataFrame, *feeds: str) -> DataFrame:
    """Classify the fetches of the given feeds and return the latest good fetch for each request."""
    return get_latest_good_fetches(_classify_http_ok_fetches(fetches, feeds))


def get_latest_good_fetches(classified_fetches: DataFrame) -> DataFrame:
    """Like ``get_current_fetches``, but for fetches that are already classified."""
    return _select_good_fetch_per_request(
        classified_fetches, [desc("fetched_at"), desc("fetch_id")]
    )


def get_earliest_good_fetches(fetches: DataFrame, *feeds: str) -> DataFrame:
    """Return the earliest good fetch for each request of the given feeds, i.e. a build's input before any re-fetch."""
    return _select_good_fetch_per_request(
        _classify_http_ok_fetches(fetches, feeds), [asc("fetched_at"), asc("fetch_id")]
    )


def _classify_http_ok_fetches(fetches: DataFrame, feeds: Sequence[str]) -> DataFrame:
    return classify_fetches(
        fetches.where(col("feed").isin(*feeds)).where(
            "http_status = 200 AND body IS NOT NULL"
        )
    )


def _select_good_fetch_per_request(
    classified_fetches: DataFrame, order_by: Sequence[Column]
) -> DataFrame:
    # Sort bad payloads last and drop them after deduplication; filtering first would parse every body twice.
    return first_per_key(
        classified_fetches, REQUEST_KEY, [expr("outcome != 'good'"), *order_by]
    ).where("outcome = 'good'")


def explode_entries(
    classified_fetches: DataFrame,
    fields: Sequence[str],
    keep: Sequence[str] = ("subject",),
) -> DataFrame:
    """Return one row per entry with the ``keep`` columns, a zero-based ``entry_no`` and the requested ``fields``."""
    exploded_df = classified_fetches.select(
        *keep, posexplode("entries").alias("entry_no", "entry")
    )
    parsed_entry = from_json("entry", ", ".join(f"`{name}` string" for name in fields))
    # The generator blocks predicate pushdown, so filters on the fields cannot cause the JSON to be parsed again.
    return exploded_df.select(*keep, "entry_no", inline(array(parsed_entry)))


def audit_requests(fetches: DataFrame) -> DataFrame:
    """Report each request's attempts, failures, current fetch, and rows received versus a paginated feed's total."""
    declared_total = when(
        expr("feed = 'locker_registry'"),
        parse_integer("payload.lockerService.list_total_count"),
    )
    fetch_summary = struct(
        "fetched_at",
        "fetch_id",
        array_size("entries").cast("bigint").alias("rows_received"),
        declared_total.alias("declared_total"),
    )
    request_stats = checkpoint(
        classify_fetches(fetches)
        .select(
            *REQUEST_KEY,
            "outcome",
            when(expr("outcome = 'good'"), fetch_summary).alias("receipt"),
        )
        .groupBy(*REQUEST_KEY)
        .agg(
            count("*").alias("attempts"),
            expr("count_if(outcome = 'http_failure') AS http_failures"),
            expr("count_if(outcome = 'bad_payload') AS bad_payloads"),
            expr("max(receipt).fetch_id AS current_fetch_id"),
            expr("max(receipt).rows_received AS rows_received"),
            expr("max(receipt).declared_total AS declared_total"),
        )
    )
    shortfalls = (
        request_stats.where("feed = 'locker_registry'")
        .groupBy("feed", "subject")
        .agg(expr("max(declared_total) - sum(rows_received) AS subject_shortfall"))
    )
    return lookup_join(request_stats, shortfalls, ["feed", "subject"])
