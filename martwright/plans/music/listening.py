"""Charts and summaries of plays.

Plays are aggregated by user and song before the catalog join, and top-k limits are applied map-side, so shared
accounts and hit songs do not cause data skew. Items are identified by id, never by name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    dayofweek,
    desc,
    expr,
    hour,
    weekday,
    when,
)

from martwright.functions import ColumnOrName
from martwright.functions.aggregates import total
from martwright.functions.dates import in_year
from martwright.functions.json import json_field
from martwright.functions.numbers import round_for_comparison, age_decade
from martwright.functions.rules import fill_unknown
from martwright.operators.activity import deduplicate_events
from martwright.operators.cleaning import mode_by_group
from martwright.operators.joins import lookup_join
from martwright.operators.ordered import add_row_numbers, top_k
from martwright.operators.profiling import with_share
from martwright.operators.reshape import melt
from martwright.runtime import checkpoint

CHART_LENGTH = 20


def get_unique_plays(events: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return deduplicated play events with the given columns."""
    return deduplicate_events(events.where("event_type = 'play'"), *columns)


def build_year_end_predicate(year: int) -> str:
    """Return a predicate for events up to the end of ``year``, in a form that supports pushdown."""
    return f"event_at < TIMESTAMP_NTZ '{year + 1}-01-01'"


def get_artist_names(catalog: DataFrame) -> DataFrame:
    """Return one name per non-null artist id, taking the lexicographically smallest spelling in the catalog."""
    return (
        catalog.where("artist_id IS NOT NULL")
        .groupBy("artist_id")
        .agg(F.min("artist_name").alias("artist_name"))
    )


def get_song_details(catalog: DataFrame) -> DataFrame:
    """Return each song's title, duration, artist id and canonical artist name."""
    songs = catalog.select("song_id", "song_title", "duration_seconds", "artist_id")
    return lookup_join(songs, get_artist_names(catalog), ["artist_id"])


def build_top_charts(
    plays: DataFrame,
    catalog: DataFrame,
    group_cols: Sequence[str] = (),
    limit: int = CHART_LENGTH,
) -> DataFrame:
    """Return the most played catalog songs and known artists per group, breaking ties by name, then id."""
    items_expr = """inline(array(
        ('song' AS chart, song_id AS item_id, song_title AS item_name),
        ('artist' AS chart, artist_id AS item_id, artist_name AS item_name)))"""
    play_counts = (
        lookup_join(
            plays.groupBy(*group_cols, "song_id").count(),
            get_song_details(catalog),
            ["song_id"],
            "inner",
        )
        .selectExpr(*group_cols, "count", items_expr)
        .where("item_id IS NOT NULL")
        .groupBy(*group_cols, "chart", "item_id", "item_name")
        .agg(F.sum("count").alias("plays"))
    )
    ranked = top_k(
        play_counts,
        [*group_cols, "chart"],
        _chart_sort_order("plays"),
        limit,
        "chart_rank",
    )
    return ranked.select(
        *group_cols, "chart", "chart_rank", "item_id", "item_name", "plays"
    )


def build_release_chart(catalog: DataFrame, year: int) -> DataFrame:
    """Rank all artists with a release in ``year`` by the number of albums they released that year."""
    releases = (
        catalog.where(
            f"release_date BETWEEN DATE '{year}-01-01' AND DATE '{year}-12-31'"
        )
        .groupBy("artist_id")
        .agg(count_distinct("album_id").alias("item_count"))
        .join(get_artist_names(catalog), "artist_id")
        .withColumnsRenamed({"artist_id": "item_id", "artist_name": "item_name"})
    )
    return add_row_numbers(
        releases, [], _chart_sort_order("item_count"), "place"
    ).selectExpr(
        "'releases' AS chart",
        "int(place) AS chart_rank",
        "item_id",
        "item_name",
        "item_count",
    )


def _chart_sort_order(count_col: str) -> list[ColumnOrName]:
    return [desc(count_col), asc_nulls_last("item_name"), "item_id"]


def build_year_summaries(plays: DataFrame, catalog: DataFrame, year: int) -> DataFrame:
    """Return one row per user with a play in ``year``, aggregating by song, then artist, then user.

    ``plays`` must contain all plays up to the end of the year. Earlier years only determine which artists are new.
    """
    month_cols = [f"month_{month}" for month in range(1, 13)]
    catalog_songs = get_song_details(catalog).withColumn(
        "listed_song_id", col("song_id")
    )
    return (
        lookup_join(
            _aggregate_user_song_plays(plays, year, month_cols),
            catalog_songs,
            ["song_id"],
        )
        .groupBy("user_id", "artist_id", "artist_name")
        .agg(
            *(F.sum(name).alias(name) for name in ("plays", *month_cols)),
            total(expr("plays * duration_seconds")).alias("total_seconds"),
            expr("count_if(plays > 0 AND song_id IS NOT NULL) AS distinct_songs"),
            _most_played("listed_song_id", "song_title").alias("top_song"),
            F.max("last_played_at").alias("last_played_at"),
            bool_or("heard_before").alias("heard_before"),
        )
        .where("plays > 0")
        .groupBy("user_id")
        .agg(
            F.sum("plays").alias("plays"),
            array(*map(F.sum, month_cols)).alias("monthly_plays"),
            F.sum("total_seconds").alias("total_seconds"),
            F.sum("distinct_songs").alias("distinct_songs"),
            F.min("top_song")["id"].alias("top_song_id"),
            _most_played("artist_id", "artist_name")["id"].alias("top_artist_id"),
            expr("count_if(artist_id IS NOT NULL AND NOT heard_before) AS new_artists"),
            F.max("last_played_at").alias("last_played_at"),
        )
    )


def _aggregate_user_song_plays(
    plays: DataFrame, year: int, month_cols: Sequence[str]
) -> DataFrame:
    """Compute yearly and monthly play counts, last play time and a played-before-``year`` flag per user and song."""
    return (
        plays.withColumn("played_at", when(in_year("event_at", year), col("event_at")))
        .groupBy("user_id", "song_id")
        .agg(
            count("played_at").alias("plays"),
            *(
                expr(f"count_if(month(played_at) = {month}) AS {name}")
                for month, name in enumerate(month_cols, 1)
            ),
            F.max("played_at").alias("last_played_at"),
            expr("any(played_at IS NULL) AS heard_before"),
        )
    )


def _most_played(id_col: str, name_col: str) -> Column:
    """Return the group's top item as a struct that sorts in chart order and has ``id`` as its last field."""
    sort_key = f"struct(-plays, {name_col} IS NULL, {name_col}, {id_col} AS id)"
    return expr(f"min(if(plays > 0 AND {id_col} IS NOT NULL, {sort_key}, NULL))")


def join_artist_id(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``artist_id`` from the catalog, dropping rows whose song has no known artist."""
    return lookup_join(
        plays,
        catalog.where("artist_id IS NOT NULL").select("song_id", "artist_id"),
        ["song_id"],
        "inner",
    )


def find_discovered_artists(
    plays: DataFrame, catalog: DataFrame, year: int
) -> DataFrame:
    """Find the artists that each user first played in ``year``. ``plays`` must contain all plays up to year end."""
    return (
        join_artist_id(plays, catalog)
        .groupBy("user_id", "artist_id")
        .agg(F.min("event_at").alias("first_played_at"), count("*").alias("plays"))
        .where(in_year("first_played_at", year))
        .transform(lookup_join, get_artist_names(catalog), ["artist_id"])
        .select("user_id", "artist_id", "artist_name", "first_played_at", "plays")
    )


def rank_artist_listeners(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank each artist's listeners by play count, also expressing the rank as a top percentage."""
    play_counts = (
        join_artist_id(plays, catalog)
        .groupBy("artist_id", "user_id")
        .agg(count("*").alias("plays"))
    )
    return add_row_numbers(
        play_counts,
        ["artist_id"],
        [desc("plays"), "user_id"],
        "listener_rank",
        "listeners",
    ).selectExpr(
        "artist_id",
        "user_id",
        "plays",
        "listeners",
        "listener_rank",
        "100 * listener_rank / listeners AS top_percent",
    )


def find_above_average_songs(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find the songs that each user plays more often than the song's average listener, ranked by the difference."""
    play_counts = checkpoint(
        plays.groupBy("user_id", "song_id").agg(count("*").alias("plays"))
    )
    song_averages = (
        play_counts.groupBy("song_id")
        .agg(avg("plays").alias("avg_plays"))
        .join(catalog.select("song_id", "song_title"), "song_id", "left")
    )
    above_average = lookup_join(play_counts, song_averages, ["song_id"]).where(
        "plays > avg_plays"
    )
    sort_order = [round_for_comparison(expr("plays - avg_plays")).desc(), "song_id"]
    ranked = add_row_numbers(above_average, ["user_id"], sort_order, "gap_rank")
    return ranked.select(
        "user_id", "song_id", "song_title", "plays", "avg_plays", "gap_rank"
    )


def compute_play_time_distribution(plays: DataFrame) -> DataFrame:
    """Compute each user's share of plays by weekday (Sunday is 1) and by hour."""
    buckets = {"weekday": dayofweek("event_at"), "hour": hour("event_at")}
    # The window runs after aggregation, so each partition has at most 24 rows.
    return (
        melt(plays, ["user_id"], buckets, "dimension", "bucket_no")
        .groupBy("user_id", "dimension", "bucket_no")
        .agg(count("*").alias("plays"))
        .withColumn(
            "share_pct",
            100
            * col("plays")
            / F.sum("plays").over(Window.partitionBy("user_id", "dimension")),
        )
    )


def build_listener_type_profiles(events: DataFrame, members: DataFrame) -> DataFrame:
    """Classify listeners by most frequent play origin and split each type's plays by age, gender, weekday and weather."""
    plays = get_unique_plays(
        events, "user_id", "props", weekday("event_at").alias("weekday"), "weather"
    )
    play_counts = checkpoint(
        plays.groupBy("user_id", "props", "weekday", "weather").count()
    )
    # Aggregate first so that each distinct props value is parsed only once per user.
    origins = play_counts.groupBy("user_id", "props").agg(F.sum("count").alias("count"))
    origins = origins.withColumn("listener_type", json_field("props", "origin"))
    listener_types = mode_by_group(
        checkpoint(origins.drop("props")), "listener_type", ["user_id"], weight="count"
    )
    listeners = listener_types.join(
        members.select("user_id", "age", "gender"), "user_id", "full"
    )
    dimensions = {
        "age": age_decade("age"),
        "gender": "gender",
        "weekday": "weekday",
        "weather": "weather",
    }
    segments = {name: fill_unknown(column) for name, column in dimensions.items()}
    enriched = lookup_join(play_counts, listeners, ["user_id"]).withColumn(
        "listener_type", fill_unknown("listener_type")
    )
    profiles = (
        melt(
            enriched,
            ["listener_type", "user_id", "count"],
            segments,
            "dimension",
            "segment",
        )
        .groupBy("listener_type", "dimension", "segment")
        .agg(count_distinct("user_id").alias("users"), F.sum("count").alias("plays"))
    )
    return with_share(profiles, "plays", ["listener_type", "dimension"], "play_share")
