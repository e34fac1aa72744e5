"""Year-in-review jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from martwright.functions.dates import in_year
from martwright.operators.joins import lookup_join
from martwright.operators.ordered import top_k
from martwright.plans.music import listening, schema
from martwright.plans.music.listening import build_year_end_predicate, get_unique_plays
from martwright.sources.database import Database
from martwright.sources.events import filter_attributed_events
from martwright.sources.tables import read_table, read_tables
from martwright.sources.warehouse import Warehouse

REVIEW_YEAR = 2024


def music_database_publish(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    database: str = "music",
) -> DataFrame:
    """Publish users, artists, albums, songs and plays as a SQL database and return its description.

    Each table is replaced atomically. The description has one row per column, with counts obtained by querying the
    published tables by name.
    """
    db = Database(Warehouse(spark, output_dir), database)
    db.publish_tables(
        **schema.build_tables(
            *read_tables(spark, source_dir, "members", "song_catalog", "app_events")
        )
    )
    db.publish("play_details", schema.PLAY_DETAILS_SQL, "view")
    return db.describe()


def user_year_review(
    spark: SparkSession, source_dir: str, year: int = REVIEW_YEAR
) -> DataFrame:
    """Build each listener's year in review: listening totals, monthly plays, top song and artist, and new artists."""
    events, catalog, members = read_tables(
        spark, source_dir, "app_events", "song_catalog", "members"
    )
    plays = get_unique_plays(
        filter_attributed_events(events).where(build_year_end_predicate(year)),
        "user_id",
        "song_id",
        "event_at",
    )
    summaries = listening.build_year_summaries(plays, catalog, year)
    return members.select("user_id", "username").join(summaries, "user_id", "right")


def year_top_charts(
    spark: SparkSession, source_dir: str, year: int = REVIEW_YEAR
) -> DataFrame:
    """List the year's most played songs and artists, including anonymous plays, and rank artists by albums released."""
    events, catalog = read_tables(spark, source_dir, "app_events", "song_catalog")
    most_played = listening.build_top_charts(
        get_unique_plays(events.where(in_year("event_at", year)), "song_id"), catalog
    )
    return most_played.withColumnRenamed("plays", "item_count").unionByName(
        listening.build_release_chart(catalog, year)
    )


def user_top_charts(
    spark: SparkSession, source_dir: str, year: int = REVIEW_YEAR
) -> DataFrame:
    """List each user's most played songs and artists of the year."""
    events, catalog = read_tables(spark, source_dir, "app_events", "song_catalog")
    plays = get_unique_plays(
        filter_attributed_events(events).where(in_year("event_at", year)),
        "user_id",
        "song_id",
    )
    return listening.build_top_charts(plays, catalog, ["user_id"])


def user_recent_plays(
    spark: SparkSession, source_dir: str, year: int = REVIEW_YEAR, count: int = 100
) -> DataFrame:
    """List each user's most recent plays of the year with username, song title, album title and artist name."""
    events, catalog, members = read_tables(
        spark, source_dir, "app_events", "song_catalog", "members"
    )
    plays = get_unique_plays(
        filter_attributed_events(events).where(in_year("event_at", year)),
        "user_id",
        "song_id",
        "event_at",
    )
    catalog_cols = ["song_title", "album_title", "artist_name"]
    recent_plays = top_k(
        plays, ["user_id"], [desc("event_at"), desc("event_id")], count, "recency"
    )
    with_username = recent_plays.join(
        members.select("user_id", "username"), "user_id", "left"
    )
    return lookup_join(
        with_username, catalog.select("song_id", *catalog_cols), ["song_id"]
    ).selectExpr(
        "user_id",
        "recency",
        "event_id",
        "event_at AS played_at",
        "username",
        "song_id",
        *catalog_cols
    )


def user_new_artists(
    spark: SparkSession, source_dir: str, year: int = REVIEW_YEAR
) -> DataFrame:
    """Find the artists that each user played for the first time in the year."""
    events, catalog = read_tables(spark, source_dir, "app_events", "song_catalog")
    plays = get_unique_plays(
        filter_attributed_events(events).where(build_year_end_predicate(year)),
        "user_id",
        "song_id",
        "event_at",
    )
    return listening.find_discovered_artists(plays, catalog, year)


def artist_top_listeners(
    spark: SparkSession, source_dir: str, year: int = REVIEW_YEAR
) -> DataFrame:
    """Rank each artist's listeners by plays in the year, also expressing the rank as a top percentage."""
    events, catalog = read_tables(spark, source_dir, "app_events", "song_catalog")
    plays = get_unique_plays(
        filter_attributed_events(events).where(in_year("event_at", year)),
        "user_id",
        "song_id",
    )
    return listening.rank_artist_listeners(plays, catalog)


def user_above_average_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the songs that each user has played more often than the song's average listener, over all time."""
    events, catalog = read_tables(spark, source_dir, "app_events", "song_catalog")
    return listening.find_above_average_songs(
        get_unique_plays(events, "user_id", "song_id").dropna(), catalog
    )


def user_listening_rhythm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each user's share of plays by weekday and by hour."""
    return listening.compute_play_time_distribution(
        get_unique_plays(
            filter_attributed_events(read_table(spark, source_dir, "app_events")),
            "user_id",
            "event_at",
        )
    )


def listener_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify listeners by their most frequent play origin and profile each type by demographics and context."""
    events, members = read_tables(spark, source_dir, "app_events", "members")
    return listening.build_listener_type_profiles(
        filter_attributed_events(events), members
    )
