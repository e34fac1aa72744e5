"""Normalized music schema: plays reference users and songs, songs reference albums, and albums reference artists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from martwright.plans.music.listening import get_unique_plays

# Join the catalog tables first so that the play history needs only one catalog join, on song_id.
PLAY_DETAILS_SQL = """
SELECT history.*, username, song_title, album_title, artist_name
FROM history
LEFT JOIN users ON users.user_id = history.user_id
LEFT JOIN (
    songs
    LEFT JOIN albums ON albums.album_id = songs.album_id
    LEFT JOIN artists ON artists.artist_id = albums.artist_id
) ON songs.song_id = history.song_id
"""


def build_tables(
    members: DataFrame, catalog: DataFrame, events: DataFrame
) -> dict[str, DataFrame]:
    """Return the five normalized tables by name. Conflicting catalog values resolve to the smallest non-null value."""

    def build_dimension(key_col: str, *attribute_cols: str) -> DataFrame:
        return (
            catalog.where(isnotnull(key_col))
            .groupBy(key_col)
            .agg(*(F.min(name).alias(name) for name in attribute_cols))
        )

    history = get_unique_plays(events, "user_id", "song_id", "event_at")
    return {
        "users": members.select("user_id", "username"),
        "artists": build_dimension("artist_id", "artist_name"),
        "albums": build_dimension(
            "album_id", "album_title", "release_date", "artist_id"
        ),
        "songs": build_dimension(
            "song_id", "song_title", "duration_seconds", "album_id"
        ),
        "history": history.selectExpr(
            "event_id", "user_id", "song_id", "event_at AS played_at"
        ),
    }
