"""Year-in-review tests with hand-computed results for synthetic plays containing ties, nulls and duplicate events."""

from datetime import date, datetime

import pytest

from martwright.plans.music import jobs
from tests.support import rows, write_source

OLD = datetime(2023, 12, 31, 23, 59)
NEW_YEAR = datetime(2024, 1, 1)
SUNDAY = datetime(2024, 3, 10, 2, 30)


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("music")
    songs = [
        (1, "Same", 100, 10, date(2024, 1, 1), 7, "b"),
        (2, "Same", None, 11, date(2024, 12, 31), 7, "B"),
        (3, None, 30, None, date(2024, 5, 5), 8, None),
        (4, "Alone", 5, 12, date(2023, 1, 1), None, None),
    ]
    columns = (
        "song_id",
        "song_title",
        "duration_seconds",
        "album_id",
        "release_date",
        "artist_id",
        "artist_name",
    )
    write_source(
        source_dir, "song_catalog", (dict(zip(columns, song)) for song in songs)
    )
    write_source(source_dir, "members", [{"user_id": 1, "username": "ann", "age": 29}])
    plays = [
        (1, 1, 1, OLD, '{"origin":"search"}'),
        (2, 1, 2, NEW_YEAR, '{"origin":"chart"}'),
        (3, 1, 1, SUNDAY, '{"origin":"search"'),
        (4, 1, 3, SUNDAY, None),
        (5, 2, 1, SUNDAY, None),
        (6, 2, 99, NEW_YEAR, None),
        (7, 2, None, NEW_YEAR, None),
        (8, 2, 3, NEW_YEAR, None),
        (9, None, 4, SUNDAY, None),
        (10, 2, 3, None, None),
    ]
    columns = "event_id", "user_id", "song_id", "event_at", "props"
    events = [
        dict(zip(columns, play), event_type="play") for play in plays + plays[3:6]
    ]
    return write_source(
        source_dir,
        "app_events",
        [*events, events[1] | {"event_id": 11, "event_type": "favorite"}],
    )


def test_year_review(spark, source):
    assert rows(jobs.user_year_review(spark, source)) == [
        (1, "ann", 3, [1, 0, 2, *[0] * 9], 130, 3, 1, 7, 1, SUNDAY),
        (2, None, 4, [3, 0, 1, *[0] * 9], 130, 3, 1, 7, 2, SUNDAY),
    ]


def test_charts_break_ties_by_name_nulls_last_then_by_id(spark, source):
    assert rows(jobs.year_top_charts(spark, source)) == [
        ("artist", 1, 7, "B", 3),
        ("artist", 2, 8, None, 2),
        ("releases", 1, 7, "B", 2),
        ("releases", 2, 8, None, 0),
        ("song", 1, 1, "Same", 2),
        ("song", 2, 3, None, 2),
        ("song", 3, 4, "Alone", 1),
        ("song", 4, 2, "Same", 1),
    ]
    assert rows(
        jobs.user_top_charts(spark, source).where("user_id = 1"),
        "chart",
        "chart_rank",
        "item_id",
    ) == [
        ("artist", 1, 7),
        ("artist", 2, 8),
        ("song", 1, 1),
        ("song", 2, 2),
        ("song", 3, 3),
    ]


def test_recent_plays_keep_unknown_songs(spark, source):
    recent_df = jobs.user_recent_plays(spark, source).where("user_id = 2")
    assert rows(recent_df, "recency", "event_id", "artist_name") == [
        (1, 5, "b"),
        (2, 8, None),
        (3, 7, None),
        (4, 6, None),
    ]


def test_new_artists_exclude_artists_played_in_previous_year(spark, source):
    expected = [
        (1, 8, None, SUNDAY, 1),
        (2, 7, "B", SUNDAY, 1),
        (2, 8, None, NEW_YEAR, 1),
    ]
    assert rows(jobs.user_new_artists(spark, source)) == expected


def test_tied_listeners_are_ranked_by_id(spark, source):
    expected = [
        (7, 1, 2, 2, 1, 50),
        (7, 2, 1, 2, 2, 100),
        (8, 1, 1, 2, 1, 50),
        (8, 2, 1, 2, 2, 100),
    ]
    assert rows(jobs.artist_top_listeners(spark, source)) == expected


def test_above_average_songs_include_all_years_and_null_timestamps(spark, source):
    assert rows(jobs.user_above_average_songs(spark, source)) == [
        (1, 1, "Same", 2, 1.5, 1),
        (2, 3, None, 2, 1.5, 1),
    ]


def test_listening_rhythm_applies_no_timezone_conversion(spark, source):
    assert rows(
        jobs.user_listening_rhythm(spark, source).where("user_id = 1").drop("user_id")
    ) == [
        ("hour", 0, 1, 25),
        ("hour", 2, 2, 50),
        ("hour", 23, 1, 25),
        ("weekday", 1, 3, 75),
        ("weekday", 2, 1, 25),
    ]


def test_listener_types_ignore_origins_in_malformed_json(spark, source):
    assert rows(
        jobs.listener_types(spark, source).where("dimension IN ('age', 'weekday')")
    ) == [
        ("chart", "age", "20", 1, 4, 1),
        ("chart", "weekday", "0", 1, 1, 0.25),
        ("chart", "weekday", "6", 1, 3, 0.75),
        ("unknown", "age", "unknown", 1, 4, 1),
        ("unknown", "weekday", "0", 1, 3, 0.75),
        ("unknown", "weekday", "6", 1, 1, 0.25),
    ]
