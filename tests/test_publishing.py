"""Test atomic publishing and catalog registration of published tables."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from martwright.operators.checks import DataError, require_no_violations
from martwright.plans.music.jobs import music_database_publish
from martwright.sources import warehouse as warehouse_module
from martwright.sources.database import Database
from martwright.sources.files import touch
from martwright.sources.warehouse import Warehouse
from tests.support import read_export, rows, write_source


def make_failing_df(spark):
    """Return a DataFrame whose write fails in its last task."""
    return spark.range(4000, numPartitions=4).where(
        "assert_true(id < 3999, 'power cut') IS NULL"
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "the team's tables"))


@pytest.fixture
def database(spark, warehouse):
    yield Database(warehouse, "Shop")
    spark.sql("DROP DATABASE IF EXISTS shop CASCADE")


def test_failure_during_write_or_before_commit_leaves_table_unchanged(
    spark, warehouse, monkeypatch
):
    def fail_on_commit(session, marker_path: str) -> None:
        assert "_commits" not in marker_path, "power cut"
        touch(session, marker_path)

    warehouse.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="power cut"):
        warehouse.write("numbers", make_failing_df(spark))
    with monkeypatch.context() as patch, pytest.raises(
        AssertionError, match="power cut"
    ):
        patch.setattr(warehouse_module, "touch", fail_on_commit)
        warehouse.write("numbers", spark.range(9))
    assert (
        rows(warehouse.read("numbers")) == [(0,), (1,), (2,)]
        and warehouse.superseded("numbers") == []
    )

    warehouse.write("numbers", spark.range(1))
    stale_dirs = warehouse.superseded("numbers")
    assert len(stale_dirs) == 3 and warehouse.location("numbers") not in stale_dirs
    assert (
        all(Path(path).is_dir() for path in stale_dirs)
        and len(warehouse.versions("numbers")) == 2
    )


def test_release_is_validated_in_staging_and_committed_atomically(spark, warehouse):
    def get_published_counts() -> tuple[int, int]:
        return warehouse.read("numbers").count(), len(
            read_export(Path(warehouse.root), "numbers")
        )

    def publish_release(row_count: int) -> None:
        with warehouse.release() as release:
            release.export_csv(numbers=release.write("numbers", spark.range(row_count)))
            assert warehouse.names() == [] or get_published_counts() == (3, 3)
            require_no_violations(
                release.read("numbers").where("id > 6"), "a number is too large"
            )

    publish_release(3)
    with pytest.raises(DataError, match="too large"):
        publish_release(9)
    with pytest.raises(Exception, match="power cut"):
        warehouse.write_all(numbers=spark.range(5), others=make_failing_df(spark))
    assert get_published_counts() == (3, 3) and warehouse.names() == [
        "numbers",
        "numbers.csv",
    ]
    publish_release(4)
    assert get_published_counts() == (4, 4)


def test_resumed_release_keeps_staged_tables_and_hides_partial_writes(spark, warehouse):
    with pytest.raises(Exception, match="power cut"), warehouse.release(
        "night-1"
    ) as release:
        release.write("first", spark.range(1))
        release.write("second", make_failing_df(spark))
    with warehouse.release("night-2") as other_release:
        assert not other_release.is_staged("first")
    with warehouse.release("night-1") as release:
        assert release.is_staged("first") and not release.is_staged("second")
        release.write("second", spark.range(2))
    assert [warehouse.read(name).count() for name in warehouse.names()] == [1, 2]
    assert warehouse.versions("second") == ["00000002-night-1"]
    with pytest.raises(ValueError, match="folder's name"), warehouse.release(
        "../elsewhere"
    ):
        pass


def test_table_can_be_overwritten_from_itself_with_snapshot_isolation(spark, warehouse):
    original_df = warehouse.write("numbers", spark.range(2))
    warehouse.write("numbers", warehouse.read("numbers").selectExpr("id + 10 AS id"))
    assert rows(warehouse.read("numbers")) == [(10,), (11,)]
    assert (
        rows(original_df)
        == rows(warehouse.read("numbers", warehouse.versions("numbers")[0]))
        == [(0,), (1,)]
    )
    with pytest.raises(DataError, match="missing"):
        warehouse.read("numbers", "00000009")


def test_failed_publish_leaves_previous_table_queryable(spark, database):
    database.publish("orders", spark.range(3))
    database.publish("total", "SELECT sum(id) AS total FROM orders", "view")
    with pytest.raises(Exception, match="power cut"):
        database.publish("orders", make_failing_df(spark))
    with pytest.raises(Exception, match="power cut"):
        database.publish_tables(orders=spark.range(8), returns=make_failing_df(spark))
    with pytest.raises(AnalysisException):
        database.publish("total", "SELECT nothing FROM orders", "view")
    assert rows(
        spark.sql("SELECT count(*), (SELECT total FROM shop.total) FROM shop.orders")
    ) == [(3, 3)]

    database.publish("orders", spark.range(5))
    assert (
        rows(database.sql("SELECT * FROM total")) == [(10,)]
        and spark.catalog.currentDatabase() == "default"
    )


def test_republish_can_change_schema_and_relation_type(spark, database):
    database.publish("result", spark.range(2))
    assert database.publish(
        "result", "SELECT id, string(id) AS `a.b` FROM result"
    ).columns == ["id", "a.b"]
    column_metadata = rows(
        database.describe(), "column_name", "data_type", "value_count"
    )
    assert column_metadata == [("a.b", "string", 2), ("id", "bigint", 2)]
    for relation_type in ("view", "table"):
        assert rows(database.publish("Result", spark.range(7, 8), relation_type)) == [
            (7,)
        ]
        assert database.listing() == {"result": relation_type}
    with pytest.raises(ValueError, match="not a name"):
        database.publish("a; DROP TABLE result", spark.range(1))


def test_attach_restores_tables_and_views_in_new_catalog(spark, warehouse, database):
    database.publish("z_orders", spark.range(4))
    database.publish("m_large", "SELECT * FROM z_orders WHERE id > 1", "view")
    database.publish("a_count", "SELECT count(*) AS n FROM M_LARGE", "view")
    spark.range(1).createOrReplaceTempView("unrelated")
    warehouse.export_csv(z_orders=spark.range(4))
    warehouse.publish(
        "model", lambda path: spark.range(1).write.parquet(f"{path}/weights")
    )
    spark.sql("DROP DATABASE shop CASCADE")

    reopened = Database(warehouse, "shop")
    assert reopened.describe().isEmpty()
    reopened.attach()
    assert reopened.listing() == {
        "z_orders": "table",
        "m_large": "view",
        "a_count": "view",
    }
    assert rows(reopened.table("a_count")) == [(2,)]


def test_managed_table_is_never_replaced(spark, warehouse, database):
    spark.range(2).write.saveAsTable("shop.theirs")
    with pytest.raises(DataError, match="managed"):
        database.publish("theirs", spark.range(9), "view")
    assert database.table("theirs").count() == 2 and warehouse.names() == []


def test_play_details_joins_names_from_normalized_tables(spark, tmp_path, database):
    songs = [
        {
            "song_id": 1,
            "song_title": "One",
            "album_id": 5,
            "album_title": "b",
            "artist_id": 9,
            "artist_name": "é",
        },
        {
            "song_id": 2,
            "album_id": 5,
            "album_title": "B side",
            "artist_id": 8,
            "artist_name": "Zed",
        },
        {"song_id": 3, "song_title": "Single", "artist_id": 9, "artist_name": "z"},
    ]
    plays = [(1, 7, 1), (1, 7, 1), (2, None, 3), (3, 404, 404)]
    base_event = {"event_type": "play", "received_at": datetime(2024, 1, 1)}
    events = [
        base_event | dict(zip(("event_id", "user_id", "song_id"), play))
        for play in plays
    ]
    write_source(
        tmp_path,
        "app_events",
        [*events, base_event | {"event_id": 4, "event_type": "favorite", "song_id": 1}],
    )
    write_source(tmp_path, "song_catalog", songs)
    source_dir = write_source(
        tmp_path, "members", [{"user_id": 7, "username": "ann"}, {"user_id": 8}]
    )

    column_metadata = rows(
        music_database_publish(spark, source_dir, str(tmp_path / "out"), database.name)
    )
    assert rows(spark.table("shop.play_details").drop("played_at")) == [
        (1, 7, 1, "ann", "One", "B side", "Zed"),
        (2, None, 3, None, "Single", None, None),
        (3, 404, 404, None, None, None, None),
    ]
    assert rows(spark.table("shop.artists")) == [(8, "Zed"), (9, "z")]
    assert (
        len(column_metadata) == 24
        and ("play_details", "song_title", "view", 6, "string", 3, 2) in column_metadata
    )
    assert (
        rows(
            music_database_publish(
                spark, source_dir, str(tmp_path / "out"), database.name
            )
        )
        == column_metadata
    )
