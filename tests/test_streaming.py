"""Tests that streaming jobs match their batch SQL across micro-batches, restarts and mid-batch failures."""

import shutil
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from martwright.operators.reshape import create_small_dataframe
from martwright.specs import build_spec_sql
from martwright.streaming import activity, charts
from martwright.streaming.landing import LandingZone
from martwright.streaming.table import ChangeSet, UpsertTable
from tests.support import (
    assert_matches_sql,
    make_chart_payload,
    make_fetch_record,
    rows,
    write_source,
)


class StreamHarness:
    """Writes files to a landing zone and runs a streaming job over them, starting a new query for each run."""

    def __init__(self, spark, base_dir, start_stream, table: str):
        self.spark = spark
        self.maintain = start_stream
        self.table = table
        self.landing = base_dir / "landing"
        self.output = str(base_dir / "output")
        self.landed = 0

    def next_folder(self):
        self.landed += 1
        (self.landing / str(self.landed)).mkdir(parents=True)
        return self.landing / str(self.landed)

    def land(self, *records: dict) -> None:
        write_source(self.next_folder(), self.table, records)

    def land_shuffled(self, source_dir: str, files: int) -> None:
        table = pq.read_table(f"{source_dir}/{self.table}.parquet")
        for row_indices in np.array_split(
            np.random.default_rng(0).permutation(len(table)), files
        ):
            pq.write_table(table.take(row_indices), self.next_folder() / "part.parquet")

    def run(self, partition_unit: str = "month") -> None:
        self.maintain(
            self.spark,
            LandingZone(str(self.landing), files_per_batch=1),
            self.output,
            partition_unit,
        ).awaitTermination()


@pytest.mark.parametrize(
    ("maintain", "read", "table", "statement"),
    [
        (charts.start_chart_stream, charts.read_chart, "web_fetches", "current_chart"),
        (
            activity.start_activity_stream,
            activity.read_activity,
            "app_events",
            "daily_activity",
        ),
        (
            activity.start_visits_stream,
            activity.read_visits,
            "app_events",
            "stored_visits",
        ),
    ],
)
def test_batch_replay_is_idempotent(
    spark, rough_tables, tmp_path, monkeypatch, maintain, read, table, statement
):
    stream = StreamHarness(spark, tmp_path, maintain, table)
    original_apply = UpsertTable.apply
    stream.land_shuffled(rough_tables, files=3)

    def fail_before_commit(self, batch_id, compute_changes):
        original_apply(self, batch_id, compute_changes)
        if batch_id == 1:
            raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(UpsertTable, "apply", fail_before_commit)
        stream.run()
    stream.run()
    assert_matches_sql(
        read(spark, stream.output), rough_tables, build_spec_sql(statement)
    )


def test_crash_during_partition_overwrite_loses_no_rows(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path / "table"), "day date, n int", "day")

    def make_change_set(n: int) -> ChangeSet:
        added_df = create_small_dataframe(spark, [(date(2024, 1, n), n)], table.schema)
        return ChangeSet(removed=added_df.select("day"), added=added_df)

    table.apply(0, lambda: make_change_set(1))
    table.apply(1, lambda: make_change_set(2))
    # Simulate the worst-case crash: the old partition is deleted and the new one is not yet written.
    shutil.rmtree(tmp_path / "table" / "period=2024-01-01")
    table.apply(1, lambda: pytest.fail("a staged change must not be derived again"))
    assert rows(table.read(), "n") == [(1,), (2,)]


def test_stale_fetch_does_not_overwrite_newer_empty_chart(spark, tmp_path):
    def make_chart_fetch(
        fetch_id: int, *movie_codes: str, market: str = "a", **overrides
    ) -> dict:
        body = make_chart_payload(*({"movieCd": code} for code in movie_codes))
        return make_fetch_record(
            fetch_id, "daily_chart", body, market, "20260101", **overrides
        )

    stream = StreamHarness(spark, tmp_path, charts.start_chart_stream, "web_fetches")
    for batch in (
        [make_chart_fetch(2, "x", "y"), make_chart_fetch(3, "z", market="b")],
        [make_chart_fetch(5)],
        [make_chart_fetch(4, "old"), make_chart_fetch(6, market="b", http_status=503)],
    ):
        stream.land(*batch)
        stream.run()
    chart_df = charts.read_chart(spark, stream.output)
    assert rows(chart_df, "market", "chart_date", "movie_code", "fetch_id") == [
        ("b", date(2026, 1, 1), "z", 3)
    ]
    assert rows(
        spark.read.parquet(f"{stream.output}/failed_fetches"), "fetch_id", "outcome"
    ) == [(6, "http_failure")]


@pytest.mark.parametrize("unit", ["day", "month"])
def test_late_event_merges_visits_across_partitions(spark, tmp_path, unit):
    start = datetime(2024, 1, 31, 23, 30)

    def make_event(event_id: int, offset_minutes: int) -> dict:
        return {
            "event_id": event_id,
            "user_id": 1,
            "event_at": start + timedelta(minutes=offset_minutes),
            "event_type": "play",
        }

    stream = StreamHarness(spark, tmp_path, activity.start_visits_stream, "app_events")
    stream.land(make_event(1, 0), make_event(2, 60))
    stream.run(unit)
    assert activity.read_visits(spark, stream.output).count() == 2
    stream.land(make_event(3, 30), make_event(2, 60))
    stream.run(unit)
    assert rows(activity.read_visits(spark, stream.output)) == [
        (1, start, start + timedelta(hours=1), 3, 3)
    ]


def test_late_event_rewrites_only_affected_partition_and_bucket(spark, tmp_path):
    def make_event(day: int, user_id: int, minute: int = 0) -> dict:
        event_at = datetime(2024, 5, day, 12, minute)
        return {
            "event_id": int(f"{day}{user_id}{minute}"),
            "user_id": user_id,
            "event_at": event_at,
            "event_type": "play",
        }

    stream = StreamHarness(spark, tmp_path, activity.start_visits_stream, "app_events")
    stream.land(
        *(make_event(day, user_id) for day in range(1, 6) for user_id in range(8))
    )
    stream.run("day")
    files_before = set(tmp_path.glob("output/*/period=*/*/part-*"))
    stream.land(make_event(3, 1, minute=5), make_event(3, 1), make_event(1, 2))
    stream.run("day")
    changed_dirs = {
        file.parent
        for file in files_before ^ set(tmp_path.glob("output/*/period=*/*/part-*"))
    }
    assert sorted(bucket_dir.parts[-3:-1] for bucket_dir in changed_dirs) == [
        ("visits", "period=2024-05-03"),
        ("visits_events", "period=2024-05-03"),
    ]
    assert rows(
        activity.read_visits(spark, stream.output).groupBy("event_count").count()
    ) == [(1, 39), (2, 1)]


def test_late_event_prunes_partitions_beyond_max_visit_duration(spark, tmp_path):
    def make_event(user_id: int, event_at: datetime) -> dict:
        return {
            "event_id": int(f"{event_at:%d%H%M}{user_id}"),
            "user_id": user_id,
            "event_at": event_at,
            "event_type": "play",
        }

    stream = StreamHarness(spark, tmp_path, activity.start_visits_stream, "app_events")
    start = datetime(2024, 5, 2, 12)
    long_visit_events = [
        make_event(1, start + timedelta(minutes=30 * step)) for step in range(97)
    ]
    stream.land(
        *long_visit_events,
        *(
            make_event(user_id, datetime(2024, 5, day, 6))
            for day in range(1, 9)
            for user_id in range(2, 12)
        ),
    )
    stream.run("day")
    table_dir = tmp_path / "output" / "visits"
    (user_file,) = (
        file
        for file in table_dir.glob("*/*/part-*")
        if 1 in pq.read_table(file)["user_id"].to_pylist()
    )
    allowed_dirs = {
        table_dir / f"period=2024-05-0{day}" / user_file.parent.name
        for day in (2, 3, 4)
    }
    # Corrupt the files that should be pruned, so that reading any of them fails the query.
    pruned_files = {
        file: file.read_bytes()
        for file in table_dir.glob("*/*/part-*")
        if file.parent not in allowed_dirs
    }
    for file in pruned_files:
        file.write_bytes(b"not Parquet")
    stream.land(make_event(1, start - timedelta(minutes=10)))
    stream.run("day")
    for file, content in pruned_files.items():
        file.write_bytes(content)
    expected = (1, start - timedelta(minutes=10), start + timedelta(days=2), 98, 98)
    assert (
        rows(activity.read_visits(spark, stream.output).where("user_id = 1"))
        == [expected]
        and len(pruned_files) > 20
    )


def test_running_query_processes_new_files_without_state_store(spark, tmp_path):
    def make_event(event_id: int, user_id: int) -> dict:
        return {
            "event_id": event_id,
            "user_id": user_id,
            "event_at": datetime(2024, 5, 1),
            "event_type": "search",
        }

    stream = StreamHarness(
        spark, tmp_path, activity.start_activity_stream, "app_events"
    )
    stream.land(make_event(1, 1))
    query = activity.start_activity_stream(
        spark, LandingZone(str(stream.landing), interval="1 second"), stream.output
    )
    try:
        query.processAllAvailable()
        # Move the file into place atomically so the running query never reads a partially written file.
        write_source(
            tmp_path,
            "app_events",
            [make_event(1, 1), make_event(2, 1), make_event(3, 2)],
        )
        (tmp_path / "app_events.parquet").rename(stream.next_folder() / "part.parquet")
        query.processAllAvailable()
        assert not query.lastProgress.stateOperators
    finally:
        query.stop()
    assert rows(activity.read_activity(spark, stream.output)) == [
        (date(2024, 5, 1), "unknown", 3, 0, 2)
    ]
