"""Shared fixtures for the Spark session and the source data directories."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from martwright.runtime import create_session_builder
from martwright.sources.tables import SCHEMAS
from tests.support import override_spark_conf

NON_NULL_COLUMNS = {
    "web_fetches": {"fetch_id", "feed", "subject", "page_key", "url", "fetched_at"},
    "locker_sheets": {"city", "sheet", "row_no"},
    "household_rows": {"city", "row_no"},
    "district_shapes": {"district_code"},
    "app_events": {"event_id", "event_type", "received_at"},
    "song_catalog": {"song_id"},
    "members": {"user_id"},
    "trial_records": {"user_id", "feed"},
    "shop_orders": {"order_id"},
    "card_holders": {"cust_id"},
    "emotion_posts": {"post_id", "split_name"},
    "vehicle_months": {"region_name", "model_name", "sale_year", "sale_month"},
    "health_checkups": {"checkup_id"},
    "embeddings": {"vec_id"},
}

# Tables that may contain exact duplicate rows, mapped to the ID column that duplicates share, if any.
TABLES_WITH_DUPLICATES = {
    "app_events": "event_id",
    "shop_orders": "order_id",
    "health_checkups": "checkup_id",
    "trial_records": None,
    "vehicle_months": None,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        create_session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a zone with daylight saving time to verify that no result depends on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Disable partition coalescing and automatic broadcast joins so that small inputs run like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with override_spark_conf(spark, settings):
        yield


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def rough_tables(tables, tmp_path_factory) -> str:
    """Write shuffled copies of the source tables with injected nulls and duplicate rows, and return their directory."""
    data_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        table = pq.read_table(f"{tables}/{name}.parquet")
        id_col = TABLES_WITH_DUPLICATES.get(name)
        group_indices = (
            np.unique(table[id_col], return_inverse=True)[1]
            if id_col
            else np.arange(len(table))
        )
        for column_index, column in enumerate(table.column_names):
            if column not in NON_NULL_COLUMNS[name]:
                null_mask = rng.random(len(table))[group_indices] < 0.02
                table = table.set_column(
                    column_index, column, pc.if_else(null_mask, None, table[column])
                )
        if name in TABLES_WITH_DUPLICATES:
            table = pa.concat_tables(
                [table, table.filter(rng.random(len(table)) < 0.04)]
            )
        pq.write_table(
            table.take(rng.permutation(len(table))), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_tables(tables, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{tables}/{name}.parquet").empty_table(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
