"""Read the app event log. Rows that share an ``event_id`` are exact duplicates caused by redelivery."""

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.tables import read_table


def filter_attributed_events(events: DataFrame) -> DataFrame:
    """Return the events that have both a user ID and an event timestamp."""
    return events.where("user_id IS NOT NULL AND event_at IS NOT NULL")


def read_attributed_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the attributed events without deduplicating them."""
    return filter_attributed_events(read_table(spark, source_dir, "app_events"))
