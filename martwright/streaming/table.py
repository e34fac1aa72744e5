"""Exactly-once updates to plain, time-partitioned Parquet tables. Each batch reads only the partitions it affects."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    lit,
    pmod,
    to_date,
    trunc,
    xxhash64,
)

from martwright.operators.reshape import create_small_dataframe, union_all
from martwright.runtime import checkpoint
from martwright.sources.files import exists, list_file_names, touch


class ChangeSet(NamedTuple):
    """Deletes the stored rows that match a ``removed`` row on all of its columns, and inserts the ``added`` rows."""

    removed: DataFrame
    added: DataFrame


@dataclass(frozen=True)
class _TimePartitionedTable:
    """A table partitioned by ``period``: its ``time`` column truncated to ``unit`` ('day', 'week' or 'month')."""

    spark: SparkSession
    path: str
    schema: str
    time: str
    unit: str = "month"

    @property
    def period(self) -> Column:
        """The expression for the ``period`` partition column."""
        day = to_date(self.time)
        return (day if self.unit == "day" else trunc(day, self.unit)).alias("period")

    def periods_of(self, df: DataFrame) -> set[date]:
        """Collect the distinct periods in ``df``."""
        return {period for (period,) in df.select(self.period).distinct().collect()}

    def stored_periods(self) -> list[date]:
        """List the periods that have a partition directory."""
        partition_specs = (
            name.partition("=") for name in list_file_names(self.spark, self.path)
        )
        return [
            date.fromisoformat(day)
            for column, _, day in partition_specs
            if column == "period"
        ]

    def _scan(
        self, period_filter: Callable[[date], bool], subpartition_col: str
    ) -> DataFrame:
        """Read the periods that match ``period_filter``, without listing the files of any other period."""
        periods = list(filter(period_filter, self.stored_periods()))
        schema = f"{self.schema}, period date, {subpartition_col} bigint"
        if not periods:
            return create_small_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/period={period}" for period in periods))


@dataclass(frozen=True)
class DeduplicationStore(_TimePartitionedTable):
    """The distinct rows that a stream has delivered, persisted as Parquet instead of in the streaming state store.

    A duplicate has the same event time as its original, so only its own period is searched, however late it arrives.
    Each batch writes its own subpartition in the periods it affects, and a replayed batch overwrites it.
    """

    def admit(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Deduplicate a batch within itself and against earlier batches, then store and return its new rows."""
        affected_periods = self.periods_of(batch_df)
        seen_df = (
            self._scan(affected_periods.__contains__, "batch")
            .where(col("batch") < batch_id)
            .select(*batch_df.columns)
        )
        new_df = checkpoint(
            batch_df.distinct().join(seen_df, batch_df.columns, "left_anti")
        )
        partitioned_df = new_df.select(
            "*", self.period, lit(batch_id).alias("batch")
        ).repartitionByRange(self.time)
        partitioned_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", ["period", "batch"]
        )
        return new_df


@dataclass(frozen=True)
class UpsertTable(_TimePartitionedTable):
    """A table whose periods are subpartitioned into ``buckets`` by a hash of the optional ``bucket_by`` column.

    A batch rewrites only the partitions it affects. Their new contents are first written to a staging directory marked
    with the batch ID, then copied into the table. If a job fails in between, the replayed batch finds the staged data
    and repeats only the copy, so no change is lost or applied twice.
    """

    bucket_by: str | None = None
    buckets: int = 1

    @property
    def bucket(self) -> Column:
        """The expression for the ``bucket`` partition column."""
        return pmod(xxhash64(self.bucket_by or lit(0)), lit(self.buckets)).alias(
            "bucket"
        )

    def read_partitions(self, partitions: Collection[tuple[date, int]]) -> DataFrame:
        """Read the given ``(period, bucket)`` partitions, including the partition columns. No other file is opened."""
        partition_keys = [f"{period}/{bucket}" for period, bucket in partitions]
        stored_df = self._scan(
            {period for period, _ in partitions}.__contains__, "bucket"
        )
        return stored_df.where(
            concat_ws("/", "period", "bucket").isin(partition_keys)
            & isnotnull(self.time)
        )

    def read(
        self, period_filter: Callable[[date], bool] = lambda period: True
    ) -> DataFrame:
        """Read the current rows of the periods that match ``period_filter``."""
        return (
            self._scan(period_filter, "bucket")
            .where(isnotnull(self.time))
            .drop("period", "bucket")
        )

    def apply(self, batch_id: int, build_changes: Callable[[], ChangeSet]) -> None:
        """Apply a batch idempotently. ``build_changes`` is only called while the table is in its pre-batch state."""
        staging_path = f"{self.path}_staged"
        marker_path = f"{staging_path}/_BATCH_{batch_id}"
        if not exists(self.spark, marker_path):
            updated_df = self._changed_partitions(*build_changes())
            updated_df.repartitionByRange("period", "bucket", self.time).write.parquet(
                staging_path, "overwrite"
            )
            touch(self.spark, marker_path)
        staged_df = self.spark.read.schema(
            f"{self.schema}, period date, bucket bigint"
        ).parquet(staging_path)
        staged_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", ["period", "bucket"]
        )

    def _changed_partitions(self, removed: DataFrame, added: DataFrame) -> DataFrame:
        partition_cols = self.period, self.bucket
        affected_partitions = (
            removed.select(*partition_cols)
            .union(added.select(*partition_cols))
            .distinct()
            .collect()
        )
        # Dynamic overwrite would skip a partition whose last row is deleted, so each gets a placeholder row of nulls.
        placeholders_df = create_small_dataframe(
            self.spark, affected_partitions, "period date, bucket bigint"
        )
        retained_df = self.read_partitions(affected_partitions).join(
            removed, removed.columns, "left_anti"
        )
        return union_all(
            [retained_df, added.select("*", *partition_cols), placeholders_df]
        )
