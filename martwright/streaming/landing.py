"""Read a landing directory as a stream and pass its micro-batches to a sink."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.runtime import checkpoint
from martwright.sources.tables import SCHEMAS


@dataclass(frozen=True)
class LandingZone:
    """A directory of incoming Parquet files, with the batch size and trigger interval used to ingest them.

    Without an ``interval``, such as ``'5 minutes'``, a job processes the available files and stops.
    """

    folder: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read the incoming files as a stream, using the declared schema of a raw table."""
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return (
            spark.readStream.schema(SCHEMAS[table_name])
            .options(**options)
            .parquet(self.folder, recursiveFileLookup=True)
        )

    def start(
        self,
        stream_df: DataFrame,
        sink: Callable[[DataFrame, int], None],
        checkpoint_dir: str,
    ) -> StreamingQuery:
        """Start a query that calls ``sink`` with each micro-batch and its batch ID.

        Each batch is fully materialized first, so it is computed only once however often the sink reads it.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.option(
            "checkpointLocation", checkpoint_dir
        ).trigger(**trigger)
        return writer.foreachBatch(
            lambda batch_df, batch_id: sink(checkpoint(batch_df), batch_id)
        ).start()
