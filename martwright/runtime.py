"""Session configuration, reliable checkpoints that survive executor loss, and concurrent Spark actions."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Target on-disk input size per task for compute-heavy stages.
REPARTITION_BYTES = 4 << 20

# Performance and housekeeping settings only; none of them affects results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session_builder(app_name: str = "martwright") -> SparkSession.Builder:
    """Return a session builder configured with the recommended settings."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, which all executors can access.

    The setting is optional only in local mode, which falls back to a directory under ``spark.sql.warehouse.dir``.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root_dir = spark.conf.get("spark.checkpoint.dir", None)
        if root_dir is None and not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(
            root_dir or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
        )
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and truncate its lineage, so that all downstream consumers see the same rows."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but backed by Parquet, which enables column pruning and accurate size statistics."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block, preserving its partitioning and lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``: the file size for a scan, a large overestimate after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_for_compute(
    df: DataFrame, *keys: str, partitions_per_core: int = 1
) -> DataFrame:
    """Repartition by ``keys`` before a stage that is compute-heavy relative to its input size.

    Uses at least ``partitions_per_core`` partitions per core, scaling up to ``spark.sql.shuffle.partitions`` in total
    for large inputs. The explicit count prevents AQE from coalescing partitions that are small but expensive.
    """
    spark = df.sparkSession
    size_based_partitions = min(
        estimate_size_bytes(df) // REPARTITION_BYTES, get_shuffle_partitions(spark)
    )
    return df.repartition(
        max(
            size_based_partitions,
            partitions_per_core * spark.sparkContext.defaultParallelism,
        ),
        *keys,
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Apply ``repartition_for_compute`` if ``df`` is too small to use every core; large inputs need no extra shuffle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_for_compute(df, *keys)
        if estimate_size_bytes(df) < 4 * num_cores * REPARTITION_BYTES
        else df
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
