"""Versioned storage where jobs atomically publish their tables, models and exports."""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.checks import DataError
from martwright.operators.reshape import count_per_table
from martwright.runtime import run_in_parallel, new_scratch_path
from martwright.sources.csv import write_csv
from martwright.sources.files import exists, list_file_names, touch

_FINISHED_MARKER = "_finished"
_COMMITS_DIR = "_commits"


class Warehouse:
    """Named, versioned outputs under one root directory, which defaults to a new scratch directory.

    Each write creates the directory ``<name>/<number>-<release>`` and marks it as finished. All outputs of a release
    become current at once when the empty commit marker ``_commits/<release>`` is created. A job that fails at any
    point therefore leaves earlier outputs intact, and running queries keep their files. Nothing is renamed, because
    object stores cannot rename atomically, and nothing is deleted; ``superseded`` lists what a retention policy may
    remove. Only one job at a time should write to a given name.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_path(spark, "warehouse")
        self._release_id: str | None = None

    @contextmanager
    def release(self, release_id: str | None = None) -> Iterator["Warehouse"]:
        """Yield a warehouse that stages its writes and commits them atomically if the ``with`` block succeeds.

        Staged writes are readable inside the block, so they can be validated before other readers see them. A restarted
        job finds its finished writes under the same ``release_id``. A nested release is part of the outer one.
        """
        if self._release_id:
            yield self
            return
        if release_id is not None and not re.fullmatch(
            r"[A-Za-z0-9][\w.-]*", release_id, re.ASCII
        ):
            raise ValueError(f"{release_id!r} cannot be part of a folder's name")
        staged = Warehouse(self.spark, self.root)
        staged._release_id = release_id or uuid.uuid4().hex
        yield staged
        touch(self.spark, f"{self.root}/{_COMMITS_DIR}/{staged._release_id}")

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Publish a new version by calling ``write_fn`` with its directory, and return that directory."""
        version_number = (
            max(map(_parse_version_number, self._begun(name)), default=0) + 1
        )
        with self.release() as staged:
            version = f"{version_number:08}-{staged._release_id}"
            write_fn(f"{self.path(name)}/{version}")
            touch(self.spark, f"{self.path(name)}/{_FINISHED_MARKER}/{version}")
        return f"{self.path(name)}/{version}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table and return it as read back from storage. ``df`` may read from the table it replaces."""
        return self.spark.read.schema(df.schema).parquet(
            self.publish(name, df.write.parquet)
        )

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Replace several independent tables in one release and return them in order, as read back from storage."""
        with self.release() as staged:
            return run_in_parallel(
                self.spark,
                (partial(staged.write, name, df) for name, df in tables.items()),
            )

    def export_csv(self, **exports: DataFrame) -> None:
        """Replace each ``<name>.csv`` export in a single release."""
        writers = {
            f"{name}.csv": partial(write_csv, df) for name, df in exports.items()
        }
        with self.release() as staged:
            run_in_parallel(
                self.spark,
                (
                    partial(staged.publish, name, write_fn)
                    for name, write_fn in writers.items()
                ),
            )

    def export_json(self, name: str, df: DataFrame) -> None:
        """Replace the ``<name>.json`` export, written as JSON Lines."""
        self.publish(f"{name}.json", partial(df.write.json, ignoreNullFields=False))

    def read(self, name: str, version: str | None = None) -> DataFrame:
        """Read a version of a table, by default the current one."""
        return self.spark.read.parquet(self.location(name, version))

    def path(self, name: str) -> str:
        """Return the directory that holds all versions of an output."""
        return f"{self.root}/{name}"

    def location(self, name: str, version: str | None = None) -> str:
        """Return the directory of a version, by default the current one."""
        resolved_version = next(
            (v for v in self._latest_first(name) if version in (None, v)), None
        )
        if resolved_version is None:
            raise DataError(
                f"{self.path(name)}/{version or ''} is missing or was not written to the end"
            )
        return f"{self.path(name)}/{resolved_version}"

    def versions(self, name: str) -> list[str]:
        """List the readable versions, oldest first."""
        return sorted(self._latest_first(name))

    def names(self) -> list[str]:
        """List the outputs that have a current version."""
        candidates = (
            name
            for name in sorted(list_file_names(self.spark, self.root))
            if not name.startswith("_")
        )
        return [name for name in candidates if self._current(name)]

    def is_staged(self, name: str) -> bool:
        """Return whether the open release has already finished writing a version of this output."""
        return _parse_release(self._current(name)) == self._release_id

    def superseded(self, name: str) -> list[str]:
        """List the directories of all versions older than the current one, including incomplete ones."""
        current_version = self._current(name)
        return [
            f"{self.path(name)}/{version}"
            for version in self._begun(name)
            if version < current_version
        ]

    def _begun(self, name: str) -> list[str]:
        return sorted(
            entry
            for entry in list_file_names(self.spark, self.path(name))
            if re.match(r"\d+-", entry)
        )

    def _current(self, name: str) -> str:
        return next(self._latest_first(name), "")

    def _latest_first(self, name: str) -> Iterator[str]:
        for version in sorted(
            list_file_names(self.spark, f"{self.path(name)}/{_FINISHED_MARKER}"),
            reverse=True,
        ):
            release_id = _parse_release(version)
            if release_id == self._release_id or exists(
                self.spark, f"{self.root}/{_COMMITS_DIR}/{release_id}"
            ):
                yield version


def _parse_version_number(version: str) -> int:
    return int(version.partition("-")[0])


def _parse_release(version: str) -> str:
    return version.partition("-")[2]


def register_temp_view(name: str, df: DataFrame) -> DataFrame:
    """Register a DataFrame as a temporary view in its session and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def count_rows_and_keys(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Summarize a load with ``table_name``, ``row_count`` and ``key_count`` for each ``name: (df, key_cols)``."""
    key_dfs = {
        name: df.selectExpr(f"to_json(struct({', '.join(key_cols)})) AS key")
        for name, (df, key_cols) in tables.items()
    }
    return count_per_table(
        key_dfs, "count(key) AS row_count", "count(DISTINCT key) AS key_count"
    )
