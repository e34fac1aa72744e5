"""Table scans that apply NumPy functions to Arrow batches and aggregate the partial results with Spark.

Iterative algorithms use these to fit multiple models in each pass over the data.
"""

import math
import warnings
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct

from martwright.operators.reduction import (
    CHUNK_SCHEMA,
    assemble,
    reduce_by_range,
    split_into_chunks,
)

# Number of sparse vector entries multiplied per block, sized so that all working arrays fit in the CPU cache.
_ENTRIES_AT_ONCE = 64_000


class SparseRows(NamedTuple):
    """A batch of sparse vectors, read from a column of ``struct<indices: array<int>, values: array<float>>``."""

    row_count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row of ``weights`` with every vector."""
        products = np.zeros((len(weights), self.row_count))
        for rows, offsets, columns, values in self._blocks():
            products[:, rows] += [
                np.add.reduceat(w.take(columns) * values, offsets[:-1]) for w in weights
            ]
        return products

    def weighted_sums(self, weights: np.ndarray, size: int) -> np.ndarray:
        """Return the dense weighted sum of the vectors for each row of ``weights``."""
        sums = np.zeros((len(weights), size))
        for rows, offsets, columns, values in self._blocks():
            lengths = np.diff(offsets)
            for total, w in zip(sums, weights[:, rows], strict=True):
                total += np.bincount(columns, w.repeat(lengths) * values, size)
        return sums

    def _blocks(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield blocks of entries as (row indices, row offsets, column indices, values)."""
        for start in range(0, len(self.rows), _ENTRIES_AT_ONCE):
            block = slice(start, start + _ENTRIES_AT_ONCE)
            rows = self.rows[block]
            offsets = np.flatnonzero(
                np.concatenate(([True], rows[1:] != rows[:-1], [True]))
            )
            yield rows[offsets[:-1]], offsets, self.columns[block], self.values[
                block
            ].astype(float)


# Maps each column name to its data: a vector for a scalar column, a matrix for an array column, or SparseRows.
Batch = dict[str, np.ndarray | SparseRows]
BatchFunction = Callable[[Batch], np.ndarray]

_PARTIALS_SCHEMA = "number int, content binary"


class ConvergenceWarning(UserWarning):
    """Issued when a fit reaches the maximum number of passes without converging."""


def warn_if_unconverged(unconverged: Sequence[object], max_passes: int) -> None:
    """Warn about any unconverged fits, which are returned with the result of their last pass."""
    if unconverged:
        warnings.warn(
            f"not converged after {max_passes} passes: {', '.join(map(str, unconverged))}",
            ConvergenceWarning,
            3,
        )


class BatchAggregator:
    """Runs repeated aggregations over one DataFrame, which should be cached.

    Partial sums are merged by tree aggregation, so no task or driver fetch receives more than ``fan_in`` of them.
    """

    def __init__(self, df: DataFrame, fan_in: int = 64):
        self.df, self.fan_in = df, fan_in
        self.task_count = df.rdd.getNumPartitions()

    def sums(self, statistics: Sequence[BatchFunction]) -> list[np.ndarray]:
        """Sum each fixed-size statistic over all rows and flatten the results. The DataFrame must not be empty."""

        def compute_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _serialize_partials(
                _sum_partials(_apply_to_batches(statistics, batches)).items()
            )

        def merge_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _serialize_partials(
                _sum_partials(_deserialize_partials(batches)).items()
            )

        partials = self.df.mapInArrow(compute_partials, _PARTIALS_SCHEMA)
        num_partitions = self.task_count
        while num_partitions > self.fan_in:
            num_partitions = math.ceil(num_partitions / self.fan_in)
            partials = partials.repartition(num_partitions).mapInArrow(
                merge_partials, _PARTIALS_SCHEMA
            )
        totals = _sum_partials(_deserialize_partials(partials.toArrow().to_batches()))
        return [totals[index] for index in range(len(statistics))]

    def sparse_sums(
        self, statistics: Sequence[BatchFunction], sizes: Sequence[int]
    ) -> list[np.ndarray]:
        """Like ``sums``, but for high-dimensional statistics of the given sizes, such as gradients; see ``reduction``.

        Tasks send only the entries that their rows touch, and the driver receives one copy of each statistic.
        """

        def compute_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return split_into_chunks(
                _sum_partials(_apply_to_batches(statistics, batches)).items(),
                TaskContext.get().partitionId(),
            )

        chunks = reduce_by_range(
            self.df.mapInArrow(compute_partials, CHUNK_SCHEMA),
            self.task_count,
            sum(sizes),
            self.fan_in,
        )
        return assemble(chunks.toArrow(), sizes)

    def pick(self, selectors: Sequence[BatchFunction]) -> list[np.ndarray]:
        """Collect each selector's rows as a flat array. Each selector must return a bounded number of rows in total."""
        selected = self.df.mapInArrow(
            lambda batches: _serialize_partials(_apply_to_batches(selectors, batches)),
            _PARTIALS_SCHEMA,
        )
        chunks: list[list[np.ndarray]] = [[] for _ in selectors]
        for index, chunk in _deserialize_partials(selected.toArrow().to_batches()):
            chunks[index].append(chunk)
        return list(map(np.concatenate, chunks))


def map_vectors(func: BatchFunction, *columns: str) -> Column:
    """Build an ``array<double>`` column with ``func``, which maps a batch to a matrix with one row per input row."""

    @arrow_udf("array<double>")
    def map_batch(rows: pa.Array) -> pa.Array:
        return to_list_array(
            np.asarray(
                func(to_batch(pa.RecordBatch.from_struct_array(rows))), dtype=float
            )
        )

    return map_batch(struct(*columns))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def to_batch(table: pa.RecordBatch | pa.Table) -> Batch:
    """Convert Arrow columns, which must not contain nulls, to NumPy arrays."""
    return {
        name: _to_numpy(column)
        for name, column in zip(table.column_names, table.columns, strict=True)
    }


def _to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray | SparseRows:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_struct(column.type):
        indices, values = column.flatten()
        rows = np.arange(len(column)).repeat(indices.value_lengths().to_numpy())
        return SparseRows(
            len(column),
            rows,
            _to_numpy(indices.flatten()).astype(np.intp),
            _to_numpy(values.flatten()),
        )
    if pa.types.is_list(column.type):
        values = _to_numpy(column.flatten())
        return values.reshape(len(column), len(values) // max(len(column), 1))
    return column.to_numpy(zero_copy_only=False)


def _apply_to_batches(
    funcs: Sequence[BatchFunction], batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in map(to_batch, batches):
        for index, func in enumerate(funcs):
            yield index, func(batch)


def _sum_partials(partials: Iterable[tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    totals = {}
    for index, array in partials:
        totals[index] = totals.get(index, 0.0) + array
    return totals


def _serialize_partials(
    partials: Iterable[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    rows = [
        {"number": index, "content": np.asarray(array, dtype=float).tobytes()}
        for index, array in partials
    ]
    yield pa.RecordBatch.from_pylist(
        rows, pa.schema({"number": pa.int32(), "content": pa.binary()})
    )


def _deserialize_partials(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            yield row["number"], np.frombuffer(row["content"])
