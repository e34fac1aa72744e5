"""Ragged arrays backed by flat NumPy arrays, for vectorised processing of text batches without per-word loops."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: np.ndarray | list[int]
    ) -> "Ragged":
        """Split ``values`` into rows of the given lengths."""
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Return a zero-copy view of the bytes of a string or binary array. The array must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def row(self, index: int) -> np.ndarray:
        """Return a view of one row."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def rows(self) -> list[np.ndarray]:
        """Return a view of each row."""
        return [self.values[start:end] for start, end in pairwise(self.bounds.tolist())]

    def lengths(self) -> np.ndarray:
        """Return the length of each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def owners_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in ``values``."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by ``mask`` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by ``mask``, preserving all rows."""
        return Ragged.of_lengths(self.values[mask], self.lengths() - self.count(~mask))

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        positions = ragged_ranges(self.bounds[indices], self.lengths()[indices])
        return Ragged(self.values[positions.values], positions.bounds)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(self.bounds, self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per row, without copying the data."""
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


@dataclass(frozen=True)
class Spans:
    """Half-open ranges over the values of a ``Ragged``, each contained in the row given by ``row``."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def union(self) -> "Spans":
        """Merge overlapping or adjacent spans within each row and return them sorted by start."""
        order = np.argsort(self.start)
        row = self.row[order]
        start = self.start[order]
        max_end = np.maximum.accumulate(self.end[order])
        is_new_span = run_start_mask(row) | (start > np.roll(max_end, 1))
        return Spans(
            row[is_new_span], start[is_new_span], max_end[np.roll(is_new_span, -1)]
        )

    def to_lists(self, row_offsets: np.ndarray) -> pa.Array:
        """Convert sorted spans to one Arrow list of ``struct<start, end>`` per row, relative to the row's offset."""
        endpoints = [
            self.start - row_offsets[self.row],
            self.end - row_offsets[self.row],
        ]
        bounds = np.searchsorted(self.row, np.arange(len(row_offsets) + 1))
        return pa.ListArray.from_arrays(
            bounds, pa.StructArray.from_arrays(endpoints, ["start", "end"])
        )


def ragged_ranges(starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Build a ragged array whose row ``i`` is ``range(starts[i], starts[i] + lengths[i])``."""
    indices = Ragged.of_lengths(np.arange(lengths.sum()), lengths)
    return Ragged(
        indices.values + np.repeat(starts - indices.bounds[:-1], lengths),
        indices.bounds,
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first element of each run in which all columns are constant."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def split_runs(values: np.ndarray) -> Ragged:
    """Split ``values`` into one row per run of equal values."""
    return Ragged(
        values, np.append(np.flatnonzero(run_start_mask(values)), len(values))
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a deterministic pseudorandom permutation of the unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
