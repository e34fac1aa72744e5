"""Tree reduction of large sparse vectors on the executors, partitioned by index range.

Each task splits its vectors into chunks of ``ENTRIES_PER_RANGE`` entries and emits only the non-zero values. Chunks
are shuffled by range, so ranges are summed in parallel and the driver receives each index at most once, regardless of
the number of tasks.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

ENTRIES_PER_RANGE = 1 << 16

# Target number of input entries per merge task.
ENTRIES_PER_TASK = 8 << 20

# ``held`` is a bitmap of the non-zero entries starting at offset ``first``; ``values`` has one double per set bit.
CHUNK_SCHEMA = "vector long, first long, source long, held binary, values binary"
_MERGE_KEY = ("vector", "first", "source")


def split_into_chunks(
    vectors: Iterable[tuple[int, np.ndarray]], source_id: int
) -> Iterator[pa.RecordBatch]:
    """Split the ``(vector_id, vector)`` pairs of task ``source_id`` into sparse chunks, skipping all-zero ranges."""
    for vector_id, vector in vectors:
        flat = np.ravel(vector)
        for offset in range(0, len(flat), ENTRIES_PER_RANGE):
            yield from _encode_chunk(
                (vector_id, offset, source_id),
                flat[offset : offset + ENTRIES_PER_RANGE],
            )


def reduce_by_range(
    chunks: DataFrame, num_sources: int, num_entries: int, fan_in: int
) -> DataFrame:
    """Sum the chunks from ``num_sources`` tasks into one chunk per range.

    ``num_entries`` is the total length of one task's vectors. Each level of the tree merges the chunks of ``fan_in``
    sources in a fixed order, so the floating-point sums are deterministic.
    """
    while num_sources > 1:
        num_partitions = math.ceil(num_sources * max(num_entries, 1) / ENTRIES_PER_TASK)
        chunks = (
            chunks.withColumns(
                {"turn": col("source"), "source": expr(f"source div {fan_in}")}
            )
            .repartition(num_partitions, *_MERGE_KEY)
            .sortWithinPartitions(*_MERGE_KEY, "turn")
            .mapInArrow(_merge_chunks, CHUNK_SCHEMA)
        )
        num_sources = math.ceil(num_sources / fan_in)
    return chunks


def assemble(chunks: pa.Table, sizes: Sequence[int]) -> list[np.ndarray]:
    """Sum sparse chunks into dense vectors of the given sizes."""
    vectors = [np.zeros(size) for size in sizes]
    for chunk in _iter_rows(chunks.to_batches()):
        _accumulate_chunk(chunk, vectors[chunk["vector"]][chunk["first"] :])
    return vectors


def _merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for merge_key, chunks in groupby(_iter_rows(batches), itemgetter(*_MERGE_KEY)):
        total = np.zeros(ENTRIES_PER_RANGE)
        for chunk in chunks:
            _accumulate_chunk(chunk, total)
        yield from _encode_chunk(merge_key, total)


def _encode_chunk(
    merge_key: tuple[int, int, int], entries: np.ndarray
) -> Iterator[pa.RecordBatch]:
    nonzero = entries != 0
    if nonzero.any():
        payload = {
            "held": np.packbits(nonzero).tobytes(),
            "values": entries[nonzero].astype(float, copy=False).tobytes(),
        }
        yield pa.RecordBatch.from_pylist(
            [dict(zip(_MERGE_KEY, merge_key, strict=True)) | payload]
        )


def _accumulate_chunk(chunk: dict, total: np.ndarray) -> None:
    indices = np.flatnonzero(
        np.unpackbits(np.frombuffer(chunk["held"], np.uint8)).view(bool)
    )
    total[indices] += np.frombuffer(chunk["values"])


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row
        for batch in batches
        for i in range(len(batch))
        for row in batch.slice(i, 1).to_pylist()
    )
