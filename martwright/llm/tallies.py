"""Map-side aggregation of counts in bounded memory, so that a frequent key is not shuffled once per occurrence."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa

# A task flushes its aggregated counts once they reach this size, and buffers at most twice as much.
MAX_COUNT_BUFFER_BYTES = 12 << 20

_ROWS_PER_BATCH = 1 << 16


def combined(
    tables: Iterable[pa.Table], keys: Sequence[str], limit: int = MAX_COUNT_BUFFER_BYTES
) -> Iterator[pa.RecordBatch]:
    """Sum the non-key columns by ``keys``. Aggregation is partial: a key may appear again after a buffer flush."""
    buffer = []
    for table in tables:
        buffer.append(table)
        if sum(part.nbytes for part in buffer) >= 2 * limit:
            buffer = [_sum_by_keys(buffer, keys)]
            if buffer[0].nbytes >= limit:
                yield from buffer.pop().to_batches(_ROWS_PER_BATCH)
    if buffer:
        yield from _sum_by_keys(buffer, keys).to_batches(_ROWS_PER_BATCH)


def _sum_by_keys(tables: Sequence[pa.Table], keys: Sequence[str]) -> pa.Table:
    columns = tables[0].column_names
    sum_columns = {f"{name}_sum": name for name in columns if name not in keys}
    grouped = pa.concat_tables(tables).group_by(keys, use_threads=False)
    return (
        grouped.aggregate([(name, "sum") for name in sum_columns.values()])
        .rename_columns(sum_columns)
        .select(columns)
    )
