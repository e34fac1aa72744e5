"""Shuffle many small records as a few compressed batches to avoid per-row overhead.

The numbers of senders and buckets both grow with the input. If every sender wrote to every bucket, batches would
shrink to single records, and a hot key present in all senders would overload its bucket. Each sender's fan-out is
therefore capped, and any further buckets are reached through intermediate relays. A relay handles one block of buckets
for a subset of the senders, and combines the records they have in common before forwarding them.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from martwright.llm.ragged import Ragged, split_runs, splitmix64
from martwright.llm.texts import limit_arrow_batch_bytes

# Maximum destinations per sender. At this fan-out, each compressed batch still holds about 100 records.
FAN_OUT = 4096

_PACKED_SCHEMA = "place long, records binary, payload binary"


@dataclass(frozen=True)
class ShuffleBatch:
    """A NumPy structured array of records, with each record's destination bucket and optional binary payload."""

    buckets: np.ndarray
    records: np.ndarray
    payloads: pa.Array | None = None


@dataclass(frozen=True)
class ShuffleRoute:
    """A routing plan that reaches ``buckets`` in the fewest hops with at most ``fan_out`` destinations per sender."""

    buckets: int
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")

    def widths(self) -> list[int]:
        """Return the number of buckets each destination covers after each hop. The last hop reaches a single bucket."""
        n_hops = next(n for n in count(1) if self.fan_out**n >= self.buckets)
        branching_factor = next(
            factor for factor in count(1) if factor**n_hops >= self.buckets
        )
        return [
            branching_factor**remaining_hops
            for remaining_hops in reversed(range(n_hops))
        ]


def shuffle_records(
    df: DataFrame,
    route: ShuffleRoute,
    map_fn: Callable[[pa.RecordBatch], Iterator[ShuffleBatch]],
    combine_fn: Callable[[np.ndarray, np.ndarray, np.ndarray], ShuffleBatch],
    reduce_fn: Callable[[np.ndarray, np.ndarray], pa.Table],
    record_dtype: np.dtype,
    schema: StructType | str,
) -> DataFrame:
    """Apply ``map_fn`` to each batch of rows, shuffle the resulting records, and apply ``reduce_fn`` to each bucket.

    ``reduce_fn`` receives all of a bucket's records at once, with their payloads concatenated in the same order. At a
    relay, ``combine_fn`` receives the same arguments plus each record's bucket. It may redistribute records that can go
    to any bucket; these stay within the relay's block. Its output must not depend on record order, which can change
    when a task is retried.
    """
    limit_arrow_batch_bytes(df.sparkSession)
    widths = route.widths()

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shuffle_batch in map_fn(batch):
                if len(shuffle_batch.records):
                    yield _serialize_batch(
                        shuffle_batch,
                        widths[0],
                        _select_relay(shuffle_batch.records, widths[0]),
                    )

    def make_relay(width: int, next_width: int) -> Callable[[pa.Table], pa.Table]:
        def combine_and_forward(packed: pa.Table) -> pa.Table:
            block, relay_index = divmod(packed["place"][0].as_py(), width)
            labelled, payload = _deserialize_records(
                packed, _with_label_field(record_dtype)
            )
            combined = combine_fn(
                labelled["record"].copy(), payload, block * width + labelled["label"]
            )
            outgoing = replace(
                combined, buckets=block * width + combined.buckets % width
            )
            return pa.Table.from_batches(
                [_serialize_batch(outgoing, next_width, relay_index % next_width)]
            )

        return combine_and_forward

    def reduce_bucket(packed: pa.Table) -> pa.Table:
        return reduce_fn(*_deserialize_records(packed, record_dtype))

    packed_df = df.mapInArrow(map_partition, _PACKED_SCHEMA)
    for width, next_width in pairwise(widths):
        packed_df = packed_df.groupBy("place").applyInArrow(
            make_relay(width, next_width), _PACKED_SCHEMA
        )
    return packed_df.groupBy("place").applyInArrow(reduce_bucket, schema)


def _select_relay(records: np.ndarray, width: int) -> int:
    """Choose a relay within a block by hashing the records, so that a retried task picks the same one."""
    fields = records.dtype.names if width > 1 else ()
    return (
        sum(int(splitmix64(records[field].astype(np.uint64)).sum()) for field in fields)
        % width
    )


def _with_label_field(record_dtype: np.dtype) -> np.dtype:
    """Return the dtype of records sent to a relay. ``label`` is the bucket's offset within the relay's block."""
    return np.dtype([("record", record_dtype), ("label", np.int64)])


def _serialize_batch(
    batch: ShuffleBatch, width: int, relay_index: int
) -> pa.RecordBatch:
    """Compress a batch into one row per destination. Records are byte-transposed since their high bytes rarely vary."""
    compress = zstandard.ZstdCompressor(level=1).compress
    destinations, records = batch.buckets, batch.records
    if width > 1:
        records = np.empty(len(destinations), _with_label_field(records.dtype))
        records["record"], records["label"] = batch.records, destinations % width
        destinations = destinations - records["label"] + relay_index
    order = np.argsort(destinations, kind="stable")
    groups = split_runs(destinations[order])
    records = records.view(np.uint8).reshape(len(order), -1).take(order, axis=0)
    payloads = [None] * len(groups)
    if batch.payloads is not None:
        payload_bytes = Ragged.of_bytes(batch.payloads.take(order))
        payloads = [
            compress(row)
            for row in Ragged(
                payload_bytes.values, payload_bytes.bounds[groups.bounds]
            ).rows()
        ]
    return pa.record_batch(
        {
            "place": pa.array(groups.values[groups.bounds[:-1]], pa.int64()),
            "records": [
                compress(rows.T.tobytes())
                for rows in Ragged(records, groups.bounds).rows()
            ],
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def _deserialize_records(
    packed: pa.Table, record_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    buffers = (
        np.frombuffer(decompress(blob), np.uint8)
        for blob in packed["records"].to_pylist()
    )
    byte_planes = np.concatenate(
        [buffer.reshape(record_dtype.itemsize, -1) for buffer in buffers], axis=1
    )
    payload = b"".join(map(decompress, packed["payload"].drop_null().to_pylist()))
    return np.frombuffer(byte_planes.T.tobytes(), record_dtype), np.frombuffer(
        payload, np.uint8
    )
