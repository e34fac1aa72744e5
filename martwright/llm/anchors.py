"""Find candidate spans that may also occur in another document, without shuffling any text.

Every byte window has an anchor: the minimum hash over its substrings of half the window length (a minimizer; Roberts et
al. 2004). Identical windows have the same anchor, as do about a dozen consecutive windows, which form a run. A run
whose anchor appears in no other document cannot contain a match.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from martwright.llm.parcels import ShuffleRoute, ShuffleBatch, shuffle_records
from martwright.llm.ragged import Ragged, run_start_mask, split_runs, splitmix64
from martwright.llm.texts import text_slices

# Bytes of text a task pre-aggregates before emitting shuffle records, and the number of windows hashed per batch.
CHUNK_BYTES = 8 << 20
_HASH_BATCH_SIZE = 1 << 15

# Periodic text has a single anchor throughout, so runs are capped at this many windows.
_MAX_RUN_WINDOWS = 4096

# Document counts at which an anchor becomes a hot key: per chunk, across the chunks sharing a relay, and per corpus.
CHUNK_HOT_KEY_THRESHOLD = 16
RELAY_HOT_KEY_THRESHOLD = 256
CORPUS_HOT_KEY_THRESHOLD = 4096

_OCCURRENCE_DTYPE = np.dtype(
    [("anchor", np.int64), ("doc_id", np.int64), ("crowded", bool)]
)


@dataclass(frozen=True)
class AnchorRuns:
    """Runs of ``windows`` consecutive windows sharing an ``anchor``, at offset ``start`` in the concatenated texts."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


@dataclass(frozen=True)
class AnchorSelector:
    """Selects anchors for windows of ``window`` bytes. Each anchor packs its ``route`` bucket and 32 hash bits."""

    window: int
    route: ShuffleRoute

    def shared_anchors(self, texts: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``shared``, the anchors of its ``body`` found elsewhere; ``crowded`` flags hot keys."""
        schema = "doc_id long, anchor long, crowded boolean"
        bodies_df = texts.select("doc_id", "body")
        shared_df = shuffle_records(
            bodies_df,
            self.route,
            self._sightings,
            self._combined,
            _find_shared_anchors,
            _OCCURRENCE_DTYPE,
            schema,
        )
        return collect_by_document(shared_df, "shared")

    def stretches(self, texts: Ragged) -> AnchorRuns:
        """Return anchor runs that cover every window of every text exactly once."""
        num_windows = max(len(texts.values) - self.window + 1, 0)
        is_run_start = np.zeros(num_windows, bool)
        boundaries = np.concatenate((texts.bounds, texts.bounds - self.window + 1))
        is_run_start[boundaries[(boundaries >= 0) & (boundaries < num_windows)]] = (
            is_run_start[::_MAX_RUN_WINDOWS]
        ) = True
        hash_batches = [np.zeros(0, np.uint64)]
        for offset in range(0, num_windows, _HASH_BATCH_SIZE):
            min_hashes = self._least_hashes(
                texts.values[offset : offset + _HASH_BATCH_SIZE + self.window - 1]
            )
            is_run_start[offset : offset + len(min_hashes)] |= run_start_mask(
                min_hashes
            )
            hash_batches.append(
                splitmix64(
                    min_hashes.compress(is_run_start[offset : offset + len(min_hashes)])
                )
            )
        start = np.flatnonzero(is_run_start)
        hashes = np.concatenate(hash_batches)
        row = texts.owners_at(start)
        anchor = ((hashes >> 32) % self.route.buckets << 32 | hashes & 0xFFFFFFFF).view(
            np.int64
        )
        in_bounds = start + self.window <= texts.bounds[row + 1]
        return AnchorRuns(
            row[in_bounds],
            start[in_bounds],
            np.diff(start, append=num_windows)[in_bounds],
            anchor[in_bounds],
        )

    def _least_hashes(self, data: np.ndarray) -> np.ndarray:
        half_window = max(self.window // 2, 1)
        substring_size = half_window - half_window % 8 or half_window
        min_hashes = substring_hashes(data, substring_size)
        span = 1
        target_span = self.window - substring_size + 1
        while span < target_span:
            step = min(span, target_span - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        return min_hashes

    def _sightings(self, batch: pa.RecordBatch) -> Iterator[ShuffleBatch]:
        return (
            self._sightings_in(batch[rows])
            for rows in text_slices(batch["body"], CHUNK_BYTES)
        )

    def _sightings_in(self, chunk: pa.RecordBatch) -> ShuffleBatch:
        """Return one occurrence record for each distinct anchor of each document in the chunk."""
        runs = self.stretches(Ragged.of_bytes(chunk["body"]))
        order = np.argsort(runs.anchor, kind="stable")
        order = order[run_start_mask(runs.anchor[order], runs.row[order])]
        occurrences = np.zeros(len(order), _OCCURRENCE_DTYPE)
        occurrences["anchor"], occurrences["doc_id"] = (
            runs.anchor[order],
            chunk["doc_id"].to_numpy()[runs.row[order]],
        )
        return self._shipment(occurrences, CHUNK_HOT_KEY_THRESHOLD)

    def _combined(self, seen: np.ndarray, *_: np.ndarray) -> ShuffleBatch:
        return self._shipment(
            seen[np.lexsort((seen["doc_id"], seen["anchor"]))], RELAY_HOT_KEY_THRESHOLD
        )

    def _shipment(self, seen: np.ndarray, hot_key_threshold: int) -> ShuffleBatch:
        """Assign shuffle buckets to occurrences, which must be sorted by anchor.

        For a hot key, one occurrence goes to the anchor's bucket to flag it there. The rest are distributed by
        ``doc_id`` to avoid skew.
        """
        groups = split_runs(seen["anchor"])
        doc_counts = groups.lengths()
        seen["crowded"] = np.repeat(
            (doc_counts >= hot_key_threshold) | (groups.count(seen["crowded"]) > 0),
            doc_counts,
        )
        buckets = seen["anchor"] >> 32
        is_redistributed = seen["crowded"] & ~run_start_mask(seen["anchor"])
        buckets[is_redistributed] = assign_buckets(
            seen["doc_id"][is_redistributed], self.route.buckets
        )
        return ShuffleBatch(buckets, seen)


def collect_by_document(df: DataFrame, output_col: str) -> DataFrame:
    """Collect each document's rows into an array of structs.

    The rows are scattered across partitions, so map-side aggregation before the shuffle would not reduce them.
    """
    entry = struct(*df.drop("doc_id").columns)
    return (
        df.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list(entry).alias(output_col))
    )


def substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash of the ``size`` bytes starting at each position, reading eight bytes at a time."""
    num_substrings = max(len(data) - size + 1, 0)
    words = np.ndarray(len(data), "<u8", data.tobytes() + bytes(8), strides=1).copy()
    hashes = np.full(num_substrings, size, np.uint64)
    for offset in range(0, size, 8):
        hashes ^= hashes >> 32
        hashes += words[offset : offset + num_substrings] << 8 * max(
            offset + 8 - size, 0
        )
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Hash-partition 64-bit keys evenly into ``num_buckets`` buckets."""
    return (splitmix64(keys.astype(np.uint64)) % num_buckets).astype(np.int64)


def _find_shared_anchors(seen: np.ndarray, _: np.ndarray) -> pa.Table:
    order = np.argsort(seen["anchor"])
    groups = split_runs(seen["anchor"][order])
    doc_counts = groups.lengths()
    is_hot_key = (doc_counts >= CORPUS_HOT_KEY_THRESHOLD) | (
        groups.count(seen["crowded"][order]) > 0
    )
    is_shared = is_hot_key | (doc_counts > 1)
    shared_indices = order[np.repeat(is_shared, doc_counts)]
    return pa.table(
        {
            "doc_id": seen["doc_id"][shared_indices],
            "anchor": seen["anchor"][shared_indices],
            "crowded": np.repeat(is_hot_key[is_shared], doc_counts[is_shared]),
        }
    )
