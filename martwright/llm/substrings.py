"""Exact substring deduplication using longest-previous-factor arrays on a sharded suffix array.

A suffix array of the whole corpus would be many times larger than the corpus itself. However, only matches of a
minimum length count, and suffixes that share a prefix of that length have the same anchor (see ``anchors``). Suffixes
are therefore sharded by anchor, those whose anchor occurs in no other document are skipped, and each shard is sorted
independently. The result equals that of a global suffix array. Identical texts are indexed once, under their
smallest id.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    octet_length,
)

from martwright.llm.anchors import (
    CHUNK_BYTES,
    AnchorSelector,
    assign_buckets,
    collect_by_document,
    substring_hashes,
)
from martwright.llm.parcels import FAN_OUT, ShuffleRoute, ShuffleBatch, shuffle_records
from martwright.llm.ragged import Ragged, Spans, ragged_ranges, run_start_mask
from martwright.llm.suffixes import longest_previous_factors
from martwright.llm.texts import SLICE_BYTES, slice_by_size, text_slices
from martwright.operators.joins import broadcast_if_small
from martwright.runtime import get_shuffle_partitions, materialize

# Corpus bytes per shard, which is also roughly the maximum number of suffixes that a shard sorts.
SHARD_BYTES = 1 << 20

# Grouping shards into buckets produces fewer shuffle blocks that compress better.
_SHARDS_PER_BUCKET = 8

# A span covers bytes ``start`` to ``start + size`` of a text.
# A ``settled`` segment is a confirmed duplicate and is shuffled without its payload.
_SPAN_FIELDS = [
    ("doc_id", np.int64),
    ("version", np.int32),
    ("start", np.int32),
    ("size", np.int32),
]
_SEGMENT_DTYPE = np.dtype([*_SPAN_FIELDS, ("settled", bool), ("shard", np.uint8)])


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = SHARD_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``removed_spans`` (maximal runs, as byte offsets with exclusive ends) and
    ``kept_bytes`` for every row. The first document containing a substring keeps all its occurrences. Matches are
    computed on the original input, not on the deduplicated output, and never cross document boundaries. A span may
    split a multi-byte character, so decode ``kept_bytes`` with ``make_valid_utf8``.

    Null text is treated as empty. Rows that share an id are processed independently and are not deduplicated against
    each other. Rows with a null id are left unchanged and do not affect other rows. Other columns are ignored.
    ``shard_bytes`` and ``fan_out`` (see ``parcels``) bound per-task memory and do not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    body = coalesce(col("text").cast("string").cast("binary"), lit(b""))
    texts = docs.select(col("doc_id").cast("long"), body.alias("body"))
    version = F.hash("body").alias("version")  # Distinguishes texts that share an id.
    span_exprs = (
        "0 AS start",
        "octet_length(body) AS size",
        "unhex(sha2(body, 256)) AS digest",
    )
    doc_spans = materialize(texts.select("doc_id", version, *map(expr, span_exprs)))
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    num_buckets = max(
        math.ceil(
            (doc_spans.agg(F.sum("size")).first()[0] or 0)
            / (_SHARDS_PER_BUCKET * shard_bytes)
        ),
        num_partitions,
    )
    route = ShuffleRoute(num_buckets, fan_out)
    shuffle = SuffixShuffle(AnchorSelector(min_bytes, route))
    duplicates = _duplicate_document_spans(doc_spans.where(f"size >= {min_bytes}"))

    # All three joins reuse this shuffle of the texts. Sorting ensures that a retried task combines the same rows.
    partitioned = texts.repartition("doc_id").select("*", version)
    is_skipped = coalesce(
        array_contains("copies.version", col("version")), isnull("doc_id")
    )
    unique_docs = partitioned.join(
        collect_by_document(duplicates, "copies"), "doc_id", "left"
    ).where(~is_skipped)
    shared_anchors = shuffle.anchoring.shared_anchors(
        unique_docs.sortWithinPartitions("doc_id")
    )
    with_anchors = partitioned.join(
        shared_anchors, "doc_id", "left"
    ).sortWithinPartitions("doc_id")
    matches = shuffle_records(
        with_anchors,
        route,
        shuffle.pieces,
        shuffle.combined,
        shuffle.matches,
        _SEGMENT_DTYPE,
        duplicates.schema,
    ).union(duplicates)
    remove_spans_udf = arrow_udf(
        _remove_spans,
        "removed_spans array<struct<start: long, end: long>>, kept_bytes binary",
    )
    return (
        partitioned.join(collect_by_document(matches, "matches"), "doc_id", "left")
        .withColumn("cut", remove_spans_udf("body", "version", "matches"))
        .select("doc_id", octet_length("body").cast("long").alias("n_bytes"), "cut.*")
    )


def _duplicate_document_spans(doc_spans: DataFrame) -> DataFrame:
    """Return full-text spans for exact duplicates of earlier documents, which can never hold a first occurrence."""
    id_ranges = doc_spans.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicates = doc_spans.join(
        broadcast_if_small(id_ranges.where("first_id < last_id")), "digest"
    )
    return materialize(
        duplicates.where("doc_id > first_id").select(*dict(_SPAN_FIELDS))
    )


@dataclass(frozen=True)
class SuffixShuffle:
    """Map, combine and reduce steps of the shuffle that co-locates potentially matching suffixes."""

    anchoring: AnchorSelector

    def pieces(self, batch: pa.RecordBatch) -> Iterator[ShuffleBatch]:
        """Route each segment with a shared anchor to that anchor's shard.

        A hot (``crowded``) anchor would skew its shard, so each of its windows is routed by its own hash instead.
        """
        for rows in text_slices(batch["body"], CHUNK_BYTES):
            chunk = batch[rows].filter(batch["shared"][rows].is_valid())
            segments, data, anchors, is_hot = self._shared_stretches(chunk)
            _resolve_duplicate_segments(segments, data)
            keep_whole = ~is_hot | segments["settled"]
            yield self._shipment(
                segments[keep_whole], data.filter(keep_whole), anchors[keep_whole]
            )
            segments = segments[~keep_whole]
            data = data.filter(~keep_whole)
            anchor_order = np.argsort(anchors[~keep_whole], kind="stable")
            for part in slice_by_size(
                segments["size"][anchor_order], CHUNK_BYTES // self.anchoring.window
            ):
                indices = np.sort(anchor_order[part])
                yield self._single_windows(
                    segments[indices], Ragged.of_bytes(data.take(indices))
                )

    def combined(
        self, segments: np.ndarray, data: np.ndarray, buckets: np.ndarray
    ) -> ShuffleBatch:
        """Resolve duplicate segments across upstream tasks and repartition the resolved ones by document."""
        was_unresolved = ~segments["settled"]
        candidates = segments[was_unresolved]
        contents = Ragged.of_lengths(data, candidates["size"]).to_binary()
        _resolve_duplicate_segments(candidates, contents)
        segments[was_unresolved] = candidates
        unresolved_bytes = Ragged.of_bytes(
            contents.filter(~candidates["settled"])
        ).values
        payloads = Ragged.of_lengths(
            unresolved_bytes, segments["size"] * ~segments["settled"]
        ).to_binary()
        doc_buckets = assign_buckets(segments["doc_id"], self.anchoring.route.buckets)
        return ShuffleBatch(
            np.where(segments["settled"], doc_buckets, buckets), segments, payloads
        )

    def matches(self, segments: np.ndarray, data: np.ndarray) -> pa.Table:
        """Find the spans in one bucket that duplicate an earlier document, one shard at a time.

        The document id serves as the suffix position, so a previous factor is always in an earlier document.
        """
        window = self.anchoring.window
        matched = [segments[segments["settled"]]]
        unresolved = segments[~segments["settled"]]
        segment_offsets = Ragged.of_lengths(data, unresolved["size"]).bounds[:-1]
        for shard in np.unique(unresolved["shard"]):
            in_shard = unresolved["shard"] == shard
            suffixes, offsets = self._windows(
                unresolved[in_shard], segment_offsets[in_shard]
            )
            factors = longest_previous_factors(
                sliding_window_view(data, window)[offsets], suffixes["doc_id"]
            )
            matched.append(
                _merge_overlapping_segments(suffixes.compress(factors == window))
            )
        spans = np.concatenate(matched)
        return pa.table({name: spans[name].copy() for name, _ in _SPAN_FIELDS})

    def _shared_stretches(
        self, chunk: pa.RecordBatch
    ) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
        """Return the segments that have a shared anchor, along with their bytes, anchors and hot-anchor flags."""
        texts = Ragged.of_bytes(chunk["body"])
        candidates = self.anchoring.stretches(texts)
        shared_anchors = chunk["shared"].flatten()
        anchor_index = pc.index_in(candidates.anchor, shared_anchors.field("anchor"))
        is_shared = anchor_index.is_valid().to_numpy(zero_copy_only=False)
        row = candidates.row[is_shared]
        start = candidates.start[is_shared]
        segments = np.zeros(len(row), _SEGMENT_DTYPE)
        segments["doc_id"], segments["version"] = (
            chunk["doc_id"].to_numpy()[row],
            chunk["version"].to_numpy()[row],
        )
        segments["start"], segments["size"] = (
            start - texts.bounds[row],
            candidates.windows[is_shared] + self.anchoring.window - 1,
        )
        is_hot = (
            shared_anchors.field("crowded")
            .take(anchor_index.drop_null())
            .to_numpy(zero_copy_only=False)
        )
        return (
            segments,
            _gather_byte_ranges(texts.values, start, segments["size"]),
            candidates.anchor[is_shared],
            is_hot,
        )

    def _single_windows(self, segments: np.ndarray, data: Ragged) -> ShuffleBatch:
        windows, offsets = self._windows(segments, data.bounds[:-1])
        contents = _gather_byte_ranges(data.values, offsets, windows["size"])
        _resolve_duplicate_segments(windows, contents)
        return self._shipment(
            windows,
            contents,
            substring_hashes(data.values, self.anchoring.window)[offsets],
        )

    def _windows(
        self, segments: np.ndarray, segment_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand segments starting at ``segment_offsets`` into one record and one byte offset per sliding window."""
        counts = segments["size"] - self.anchoring.window + 1
        windows = np.repeat(segments, counts)
        windows["start"], windows["size"] = (
            ragged_ranges(segments["start"], counts).values,
            self.anchoring.window,
        )
        return windows, ragged_ranges(segment_offsets, counts).values

    def _shipment(
        self, segments: np.ndarray, data: pa.Array, keys: np.ndarray
    ) -> ShuffleBatch:
        """Partition unresolved segments by key. Resolved ones only pass through, so partition them by document."""
        is_unresolved = ~segments["settled"]
        num_buckets = self.anchoring.route.buckets
        resolved = _merge_overlapping_segments(segments[~is_unresolved])
        unresolved = segments[is_unresolved]
        unresolved["shard"], buckets = np.divmod(
            assign_buckets(keys[is_unresolved], num_buckets * _SHARDS_PER_BUCKET),
            num_buckets,
        )
        buckets = np.concatenate(
            (buckets, assign_buckets(resolved["doc_id"], num_buckets))
        )
        payloads = pa.concat_arrays(
            [
                data.filter(is_unresolved),
                pa.repeat(pa.scalar(b"", data.type), len(resolved)),
            ]
        )
        return ShuffleBatch(buckets, np.concatenate((unresolved, resolved)), payloads)


def _resolve_duplicate_segments(segments: np.ndarray, data: pa.Array) -> None:
    """Map-side combine: mark a segment as ``settled`` if an earlier document has a segment with the same bytes."""
    encoded = data.dictionary_encode()
    content_ids = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    # ``at`` is fast only with NumPy's canonical dtype instance, not the unpickled copy that a task receives.
    np.minimum.at(min_doc_ids, content_ids, segments["doc_id"].astype(np.int64))
    segments["settled"] = segments["doc_id"] > min_doc_ids[content_ids]


def _merge_overlapping_segments(segments: np.ndarray) -> np.ndarray:
    """Merge each segment into the previous one if it is a contiguous or overlapping extension of it."""
    start = segments["start"]
    end = segments["start"] + segments["size"]
    extends_previous = (
        (np.roll(start, 1) <= start)
        & (start <= np.roll(end, 1))
        & (np.roll(end, 1) <= end)
    )
    is_run_start = (
        run_start_mask(segments["doc_id"], segments["version"]) | ~extends_previous
    )
    merged = segments.compress(is_run_start)
    merged["size"] = end[np.roll(is_run_start, -1)] - merged["start"]
    return merged


def _gather_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    parts = [
        data[ragged_ranges(starts[part], sizes[part]).values]
        for part in slice_by_size(sizes, SLICE_BYTES)
    ]
    return Ragged.of_lengths(np.concatenate([data[:0], *parts]), sizes).to_binary()


def _remove_spans(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for bodies, versions, matches in batches:
        for rows in text_slices(bodies):
            texts = Ragged.of_bytes(bodies[rows])
            spans = matches[rows].flatten()
            row = np.repeat(
                np.arange(len(texts)),
                matches[rows].value_lengths().fill_null(0).to_numpy(),
            )
            same_version = (
                spans.field("version").to_numpy() == versions[rows].to_numpy()[row]
            )
            start = texts.bounds[row] + spans.field("start").to_numpy()
            removed = Spans(
                row[same_version],
                start[same_version],
                (start + spans.field("size").to_numpy())[same_version],
            ).union()
            keep_mask = np.ones(len(texts.values), bool)
            keep_mask[
                ragged_ranges(removed.start, removed.end - removed.start).values
            ] = False
            columns = [
                removed.to_lists(texts.bounds[:-1]),
                texts.where(keep_mask).to_binary().cast(pa.binary()),
            ]
            yield pa.StructArray.from_arrays(columns, ["removed_spans", "kept_bytes"])
