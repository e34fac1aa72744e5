"""Utilities for processing texts in size-bounded slices and tokenizing them into characters, words and word n-grams."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from martwright.llm.ragged import Ragged, ragged_ranges, splitmix64

# A task's intermediate arrays are a few dozen times the size of the text that it processes at once.
SLICE_BYTES = 1 << 20
BATCH_BYTES = 6 << 20

Columns = Mapping[str, np.ndarray | pa.Array | list]


def text_of(column: str = "text") -> Column:
    """Cast a column to valid UTF-8 text, replacing null with the empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the size of the Arrow batches that Spark sends to Python, unless the session already sets a limit.

    Spark defaults to 64 MB, and both the JVM and Python hold several off-heap copies of each batch. This setting does
    not affect results.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose sizes sum to at most ``limit``. An oversized row gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
            ),
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Apply ``slice_by_size`` to the byte lengths of an array of texts."""
    return slice_by_size(Ragged.of_bytes(texts).lengths(), limit)


def text_metrics_struct(
    metrics_fn: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Return a struct of the metrics that ``metrics_fn`` computes from ``text``. No other column leaves the JVM."""
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    @arrow_udf(struct_type)
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in text_slices(texts, slice_bytes):
                metrics = metrics_fn(texts[rows])
                yield pa.StructArray.from_arrays(
                    [pa.array(metrics[f.name], f.type) for f in fields], fields=fields
                )

    return compute_metrics(text_of())


def with_text_metrics(
    docs: DataFrame,
    metrics_fn: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the fields of ``text_metrics_struct`` to the documents as top-level columns."""
    limit_arrow_batch_bytes(docs.sparkSession)
    metrics = text_metrics_struct(metrics_fn, schema, slice_bytes)
    return docs.withColumns(
        {name: metrics[name] for name in StructType.fromDDL(schema).names}
    )


def code_points(texts: Sequence[str]) -> Ragged:
    """Return the Unicode code points of each text."""
    return Ragged.of_lengths(
        np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32),
        list(map(len, texts)),
    )


def translate(
    codepoints: np.ndarray, convert: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map every code point through a lookup table, calling ``convert`` once per distinct character."""
    counts = np.bincount(codepoints)
    distinct_codepoints = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), dtype)
    lookup[distinct_codepoints] = [
        convert(chr(codepoint)) for codepoint in distinct_codepoints.tolist()
    ]
    return lookup.take(codepoints)


def lowercase_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text, lowercasing ASCII letters only."""
    data = Ragged.of_bytes(texts)
    return Ragged(np.frombuffer(data.values.tobytes().lower(), np.uint8), data.bounds)


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


@dataclass(frozen=True)
class Words:
    """Tokenized texts. ``ids`` index into ``distinct``; ``start`` and ``end`` are offsets in the concatenated texts."""

    ids: Ragged
    distinct: pa.Array
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, texts: Ragged, word_mask: np.ndarray) -> "Words":
        """Split each text into words, defined as the maximal runs of values selected by ``word_mask``."""
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[texts.bounds] = False
        start = np.flatnonzero(word_mask & ~continues_word[:-1])
        end = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        encoded = (
            Ragged.of_lengths(texts.values[word_mask], end - start)
            .to_binary()
            .dictionary_encode()
        )
        return cls(
            Ragged(encoded.indices.to_numpy(), np.searchsorted(start, texts.bounds)),
            encoded.dictionary,
            start,
            end,
        )

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word that is stable across tasks."""
        vocabulary = self.distinct.to_numpy(zero_copy_only=False)
        vocabulary_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return Ragged(vocabulary_hashes[self.ids.values], self.ids.bounds)


def ngram_hashes(word_hashes: Ragged, n: int) -> Ragged:
    """Hash every word n-gram. A text under ``n`` words yields one hash of all its words; an empty text yields none."""
    lengths = word_hashes.lengths()
    padded = np.insert(word_hashes.values, np.repeat(word_hashes.bounds[1:], n - 1), 0)
    count = max(len(padded) - n + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(n):
        hashes = splitmix64(hashes + padded[offset : offset + count])
    text_starts = word_hashes.bounds[:-1] + (n - 1) * np.arange(len(word_hashes))
    ngram_starts = ragged_ranges(text_starts, np.maximum(lengths - n + 1, lengths > 0))
    return Ragged(hashes[ngram_starts.values], ngram_starts.bounds)
