"""Count the tokens in a corpus and map them to the bounded set of symbols that a hidden state emits.

A token is either a word delimited by ASCII whitespace, with A-Z lowercased, or the end-of-text marker, which is the
empty word and maps to symbol 0. Each frequent word gets a dedicated symbol. Every other word shares the symbol of its
spelling class (a hash of its first byte and last two bytes) and is distinguished within that class by its count.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, length

from martwright.llm.ragged import Ragged, splitmix64
from martwright.llm.tallies import combined
from martwright.llm.texts import (
    Words,
    is_word_byte,
    limit_arrow_batch_bytes,
    lowercase_bytes,
    text_of,
    text_slices,
)
from martwright.llm.trellis import END_SYMBOL
from martwright.runtime import materialize

NUM_SPELLING_CLASSES = 2048

# A token gets a dedicated symbol if its frequency is at least 1 / SYMBOL_MAX_INVERSE_FREQUENCY and it occurs often
# enough to train on. At most SYMBOL_MAX_INVERSE_FREQUENCY tokens can qualify, so symbols fit in 16 bits.
SYMBOL_MAX_INVERSE_FREQUENCY = 50_000
SYMBOL_MIN_COUNT = 20
SYMBOL_DTYPE = np.dtype("<u2")

# Counts of tokens with a frequency of at least 1 / COMMON_RARITY are serialized with each task; all others are joined.
# With at most MAX_COMMON_TOKEN_BYTES per token, this lookup table is no larger than 44 MB.
COMMON_RARITY = 1_000_000
MAX_COMMON_TOKEN_BYTES = 32


@dataclass(frozen=True)
class SymbolTable:
    """Task-local lookup table of ``common`` tokens and their ``counts``; the first ``n_own`` have dedicated symbols.

    ``masses`` holds each symbol's total of add-one smoothed token counts, plus 1 per spelling class for unseen tokens.
    """

    common: pa.Array
    counts: np.ndarray
    n_own: int
    masses: np.ndarray

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 for tokens that are not in ``common``."""
        indices = (
            pc.index_in(tokens, self.common).fill_null(len(self.common)).to_numpy()
        )
        symbols = np.where(
            indices < self.n_own,
            NUM_SPELLING_CLASSES + indices,
            spelling_classes(tokens),
        )
        return symbols.astype(SYMBOL_DTYPE), np.append(self.counts, 0)[indices]


@dataclass(frozen=True)
class WordCounts:
    """Corpus token counts. ``table`` has each ``token`` and count ``n``; it is unbounded, so it stays distributed."""

    table: DataFrame
    n_tokens: int
    n_distinct: int
    symbols: SymbolTable


def count_words(docs: DataFrame) -> WordCounts:
    """Count the tokens in all documents. Map-side aggregation keeps frequent tokens from becoming hot keys."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            tokenize_texts(batch["text"][rows])
            for batch in batches
            for rows in text_slices(batch["text"])
        )
        chunk_counts = (
            pa.table({"token": vocab, "n": np.bincount(ids.values)})
            for ids, vocab in chunks
        )
        return combined(chunk_counts, ["token"])

    limit_arrow_batch_bytes(docs.sparkSession)
    partial_counts = docs.select(text_of().alias("text")).mapInArrow(
        count_partition, "token binary, n long"
    )
    token_counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("n").alias("n"))
    )
    n_tokens, n_distinct = token_counts.agg(F.sum("n"), count("*")).fillna(0).first()
    return WordCounts(
        token_counts, n_tokens, n_distinct, _build_symbol_table(token_counts, n_tokens)
    )


def tokenize_texts(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Return each text's token ids, including the end-of-text marker, and the array of distinct tokens they index."""
    data = lowercase_bytes(texts)
    words = Words.of(data, is_word_byte(data.values))
    ids = np.insert(words.ids.values, words.ids.bounds[1:], len(words.distinct))
    vocab = pa.concat_arrays([words.distinct.cast(pa.binary()), pa.array([b""])])
    return Ragged.of_lengths(ids, words.ids.lengths() + 1), vocab


def spelling_classes(tokens: pa.Array) -> np.ndarray:
    """Return the spelling class of each token. Class 0 is reserved for the end-of-text marker."""
    data = Ragged.of_bytes(tokens)
    classes = np.zeros(len(tokens), np.int64)
    is_word = data.lengths() > 0
    first = data.bounds[:-1][is_word]
    last = data.bounds[1:][is_word] - 1
    signature = np.zeros(len(first), np.uint64)
    for positions in (first, np.maximum(last - 1, first), last):
        signature = signature << 8 | data.values[positions]
    classes[is_word] = 1 + splitmix64(signature) % (NUM_SPELLING_CLASSES - 1)
    return classes


def _build_symbol_table(token_counts: DataFrame, n_tokens: int) -> SymbolTable:
    min_common_count, min_symbol_count = (
        -(-n_tokens // inv_freq)
        for inv_freq in (COMMON_RARITY, SYMBOL_MAX_INVERSE_FREQUENCY)
    )
    min_symbol_count = max(min_symbol_count, SYMBOL_MIN_COUNT)
    is_short = length("token") <= MAX_COMMON_TOKEN_BYTES
    token_counts = token_counts.withColumn(
        "is_own", is_short & (length("token") > 0) & (col("n") >= min_symbol_count)
    )
    common = token_counts.where(
        is_short & (col("n") >= min(min_common_count, min_symbol_count))
    ).toArrow()
    common = common.sort_by(
        [("is_own", "descending"), ("n", "descending"), ("token", "ascending")]
    )
    counts = common["n"].to_numpy()

    @arrow_udf("long")
    def spelling_class(tokens: pa.Array) -> pa.Array:
        return pa.array(spelling_classes(tokens))

    masses = np.append(
        np.ones(NUM_SPELLING_CLASSES), counts[common["is_own"].to_numpy()] + 1
    )
    classified = token_counts.where("NOT is_own").select(
        spelling_class("token").alias("class"), "n"
    )
    for class_id, mass in classified.groupBy("class").agg(expr("sum(n + 1)")).collect():
        masses[class_id] = mass + (class_id != END_SYMBOL)
    return SymbolTable(
        common["token"].combine_chunks().cast(pa.binary()),
        counts,
        len(masses) - NUM_SPELLING_CLASSES,
        masses,
    )
