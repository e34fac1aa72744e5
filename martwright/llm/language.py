"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva 2016).

Each letter maps to a fixed random vector of +1 and -1. Three consecutive letters are bound into a trigram vector by
rotating each according to its position and multiplying them element-wise. A text's profile is the sum (bundle) of its
trigram vectors, and a language's prototype is the sum of its texts' profiles. The predicted language is the one whose
prototype has the highest cosine similarity.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from martwright.llm.ragged import Ragged, run_start_mask, split_runs, splitmix64
from martwright.llm.texts import (
    SLICE_BYTES,
    Columns,
    code_points,
    limit_arrow_batch_bytes,
    text_metrics_struct,
    slice_by_size,
    unique_column_name,
    text_of,
    translate,
)
from martwright.operators.ordered import add_row_numbers
from martwright.runtime import materialize

UNDETERMINED = "und"

DIMENSIONS = 2048

# Per-task memory budget for prototypes: enough for 2,048 languages at 2,048 dimensions.
BLOCK_BYTES = 32 << 20

# Number of texts and trigrams per matrix multiplication when computing profiles.
_TEXT_BATCH_SIZE = 64
_TRIGRAM_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageModel:
    """``prototypes`` has one row per ``lang`` with its ``vector`` and ``place``, a 1-based alphabetical row number."""

    prototypes: DataFrame
    dimensions: int

    def blocks(self, block_bytes: int) -> Iterator[pa.Table]:
        """Collect the prototypes in order, one size-limited block at a time."""
        rows_per_block = max(block_bytes // (8 * self.dimensions), 1)
        for offset in range(0, self.prototypes.count(), rows_per_block):
            yield self.prototypes.where(
                col("place").between(offset + 1, offset + rows_per_block)
            ).toArrow().sort_by("place")


def train_language_model(
    labelled_docs: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageModel:
    """Train one prototype per ``lang`` from all its texts. Rows with a null ``lang`` or no letters are ignored.

    Each task pre-aggregates one vector per language before the shuffle, so a dominant language causes no skew.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for lang, texts in _iter_texts_by_language(batch):
                sums[lang] = sums.get(lang, 0) + compute_text_profiles(
                    texts, dimensions, together=True
                )[0].astype(np.int64)
                if 8 * dimensions * len(sums) >= BLOCK_BYTES:
                    yield pa.record_batch(
                        {"lang": list(sums), "vector": list(sums.values())}
                    )
                    sums.clear()
        if sums:
            yield pa.record_batch({"lang": list(sums), "vector": list(sums.values())})

    limit_arrow_batch_bytes(labelled_docs.sparkSession)
    train_df = labelled_docs.select(
        col("lang").cast("string"), text_of().alias("text")
    ).where("lang IS NOT NULL")
    prototypes = materialize(
        train_df.mapInArrow(sum_profiles, "lang string, vector array<long>")
        .where(exists("vector", lambda x: x != 0))
        .select("lang", posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("pos", "total")))["total"].alias("vector"))
    )
    return LanguageModel(
        materialize(add_row_numbers(prototypes, [], ["lang"], "place")), dimensions
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine similarity to its prototype floored at 0. Only ``text`` is read.

    Ties are broken alphabetically. Null texts and texts without letters get ``und`` with a score of 0, as do all texts
    if the model is empty. No shuffle is needed. Any number of languages is supported: each additional block of
    prototypes takes one more pass over the materialized rows, which track their best match so far.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    best_col = unique_column_name(docs, "best")
    docs = docs.withColumn(
        best_col, struct(lit(UNDETERMINED).alias("lang"), lit(-np.inf).alias("cosine"))
    )
    for block_index, block in enumerate(model.blocks(block_bytes)):
        candidate = text_metrics_struct(
            partial(_nearest_prototypes, block), "lang string, cosine double"
        )
        best_match = when(
            candidate["cosine"] > col(best_col)["cosine"], candidate
        ).otherwise(col(best_col))
        docs = (materialize(docs) if block_index else docs).withColumn(
            best_col, best_match
        )
    score = least(greatest(col(best_col)["cosine"], lit(0.0)), lit(1.0))
    return docs.withColumns({"lang_pred": col(best_col)["lang"], "score": score}).drop(
        best_col
    )


def compute_text_profiles(
    texts: Sequence[str], dimensions: int, together: bool = False
) -> np.ndarray:
    """Return one profile per text, or their sum if ``together`` is set. Each distinct trigram is encoded only once."""
    n_rows = 1 if together else len(texts)
    alphabet, trigrams = _extract_trigrams(texts)
    key_runs = split_runs(
        np.sort(
            trigrams.values
            if together
            else trigrams.values * n_rows + trigrams.owners()
        )
    )
    codes, rows = np.divmod(key_runs.values[key_runs.bounds[:-1]], n_rows)
    trigram_runs = split_runs(codes)
    counts = key_runs.lengths()
    columns = trigram_runs.owners()
    letter_indices = np.unravel_index(
        codes[run_start_mask(codes)], (len(alphabet),) * 3
    )

    # A set bit represents -1, so XOR is equivalent to element-wise multiplication.
    rotated = [
        np.roll(character_hypervectors(alphabet, dimensions), 2 - position, axis=1)
        for position in range(3)
    ]
    negative_counts = np.zeros((n_rows, dimensions))
    for start in range(0, len(trigram_runs), _TRIGRAM_BATCH_SIZE):
        end = min(start + _TRIGRAM_BATCH_SIZE, len(trigram_runs))
        trigram_vectors = np.bitwise_xor.reduce(
            [
                vectors[letters[start:end]]
                for vectors, letters in zip(rotated, letter_indices)
            ]
        )
        entries = slice(trigram_runs.bounds[start], trigram_runs.bounds[end])
        weights = np.zeros((n_rows, end - start), np.float32)
        weights[rows[entries], columns[entries] - start] = counts[entries]
        negative_counts += weights @ np.unpackbits(trigram_vectors, axis=1).astype(
            np.float32
        )
    return np.bincount(rows, counts, n_rows)[:, None] - 2 * negative_counts


def character_hypervectors(points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a bit-packed random vector per code point. Hashing supports any script without a lookup table."""
    seeds = (points.astype(np.uint64)[:, None] + 1) << 32 | np.arange(
        dimensions // 64, dtype=np.uint64
    )
    return splitmix64(splitmix64(seeds)).view(np.uint8)


def _extract_trigrams(texts: Sequence[str]) -> tuple[np.ndarray, Ragged]:
    """Return the alphabet of code points used, and each text's trigrams as three-digit base-``len(alphabet)`` codes.

    Texts are normalized to lowercase runs of letters, separated by single spaces and padded with a space at each end.
    """
    points = code_points([f"{text.lower()} " for text in texts])
    letters = translate(
        points.values,
        lambda character: ord(character if character.isalpha() else " "),
        np.int64,
    )
    is_letter = letters != ord(" ")
    normalized = Ragged(letters, points.bounds).where(is_letter | np.roll(is_letter, 1))
    in_alphabet = np.bincount(letters) > 0
    base = in_alphabet.sum()
    digits = (np.cumsum(in_alphabet) - 1)[normalized.values]

    # A text's trailing space doubles as the next text's leading space, so it is never the middle of a trigram.
    is_middle = np.ones(len(digits), bool)
    is_middle[normalized.bounds[1:][normalized.lengths() > 0] - 1] = False
    codes = (np.roll(digits, 1) * base + digits) * base + np.roll(digits, -1)
    return np.flatnonzero(in_alphabet), Ragged(codes, normalized.bounds).where(
        is_middle
    )


def _iter_texts_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[str]]]:
    """Yield each language's texts in size-limited chunks."""
    encoded_langs = batch["lang"].dictionary_encode()
    sizes = Ragged.of_bytes(batch["text"]).lengths()
    for lang_index, lang in enumerate(encoded_langs.dictionary.to_pylist()):
        lang_rows = np.flatnonzero(encoded_langs.indices.to_numpy() == lang_index)
        for chunk in slice_by_size(sizes[lang_rows], SLICE_BYTES):
            yield lang, batch["text"].take(lang_rows[chunk]).to_pylist()


def _nearest_prototypes(block: pa.Table, texts: pa.Array) -> Columns:
    """Return the closest language in ``block`` for each text, with its cosine similarity.

    Integer dot products are computed before normalizing, so identical prototypes tie exactly, even across blocks.
    """
    prototypes = (
        block["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(block), -1)
        .astype(float)
    )
    norms = _vector_norms(prototypes)
    best_indices = np.empty(len(texts), int)
    cosines = np.empty(len(texts))
    for start in range(0, len(texts), _TEXT_BATCH_SIZE):
        rows = slice(start, start + _TEXT_BATCH_SIZE)
        vectors = compute_text_profiles(texts[rows].to_pylist(), prototypes.shape[1])
        projections = vectors @ prototypes.T / norms
        best_indices[rows] = projections.argmax(axis=1)
        cosines[rows] = np.where(
            vectors.any(axis=1),
            projections.max(axis=1) / _vector_norms(vectors),
            -np.inf,
        )
    return {
        "lang": block["lang"].combine_chunks().take(best_indices),
        "cosine": cosines,
    }


def _vector_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1).clip(min=1)
