"""Word shingle sets, their bottom-k sketches, and exact and approximate Jaccard similarity checks."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    ceil,
    col,
    floor,
    sort_array,
)
from xxhash import xxh3_128_digest

from martwright.llm.ragged import Ragged, ragged_ranges, run_start_mask
from martwright.llm.texts import (
    Columns,
    Words,
    is_word_byte,
    lowercase_bytes,
    ngram_hashes,
    with_text_metrics,
)


@dataclass(frozen=True)
class SimilarityRule:
    """Parameters for near-duplicate detection and sketching.

    Two documents are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``threshold``. A sketch retains the ``sketch_size`` smallest hashes of a set. The sketch check has a false
    negative rate of at most ``miss_chance`` for pairs exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_chance: float = 1e-7

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and self.shingle_words > 0 and self.sketch_size > 0
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and shingles and sketches must not be empty"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold are compared in integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def least_agreement(self) -> int:
        """The minimum number of the union's ``sketch_size`` smallest hashes both sets must share (a binomial quantile)."""
        n, p = self.sketch_size, self.ratio
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(cdf <= self.miss_chance for cdf in accumulate(pmf)))

    def holds(self, intersection_size, union_size):
        """Check whether the intersection and union sizes, given as columns or arrays, meet the Jaccard threshold."""
        return (
            intersection_size * self.ratio.denominator
            >= union_size * self.ratio.numerator
        )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles that a set of this size shares with a near duplicate."""
        return ceil(size * self.ratio.numerator / self.ratio.denominator)

    def largest_partner(self, size: Column, overlap: Column) -> Column:
        """Return the maximum size of a near duplicate that shares at most ``overlap`` shingles with a set of ``size``."""
        return (
            floor(overlap.cast("long") * self.ratio.denominator / self.ratio.numerator)
            + overlap
            - size
        )

    def largest_difference(self, size: Column) -> Column:
        """Return the maximum size of the symmetric difference of two near duplicates no larger than ``size``."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return floor(2 * size * (denominator - numerator) / (denominator + numerator))

    def sets_agree(self, left: Column, right: Column) -> Column:
        """Check the exact Jaccard similarity of two full shingle sets against the threshold."""
        n_shared = F.size(array_intersect(left, right)).cast("long")
        return self.holds(n_shared, F.size(left) + F.size(right) - n_shared)

    def sketches_agree(self, left: Column, right: Column) -> Column:
        """Check approximate similarity using the smallest hashes of two sketches, a random sample of the sets' union.

        The check is exact when the union is too small to fill a sketch.
        """
        union_sketch = F.slice(
            sort_array(array_union(left, right)), 1, self.sketch_size
        )
        n_shared = F.size(
            array_intersect(union_sketch, array_intersect(left, right))
        ).cast("long")
        return (n_shared >= self.least_agreement) | self.holds(
            n_shared, F.size(union_sketch).cast("long")
        )


def shingle_sets(
    docs: DataFrame, shingle_words: int, retain: int | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, a 128-bit ``digest`` of the shingle set and its ``retain`` smallest ``hashes``.

    If ``retain`` is None, all hashes are returned in order of first occurrence.
    """
    hash_batch = partial(_hash_shingles, shingle_words=shingle_words, retain=retain)
    texts = docs.select(col("doc_id").cast("long"), "text")
    return with_text_metrics(
        texts, hash_batch, "n_shingles long, digest binary, hashes array<long>"
    ).drop("text")


def _hash_shingles(texts: pa.Array, shingle_words: int, retain: int | None) -> Columns:
    lowercased = lowercase_bytes(texts)
    shingles = ngram_hashes(
        Words.of(lowercased, is_word_byte(lowercased.values)).hashes(), shingle_words
    )
    signed_hashes = Ragged(shingles.values.view(np.int64), shingles.bounds)
    in_text_order = (
        None
        if retain
        else np.concatenate([pd.unique(row) for row in signed_hashes.rows()])
    )
    for row in signed_hashes.rows():
        row.sort()
    unique_hashes = signed_hashes.where(
        run_start_mask(signed_hashes.values, signed_hashes.owners())
    )
    retained_indices = ragged_ranges(
        unique_hashes.bounds[:-1], unique_hashes.lengths().clip(max=retain)
    )
    return {
        "n_shingles": unique_hashes.lengths(),
        "digest": [xxh3_128_digest(row) for row in unique_hashes.rows()],
        "hashes": Ragged(
            unique_hashes.values[retained_indices.values] if retain else in_text_order,
            retained_indices.bounds,
        ).to_lists(),
    }
