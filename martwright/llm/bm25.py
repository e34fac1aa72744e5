"""A BM25 inverted index that finds every entry above a score threshold by block-max WAND (Ding and Suel 2011)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from martwright.llm.ragged import Ragged, run_start_mask, split_runs

# Weights are fixed-point integers in units of 1 / FULL_SCORE, so upper bounds and scores sum exactly.
FULL_SCORE = 1 << 24


def min_required_weight(threshold: float) -> int:
    """Return the total weight an entry needs to reach the fraction ``threshold`` of its full score."""
    return max(round(threshold * FULL_SCORE), 1)


@dataclass(frozen=True)
class Collection:
    """Collection statistics: entry count, total length, and the document frequency of an index's sorted ``terms``."""

    entries: int
    length: int
    terms: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, entries: Ragged) -> "Collection":
        """Compute collection statistics from rows of term hashes."""
        terms, term_ids = np.unique(entries.values, return_inverse=True)
        postings = np.unique(term_ids * len(entries) + entries.owners())
        return cls(
            len(entries),
            len(entries.values),
            terms,
            np.bincount(postings // max(len(entries), 1)),
        )


@dataclass(frozen=True)
class Bm25Index:
    """Concatenated posting lists, keyed by ``term * stride + entry`` so one binary search can advance any cursor.

    A weight is the term's BM25 score in the entry, normalized by the entry's score against itself, so one threshold
    works for both short and long entries. Each list ends in a zero-weight sentinel posting for the nonexistent entry
    ``stride - 1``. A block is a run of postings, summarized by its last key and its maximum weight.
    """

    terms: np.ndarray
    stride: int
    keys: np.ndarray
    weights: np.ndarray
    list_starts: np.ndarray
    list_maxima: np.ndarray
    block_keys: np.ndarray
    block_maxima: np.ndarray

    @classmethod
    def of(
        cls,
        entries: Ragged,
        k1: float = 1.2,
        b: float = 0.75,
        block_postings: int = 16,
        part_of: Collection | None = None,
    ) -> "Bm25Index":
        """Index rows of term hashes. If they are ``part_of`` a larger collection, score them with its statistics."""
        stride = len(entries) + 1
        lengths = entries.lengths()
        stats = part_of or Collection.of(entries)
        terms, term_ids = np.unique(entries.values, return_inverse=True)
        keys, term_freq = np.unique(
            term_ids * stride + entries.owners(), return_counts=True
        )
        term, entry = np.divmod(keys, stride)
        doc_freq = np.bincount(term)
        global_doc_freq = stats.holders[np.searchsorted(stats.terms, terms)]
        idf = np.log1p(
            (stats.entries - global_doc_freq + 0.5) / (global_doc_freq + 0.5)
        )
        length_norm = k1 * (1 - b + b * lengths * stats.entries / max(stats.length, 1))
        scores = idf[term] * term_freq * (k1 + 1) / (term_freq + length_norm[entry])
        weights = np.ceil(
            FULL_SCORE * scores / np.bincount(entry, scores)[entry]
        ).astype(np.int64)

        list_ends = np.cumsum(doc_freq)
        keys = np.insert(keys, list_ends, np.arange(1, len(terms) + 1) * stride - 1)
        postings = Ragged.of_lengths(np.insert(weights, list_ends, 0), doc_freq + 1)
        is_block_start = (
            np.arange(len(keys)) - postings.bounds[postings.owners()]
        ) % block_postings == 0
        return cls(
            terms,
            stride,
            keys,
            postings.values,
            postings.bounds[:-1],
            np.maximum.reduceat(postings.values, postings.bounds[:-1]),
            keys[np.roll(is_block_start, -1)],
            np.maximum.reduceat(postings.values, np.flatnonzero(is_block_start)),
        )

    @cached_property
    def _term_index(self) -> pd.Index:
        return pd.Index(self.terms)

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term id of each hash, or -1 if it is not in the index."""
        return self._term_index.get_indexer(hashes)

    def telling_terms(self, prune_budget: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the essential terms and their maximum weights.

        These are the terms left after pruning each entry's lowest-weight terms, up to a total of ``prune_budget``.
        """
        term, entry = np.divmod(self.keys, self.stride)
        order = np.lexsort((self.weights, entry))
        weights = self.weights[order]
        entries = split_runs(entry[order])
        maxima = np.zeros(len(self.terms), np.int64)
        cumsum = np.cumsum(weights)
        is_essential = (
            cumsum
            - np.repeat((cumsum - weights)[entries.bounds[:-1]], entries.lengths())
            > prune_budget
        )
        np.maximum.at(maxima, term[order][is_essential], weights[is_essential])
        return self.terms[maxima > 0], maxima[maxima > 0]

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return ``(query, entry, score)`` for all entries scoring at least ``threshold``, given (query, term) pairs.

        Each query has one posting list cursor per distinct term. All queries advance together in vectorized steps.
        """
        min_weight = min_required_weight(threshold)
        pairs = np.sort(queries * len(self.terms) + terms)
        query, term = np.divmod(pairs[run_start_mask(pairs)], max(len(self.terms), 1))
        entry = self.keys[self.list_starts[term]] % self.stride
        hits = []
        while len(query):
            order = np.argsort(query * self.stride + entry)
            query = query[order]
            term = term[order]
            entry = entry[order]
            pivot = self._pivots(query, term, entry, min_weight)
            is_active = pivot < self.stride - 1
            query = query[is_active]
            term = term[is_active]
            entry = entry[is_active]
            hits += self._advance(query, term, entry, pivot[is_active], min_weight)
            is_active = entry < self.stride - 1
            query = query[is_active]
            term = term[is_active]
            entry = entry[is_active]
        return hits

    def _pivots(
        self, query: np.ndarray, term: np.ndarray, entry: np.ndarray, min_weight: int
    ) -> np.ndarray:
        """Return each cursor's query pivot: the first entry at which the summed list maxima reach ``min_weight``."""
        cursors = split_runs(query)
        maxima = self.list_maxima[term]
        starts = cursors.bounds[:-1]
        counts = cursors.lengths()
        bound = np.cumsum(maxima)
        bound -= np.repeat((bound - maxima)[starts], counts)
        return np.repeat(
            np.minimum.reduceat(
                np.where(bound >= min_weight, entry, self.stride - 1), starts
            ),
            counts,
        )

    def _advance(
        self,
        query: np.ndarray,
        term: np.ndarray,
        entry: np.ndarray,
        pivot: np.ndarray,
        min_weight: int,
    ) -> list[tuple[int, int, float]]:
        """Score the pivots that pass the block-max check, and advance the ``entry`` cursors past them in place.

        If a pivot fails the check, so does every entry up to the nearest block end or the next cursor after the pivot.
        """
        in_prefix = entry <= pivot
        next_entry = np.minimum.reduceat(
            np.where(in_prefix, self.stride - 1, entry), split_runs(query).bounds[:-1]
        )
        prefixes = split_runs(query[in_prefix])
        base_key = term[in_prefix] * self.stride
        pivot = pivot[in_prefix]
        starts = prefixes.bounds[:-1]
        counts = prefixes.lengths()
        blocks = np.searchsorted(self.block_keys, base_key + pivot)
        is_candidate = np.add.reduceat(self.block_maxima[blocks], starts) >= min_weight

        is_scored = np.repeat(is_candidate, counts)
        keys = (base_key + pivot)[is_scored]
        idx = np.searchsorted(self.keys, keys)
        scores = np.bincount(
            prefixes.owners()[is_scored],
            self.weights[idx] * (self.keys[idx] == keys),
            len(prefixes),
        )
        hit_idx = starts[scores >= min_weight]

        next_block_start = np.minimum.reduceat(
            self.block_keys[blocks] - base_key + 1, starts
        )
        target = np.where(
            is_candidate, pivot[starts] + 1, np.minimum(next_block_start, next_entry)
        )
        entry[in_prefix] = (
            self.keys[np.searchsorted(self.keys, base_key + np.repeat(target, counts))]
            - base_key
        )
        normalized_scores = np.minimum(scores[scores >= min_weight] / FULL_SCORE, 1)
        return list(
            zip(
                prefixes.values[hit_idx].tolist(),
                pivot[hit_idx].tolist(),
                normalized_scores.tolist(),
            )
        )
