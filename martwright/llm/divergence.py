"""Measure vocabulary divergence between the sources of a corpus within each language, and find the terms behind it.

A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. A language's vocabulary consists of
the terms that meet a minimum document frequency. Each group (one source in one language) assigns every vocabulary term
a smoothed relative frequency in integer parts per billion, and groups are compared by the L1 distance between these
frequencies. All arithmetic is on integers, so results do not depend on row or aggregation order.

A null ``text``, ``lang`` or ``source`` is treated as the empty string. Every row counts as a document, including
duplicates, and no other column is read. A group without terms gets a uniform distribution.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
)

from martwright.llm.galloping import intersect_sorted
from martwright.llm.ragged import split_runs
from martwright.llm.tallies import combined
from martwright.llm.texts import (
    Words,
    limit_arrow_batch_bytes,
    lowercase_bytes,
    text_of,
    text_slices,
)
from martwright.operators.joins import lookup_join
from martwright.operators.ordered import add_row_numbers, top_k
from martwright.runtime import repartition_for_compute, materialize

FIXED_POINT_SCALE = 10**9

# Each pair of groups is compared in blocks of this many term ids, so no task loads a whole vocabulary.
BLOCK_TERMS = 1 << 15

_BLOCK_METRIC_COLUMNS = (
    "n_present",
    "shared_value",
    "one_only_value",
    "other_only_value",
)


@dataclass(frozen=True)
class SmoothingConfig:
    """Minimum document frequency per language (``min_documents``) and additive smoothing (``pseudo_count``)."""

    min_documents: int = 30
    pseudo_count: int = 5

    def share(self, count: str, total: str) -> Column:
        """Return the smoothed relative frequency as a column. Decimals keep the product exact at any corpus size."""
        smoothed = (
            f"cast({count} + {self.pseudo_count} AS decimal(20)) * {FIXED_POINT_SCALE}"
        )
        return expr(
            f"1 + {smoothed} div greatest({total} + {self.pseudo_count} * n_terms, 1)"
        )

    def shares(self, counts: np.ndarray, total: int, n_terms: int) -> np.ndarray:
        """Array version of ``share``, computed once per distinct count with Python's arbitrary-precision integers."""
        unique_counts, inverse = np.unique(counts, return_inverse=True)
        smoothed = FIXED_POINT_SCALE * (
            unique_counts.astype(object) + self.pseudo_count
        )
        return (1 + smoothed // max(total + self.pseudo_count * n_terms, 1)).astype(
            np.int64
        )[inverse]


@dataclass(frozen=True)
class SourceProfiles:
    """``groups`` has one row per language and source; ``counts`` has one per vocabulary term occurring in a group."""

    groups: DataFrame
    counts: DataFrame
    smoothing: SmoothingConfig


def profile_sources(
    docs: DataFrame, smoothing: SmoothingConfig = SmoothingConfig()
) -> SourceProfiles:
    """Count terms per group and assign ids to each language's vocabulary, most frequent first.

    Counts are pre-aggregated before the shuffle, so neither a dominant source nor a frequent term becomes a hot key.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    input_df = docs.select(
        *(text_of(name).alias(name) for name in ("lang", "source", "text"))
    )
    partial_counts = input_df.mapInArrow(
        _count_terms,
        "lang string, source string, term string, n long, n_documents long",
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n", "n_documents")]
    term_counts = materialize(
        partial_counts.groupBy("lang", "source", "term").agg(*sum_exprs)
    )
    vocab = (
        term_counts.groupBy("lang", "term")
        .agg(*sum_exprs)
        .where(col("n_documents") >= smoothing.min_documents)
    )
    vocab = add_row_numbers(materialize(vocab), ["lang"], [desc("n"), "term"], "place")
    vocab = materialize(
        vocab.selectExpr("lang", "term", "place - 1 AS term_id", "n AS lang_n")
    )
    counts = materialize(
        lookup_join(term_counts.drop("n_documents"), vocab, ["lang", "term"], "inner")
    )

    lang_stats = vocab.groupBy("lang").agg(
        F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total")
    )
    sizes = counts.select("lang", "source", "n").union(
        input_df.select("lang", "source", lit(0))
    )
    groups = lookup_join(
        sizes.groupBy("lang", "source").agg(F.sum("n").alias("total")),
        lang_stats,
        ["lang"],
    )
    groups = add_row_numbers(
        materialize(groups.fillna(0)), ["lang"], ["source"], "place", "n_sources"
    )
    return SourceProfiles(materialize(groups), counts, smoothing)


def source_distances(
    profiles: SourceProfiles, block_terms: int = BLOCK_TERMS
) -> DataFrame:
    """Return each group's distance ``value`` to every ``other_source`` in its language; ``rank`` 1 is the farthest.

    The value is the sum of ``shared_value`` (terms in both sources), ``own_value`` and ``other_value`` (terms in only
    one) and ``absent_value`` (terms in neither). Ties are broken by the other source's name.

    Each unordered pair is computed once and emitted in both directions. Its two sparse vectors of term ids and counts
    are merged block by block; absent terms all contribute the same amount, so they are counted but never enumerated.
    """
    smoothing = profiles.smoothing
    pairs = materialize(_source_pairs(profiles.groups))
    arrays = repartition_for_compute(
        materialize(_term_arrays(profiles.counts, block_terms)),
        "lang",
        "source",
        "block",
    )

    def group_by_pair(side: str) -> GroupedData:
        columns = (
            "pair",
            "block",
            "n_terms",
            "one_total",
            "other_total",
            "ids",
            "counts",
        )
        joined = arrays.join(
            pairs.withColumnRenamed(side, "source"), ["lang", "source"]
        )
        return joined.select(*columns).toDF(*columns).groupBy("pair", "block")

    def compare_block(left: pa.Table, right: pa.Table) -> pa.Table:
        return _compute_block_divergence(left, right, smoothing)

    block_metrics = (
        group_by_pair("one")
        .cogroup(group_by_pair("other"))
        .applyInArrow(
            compare_block, " long, ".join(("pair", *_BLOCK_METRIC_COLUMNS)) + " long"
        )
    )
    pair_metrics = block_metrics.groupBy("pair").agg(
        *(F.sum(name).alias(name) for name in _BLOCK_METRIC_COLUMNS)
    )
    absent_term_diff = F.abs(
        smoothing.share("0", "one_total") - smoothing.share("0", "other_total")
    )
    directed_pairs = (
        pairs.join(pair_metrics, "pair", "left")
        .fillna(0, _BLOCK_METRIC_COLUMNS)
        .withColumn("absent_value", expr("n_terms - n_present") * absent_term_diff)
        .selectExpr(
            "lang",
            "shared_value",
            "absent_value",
            """stack(2, one, other, one_only_value, other_only_value, other, one, other_only_value, one_only_value)
               AS (source, other_source, own_value, other_value)""",
        )
    )
    value_cols = "shared_value", "own_value", "other_value", "absent_value"
    rank_window = Window.partitionBy("lang", "source").orderBy(
        desc("value"), "other_source"
    )
    return directed_pairs.withColumn("value", expr(" + ".join(value_cols))).select(
        "lang",
        "source",
        "other_source",
        "value",
        row_number().over(rank_window).alias("rank"),
        *value_cols,
    )


def top_overrepresented_terms(profiles: SourceProfiles, top: int = 50) -> DataFrame:
    """Return each group's ``top`` terms by ``value``, the excess of their relative frequency over the language's.

    Ties are broken by term.
    """
    excess = profiles.smoothing.share("n", "total") - profiles.smoothing.share(
        "lang_n", "lang_total"
    )
    counts_with_totals = lookup_join(
        profiles.counts, profiles.groups, ["lang", "source"]
    )
    overrepresented = counts_with_totals.select(
        "lang", "source", "term", excess.alias("value")
    ).where("value > 0")
    return top_k(
        overrepresented, ["lang", "source"], [desc("value"), "term"], top, "rank"
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partial_counts = (
        _count_slice_terms(batch[rows])
        for batch in batches
        for rows in text_slices(batch["text"])
    )
    return combined(partial_counts, ["lang", "source", "term"])


def _count_slice_terms(docs: pa.RecordBatch) -> pa.Table:
    """Compute term frequency and document frequency per group for one slice of documents."""
    data = lowercase_bytes(docs["text"])
    words = Words.of(
        data,
        (data.values >= 0x80) | (data.values >= ord("a")) & (data.values <= ord("z")),
    )
    lang, source = (
        docs[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in ("lang", "source")
    )
    _, first_rows, group_ids = np.unique(
        lang * len(docs) + source, return_index=True, return_inverse=True
    )
    order = np.argsort(group_ids)
    # Renumber the documents in group order, so each term's postings sort into one run per group.
    postings = split_runs(
        np.sort(
            words.ids.values.astype(np.int64) * len(docs)
            + np.argsort(order)[words.ids.owners()]
        )
    )
    term, doc = np.divmod(postings.values[postings.bounds[:-1]], len(docs))
    term_groups = split_runs(term * len(docs) + first_rows[group_ids[order]][doc])
    term, row = np.divmod(term_groups.values[term_groups.bounds[:-1]], len(docs))
    group_keys = {"lang": docs["lang"].take(row), "source": docs["source"].take(row)}
    counts = {
        "n": np.diff(postings.bounds[term_groups.bounds]),
        "n_documents": term_groups.lengths(),
    }
    return pa.table(
        group_keys | {"term": words.distinct.cast(pa.string()).take(term)} | counts
    )


def _source_pairs(groups: DataFrame) -> DataFrame:
    """Return one row with a unique id per unordered pair of sources in a language, generated from their row numbers."""
    left = groups.selectExpr(
        "lang", "place AS one_place", "source AS one", "total AS one_total"
    )
    right = repartition_for_compute(
        groups.where("place > 1"), "lang", "place"
    ).selectExpr(
        "lang",
        "n_terms",
        "source AS other",
        "total AS other_total",
        "explode(sequence(1, place - 1)) AS one_place",
    )
    return lookup_join(right, left, ["lang", "one_place"]).withColumn(
        "pair", monotonically_increasing_id()
    )


def _term_arrays(counts: DataFrame, block_terms: int) -> DataFrame:
    """Collect the sorted term ``ids``, as offsets within the block, and their ``counts`` for each group and block."""
    offset = expr(f"term_id % {block_terms}").cast(
        "short" if block_terms <= BLOCK_TERMS else "int"
    )
    return (
        counts.groupBy("lang", "source", expr(f"term_id div {block_terms} AS block"))
        .agg(sort_array(collect_list(struct(offset.alias("id"), "n"))).alias("entries"))
        .selectExpr(
            "lang", "source", "block", "entries.id AS ids", "entries.n AS counts"
        )
    )


def _compute_block_divergence(
    left: pa.Table, right: pa.Table, smoothing: SmoothingConfig
) -> pa.Table:
    """Compute a pair's distance metrics for one block. Each side has one row, or none if it has no terms there."""
    (pair,) = (left if len(left) else right).drop_columns(["ids", "counts"]).to_pylist()

    def compute_frequencies(
        side: pa.Table, total: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        ids, counts = (
            side[name].combine_chunks().flatten().to_numpy()
            for name in ("ids", "counts")
        )
        freqs = smoothing.shares(np.append(counts, 0), total, pair["n_terms"])
        return ids, freqs[:-1], freqs[-1]

    left_ids, left_freqs, left_absent_freq = compute_frequencies(
        left, pair["one_total"]
    )
    right_ids, right_freqs, right_absent_freq = compute_frequencies(
        right, pair["other_total"]
    )
    left_idx, right_idx = intersect_sorted(left_ids, right_ids)
    metrics = {
        "pair": pair["pair"],
        "n_present": len(left_ids) + len(right_ids) - len(left_idx),
        "shared_value": np.abs(left_freqs[left_idx] - right_freqs[right_idx]).sum(),
        "one_only_value": np.abs(
            np.delete(left_freqs, left_idx) - right_absent_freq
        ).sum(),
        "other_only_value": np.abs(
            np.delete(right_freqs, right_idx) - left_absent_freq
        ).sum(),
    }
    return pa.Table.from_pylist([metrics])
