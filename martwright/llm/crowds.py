"""Exact matching for large posting lists: compares bounded-size blocks instead of generating document pairs."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    ceil,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from martwright.llm.pigeonholes import split_congested
from martwright.llm.ragged import Ragged
from martwright.llm.shingles import SimilarityRule
from martwright.runtime import materialize

# Target shingles per block. Each document counts as at least _MIN_DOC_WEIGHT, which also bounds documents per block.
BLOCK_SHINGLES = 100_000
_MIN_DOC_WEIGHT = 128

_SHINGLE_BATCH_SIZE = 4096


def find_cross_component_edges(
    posting_lists: DataFrame, shingle_sets: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return enough edges to connect all components whose members share a posting list and are near duplicates.

    ``posting_lists`` index the full ``shingle_sets`` and include each member's ``component_id``. A pair is matched on
    its rarest shared value, so a member's ``ahead`` count bounds its ``reach``, the largest set size it can match.
    Members outside a list's main component are outliers (``is_stray``). Every missing edge has an outlier at one end,
    so a block is compared only with blocks containing an outlier from one of its lists, and only if the size bounds
    allow a match. Lists with many outliers are first partitioned into cells (see ``pigeonholes``), each of which has
    its own blocks.
    """
    posting_lists = posting_lists.withColumn(
        "reach", rule.largest_partner(col("n_shingles"), col("ahead"))
    )
    list_stats = materialize(
        posting_lists.groupBy("value")
        .agg(
            F.min(struct(-col("reach"), "component_id"))["component_id"].alias("main"),
            F.min("n_shingles").alias("smallest"),
            expr("min(component_id) < max(component_id) AS has_strays"),
        )
        .where("has_strays")
    )
    postings = posting_lists.join(list_stats, "value").where("reach >= smallest")
    postings = materialize(
        postings.withColumn("is_stray", expr("component_id != main"))
    )
    if postings.where("is_stray").isEmpty():
        return postings.select("component_id", "main").limit(0)

    postings = split_congested(postings, shingle_sets, rule, BLOCK_SHINGLES)
    assignments = _assign_blocks(postings)
    member = struct("component_id", "hashes")
    blocks = materialize(
        assignments.join(shingle_sets, "doc_id")
        .groupBy("block")
        .agg(collect_list(member).alias("members"))
    )

    @arrow_udf("array<struct<one: long, other: long>>")
    def compare_blocks(left: pa.Array, right: pa.Array) -> pa.Array:
        edges = [
            list(_spanning_forest_edges(one.values, other.values, rule))
            for one, other in zip(left, right)
        ]
        return pa.array(
            edges, pa.list_(pa.struct({"one": pa.int64(), "other": pa.int64()}))
        )

    return (
        _candidate_block_pairs(
            postings.join(assignments.drop("component_id"), ["cell", "doc_id"])
        )
        .join(blocks, "block")
        .join(blocks.toDF("other_block", "other_members"), "other_block")
        .select(inline(compare_blocks("members", "other_members")))
    )


def _assign_blocks(postings: DataFrame) -> DataFrame:
    """Group documents by cell, main component and outlier flag, then hash-partition each group into blocks by size."""
    members = materialize(
        postings.groupBy("cell", "doc_id", "component_id").agg(
            F.min("main").alias("main"),
            bool_or("is_stray").alias("is_stray"),
            greatest(F.max("n_shingles"), lit(_MIN_DOC_WEIGHT)).alias("weight"),
        )
    )
    keys = ["cell", "main", "is_stray"]
    block_counts = materialize(
        members.groupBy(*keys).agg(
            ceil(F.sum("weight") / BLOCK_SHINGLES).alias("parts")
        )
    )
    block = xxhash64(*keys, pmod(xxhash64("doc_id"), "parts"))
    return materialize(
        members.join(block_counts, keys).select(
            "cell", "doc_id", "component_id", block.alias("block")
        )
    )


def _candidate_block_pairs(postings: DataFrame) -> DataFrame:
    block_stats = materialize(
        postings.groupBy("value", "block", "is_stray").agg(
            F.min("n_shingles").alias("smallest"), F.max("reach").alias("reach")
        )
    )
    outliers = (
        block_stats.where("is_stray")
        .drop("is_stray")
        .toDF("value", "stray_block", "stray_smallest", "stray_reach")
    )
    return (
        block_stats.join(outliers, "value")
        .where("reach >= stray_smallest AND stray_reach >= smallest")
        .select(
            least("block", "stray_block").alias("block"),
            greatest("block", "stray_block").alias("other_block"),
        )
        .distinct()
    )


def _spanning_forest_edges(
    left: pa.StructArray, right: pa.StructArray, rule: SimilarityRule
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest over the components connected by near duplicates across two blocks."""
    left_sets = _block_shingle_sets(left)
    right_sets = _block_shingle_sets(right)
    overlap = _intersection_sizes(left_sets, right_sets)
    left_ids, right_ids = (
        side.field("component_id").to_numpy() for side in (left, right)
    )
    is_edge = rule.holds(
        overlap, left_sets.lengths()[:, None] + right_sets.lengths() - overlap
    ) & (left_ids[:, None] != right_ids)
    components, labels = np.unique(
        np.concatenate((left_ids, right_ids)), return_inverse=True
    )
    for row in np.flatnonzero(is_edge.any(axis=1)):
        label = labels[row]
        neighbour_labels = np.setdiff1d(labels[len(left) :][is_edge[row]], label)
        yield from (
            (int(components[label]), neighbour)
            for neighbour in components[neighbour_labels].tolist()
        )
        labels[np.isin(labels, neighbour_labels)] = label


def _block_shingle_sets(block: pa.StructArray) -> Ragged:
    hashes = block.field("hashes")
    return Ragged.of_lengths(
        hashes.flatten().to_numpy(), pc.list_value_length(hashes).to_numpy()
    )


def _intersection_sizes(one: Ragged, other: Ragged) -> np.ndarray:
    """Compute the pairwise intersection sizes between the sets of two blocks, as a product of incidence matrices.

    Shingles present in every set are added as a constant. They get no matrix column, nor do those in only one block.
    """
    codes, uniques = pd.factorize(np.concatenate((one.values, other.values)))
    sides = Ragged(codes[: len(one.values)], one.bounds), Ragged(
        codes[len(one.values) :], other.bounds
    )
    left_counts, right_counts = (
        np.bincount(side.values, minlength=len(uniques)) for side in sides
    )
    is_universal = left_counts + right_counts == len(one) + len(other)
    has_column = (left_counts > 0) & (right_counts > 0) & ~is_universal
    column_index = np.where(has_column, np.cumsum(has_column) - 1, -1)
    n_columns = np.count_nonzero(has_column)

    def iter_incidence_matrices(sets: Ragged) -> Iterator[np.ndarray]:
        rows = sets.owners()
        columns = column_index[sets.values]
        for start in range(0, n_columns, _SHINGLE_BATCH_SIZE):
            matrix = np.zeros(
                (len(sets), min(_SHINGLE_BATCH_SIZE, n_columns - start)), np.float32
            )
            batch_idx = np.flatnonzero(
                (columns >= start) & (columns < start + _SHINGLE_BATCH_SIZE)
            )
            matrix[rows[batch_idx], columns[batch_idx] - start] = 1
            yield matrix

    overlap = np.full((len(one), len(other)), np.count_nonzero(is_universal))
    for left, right in zip(*map(iter_incidence_matrices, sides)):
        overlap += (left @ right.T).astype(np.int64)
    return overlap
