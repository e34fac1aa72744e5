"""Distributed assignment of trie node ids, without building the whole trie on one machine.

In sorted order, the words under a node are contiguous, so each block of words can assign ids to its own nodes. Only
nodes that span a block boundary need coordination, and these always lie on the path of the first or last word of each
block that they touch. These boundary words form a much smaller trie, whose ids are assigned first, recursively.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    inline,
    least,
    length,
    lit,
    struct,
)

from martwright.llm.ragged import Ragged, ragged_ranges
from martwright.llm.texts import code_points
from martwright.operators.joins import lookup_join
from martwright.operators.ordered import add_running_totals
from martwright.runtime import materialize

# Target number of characters per block. A block holds at least _MIN_BLOCK_WORDS words, regardless of their length.
BLOCK_CHARACTERS = 1 << 19
_MIN_BLOCK_WORDS = 8


def shared_prefix_paths(
    words: DataFrame, block_characters: int = BLOCK_CHARACTERS
) -> DataFrame:
    """Return each word's ``id`` and ``nodes``, its trie node ids from depth 1 to the end of its longest shared prefix.

    ``words`` must have a distinct, non-empty ``spelling`` and an ``id`` such that the ranges from ``id + 1`` to ``id``
    plus the word's length do not overlap. A node's id is its depth plus the id of one of the words under it, so equal
    node ids imply equal prefixes, and the work is linear in the number of characters even for very long words.
    """
    weight = least(length("spelling"), lit(block_characters // _MIN_BLOCK_WORDS))
    with_totals = add_running_totals(
        words.select("id", "spelling", weight.alias("weight")),
        [],
        ["spelling"],
        ["weight"],
    )
    with_blocks = materialize(
        with_totals.selectExpr(
            "id", "spelling", f"(weight_running - 1) div {block_characters} AS block"
        )
    )
    if with_blocks.where("block > 0").isEmpty():
        with_blocks = with_blocks.withColumn("nodes", lit(None).cast("array<long>"))
    else:
        word = struct("spelling", "id")
        boundary_words = with_blocks.groupBy("block").agg(
            array_distinct(array(F.min(word), F.max(word))).alias("edges")
        )
        with_blocks = lookup_join(
            with_blocks,
            materialize(
                shared_prefix_paths(
                    boundary_words.select(inline("edges")), block_characters
                )
            ),
            ["id"],
        )
    return with_blocks.groupBy("block").applyInArrow(
        _assign_node_ids, "id long, nodes array<long>"
    )


def _assign_node_ids(block: pa.Table) -> pa.Table:
    block = block.sort_by("spelling")
    word_ids = block["id"].to_numpy()
    lcp = _common_prefix_lengths(code_points(block["spelling"].to_pylist()))
    boundary_paths = {
        row: block["nodes"][row].as_py() or [] for row in (0, len(block) - 1)
    }
    depths = np.maximum(lcp, np.append(lcp[1:], 0))
    for row, nodes in boundary_paths.items():
        depths[row] = max(depths[row], len(nodes))

    # In level order, a word starts a new node at each depth beyond its common prefix with the previous word.
    levels = ragged_ranges(np.ones_like(depths), depths)
    level_order = np.argsort(levels.values, kind="stable")
    word_index = levels.owners()[level_order]
    depth = levels.values[level_order]
    is_new_node = depth > lcp[word_index]
    node_ids = (word_ids[word_index] + depth)[is_new_node]
    paths = Ragged(np.empty_like(level_order), levels.bounds)
    paths.values[level_order] = np.cumsum(is_new_node) - 1
    for row, nodes in boundary_paths.items():
        node_ids[paths.row(row)[: len(nodes)]] = nodes
    return pa.table(
        {
            "id": word_ids,
            "nodes": Ragged(node_ids[paths.values], paths.bounds).to_lists(),
        }
    )


def _common_prefix_lengths(words: Ragged) -> np.ndarray:
    """Return the length of the longest common prefix of each word and the previous word."""
    lengths = words.lengths()
    positions = ragged_ranges(words.bounds[1:-1], np.minimum(lengths[1:], lengths[:-1]))
    prev_positions = positions.values - lengths[:-1].repeat(positions.lengths())
    mismatches = np.append(
        np.flatnonzero(words.values[positions.values] != words.values[prev_positions]),
        len(prev_positions),
    )
    starts = positions.bounds[:-1]
    return np.append(
        0,
        np.minimum(
            mismatches[np.searchsorted(mismatches, starts)] - starts,
            positions.lengths(),
        ),
    )
