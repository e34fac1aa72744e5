"""Partition skewed clusters of templated documents into small cells without losing any near-duplicate pair.

Near duplicates differ in a bounded number of shingles. By the pigeonhole principle, if the shingles are split into more
than half that many partitions, the pair differs by at most one shingle in some partition (Deng, Li, Wen and Feng,
2015). Each document therefore gets a signature for its shingles in each partition, plus one for each single-shingle
deletion, and is compared only with documents that share a signature.

Any partitioning gives exact results; a good one keeps the cells small. Shingles common to a whole cluster are dropped.
The rest are partitioned by text position, so the alternatives for one template slot land in the same partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    xxhash64,
)

from martwright.llm.components import connected_components
from martwright.llm.shingles import SimilarityRule
from martwright.operators.joins import lookup_join
from martwright.operators.reshape import union_all
from martwright.runtime import repartition_for_compute, materialize

# A cluster or cell is skewed if its probe rows (is_stray) fill more blocks than this.
# Smaller groups are cheaper to compare than to split.
CONGESTED_BLOCKS = 16

_POSTING_COLUMNS = ("doc_id", "component_id", "n_shingles", "reach", "is_stray")


def split_congested(
    postings: DataFrame,
    shingle_sets: DataFrame,
    rule: SimilarityRule,
    block_shingles: int,
) -> DataFrame:
    """Split skewed posting lists and return the postings with a ``cell`` column, which is 0 for unsplit lists.

    Lists that have many probe rows (``is_stray``) and share documents form a cluster (``crowd``). If splitting at least
    halves the work, the cluster's lists are replaced by cells, each acting as its own posting list. Every near-duplicate
    pair from the original lists then falls within a cell, with a probe row on at least one side.
    """
    unsplit = postings.select(
        "value", "main", lit(0).cast("long").alias("cell"), *_POSTING_COLUMNS
    )
    probes = postings.where("is_stray")
    if _find_skewed_groups(
        probes.select("doc_id", "n_shingles", "is_stray").distinct(), [], block_shingles
    ).isEmpty():
        return unsplit
    hot_keys = probes.groupBy("value").count().where(col("count") > CONGESTED_BLOCKS)
    clusters = _cluster_posting_lists(
        postings.join(materialize(hot_keys), "value", "left_semi")
    )
    members = (
        postings.join(clusters, "value")
        .groupBy("crowd", "doc_id", "component_id")
        .agg(F.max("reach").alias("reach"), bool_or("is_stray").alias("is_stray"))
        .join(shingle_sets.drop("hashes"), "doc_id")
    )
    cells = _subdivide_skewed_cells(
        members.withColumn("cell", col("crowd")), shingle_sets, rule, block_shingles
    )
    replaced_keys = clusters.join(
        cells.where("cell = crowd").select("crowd").distinct(), "crowd", "left_anti"
    )
    cell_postings = cells.where("cell != crowd").selectExpr(
        "cell AS value", "0L AS main", "cell", *_POSTING_COLUMNS
    )
    return materialize(
        unsplit.join(replaced_keys, "value", "left_anti").union(cell_postings)
    )


def _estimate_workloads(
    members: DataFrame, group_cols: list[str], block_shingles: int
) -> DataFrame:
    """Estimate each group's ``work`` as shingles shuffled: its total shingle count times its number of probe blocks."""
    probe_blocks = ceil(expr("sum(if(is_stray, n_shingles, 0))") / block_shingles)
    return members.groupBy(*group_cols).agg(
        probe_blocks.alias("stray_blocks"),
        (probe_blocks * F.sum("n_shingles").cast("double")).alias("work"),
        count("*").alias("size"),
        F.max("n_shingles").alias("largest"),
    )


def _find_skewed_groups(
    members: DataFrame, group_cols: list[str], block_shingles: int
) -> DataFrame:
    return _estimate_workloads(members, group_cols, block_shingles).where(
        col("stray_blocks") > CONGESTED_BLOCKS
    )


def _cluster_posting_lists(postings: DataFrame) -> DataFrame:
    """Map each list's ``value`` to its cluster ID (``crowd``), the smallest value reachable through shared documents."""
    min_values = postings.groupBy("doc_id").agg(F.min("value").alias("lead"))
    edges = materialize(
        postings.join(min_values, "doc_id").select("value", "lead").distinct()
    )
    with_roots = (
        edges.select("value")
        .distinct()
        .join(connected_components(edges).toDF("value", "root"), "value", "left")
    )
    return materialize(with_roots.selectExpr("value", "coalesce(root, value) AS crowd"))


def _subdivide_skewed_cells(
    members: DataFrame,
    shingle_sets: DataFrame,
    rule: SimilarityRule,
    block_shingles: int,
) -> DataFrame:
    """Split skewed cells iteratively. A split is kept only if it at least halves the work, so few iterations are needed."""
    finalized = []
    while True:
        members = materialize(
            members.withColumn("member", monotonically_increasing_id())
        )
        skewed_cells = materialize(
            _find_skewed_groups(members, ["cell"], block_shingles)
        )
        if skewed_cells.isEmpty():
            return union_all([*finalized, members])
        child_members = _split_cells(members, skewed_cells, shingle_sets, rule)
        split_work = (
            _estimate_workloads(child_members, ["cell", "child"], block_shingles)
            .groupBy("cell")
            .agg(F.sum("work").alias("after"))
        )
        accepted_splits = materialize(
            skewed_cells.join(split_work, "cell", "left")
            .where("2 * coalesce(after, 0) <= work")
            .select("cell")
        )
        finalized.append(members.join(accepted_splits, "cell", "left_anti"))
        members = (
            child_members.join(accepted_splits, "cell")
            .drop("cell")
            .withColumnRenamed("child", "cell")
        )


def _split_cells(
    members: DataFrame,
    skewed_cells: DataFrame,
    shingle_sets: DataFrame,
    rule: SimilarityRule,
) -> DataFrame:
    """Assign the members of skewed cells to ``child`` cells, with one row per assignment.

    A member is a probe row (``is_stray``) of a child if it matches the child's signature without deleting a shingle.
    """
    n_regions = (
        floor(rule.largest_difference(col("largest")) / (2 * rule.shingle_words)) + 1
    )
    cells = skewed_cells.select("cell", "size", n_regions.alias("regions"))
    skewed_members = lookup_join(members, cells, ["cell"], "inner")
    member_cols = "cell", "member", "component_id"
    with_sets = repartition_for_compute(
        skewed_members.join(shingle_sets.drop("n_shingles"), ["doc_id", "digest"]),
        "member",
    )
    shingles = with_sets.select(
        *member_cols, posexplode("hashes").alias("position", "value")
    )
    partitioned = lookup_join(
        shingles,
        _partition_shingles(shingles, cells, rule.shingle_words),
        ["cell", "value"],
        "inner",
    ).drop("position")
    # Partitions in which a document has no shingles also need a signature. The sentinel value 0 means no deletion.
    all_parts_expr = f"explode(sequence(0, regions * {rule.shingle_words} - 1)) AS part"
    signature_expr = "xxhash64(cell, part, whole ^ left_out) AS file"
    signatures = materialize(
        partitioned.unionByName(
            skewed_members.selectExpr(*member_cols, all_parts_expr, "0L AS value")
        )
        .groupBy(*member_cols, "part")
        .agg(bit_xor("value").alias("whole"), collect_list("value").alias("values"))
        .withColumn("left_out", explode("values"))
        .selectExpr(
            "member", "component_id", signature_expr, "left_out = 0 AS is_stray"
        )
    )
    # A child's ID is a hash of its members, which deduplicates the identical buckets of correlated partitions.
    children = (
        signatures.groupBy("file")
        .agg(
            expr("bit_xor(xxhash64(member, is_stray)) AS child"),
            expr(
                "bool_or(is_stray) AND min(component_id) < max(component_id) AS is_open"
            ),
        )
        .where("is_open")
    )
    assignments = (
        lookup_join(signatures, children, ["file"], "inner")
        .select("member", "child", "is_stray")
        .distinct()
    )
    return materialize(
        assignments.join(members.drop("is_stray"), "member").withColumn(
            "child", xxhash64("cell", "child")
        )
    )


def _partition_shingles(
    held: DataFrame, cells: DataFrame, shingle_words: int
) -> DataFrame:
    """Assign a partition (``part``) to each shingle ``value`` that occurs in only some members of a ``cell``.

    A word appears in ``shingle_words`` consecutive shingles, so these are spread over different partitions by phase
    (position modulo ``shingle_words``). Each phase is split into regions of equal variance. The window runs over one row
    per position, so its size is bounded by the length of the longest text.
    """
    shingle_stats = held.groupBy("cell", "value").agg(
        count("*").alias("n"), avg("position").alias("at")
    )
    varying_shingles = materialize(
        lookup_join(shingle_stats, cells, ["cell"])
        .where("n < size")
        .selectExpr(
            "cell",
            "value",
            "regions",
            "bigint(round(at)) AS at",
            "n / size * (1 - n / size) AS variance",
        )
    )
    phase = col("at") % shingle_words
    phase_window = Window.partitionBy("cell", phase)
    preceding_variance = F.sum("variance").over(phase_window.orderBy("at")) - col(
        "variance"
    )
    # Use 0.499 rather than 0.5 so that a position exactly on a region boundary falls on the same side in every phase.
    cumulative_fraction = (preceding_variance + 0.499 * col("variance")) / F.sum(
        "variance"
    ).over(phase_window)
    region = least(floor(col("regions") * cumulative_fraction), col("regions") - 1)
    positions = varying_shingles.groupBy("cell", "regions", "at").agg(
        F.sum("variance").alias("variance")
    )
    partitions = materialize(
        positions.select("cell", "at", (region * shingle_words + phase).alias("part"))
    )
    return lookup_join(varying_shingles, partitions, ["cell", "at"]).select(
        "cell", "value", "part"
    )
