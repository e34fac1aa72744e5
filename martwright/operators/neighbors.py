"""Nearest neighbour search (grid-based in low dimensions, pivot trees in high dimensions) and SMOTE oversampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    get,
    size,
    sqrt,
)

from martwright.functions.arrays import squared_distance
from martwright.operators.joins import lookup_join, attach_scalars
from martwright.operators.neighbor_graph import LEAF_SIZE, build_knn_graph
from martwright.operators.ordered import add_row_numbers, top_k
from martwright.operators.sampling import SEED, uniform
from martwright.runtime import checkpoint, repartition_for_compute, materialize

# A grid cell with more sites (distinct points) than this is salted across several tasks.
SITES_PER_SALT_BUCKET = 256

# A search radius overlaps up to three grid cells per axis, which is too expensive above this many dimensions.
MAX_GRID_DIMENSIONS = 4


def find_nearest_neighbors(
    df: DataFrame,
    key: str,
    point: str,
    dimensions: int,
    k: int,
    recall: float = 1.0,
    cell_size: int = LEAF_SIZE,
) -> DataFrame:
    """Add ``neighbors``: the keys of the ``k`` other rows nearest to each row's ``point``, nearest first.

    Rows at the same point form one site with at most ``k + 1`` representatives, so further duplicates add no search cost.
    The result is exact unless high-dimensional points are searched with a ``recall`` below 1; see ``build_knn_graph``.
    """
    representatives = top_k(
        df.select(col(point).alias("at"), col(key).alias("id")),
        ["at"],
        ["id"],
        k + 1,
        "turn",
    )
    if dimensions <= MAX_GRID_DIMENSIONS:
        nearest_df = _find_neighbors_by_grid(
            representatives.groupBy("at").agg(collect_list("id").alias("ids")),
            dimensions,
            k,
        )
    else:
        representatives = materialize(representatives.withColumnRenamed("at", "vector"))
        site_graph = build_knn_graph(
            representatives.drop("turn"), k + 1, recall, cell_size
        ).join(representatives.where("turn = 1"), "id")
        nearest_df = site_graph.selectExpr(
            "id AS site", "vector AS at", "place", "neighbor AS id"
        )
    sorted_neighbor_ids = expr(
        "sort_array(collect_list(struct(place, id))).id AS neighbors"
    )
    neighbors_df = (
        nearest_df.groupBy("site", col("at").alias(point))
        .agg(sorted_neighbor_ids)
        .drop("site")
    )
    return lookup_join(df, neighbors_df, [point]).withColumn(
        "neighbors", F.slice(array_remove("neighbors", col(key)), 1, k)
    )


def _find_neighbors_by_grid(sites: DataFrame, dimensions: int, k: int) -> DataFrame:
    """Return the ``k + 1`` rows nearest to each site.

    Nearby sites on a Z-order curve give each site a search radius that is guaranteed to contain enough rows. A grid
    join at the scale of that radius then finds every row within it (Zhang, Li and Jestes, 2012).
    """
    z_ordered_sites = add_row_numbers(
        _with_z_order(checkpoint(sites), dimensions), [], ["curve", "at"], "site"
    )
    sites = checkpoint(
        repartition_for_compute(z_ordered_sites.select("site", "at", "ids"), "site")
    )
    other_sites = sites.toDF("other", "other_at", "other_ids")
    distance = expr(
        f"sqrt({' + '.join(f'pow(at[{axis}] - other_at[{axis}], 2)' for axis in range(dimensions))})"
    )

    def select_nearest(pairs: DataFrame) -> DataFrame:
        exploded_df = pairs.select(
            "site", "at", "distance", explode("other_ids").alias("id")
        )
        return top_k(exploded_df, ["site"], ["distance", "id"], k + 1, "place")

    z_order_pairs = sites.withColumn(
        "other", expr(f"explode(sequence(site - {4 * k}, site + {4 * k}))")
    )
    search_radii = checkpoint(
        select_nearest(
            z_order_pairs.join(other_sites, "other").withColumn("distance", distance)
        )
        .groupBy("site", "at")
        .agg(F.max("distance").alias("radius"))
        .withColumn("cell_size", expr("pow(2, ceil(log2(radius)))"))
        .where("radius > 0")
    )
    grid_pairs = join_on_grid_cells(search_radii, other_sites, dimensions).withColumn(
        "distance", distance
    )
    self_pairs = sites.selectExpr("site", "at", "0D AS distance", "ids AS other_ids")
    candidates = (
        grid_pairs.where("distance <= radius AND site != other")
        .select(*self_pairs.columns)
        .union(self_pairs)
    )
    return select_nearest(candidates)


def _with_z_order(sites: DataFrame, dimensions: int) -> DataFrame:
    """Add ``curve``, the Z-order value formed by interleaving the leading bits of the coordinates."""
    bits_per_axis = 62 // dimensions
    bounds_df = sites.selectExpr(
        "min(array_min(at)) AS low", "max(array_max(at)) AS high"
    )
    quantized_coords = {
        f"step_{axis}": expr(
            f"bigint(try_divide(at[{axis}] - low, high - low) * {2**bits_per_axis - 1})"
        )
        for axis in range(dimensions)
    }
    bit_exprs = (
        f"(shiftright({coord}, {bit}) & 1)"
        for bit in range(bits_per_axis)
        for coord in quantized_coords
    )
    z_value = expr(
        " + ".join(
            f"shiftleft({bit_expr}, {position})"
            for position, bit_expr in enumerate(bit_exprs)
        )
    )
    return (
        attach_scalars(sites, bounds_df)
        .withColumns(quantized_coords)
        .select(*sites.columns, z_value.alias("curve"))
    )


def join_on_grid_cells(
    search_radii: DataFrame, other_sites: DataFrame, dimensions: int
) -> DataFrame:
    """Join each site to the sites in the grid cells that its radius overlaps, at most three cells per axis.

    A distant outlier needs a grid so coarse that one cell may hold nearly every site. Such cells are salted, and the
    few sites that probe them are replicated to every salt bucket. Cells that no site probes are excluded from the join.
    """
    cell_columns = [f"cell_{axis}" for axis in range(dimensions)]
    probes = search_radii
    for axis, cell_key in enumerate(cell_columns):
        cell_bounds = (
            f"floor((at[{axis}] {sign} radius * 1.000001D) / cell_size)"
            for sign in "-+"
        )
        probes = probes.withColumn(
            cell_key, expr(f"explode(sequence({', '.join(cell_bounds)}))")
        )
    # Cell sizes are powers of two, so there are only a few distinct grids.
    sites_with_cell_sizes = attach_scalars(
        other_sites, search_radii.agg(collect_set("cell_size").alias("cell_size"))
    )
    cell_members = sites_with_cell_sizes.withColumn(
        "cell_size", explode("cell_size")
    ).withColumns(
        {
            cell_key: expr(f"floor(other_at[{axis}] / cell_size)")
            for axis, cell_key in enumerate(cell_columns)
        }
    )
    cell_key = ["cell_size", *cell_columns]
    cell_members = materialize(
        lookup_join(
            cell_members, probes.select(*cell_key).distinct(), cell_key, "inner"
        )
    )
    bucket_counts = materialize(
        cell_members.groupBy(*cell_key).agg(
            ceil(count("*") / SITES_PER_SALT_BUCKET).alias("shares")
        )
    )
    salted_members = lookup_join(cell_members, bucket_counts, cell_key).withColumn(
        "share", expr("other % shares")
    )
    replicated_probes = lookup_join(
        probes, bucket_counts, cell_key, "inner"
    ).withColumn("share", expr("explode(sequence(0, shares - 1))"))
    return replicated_probes.join(
        salted_members.hint("merge"), [*cell_key, "shares", "share"]
    )


def generate_smote_samples(
    minority_df: DataFrame,
    key: str,
    point: str,
    features: str,
    dimensions: int,
    num_samples: int,
    k: int = 5,
    seed: int = SEED,
    recall: float = 1.0,
) -> DataFrame:
    """Generate ``num_samples`` SMOTE rows, each interpolated between a minority row and one of its ``k`` nearest neighbours.

    Neighbours are found by ``point``, and ``features`` are interpolated; ``distance`` is the Euclidean distance between
    the two feature vectors. Base rows are assigned round-robin, so their usage counts differ by at most one. Requires
    at least two rows.
    """
    neighbors_df = find_nearest_neighbors(
        minority_df, key, point, dimensions, k, recall
    )
    base_df = add_row_numbers(
        neighbors_df, [], [uniform(key, seed), key], "turn"
    ).selectExpr("turn", f"{key} AS base", "neighbors", f"{features} AS start")
    sample_ids = minority_df.sparkSession.range(num_samples)
    samples = sample_ids.selectExpr(
        "id + 1 AS sample_no", f"id % {minority_df.count()} + 1 AS turn"
    )
    neighbor_index = floor(uniform("sample_no", seed + 1) * size("neighbors")).cast(
        "int"
    )
    pairs = lookup_join(samples, base_df, ["turn"]).withColumns(
        {
            "neighbor": get("neighbors", neighbor_index),
            "gap": uniform("sample_no", seed + 2),
        }
    )
    return lookup_join(
        pairs,
        minority_df.selectExpr(f"{key} AS neighbor", f"{features} AS finish"),
        ["neighbor"],
    ).select(
        "sample_no",
        "base",
        "neighbor",
        sqrt(squared_distance("start", "finish")).alias("distance"),
        "gap",
        expr(f"zip_with(start, finish, (a, b) -> a + gap * (b - a)) AS {features}"),
    )
