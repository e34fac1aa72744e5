"""Jobs on labelled embeddings. Rows without a label or a full-length vector of finite values are dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from martwright.operators.clustering.given_labels import evaluate_clustering
from martwright.operators.neighbors import generate_smote_samples
from martwright.operators.reshape import create_small_dataframe
from martwright.runtime import materialize
from martwright.sources.tables import read_table

DIMENSIONS = 64


def cluster_quality(
    spark: SparkSession, source_dir: str, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Evaluate the existing embedding labels for separation, balance and nearest-centroid agreement."""
    return evaluate_clustering(
        _read_vectors(spark, source_dir, dimensions), "vec_id", dimensions
    )


def embedding_oversample(
    spark: SparkSession,
    source_dir: str,
    rare_label: int = 1,
    recall: float = 0.95,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Generate SMOTE samples that balance the minority class ``rare_label`` against all other classes combined.

    Neighbours come from each base vector's true five nearest. The search is exact, or approximate with a measured
    ``recall`` where that is cheaper.
    """
    vectors = _read_vectors(spark, source_dir, dimensions)
    is_minority = col("label") == rare_label
    minority_count, majority_count = vectors.agg(
        count_if(is_minority), count_if(~is_minority)
    ).first()
    schema = """sample_no bigint, base_vec_id bigint, neighbor_vec_id bigint, distance double, gap double,
        features array<double>"""
    empty_df = create_small_dataframe(spark, [], schema)
    if not 2 <= minority_count < majority_count:
        return empty_df
    minority_df = materialize(vectors.where(is_minority).select("vec_id", "vector"))
    synthetic_df = generate_smote_samples(
        minority_df,
        "vec_id",
        "vector",
        "vector",
        dimensions,
        majority_count - minority_count,
        recall=recall,
    )
    return synthetic_df.toDF(*empty_df.columns)


def _read_vectors(spark: SparkSession, source_dir: str, dimensions: int) -> DataFrame:
    is_valid = f"label IS NOT NULL AND size(embedding) = {dimensions} AND forall(embedding, x -> abs(x) < float('inf'))"
    embeddings = read_table(spark, source_dir, "embeddings").where(is_valid)
    return embeddings.withColumn("vector", col("embedding").cast("array<double>"))
