"""Tabular feature encoding for MLlib estimators."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import OneHotEncoder, OneHotEncoderModel, VectorAssembler
from pyspark.ml.linalg import Vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit, zeroifnull

from martwright.functions.numbers import round_for_comparison, finite_or_null
from martwright.operators.checks import require_columns
from martwright.operators.joins import lookup_join
from martwright.operators.ordered import add_row_numbers
from martwright.operators.reshape import melt, create_small_dataframe
from martwright.runtime import (
    checkpoint,
    run_in_parallel,
    get_shuffle_partitions,
    materialize,
)
from martwright.sources.files import read_document, write_json

_ROWS_PER_TASK = 5000


@dataclass(frozen=True)
class TabularEncoder:
    """Encodes rows as mean-imputed numeric features followed by one-hot encoded categorical features.

    Each level's index is looked up by joining to the ``place`` column of ``levels``, and high-cardinality features
    produce sparse vectors. Null or unseen levels encode as all zeros, and non-finite numbers are imputed with the
    training mean like nulls, so no row is dropped.
    """

    means: dict[str, float]
    categorical: list[str]
    levels: DataFrame
    level_counts: dict[str, int]
    indicators: OneHotEncoderModel | None

    @classmethod
    def fit(
        cls, train_df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
    ) -> "TabularEncoder":
        """Compute the mean of each numeric column and index the levels of each categorical column."""
        spark = train_df.sparkSession
        string_columns = {name: col(name).cast("string") for name in categorical}
        means_df = train_df.select(
            *(
                zeroifnull(round_for_comparison(avg(finite_or_null(name)))).alias(name)
                for name in numeric
            )
        )
        distinct_levels = (
            melt(train_df, [], string_columns, "feature", "level").dropna().distinct()
        )
        means, levels = run_in_parallel(
            spark,
            [
                means_df.first,
                lambda: materialize(
                    add_row_numbers(distinct_levels, ["feature"], ["level"], "place")
                ),
            ],
        )
        level_counts = dict(sorted(levels.groupBy("feature").count().collect()))
        one_hot_model = None
        if level_counts:
            # OneHotEncoder infers vector sizes from each column's max index; the next index encodes as all zeros.
            index_columns, vector_columns = (
                [f"_{name}_{suffix}" for name in level_counts]
                for suffix in ("index", "vector")
            )
            max_index_df = create_small_dataframe(
                spark,
                [[n - 1 for n in level_counts.values()]],
                ", ".join(f"{name} int" for name in index_columns),
            )
            one_hot_model = OneHotEncoder(
                inputCols=index_columns, outputCols=vector_columns, handleInvalid="keep"
            ).fit(max_index_df)
        return cls(
            means.asDict(), list(categorical), levels, level_counts, one_hot_model
        )

    def save(self, path: str) -> None:
        """Write the feature list, imputation values, levels table and one-hot model to a new directory."""
        metadata = {
            "means": self.means,
            "categorical": self.categorical,
            "level_counts": self.level_counts,
        }
        write_json(self.levels.sparkSession, f"{path}/features.json", metadata)
        self.levels.write.parquet(f"{path}/levels")
        if self.indicators:
            self.indicators.save(f"{path}/indicators")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TabularEncoder":
        """Load an encoder written by ``save``. The levels are not collected to the driver."""
        metadata = read_document(spark, f"{path}/features.json")
        one_hot_model = (
            OneHotEncoderModel.load(f"{path}/indicators")
            if metadata["level_counts"]
            else None
        )
        return cls(
            **metadata,
            levels=spark.read.parquet(f"{path}/levels"),
            indicators=one_hot_model,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector column. Raises if ``df`` is missing any of the encoder's input columns."""
        require_columns(
            df.columns, [*self.means, *self.categorical], "the input of the model"
        )
        imputed_columns = {
            f"_{name}_filled": coalesce(finite_or_null(name), lit(mean))
            for name, mean in self.means.items()
        }
        encoded_df = df.withColumns(imputed_columns)
        for name, level_count in self.level_counts.items():
            level_lookup = self.levels.where(col("feature") == name).selectExpr(
                "level AS _level", "place AS _place"
            )
            joined_df = lookup_join(
                encoded_df.withColumn("_level", col(name).cast("string")),
                level_lookup,
                ["_level"],
            )
            encoded_df = joined_df.withColumn(
                f"_{name}_index", coalesce(col("_place") - 1, lit(level_count))
            ).drop("_place")
        input_columns = [
            *imputed_columns,
            *(f"_{name}_vector" for name in self.level_counts),
        ]
        encoded_df = (
            self.indicators.transform(encoded_df) if self.indicators else encoded_df
        )
        return (
            VectorAssembler(inputCols=input_columns, outputCol="features")
            .transform(encoded_df)
            .select(*df.columns, "features")
        )

    def training_table(
        self, train_df: DataFrame, key: str, row_count: int
    ) -> DataFrame:
        """Encode the rows, then partition and sort them by ``key`` so that seeded fits are exactly reproducible."""
        num_partitions = min(
            row_count // _ROWS_PER_TASK + 1,
            get_shuffle_partitions(train_df.sparkSession),
        )
        return checkpoint(
            self.transform(train_df)
            .repartition(num_partitions, key)
            .sortWithinPartitions(key)
        )

    def ranked_importances(self, spark: SparkSession, importances: Vector) -> DataFrame:
        """Rank input columns by a tree model's feature importances, summing over each categorical column's levels."""
        vector_sizes = dict.fromkeys(self.means, 1) | self.level_counts
        segments = np.split(
            importances.toArray(), np.cumsum(list(vector_sizes.values()))
        )
        totals = {
            name: float(segment.sum()) for name, segment in zip(vector_sizes, segments)
        }
        ranked = sorted(totals.items(), key=lambda item: (-item[1], item[0]))
        rows = ((rank, *item) for rank, item in enumerate(ranked, 1))
        return create_small_dataframe(
            spark, rows, "importance_rank int, feature string, importance double"
        )
