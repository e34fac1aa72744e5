"""Package a fitted MLlib model with the encoder and settings it needs to score raw rows."""

from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.operators.checks import require_no_violations
from martwright.operators.encoding import TabularEncoder
from martwright.runtime import run_in_parallel
from martwright.sources.files import read_document, write_json
from martwright.sources.warehouse import Warehouse

# Maximum absolute difference allowed between the scores of the reloaded model and the fitted model.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class ModelBundle:
    """A feature encoder, a regression or binary classification model, and ``settings`` such as a decision threshold."""

    encoder: TabularEncoder
    model: Model
    settings: dict[str, float | None]

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the class 1 probability or regression prediction. Rows are scored independently and need no labels."""
        scored = self.model.transform(self.encoder.transform(df))
        is_classifier = self.model.hasParam("probabilityCol")
        score = (
            1 - vector_to_array("probability")[0]
            if is_classifier
            else col("prediction")
        )
        return scored.select(*df.columns, score.alias(output_col))

    def save(
        self, warehouse: Warehouse, name: str, validation_df: DataFrame, key: str
    ) -> None:
        """Publish the bundle atomically as one version, so readers never mix artifacts from different training runs.

        The version is committed only if the reloaded bundle reproduces the scores on ``validation_df``, which must be
        unique on ``key``.
        """
        spark = warehouse.spark

        def write_and_validate(folder: str) -> None:
            write_json(spark, f"{folder}/settings.json", self.settings)
            pipeline = PipelineModel([self.model])
            run_in_parallel(
                spark,
                [
                    lambda: self.encoder.save(folder),
                    lambda: pipeline.save(f"{folder}/model"),
                ],
            )
            fitted = self.score(validation_df, "fitted")
            reloaded = self._read(spark, folder).score(validation_df, "reloaded")
            joined = fitted.select(key, "fitted").join(
                reloaded.select(key, "reloaded"), key, "full"
            )
            is_mismatch = f"(abs(fitted - reloaded) <= {TOLERANCE}) IS NOT TRUE"
            require_no_violations(
                joined.where(is_mismatch),
                f"the saved {name} does not repeat the fitted scores",
            )

        warehouse.publish(name, write_and_validate)

    @classmethod
    def load(
        cls, warehouse: Warehouse, name: str, version: str | None = None
    ) -> "ModelBundle":
        """Load the current or a specified version of a saved bundle, without refitting."""
        return cls._read(warehouse.spark, warehouse.location(name, version))

    @classmethod
    def _read(cls, spark: SparkSession, folder: str) -> "ModelBundle":
        readers = [
            lambda: TabularEncoder.load(spark, folder),
            lambda: PipelineModel.load(f"{folder}/model"),
        ]
        encoder, pipeline = run_in_parallel(spark, readers)
        return cls(
            encoder, pipeline.stages[0], read_document(spark, f"{folder}/settings.json")
        )
