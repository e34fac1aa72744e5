"""Card feature definitions and the preprocessing recipes that turn them into feature vectors."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import accumulate, count

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from martwright.operators.clustering.pca import Components, fit_pca
from martwright.operators.clustering.points import PointTable, cache_points
from martwright.operators.reshape import create_small_dataframe
from martwright.operators.scaling import Scaler, fit_scalers, scaled_vector

KEY = "cust_id"

FEATURES = (
    "balance",
    "balance_frequency",
    "purchases",
    "oneoff_purchases",
    "installments_purchases",
    "cash_advance",
    "purchases_frequency",
    "oneoff_purchases_frequency",
    "purchases_installments_frequency",
    "cash_advance_frequency",
    "cash_advance_trx",
    "purchases_trx",
    "credit_limit",
    "payments",
    "minimum_payments",
    "prc_full_payment",
    "tenure",
)

# Monetary amounts and transaction counts.
LONG_TAILED_FEATURES = (
    "balance",
    "purchases",
    "oneoff_purchases",
    "installments_purchases",
    "cash_advance",
    "cash_advance_trx",
    "purchases_trx",
    "credit_limit",
    "payments",
    "minimum_payments",
)

SCALING_RECIPES = ("raw_standard", "winsor_standard", "log_standard", "log_robust")
PROJECTED_RECIPES = ("log_standard_pca90", "log_robust_pca90", "log_robust_pca95")
SEGMENT_RECIPE = "log_robust_pca90"


@dataclass(frozen=True)
class Preprocessing:
    """A fitted preprocessing recipe: scaling, optionally followed by a PCA projection."""

    scaler: Scaler
    components: Components | None = None

    def apply(self, customers: DataFrame, output_col: str) -> DataFrame:
        """Add each customer's feature vector as ``output_col``."""
        if not self.components:
            return customers.withColumn(output_col, scaled_vector(self.scaler))
        # The explode stops the optimiser from inlining the scaling expression and re-evaluating it per component.
        scaled = customers.withColumn(
            output_col, explode(array(scaled_vector(self.scaler)))
        )
        return scaled.withColumn(output_col, self.components.project(output_col))


def fit_recipes(
    customers: DataFrame, recipes: Sequence[str]
) -> dict[str, Preprocessing]:
    """Fit recipes named ``<scaling>`` or ``<scaling>_pca<percent of variance>``, fitting shared steps only once."""
    parsed = {recipe: recipe.partition("_pca")[::2] for recipe in recipes}
    scalers = fit_scalers(
        customers,
        FEATURES,
        sorted({scaling for scaling, _ in parsed.values()}),
        LONG_TAILED_FEATURES,
    )
    pca_scalings = sorted({scaling for scaling, percent in parsed.values() if percent})
    components = {}
    if pca_scalings:
        scaled = customers.select(
            *(
                scaled_vector(scalers[scaling]).alias(scaling)
                for scaling in pca_scalings
            )
        )
        components = dict(zip(pca_scalings, fit_pca(scaled, pca_scalings), strict=True))
    return {
        recipe: Preprocessing(
            scalers[scaling],
            components[scaling].leading(int(percent) / 100) if percent else None,
        )
        for recipe, (scaling, percent) in parsed.items()
    }


def build_component_table(customers: DataFrame, recipe: str) -> DataFrame:
    """Return the principal components retained by a PCA recipe, with their explained variance and loadings."""
    schema = """component_no int, explained_variance double, variance_share double, cumulative_share double,
        loadings array<double>"""
    if customers.isEmpty():
        return create_small_dataframe(customers.sparkSession, [], schema)
    components = fit_recipes(customers, [recipe])[recipe].components
    variance_ratios = [
        variance / components.total_variance for variance in components.variances
    ]
    rows = zip(
        count(1),
        components.variances,
        variance_ratios,
        accumulate(variance_ratios),
        components.loadings.tolist(),
    )
    return create_small_dataframe(customers.sparkSession, rows, schema)


def build_point_table(
    customers: DataFrame,
    fitted_recipes: dict[str, Preprocessing],
    extra_cols: Sequence[str] = (),
) -> AbstractContextManager[PointTable]:
    """Return a context manager that caches the customers with one vector column per recipe, named after the recipe."""
    for recipe, preprocessing in fitted_recipes.items():
        customers = preprocessing.apply(customers, recipe)
    return cache_points(customers.select(KEY, *fitted_recipes, *extra_cols), KEY)
