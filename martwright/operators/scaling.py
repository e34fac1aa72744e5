"""Impute, transform and scale skewed columns into feature vectors, using statistics that can be saved and reused."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from math import ceil, floor, log1p

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, greatest, least, lit, posexplode

from martwright.functions.aggregates import population_std
from martwright.functions.numbers import finite_or_null
from martwright.operators.quantiles import Distribution
from martwright.operators.reshape import melt, melt_numeric_columns

TRANSFORMS = ("raw", "winsor", "log")
SCALING_METHODS = ("standard", "robust")
WINSOR_LIMITS = (0.01, 0.99)


@dataclass(frozen=True)
class FeatureScale:
    """Preprocessing parameters for one column, applied in order: impute nulls, clip, log1p, centre and scale."""

    name: str
    fill: float = 0.0
    clip: Sequence[float] | None = None
    log: bool = False
    centre: float = 0.0
    divisor: float = 1.0

    @property
    def column(self) -> Column:
        """The column expression that applies all steps. Non-finite values are treated as missing."""
        value = coalesce(finite_or_null(self.name), lit(self.fill))
        if self.clip:
            value = greatest(lit(self.clip[0]), least(lit(self.clip[1]), value))
        if self.log:
            value = F.log1p(greatest(lit(0.0), value))
        return (value - self.centre) / self.divisor

    def reshaped(self, value: float) -> float:
        """Apply the clipping and log steps to a single non-null value."""
        if self.clip:
            value = max(self.clip[0], min(self.clip[1], value))
        return log1p(max(value, 0)) if self.log else value

    def scaled(self, centre: float, spread: float) -> "FeatureScale":
        """Return a copy with the given centre and ``spread`` as divisor. A column with zero spread is only centred."""
        return replace(self, centre=centre, divisor=spread or 1.0)


Scaler = Sequence[FeatureScale]


def scaled_vector(scaler: Scaler) -> Column:
    """Return the scaled features as an array column."""
    return array(*(feature.column for feature in scaler))


def fit_scalers(
    df: DataFrame,
    features: Sequence[str],
    recipes: Sequence[str],
    long_tailed: Collection[str] = (),
) -> dict[str, Scaler]:
    """Fit a scaler for each ``<transform>_<method>`` recipe, after imputing nulls with each feature's median.

    Transforms are ``raw``, ``winsor`` (clip to the 1% and 99% quantiles) and ``log`` (``long_tailed`` features only).
    Scaling methods are ``standard`` (mean and standard deviation) and ``robust`` (median and interquartile range).
    """
    parsed = {recipe: recipe.partition("_")[::2] for recipe in recipes}
    if any(
        transform not in TRANSFORMS or method not in SCALING_METHODS
        for transform, method in parsed.values()
    ):
        raise ValueError(f"unknown scaling recipe among {', '.join(recipes)}")
    order_stats = _compute_order_statistics(df, features)

    def interpolate_quantiles(
        feature: FeatureScale, *probabilities: float
    ) -> list[float]:
        bounds = (
            order_stats[feature.name][probability] for probability in probabilities
        )
        return [
            feature.reshaped(a) + (feature.reshaped(b) - feature.reshaped(a)) * frac
            for a, b, frac in bounds
        ]

    def fit_feature(name: str, transform: str, method: str) -> FeatureScale:
        fill, *limits = interpolate_quantiles(FeatureScale(name), 0.5, *WINSOR_LIMITS)
        clip = limits if transform == "winsor" else None
        log = transform == "log" and name in long_tailed
        feature = FeatureScale(name, fill, clip, log)
        q1, median, q3 = interpolate_quantiles(feature, 0.25, 0.5, 0.75)
        return feature.scaled(median, q3 - q1) if method == "robust" else feature

    scalers = {
        recipe: [fit_feature(name, *steps) for name in features]
        for recipe, steps in parsed.items()
    }
    standard_scalers = {
        recipe: scalers[recipe]
        for recipe, (_, method) in parsed.items()
        if method == "standard"
    }
    return scalers | (
        _fit_standardisation(df, standard_scalers) if standard_scalers else {}
    )


def _compute_order_statistics(
    df: DataFrame, features: Sequence[str]
) -> dict[str, dict[float, tuple[float, float, float]]]:
    """Return the two values bracketing each quantile and the interpolation fraction, per feature and probability.

    Quantiles refer to the median-imputed column, where the imputed values fall in the middle of the sorted non-null
    values. Later transforms are monotonic, so a single sort serves every recipe.
    """
    num_rows = df.count()
    positions = {
        probability: probability * max(num_rows - 1, 0)
        for probability in (*WINSOR_LIMITS, 0.25, 0.5, 0.75)
    }
    indices = {
        "low_middle": "(value_count - 1) div 2",
        "high_middle": "value_count div 2",
    }
    for index in {
        round_fn(position)
        for position in positions.values()
        for round_fn in (floor, ceil)
    }:
        non_null_index = f"{index} - ({num_rows} - value_count)"
        indices[f"at_{index}"] = f"""CASE WHEN {index} < value_count div 2 THEN {index}
            WHEN {non_null_index} >= value_count div 2 THEN {non_null_index} END"""
    melted = melt_numeric_columns(df, [], features).withColumn(
        "value", finite_or_null("value")
    )
    feature_rows = (
        Distribution(melted, "value", ["feature"]).values_at(**indices).collect()
    )

    order_stats = {name: dict.fromkeys(positions, (0.0, 0.0, 0.0)) for name in features}
    for row in feature_rows:
        median = (row.low_middle + row.high_middle) / 2
        values = {
            name: median if value is None else value
            for name, value in row.asDict().items()
        }
        order_stats[row.feature] = {
            probability: (
                values[f"at_{floor(position)}"],
                values[f"at_{ceil(position)}"],
                position % 1,
            )
            for probability, position in positions.items()
        }
    return order_stats


def _fit_standardisation(
    df: DataFrame, scalers: dict[str, Scaler]
) -> dict[str, Scaler]:
    """Fit each feature's mean and standard deviation for all scalers in a single pass."""
    vectors = melt(
        df,
        [],
        {recipe: scaled_vector(scaler) for recipe, scaler in scalers.items()},
        "recipe",
        "vector",
    )
    values = vectors.select("recipe", posexplode("vector").alias("position", "value"))
    moments = values.groupBy("recipe", "position").agg(
        avg("value"), population_std("value")
    )
    stats = {
        (recipe, position): mean_and_std
        for recipe, position, *mean_and_std in moments.collect()
    }
    return {
        recipe: [
            feature.scaled(*stats.get((recipe, position), (0.0, 0.0)))
            for position, feature in enumerate(scaler)
        ]
        for recipe, scaler in scalers.items()
    }
