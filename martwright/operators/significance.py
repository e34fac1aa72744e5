"""Two-sample significance tests. Data is aggregated to sufficient statistics, and p-values are computed from those."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    zeroifnull,
)

from martwright.functions.aggregates import sample_variance
from martwright.functions.pvalues import f_test_p_value, normal_p_value, t_test_p_value
from martwright.operators.joins import lookup_join
from martwright.operators.ordered import add_running_totals
from martwright.operators.quantiles import Distribution

ARMS = ("A", "B")
ALPHA = 0.05


@dataclass(frozen=True)
class MeanMetric:
    """The mean of a SQL expression, ignoring nulls, compared with Welch's t-test."""

    value: str
    test_name = "welch"

    def summary(self, arm_filter: str) -> Column:
        """Aggregate the units matching ``arm_filter`` into a struct of ``n``, ``value`` and ``variance``."""
        value = F.expr(f"if({arm_filter}, {self.value}, NULL)")
        return struct(
            count(value).alias("n"),
            avg(value).alias("value"),
            sample_variance(value).alias("variance"),
        )


@dataclass(frozen=True)
class ProportionMetric:
    """The ratio of total ``hits`` to total ``trials``, compared with a pooled two-proportion z-test.

    Both fields are SQL expressions that evaluate to a count or a boolean.
    """

    hits: str
    trials: str = "true"
    test_name = "z"

    def summary(self, arm_filter: str) -> Column:
        """Aggregate the units matching ``arm_filter`` into a struct of ``n``, ``value`` and a null ``variance``."""
        hits, trials = (
            f"coalesce(sum(if({arm_filter}, bigint({expr}), 0)), 0)"
            for expr in (self.hits, self.trials)
        )
        return F.expr(
            f"struct({trials} AS n, try_divide({hits}, {trials}) AS value, double(NULL) AS variance)"
        )


def build_scorecard(
    units: DataFrame,
    arm_col: str,
    metrics: Mapping[str, MeanMetric | ProportionMetric],
    arms: tuple[str, str] = ARMS,
    alpha: float = ALPHA,
) -> DataFrame:
    """Compute both arms' values, their difference B - A and a two-sided test in a single pass, one row per metric.

    The test statistic has the sign of A - B, and p-values are not corrected for multiple comparisons.
    """
    summaries = (
        struct(
            lit(name).alias("metric"),
            lit(metric.test_name).alias("test_name"),
            *(
                metric.summary(f"`{arm_col}` = '{label}'").alias(side)
                for side, label in zip("ab", arms, strict=True)
            ),
        )
        for name, metric in metrics.items()
    )
    test_stats = (
        units.agg(array(*summaries).alias("metrics"))
        .select(inline("metrics"))
        .selectExpr(
            "*",
            "try_divide(a.variance, a.n) AS noise_a",
            "try_divide(b.variance, b.n) AS noise_b",
            "try_divide(a.value * a.n + b.value * b.n, a.n + b.n) AS pooled",
            "if(test_name = 'z', pooled * (1 - pooled) * (try_divide(1, a.n) + try_divide(1, b.n)), noise_a + noise_b)"
            " AS noise",
        )
        .selectExpr(
            "metric",
            "a.n AS n_a",
            "b.n AS n_b",
            "a.value AS value_a",
            "b.value AS value_b",
            "b.value - a.value AS difference",
            "test_name",
            "if(noise > 0, (a.value - b.value) / sqrt(noise), NULL) AS statistic",
            "if(noise > 0, pow(noise, 2) / (pow(noise_a, 2) / (a.n - 1) + pow(noise_b, 2) / (b.n - 1)), NULL)"
            " AS degrees_of_freedom",
        )
    )
    p_value = coalesce(
        t_test_p_value("statistic", "degrees_of_freedom"), normal_p_value("statistic")
    )
    return test_stats.withColumn("p_value", p_value).withColumn(
        "significant", col("p_value") < alpha
    )


def levene_test(
    df: DataFrame,
    value_col: str,
    arm_col: str,
    by: Sequence[str] = (),
    arms: tuple[str, str] = ARMS,
) -> DataFrame:
    """Test two arms for equal variance, using the F statistic of absolute deviations from each arm's exact median."""
    values = df.where(col(arm_col).isin(*arms) & isnotnull(value_col))
    medians = Distribution(values, value_col, [*by, arm_col]).quantiles(median=0.5)
    deviations = lookup_join(values, medians, [*by, arm_col]).withColumn(
        "deviation", F.expr(f"abs(`{value_col}` - median)")
    )
    # Deviations inherit the rounding error of the values, so zero variance is detected at the scale of the values.
    arm_stats = deviations.groupBy(*by, arm_col).agg(
        count("*").alias("n"),
        F.max("median").alias("median"),
        avg("deviation").alias("mean"),
        zeroifnull(
            sample_variance(F.expr("deviation + abs(median)")) * (count("*") - 1)
        ).alias("squares"),
    )
    pivoted = arm_stats.groupBy(*by).agg(
        F.sum("squares").alias("within"),
        *(
            F.expr(f"max(if(`{arm_col}` = '{label}', {stat}, NULL)) AS {stat}_{side}")
            for stat in ("n", "median", "mean")
            for side, label in zip("ab", arms, strict=True)
        ),
    )
    ss_between = "pow(mean_a - mean_b, 2) * n_a * n_b / (n_a + n_b)"
    return (
        pivoted.selectExpr(
            *by,
            "n_a",
            "n_b",
            "median_a",
            "median_b",
            f"try_divide((n_a + n_b - 2) * {ss_between}, within) AS statistic",
        )
        .withColumn(
            "p_value", f_test_p_value("statistic", lit(1), F.expr("n_a + n_b - 2"))
        )
        .fillna(0, ["n_a", "n_b"])
    )


def mann_whitney_test(
    df: DataFrame, value_col: str, flag_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run a Mann-Whitney U test of the rows where ``flag_col`` is true against the rest, using counts per value.

    ``u_statistic`` counts the pairs in which the flagged row has the larger value, with ties counted as half. The
    two-sided ``p_value`` uses the normal approximation with tie and continuity corrections. All results are null if
    either sample is empty.
    """
    counts = (
        df.where(isnotnull(value_col))
        .groupBy(*by, value_col)
        .agg(
            count_if(flag_col).alias("firsts"), count_if(~col(flag_col)).alias("others")
        )
    )
    sums = (
        add_running_totals(counts, by, [value_col], ["others"])
        .groupBy(*by)
        .agg(
            F.expr("double(sum(firsts + others)) AS n"),
            F.expr("nullif(double(sum(firsts)) * sum(others), 0) AS pairs"),
            F.expr("sum(firsts * (others_running - others / 2)) AS wins"),
            F.expr("sum(pow(firsts + others, 3)) AS cubed_ties"),
        )
    )
    variance = "pairs / 12 * try_divide(pow(n, 3) - cubed_ties, n * (n - 1))"
    z = F.expr(
        f"try_divide(greatest(abs(wins - pairs / 2) - 0.5, 0), sqrt({variance}))"
    )
    return sums.select(
        *by,
        F.expr("nvl2(pairs, wins, NULL) AS u_statistic"),
        F.expr("2 * wins / pairs - 1 AS rank_biserial"),
        normal_p_value(z).alias("p_value"),
    )
