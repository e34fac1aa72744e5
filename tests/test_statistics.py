"""Check significance tests and correlations against published values and brute-force results."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.functions import pvalues
from martwright.operators.correlation import (
    compute_join_correlations,
    compute_pearson_tests,
    compute_rank_correlations,
)
from martwright.operators.reshape import create_small_dataframe
from martwright.operators.significance import (
    ProportionMetric,
    MeanMetric,
    levene_test,
    mann_whitney_test,
    build_scorecard,
)
from tests.support import keyed


def test_tail_probabilities_match_published_tables():
    assert pvalues.normal_tail(-1.959964) == pytest.approx(0.05, abs=1e-7)
    assert pvalues.f_tail(2.228139**2, 1, 10) == pytest.approx(0.05, abs=1e-7)
    assert pvalues.f_tail(1.959964**2, 1, 1e8) == pytest.approx(0.05, abs=1e-6)
    assert pvalues.chi_square_tail(21.02607, 12) == pytest.approx(0.05, abs=1e-7)
    assert pvalues.chi_square_tail(11.34487, 3) == pytest.approx(0.01, abs=1e-7)


@settings(database=None, deadline=None)
@given(st.floats(1e-3, 1e3))
def test_student_tail_with_one_degree_of_freedom_is_cauchy(t):
    assert pvalues.f_tail(t * t, 1, 1) == pytest.approx(
        1 - 2 * math.atan(t) / math.pi, rel=1e-9
    )


@pytest.mark.parametrize(
    ("counts", "z", "p"),
    [((460, 1277, 453, 1223), -0.5285, 0.597), ((9, 460, 20, 453), -2.1179, 0.034)],
)
def test_pooled_z_test(spark, counts, z, p):
    arms_df = create_small_dataframe(
        spark,
        [("A", *counts[:2]), ("B", *counts[2:])],
        "arm string, hits int, trials int",
    )
    result = build_scorecard(
        arms_df, "arm", {"rate": ProportionMetric("hits", "trials")}
    ).first()
    assert (result.statistic, result.p_value) == pytest.approx((z, p), abs=5e-4)
    assert result.significant == (p < 0.05) and result.degrees_of_freedom is None


def test_welch_test_and_undefined_cases(spark):
    units_df = create_small_dataframe(
        spark,
        [("A", 1.0), ("A", 3.0), ("B", 4.0), ("B", 6.0), ("C", 99.0)],
        "arm string, x double",
    )
    metrics = {
        "x": MeanMetric("x"),
        "constant": MeanMetric("0.1D"),
        "lone": MeanMetric("nullif(x, 1)"),
        "never": ProportionMetric("false"),
    }
    result = keyed(build_scorecard(units_df, "arm", metrics), "metric")
    t = -3 / math.sqrt(2)
    assert result["x"][-4:-1] == pytest.approx(
        (t, 2, 1 - abs(t) / math.sqrt(2 + t * t))
    )
    assert {result[name][-4:] for name in ("constant", "lone", "never")} == {
        (None,) * 4
    }


def test_levene_is_undefined_when_deviations_are_constant(spark):
    records = [
        ("flat", "A", 1000.1),
        ("flat", "A", 1000.3),
        ("flat", "B", 5.0),
        ("half", "A", 1.0),
        ("half", "A", 4.0),
    ]
    records += [
        ("ok", arm, x)
        for arm, values in {"A": (1.0, 2.0, 6.0), "B": (3.0,)}.items()
        for x in values
    ]
    result = keyed(
        levene_test(
            create_small_dataframe(spark, records, "g string, arm string, x double"),
            "x",
            "arm",
            ["g"],
        ),
        "g",
    )
    assert result["flat"].statistic is None
    assert result["half"][1:] == (2, 0, 2.5, None, None, None)
    f = 25 / 52
    assert result["ok"][-2:] == pytest.approx((f, 1 - math.sqrt(f / (2 + f))))


def test_mann_whitney_with_ties(spark, as_if_large):
    sample_a = np.array([3, 5, 5, 9, 12, 7])
    sample_b = np.array([1, 5, 2, 3, 3, 4, 8])
    records = [
        ("g", int(x), flag)
        for flag, values in ((True, sample_a), (False, sample_b))
        for x in values
    ]
    records += [
        ("one_sided", 1, True),
        ("all_equal", 1, True),
        ("all_equal", 1, False),
        ("g", None, True),
    ]
    result = keyed(
        mann_whitney_test(
            create_small_dataframe(spark, records, "g string, x int, f boolean"),
            "x",
            "f",
            ["g"],
        ),
        "g",
    )
    u = (np.sign(np.subtract.outer(sample_a, sample_b)) + 1).sum() / 2
    tie_counts = np.unique([*sample_a, *sample_b], return_counts=True)[1]
    stddev = math.sqrt(42 / 12 * (14 - (tie_counts**3 - tie_counts).sum() / (13 * 12)))
    assert result["g"][1:] == pytest.approx(
        (u, u / 21 - 1, math.erfc((abs(u - 21) - 0.5) / stddev / math.sqrt(2)))
    )
    assert result["one_sided"][1:] == (None, None, None)
    assert result["all_equal"][1:] == (0.5, 0.0, None)


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(2)
    data = pd.DataFrame(rng.integers(0, 6, (80, 3)), columns=list("abc")).mask(
        rng.random((80, 3)) < [0.2, 0.3, 0]
    )
    df = spark.createDataFrame(data.assign(id=range(80), flat=1.0)).replace(
        float("nan"), None
    )
    pairs = [("a", "b"), ("c", "a"), ("a", "flat")]
    spearman = keyed(
        compute_rank_correlations(df, "id", pairs), "feature_a", "feature_b"
    )
    for x, y in pairs[:2]:
        assert spearman[x, y][2:] == pytest.approx(
            (len(data[[x, y]].dropna()), data.corr("spearman")[x][y])
        )
    assert spearman["a", "flat"].rho is None
    pearson = compute_pearson_tests(df, "a", ["b"]).first()
    t_squared = pearson.r**2 * (pearson.pair_count - 2) / (1 - pearson.r**2)
    assert (pearson.r, pearson.p_value) == pytest.approx(
        (data.corr().a.b, pvalues.f_tail(t_squared, 1, pearson.pair_count - 2))
    )


def test_join_correlations_match_materialized_join(spark):
    rng = np.random.default_rng(3)
    left = pd.DataFrame(
        {"k": rng.choice(list("aaabcdef"), 40), "value": rng.integers(1, 9, 40) / 2}
    )
    right = pd.DataFrame(
        {
            "g": "x",
            "k": rng.choice(list("aabcdez"), 30),
            "value": rng.integers(0, 15, 30) + 1e9,
        }
    )
    constant_group = pd.DataFrame({"g": "flat", "k": list("abc"), "value": 0.1})
    input_dfs = spark.createDataFrame(left), spark.createDataFrame(
        pd.concat([right, constant_group])
    )
    result = keyed(compute_join_correlations(*input_dfs, "k", ["g"]), "g")
    joined = left.merge(right.assign(value=right.value - 1e9), on="k")
    expected = [
        joined[["value_x", "value_y"]].corr(method).iloc[0, 1]
        for method in ("pearson", "spearman")
    ]
    assert result["x"][1:] == pytest.approx(
        (joined.k.nunique(), len(joined), *expected)
    )
    assert result["flat"][-2:] == (None, None)
