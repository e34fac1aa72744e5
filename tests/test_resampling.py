"""Test sampling against a full sort, the bootstrap against naive resampling, and drift against hand-computed values."""

import math

import numpy as np
import pytest

from martwright.operators import bootstrap
from martwright.operators.bootstrap import bootstrap_difference
from martwright.operators.drift import compute_psi
from martwright.operators.reshape import create_small_dataframe
from martwright.operators.sampling import sample_per_group, uniform
from martwright.plans.experiments.jobs import ab_revenue_bootstrap
from martwright.plans.product.jobs import event_stratified_sample
from tests.support import keyed, read_source, rows, run_spec_sql, write_source


def test_large_sample_of_skewed_group_selects_smallest_draws_without_full_sort(
    spark, as_if_large
):
    kind_expr = "CASE WHEN id < 300 THEN 'rare' WHEN id >= 5300 THEN 'hot' END AS kind"
    df = spark.range(200_000).selectExpr("id", kind_expr)
    duplicated_df = df.union(df.where("id % 3 = 0")).repartition(7)
    sample_df = sample_per_group(duplicated_df, ["kind"], "id", 5000, 1, "size")
    draws = (
        df.withColumn("draw", uniform("id", 1))
        .toPandas()
        .fillna("null")
        .sort_values("draw")
    )
    result = sample_df.toPandas().fillna("null").sort_values("draw_no")
    for kind, group in draws.groupby("kind"):
        group_sample = result[result.kind == kind]
        assert group_sample.id.tolist() == group.id[:5000].tolist() and set(
            group_sample["size"]
        ) == {len(group)}
        assert group_sample.draw_no.tolist() == list(
            range(1, min(len(group), 5000) + 1)
        )
    plan = sample_df._jdf.queryExecution().optimizedPlan().toString()
    window_specs = [
        line.partition("windowspecdefinition")[2]
        for line in plan.splitlines()
        if "row_number" in line
    ]
    assert window_specs and all("_band" in spec for spec in window_specs)


def test_different_seeds_give_independent_uniform_ungrouped_samples(spark):
    samples = (
        sample_per_group(spark.range(20_000), [], "id", 4000, seed) for seed in (1, 2)
    )
    first_ids, second_ids = ({row.id for row in sample.collect()} for sample in samples)
    assert len(first_ids) == len(second_ids) == 4000 and len(
        first_ids & second_ids
    ) == pytest.approx(800, abs=100)
    assert np.bincount(np.array(list(first_ids)) // 2000) == pytest.approx(
        [400] * 10, abs=70
    )


def test_stratified_sample_returns_unique_unmodified_events(spark, rough_tables):
    events = (
        read_source(rough_tables, "app_events")
        .drop_duplicates("event_id")
        .set_index("event_id")
    )
    sample = (
        event_stratified_sample(spark, rough_tables, size=1200)
        .toPandas()
        .set_index("event_id")
    )
    type_counts = events.event_type.value_counts()
    columns = ["event_type", "user_id", "event_at"]
    assert (
        sample.index.is_unique
        and sample.event_type.value_counts().to_dict()
        == type_counts.clip(upper=1200).to_dict()
    )
    assert (
        sample[columns]
        .astype(str)
        .equals(events.loc[sample.index, columns].astype(str))
    )
    assert (
        sample.type_events == sample.event_type.map(type_counts)
    ).all() and type_counts.min() < 1200 < type_counts.max()


def test_revenue_confidence_interval_matches_naive_bootstrap(spark, large_tables):
    units = run_spec_sql(large_tables, "ab_unit_table")
    rng = np.random.default_rng(0)
    for metric, row in keyed(
        ab_revenue_bootstrap(spark, large_tables), "metric"
    ).items():
        eligible_units = units if metric == "arpu" else units[units.revenue > 0]
        a, b = (
            eligible_units.revenue[eligible_units.arm == arm].to_numpy() for arm in "AB"
        )
        standard_error = math.sqrt(a.var() / len(a) + b.var() / len(b))
        differences = [
            rng.choice(b, len(b)).mean() - rng.choice(a, len(a)).mean()
            for _ in range(5000)
        ]
        assert row.standard_error == pytest.approx(standard_error, rel=0.06)
        assert row[-2:] == pytest.approx(
            np.quantile(differences, [0.025, 0.975]), abs=0.25 * standard_error
        )


def test_resamples_depend_on_seed_but_not_row_order(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(bootstrap, "VALUES_PER_BLOCK", 300)
    users_df = spark.range(4000).selectExpr(
        "if(id % 2 = 0, 'A', 'B') AS arm", "if(id % 3 = 0, 0, sin(id div 2)) AS x"
    )
    baseline, shuffled, reseeded = (
        bootstrap_difference(df, "x", "arm", resamples=500, seed=seed).first()
        for df, seed in ((users_df, 1), (users_df.repartition(5), 1), (users_df, 2))
    )
    assert (
        baseline == pytest.approx(shuffled) and baseline.lower_95 != reseeded.lower_95
    )
    assert baseline.standard_error == pytest.approx(math.sqrt(2 / 3 / 2000), rel=0.1)


def test_arppu_reports_only_counts_when_an_arm_has_no_payers(spark, tmp_path):
    write_source(
        tmp_path,
        "members",
        [{"user_id": user_id, "arm": arm} for user_id, arm in enumerate("AABB")],
    )
    payment = {
        "user_id": 3,
        "feed": "payment",
        "payment_status": "success",
        "amount": 8.0,
    }
    result = keyed(
        ab_revenue_bootstrap(spark, write_source(tmp_path, "trial_records", [payment])),
        "metric",
    )
    assert result["arppu"][1:] == (0, 1, *[None] * 7)
    # B is larger in two of the four pairs and tied in the rest, which is not significant after continuity correction.
    assert result["arpu"][1:6] == (2, 2, 4.0, 3.0, 0.5) and result["arpu"][-2:] == (
        0.0,
        8.0,
    )
    assert result["arpu"].p_value == pytest.approx(math.erfc(0.5 / math.sqrt(2)))


def test_psi_handles_duplicate_bin_edges_and_missing_values(spark):
    baseline_df = create_small_dataframe(
        spark, zip([0.0, 0.0, 0.0, 0.0, 0.0, 1.0, 2.0, 3.0, None, math.nan]), "x double"
    )
    result_df = compute_psi(
        baseline_df,
        create_small_dataframe(spark, zip([-5.0, 1.0, 1.5, math.inf]), "x double"),
        ["x"],
        bins=4,
    )
    assert rows(result_df, "bin_no", "upper_edge", "baseline_count", "new_count") == [
        (0, None, 2, 0),
        (1, 0.0, 5, 1),
        (2, 0.0, 0, 0),
        (3, 1.0, 1, 1),
        (4, None, 2, 2),
    ]
    expected_psi = sum(
        (q - p) * math.log(q / p)
        for p, q in ((0.2, 0.0001), (0.5, 0.25), (0.1, 0.25), (0.2, 0.5))
    )
    assert (
        rows(result_df, "psi", "is_drifted")
        == [(pytest.approx(expected_psi), True)] * 5
    )
    assert set(
        rows(compute_psi(baseline_df, baseline_df, ["x"]), "psi", "is_drifted")
    ) == {(0.0, False)}
    assert set(
        rows(compute_psi(baseline_df, baseline_df.limit(0), ["x"]), "new_share", "psi")
    ) == {(None, None)}
