"""Test ranks, forward fills, quantiles and joins against pandas, with a hot key, null keys and many partitions."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from martwright.operators.cleaning import flag_iqr_outliers
from martwright.operators.joins import join_nullsafe, lookup_join
from martwright.operators.ordered import (
    forward_fill,
    add_row_numbers,
    add_running_totals,
)
from martwright.operators.quantiles import Distribution, approximate_quantiles
from martwright.operators.reshape import densify, create_small_dataframe
from tests.support import override_spark_conf, keyed, rows


@pytest.fixture(scope="module")
def records() -> pd.DataFrame:
    rng = np.random.default_rng(1)
    groups = rng.choice(
        np.array(["hot", "a", "b", None]), 600, p=[0.7, 0.2, 0.05, 0.05]
    )
    return pd.DataFrame(
        {"id": np.arange(600), "g": groups, "v": rng.integers(-20, 20, 600) / 2}
    )


@pytest.fixture
def frame(spark, records):
    return spark.createDataFrame(records, "id long, g string, v double")


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def test_row_numbers_and_running_totals(frame, records, any_size):
    expected = (
        records.sort_values(["v", "id"], ascending=[False, True])
        .groupby("g", dropna=False)
        .v
    )
    numbered = (
        add_row_numbers(frame, ["g"], [desc("v"), "id"], "n", "size")
        .toPandas()
        .sort_values("id")
    )
    assert list(numbered.n) == list(expected.cumcount().sort_index() + 1)
    assert list(numbered["size"]) == list(expected.transform("size").sort_index())
    totals = add_running_totals(frame, [], ["id"], ["v"]).toPandas().sort_values("id")
    assert list(totals.v_running) == list(records.v.cumsum())
    assert set(totals.v_total) == {records.v.sum()}


def test_row_numbering_splits_hot_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(20_000).selectExpr("id", "'hot' AS g")
    partition_sizes_df = (
        add_row_numbers(skewed_df, ["g"], ["id"], "n")
        .groupBy(spark_partition_id())
        .agg(F.count("n"))
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 4000


def test_quantiles_and_ranks(frame, records, any_size):
    distribution = Distribution(frame, "v", ["g"])
    quantiles = keyed(distribution.quantiles(a=0, b=0.33, c=0.5, d=1), "g")
    lower_medians = keyed(distribution.lower_median("m"), "g")
    for group, values in records.fillna({"g": ""}).groupby("g").v:
        assert quantiles[group or None][2:] == pytest.approx(
            values.quantile([0, 0.33, 0.5, 1]).tolist()
        )
        assert lower_medians[group or None].m == values.quantile(
            0.5, interpolation="lower"
        )
    ranked = distribution.locate(frame).toPandas().sort_values("id")
    assert list(ranked.below + (ranked.ties + 1) / 2) == list(
        records.groupby("g", dropna=False).v.rank()
    )


def test_approximate_quantiles_are_observed_values_within_rank_error(spark):
    squares_df = spark.range(1, 50_001, numPartitions=8).selectExpr(
        "double(id * id) AS v"
    )
    for probability, count, value in rows(
        approximate_quantiles(squares_df, "v", [], [0.01, 0.5, 0.99])
    ):
        assert count == 50_000 and (value**0.5).is_integer()
        assert abs(value**0.5 - probability * count) <= 0.001 * count + 1


def test_values_on_iqr_fences_are_not_outliers(spark):
    df = create_small_dataframe(
        spark, zip([-3, -2, 4, 5, 6, 7, 8, 14, 15, None]), "v int"
    )
    assert rows(flag_iqr_outliers(df, "v").where("is_outlier"), "v") == [(-3,), (15,)]
    assert rows(
        flag_iqr_outliers(df, "v", plausible=(0, 20)).where("is_outlier"), "v"
    ) == [(-3,)]


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
@given(
    st.lists(
        st.tuples(st.sampled_from("xy"), st.sampled_from([None, None, None, "p", "q"])),
        min_size=12,
        max_size=40,
    )
)
def test_forward_fill_crosses_blocks_but_not_groups(spark, input_rows):
    expected, last_non_null = [], {}
    for position, (group, value) in enumerate(input_rows, -5):
        last_non_null[group] = value or last_non_null.get(group)
        expected.append((position, group, last_non_null[group]))
    df = create_small_dataframe(
        spark,
        ((index, *row) for index, row in enumerate(input_rows, -5)),
        "at long, g string, v string",
    )
    assert sorted(rows(forward_fill(df, "v", ["g"], "at", block_rows=3))) == expected


@pytest.mark.parametrize("how", ["left", "inner"])
def test_shuffled_lookup_join_matches_nullsafe_join(spark, frame, as_if_large, how):
    lookup_df = create_small_dataframe(
        spark, [("hot", 1), ("a", 2), (None, 3), ("unused", 4)], "g string, code int"
    )
    assert rows(lookup_join(frame, lookup_df, ["g"], how)) == rows(
        join_nullsafe(frame, lookup_df, ["g"], how)
    )


def test_shuffled_lookup_join_evaluates_fact_table_once_and_splits_hot_key(
    spark, as_if_large
):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(batch.num_rows)
            yield batch

    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS g"
    )
    lookup_df = spark.range(60_000).groupBy(col("id").alias("g")).count()
    skew_join_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with override_spark_conf(spark, skew_join_conf):
        joined_df = lookup_join(
            facts_df.mapInArrow(count_rows, facts_df.schema), lookup_df, ["g"]
        )
        result = joined_df.select(
            "id", "g", "count", spark_partition_id().alias("task")
        ).toPandas()
    assert len(result) == rows_evaluated.value == 60_000
    assert result[result.g == 0].task.nunique() > 1


def test_densify_adds_missing_key_combinations(spark):
    sparse_df = create_small_dataframe(
        spark, [(1, "a", 5), (2, "b", 6)], "month int, g string, n int"
    )
    assert rows(densify(sparse_df, ["g"], "month")) == [
        (1, "a", 5),
        (1, "b", None),
        (2, "a", None),
        (2, "b", 6),
    ]
