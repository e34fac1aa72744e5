"""Test exact distinct counts of high-cardinality columns, computed in shards of bounded size."""

from martwright.operators import profiling
from martwright.operators.profiling import profile_columns
from tests.support import keyed


def test_high_cardinality_columns_are_sharded_and_counted_exactly(
    spark, monkeypatch, capsys
):
    df = spark.range(3000).selectExpr(
        "id",
        "id % 3 AS few",
        "CASE id % 4 WHEN 0 THEN ' ' WHEN 1 THEN NULL ELSE string(id div 8) END AS text",
        "CASE WHEN id < 2 THEN double('nan') WHEN id = 2 THEN -0D WHEN id = 3 THEN 0D WHEN id > 4 THEN id END AS real",
    )
    baseline = keyed(profile_columns(df), "column_name")
    monkeypatch.setattr(profiling, "DISTINCT_PER_TASK", 1000)
    sharded_df = profile_columns(df)
    sharded_df.explain()
    assert (
        "_share" in capsys.readouterr().out
        and keyed(sharded_df, "column_name") == baseline
    )
    assert [baseline[name].distinct_count for name in df.columns] == [
        3000,
        3,
        376,
        2997,
    ]
    assert (
        baseline["text"].null_count,
        baseline["text"].blank_count,
        baseline["real"].zero_rate,
    ) == (750, 750, 2 / 3000)
