"""Test the corpus pipeline on synthetic documents. The credential and the benchmark item are fake."""

import pytest
from pyspark.sql.functions import length, lit

from corpus_pipeline import STAGES, run
from martwright.llm.bpe import decode
from martwright.llm.inputs import load_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_words,
    add_extra_columns,
)
from tests.support import rows

BENCHMARK_ITEM = " ".join(generate_random_words(0, 30))


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    make_documents_df(spark, [BENCHMARK_ITEM]).toDF("item_id", "text").write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, source):
    clean_text, contaminated_prefix, secret_prefix = (
        " ".join(generate_random_words(seed, 120)) for seed in (1, 2, 3)
    )
    texts = [
        clean_text,
        "too short",
        "buy now " * 50,
        clean_text.upper(),
        f"{clean_text} more",
        f"{contaminated_prefix} {BENCHMARK_ITEM}",
        None,
    ]
    docs = make_documents_df(spark, [*texts, f"{secret_prefix} password=made-up-1"])
    docs.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{source}/documents.parquet"
    )
    decoded_df = decode(run(spark, source), load_vocabulary())
    redacted_text = f"{secret_prefix} password=[REDACTED]"
    assert rows(decoded_df, "doc_id", "decoded_text", "n_chars", "round_trip_ok") == [
        (0, clean_text, len(clean_text), True),
        (7, redacted_text, len(redacted_text), True),
    ]


@pytest.mark.parametrize(("position", "expected"), list(enumerate([3, 9, 10, 10, 10])))
def test_each_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, source, position, expected
):
    long_text = " ".join(generate_random_words(4, 100_000))
    docs = make_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, long_text, long_text, long_text],
        [*range(len(EDGE_CASE_TEXTS)), 50, 50, None],
    )
    docs = docs.withColumns(
        {"lang": lit(None).cast("string"), "n_chars": lit(None).cast("long")}
    )
    docs = add_extra_columns(
        docs,
        "kept",
        "row",
        "component_id",
        "leaked",
        "secrets",
        "_original",
        "_hash",
        "n_tokens",
    )
    _, stage = STAGES[position]
    result_df = stage(spark, docs, source)
    assert (
        len(result_df.toArrow()) == expected
        and len(stage(spark, docs.limit(0), source).toArrow()) == 0
    )
    assert position == len(STAGES) - 1 or result_df.dtypes == docs.dtypes
