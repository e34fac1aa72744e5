"""Test the quality rules against brute-force counts."""

from collections import defaultdict

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.jobs import repetition_quality
from martwright.llm.quality import (
    QualityRules,
    drop_low_quality,
    evaluate_quality,
    measure_repetition,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    generate_random_words,
    add_extra_columns,
    split_words,
)
from tests.support import keyed, read_source


def find_repeated_ngrams(words: list[str], length: int) -> list[list[int]]:
    starts_by_ngram = defaultdict(list)
    for start in range(len(words) - length + 1):
        starts_by_ngram[tuple(words[start : start + length])].append(start)
    return [starts for starts in starts_by_ngram.values() if len(starts) > 1]


def find_repeated_positions(words: list[str], length: int) -> set[int]:
    return {
        start + offset
        for starts in find_repeated_ngrams(words, length)
        for start in starts
        for offset in range(length)
    }


def compute_base_metrics(text: str | None, window: int = 8) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(find_repeated_positions(words, window)),
    }


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "é# ", "😀\n", "\n", "\r"]), max_size=30),
        min_size=1,
    )
)
def test_maximal_repeats_match_brute_force(fragments):
    texts = list(map("".join, fragments))
    metrics = pa.table(
        measure_repetition(pa.array(texts), QualityRules(window_words=3, min_repeat=2))
    ).to_pylist()
    for text, row in zip(texts, metrics):
        words = split_words(text)
        padded_words = ["<start>", *words, "<end>"]
        maximal_lengths = [
            length
            for length in range(2, len(words))
            for starts in find_repeated_ngrams(words, length)
            if all(
                len({padded_words[start + offset] for start in starts}) > 1
                for offset in (0, length + 1)
            )
        ]
        assert row | compute_base_metrics(text, 3) == row
        assert (row["n_maximal_repeats"], row["longest_repeat"]) == (
            len(maximal_lengths),
            max(maximal_lengths, default=0),
        )
        assert [
            i for span in row["repeat_spans"] for i in range(*span.values())
        ] == sorted(find_repeated_positions(words, 2))
        assert row["covered_chars"] == sum(
            len(words[i]) for i in find_repeated_positions(words, 2)
        )


def test_each_rule_rejects_just_beyond_its_threshold(spark):
    def make_words_with_repeat(repeat_length: int, total_length: int) -> list[str]:
        return [
            *generate_random_words(1, repeat_length),
            *generate_random_words(2, total_length - 2 * repeat_length),
            *generate_random_words(1, repeat_length),
        ]

    repeated_phrases = [
        word
        for i in range(10)
        for word in (*generate_random_words(3, 6), f"u{i}", f"v{i}")
    ]
    cases = [
        (generate_random_words(0, 20), None),
        (generate_random_words(0, 19), "too_few_words"),
        (make_words_with_repeat(15, 100), None),
        (make_words_with_repeat(15, 99), "repeated_windows"),
        (repeated_phrases, "covered_by_repeats"),
        (make_words_with_repeat(250, 5000), None),
        (make_words_with_repeat(251, 5000), "long_repeat"),
    ]
    rows_by_id = keyed(
        evaluate_quality(
            make_documents_df(spark, (" ".join(words) for words, _ in cases))
        ),
        "doc_id",
    )
    for doc_id, (_, reason) in enumerate(cases):
        fails_base_rule = reason in ("too_few_words", "repeated_windows")
        assert (rows_by_id[doc_id].reject_reason, rows_by_id[doc_id].kept) == (
            reason,
            reason is None,
        )
        assert rows_by_id[doc_id].base_failed == fails_base_rule


def test_handles_edge_cases_long_texts_duplicates_and_column_collisions(spark):
    valid_text = " ".join(generate_random_words(4, 200_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 100_000 + "b " + "a " * 100_000,
        valid_text,
        valid_text,
    ]
    docs = add_extra_columns(
        make_documents_df(spark, texts, [*range(len(texts) - 2), None, None]),
        "kept",
        "n_words",
        "row",
    )
    for row in evaluate_quality(docs).collect():
        assert row.asDict() | compute_base_metrics(
            row.text
        ) == row.asDict() and row.kept == (row.text == valid_text)
    filtered_df = drop_low_quality(docs)
    assert (
        filtered_df.columns == docs.columns
        and [tuple(row) for row in filtered_df.collect()]
        == [(None, valid_text, *["extra"] * 4)] * 2
    )
    assert (
        evaluate_quality(make_documents_df(spark, [])).count()
        == drop_low_quality(make_documents_df(spark, [])).count()
        == 0
    )


def test_job_computes_metrics_without_shuffle_and_keeps_high_quality_documents(
    spark, tables
):
    result_df = repetition_quality(spark, tables)
    rows_by_id = keyed(result_df, "doc_id")
    labels = read_source(tables, "labels")
    for doc in read_source(tables, "documents").itertuples():
        assert (
            rows_by_id[doc.doc_id].asDict() | compute_base_metrics(doc.text)
            == rows_by_id[doc.doc_id].asDict()
        )
    assert all(
        rows_by_id[doc_id].kept or rows_by_id[doc_id].base_failed
        for doc_id in labels[labels.quality == 1].doc_id
    )
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("ArrowEvalPython") == 1
    )
