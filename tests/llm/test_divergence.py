"""Test source divergence against a dense reference implementation that uses exact Python integers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from martwright.llm.divergence import (
    SmoothingConfig,
    top_overrepresented_terms,
    profile_sources,
    source_distances,
)
from martwright.llm.galloping import intersect_sorted
from martwright.llm.jobs import source_divergence
from martwright.specs import build_spec_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, add_extra_columns
from tests.support import assert_matches_sql, rows

SCHEMA = "lang string, source string, text string"


def brute_force_divergence(
    records: list[tuple], min_documents: int, top_k: int
) -> tuple[list[tuple], list[tuple]]:
    doc_freqs = defaultdict(Counter)
    counts = defaultdict(lambda: defaultdict(Counter))
    for lang, source, text in ([value or "" for value in record] for record in records):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        doc_freqs[lang].update(set(terms))
        counts[lang][source].update(terms)

    def compute_shares(term_counts: Counter, vocab: list[str]) -> dict[str, int]:
        return {
            term: 1
            + 10**9 * (term_counts[term] + 5) // sum(term_counts[t] + 5 for t in vocab)
            for term in vocab
        }

    def rank_by_value(group_key: tuple, values: dict[str, int]) -> list[tuple]:
        sorted_items = sorted(values, key=lambda item: (-values[item], item.encode()))
        return [
            (*group_key, item, values[item], rank)
            for rank, item in enumerate(sorted_items, 1)
        ]

    pairs, top_terms = [], []
    for lang, source_counts in counts.items():
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        overall_shares = compute_shares(sum(source_counts.values(), Counter()), vocab)
        source_shares = {
            source: compute_shares(term_counts, vocab)
            for source, term_counts in source_counts.items()
        }
        for source, shares in source_shares.items():
            distances = {
                other: sum(
                    abs(shares[term] - source_shares[other][term]) for term in vocab
                )
                for other in source_shares
            }
            pairs += rank_by_value(
                (lang, source),
                {other: value for other, value in distances.items() if other != source},
            )
            excess = {
                term: shares[term] - overall_shares[term]
                for term in vocab
                if source_counts[source][term]
            }
            top_terms += rank_by_value(
                (lang, source),
                {term: value for term, value in excess.items() if value > 0},
            )[:top_k]
    return sorted(pairs), sorted(top_terms)


@given(
    st.sets(st.integers(0, 400), max_size=300),
    st.sets(st.integers(0, 400), max_size=300),
    st.integers(0, 3000),
)
def test_intersect_sorted_matches_numpy(left, right, run_length):
    left = np.array(sorted(left), int)
    right = np.array(sorted(right | set(range(-run_length, run_length // 10))), int)
    left_indices, right_indices = intersect_sorted(left, right)
    assert (
        left[left_indices].tolist()
        == right[right_indices].tolist()
        == np.intersect1d(left, right).tolist()
    )


def test_distances_and_top_terms_with_edge_cases_and_small_blocks(spark, as_if_large):
    rng = random.Random(1)
    words = ["".join(rng.choices("abÉé漢😀Z", k=2)) for _ in range(60)]
    source_words = {
        "hot": words,
        "a": words[:25],
        "b": words[15:40],
        "ｚ": words[50:],
        "😀": words[50:],
        None: words[::7],
    }
    records = [
        (lang, source, "1_".join(rng.choices(source_words[source], k=12)))
        for lang in ("en", "", None)
        for source in [*source_words, "hot", "hot"] * 5
    ]
    records += [("en", source, " ".join(words)) for source in ("twin", "twin 2")] + [
        ("en", "long", "Word word " * 200_000)
    ]
    records += [
        *records[:9],
        *(("en", "odd", text) for text in EDGE_CASE_TEXTS),
        ("en", "mute", None),
        ("en", "", "ab"),
    ]
    records += [
        ("rare", "a", "once"),
        ("rare", "b", None),
        ("alone", "a", "x"),
        *[("en", "b", "word")] * 2,
    ]
    docs = add_extra_columns(
        spark.createDataFrame(records, SCHEMA), "term", "n", "value"
    )
    profiles = profile_sources(docs, SmoothingConfig(min_documents=3))
    expected_pairs, expected_terms = brute_force_divergence(records, 3, 4)
    distances = source_distances(profiles, block_terms=16).collect()
    assert (
        sorted(row[:5] for row in distances) == expected_pairs
        and ("rare", "a", "b", 0, 1) in expected_pairs
    )
    assert sorted(rows(top_overrepresented_terms(profiles, 4))) == expected_terms

    rows_by_pair = {row[:3]: row for row in distances}
    for (lang, source, other), row in rows_by_pair.items():
        assert row.own_value == rows_by_pair[lang, other, source].other_value
    empty_source = rows_by_pair["en", "mute", "a"]
    assert (
        empty_source.shared_value == empty_source.own_value == 0
        and empty_source.other_value > 0
        and empty_source.absent_value > 0
    )


def test_shares_stay_exact_beyond_64_bits(spark):
    count = 7 * 10**12 + 1
    total = 9 * 10**13 + 7
    n_terms = 10**8
    expected = 1 + 10**9 * (count + 5) // (total + 5 * n_terms)
    counts_df = spark.createDataFrame(
        [(count, total, n_terms)], "n long, total long, n_terms long"
    )
    assert (
        counts_df.select(SmoothingConfig().share("n", "total")).first()[0] == expected
    )
    assert SmoothingConfig().shares(np.array([count]), total, n_terms).tolist() == [
        expected
    ]


def test_empty_input_returns_no_rows(spark):
    profiles = profile_sources(spark.createDataFrame([], SCHEMA))
    assert (
        source_distances(profiles).collect()
        == top_overrepresented_terms(profiles).collect()
        == []
    )


def test_job_matches_sql_spec(spark, tables):
    assert_matches_sql(
        source_divergence(spark, tables), tables, build_spec_sql("source_divergence")
    )
