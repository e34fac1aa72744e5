"""Test near-duplicate grouping against a brute-force pairwise comparison of shingle sets."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from martwright.llm import crowds, pigeonholes
from martwright.llm.components import connected_components
from martwright.llm.jobs import near_duplicate_groups
from martwright.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    build_inverted_lists,
    generate_candidate_pairs,
)
from martwright.llm.shingles import SimilarityRule, shingle_sets
from martwright.runtime import materialize
from martwright.specs import build_spec_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_words,
    add_extra_columns,
    split_words,
)
from tests.support import assert_matches_sql, rows


def brute_force_near_duplicates(
    texts: list[str | None], shingle_size: int = 5
) -> list[tuple]:
    tokenized = [split_words((text or "").encode().lower().decode()) for text in texts]
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    roots = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        n_shared = len(shingles[left] & shingles[right])
        if n_shared and 5 * n_shared >= 4 * (
            len(shingles[left]) + len(shingles[right]) - n_shared
        ):
            low, high = sorted((roots[left], roots[right]))
            roots = [low if root == high else root for root in roots]
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


def replace_random_words(words: list[str], n_edits: int, seed: int) -> list[str]:
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    return [
        f"edit{seed}_{i}" if i in positions else word for i, word in enumerate(words)
    ]


def test_threshold_boundary_transitive_matches_duplicates_and_edge_cases(spark):
    base = generate_random_words(1, 104)
    chain = generate_random_words(2, 400)
    long_words = generate_random_words(3, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\n words",
        "two words É",
        "two words é",
    ]
    texts += [
        " ".join(words)
        for words in (
            base[:84],
            base,
            generate_random_words(4, 83),
            generate_random_words(4, 104),
            long_words,
            replace_random_words(long_words, 900, 1),
        )
    ]
    texts += [
        " ".join(chain[start : start + 100]) for start in (300, *range(0, 300, 10))
    ]
    actual = sorted(rows(group_near_duplicates(make_documents_df(spark, texts))))
    assert actual == brute_force_near_duplicates(texts)
    assert [row[2] for row in actual[18:24]] == [18, 18, 20, 21, 22, 22] and {
        row[2] for row in actual[24:]
    } == {24}


def test_hot_buckets_preserve_all_matches(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(crowds, "BLOCK_SHINGLES", 4000)
    base = generate_random_words(5, 150)
    passage = generate_random_words(6, 60)
    rng = random.Random(7)
    copies = [
        replace_random_words(base, rng.randrange(1, 9), seed) for seed in range(200)
    ]
    templated = [
        [*passage, *generate_random_words(100 + seed, rng.randrange(3, 40))]
        for seed in range(120)
    ]
    # Each variant differs from its base text in a few of the same twelve positions, so no value is rare.
    edit_positions = [rng.sample(range(5, 125, 10), 5) for _ in range(120)]
    variants = [
        [
            f"alt{i}" if i in positions else word
            for i, word in enumerate(generate_random_words(8, 130))
        ]
        for positions in edit_positions
    ]
    texts = [
        " ".join(words)
        for words in rng.sample([*copies, *templated, *variants, *copies[:20]], 460)
    ]
    assert sorted(
        rows(group_near_duplicates(make_documents_df(spark, texts)))
    ) == brute_force_near_duplicates(texts)


def generate_slot_choices(
    n_pages: int, n_slots: int, seed: int, change_counts: range
) -> np.ndarray:
    """Pick one of four words for each slot of each page. Every tenth page copies the previous one with some slots changed."""
    rng = np.random.default_rng(seed)
    choices = rng.integers(4, size=(n_pages, n_slots))
    for page in range(1, n_pages, 10):
        is_changed = rng.permutation(n_slots) < rng.choice(change_counts)
        choices[page] = (
            choices[page - 1] + is_changed * rng.integers(1, 4, n_slots)
        ) % 4
    return choices


def fill_template(template: list[str], choices: np.ndarray) -> list[str]:
    return [
        f"slot{i}_{choices[i // 10]}" if i % 10 == 5 else word
        for i, word in enumerate(template)
    ]


def test_split_buckets_preserve_matches_with_substitutions_insertions_and_deletions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(crowds, "BLOCK_SHINGLES", 250)
    monkeypatch.setattr(pigeonholes, "CONGESTED_BLOCKS", 4)
    template = generate_random_words(13, 100)
    rng = random.Random(14)
    pages = [
        fill_template(template, choices)
        for choices in generate_slot_choices(500, 10, 15, range(1, 4))
    ]
    pages += [
        replace_random_words(page, 1, seed) for seed, page in enumerate(pages[:30])
    ]
    pages += [page[rng.randrange(1, 22) :] for page in pages[30:60]] + [
        [*page, "more"] for page in pages[60:70]
    ]
    texts = [" ".join(page) for page in pages]
    cell_counts = []

    def spy_split_congested(*args):
        postings = pigeonholes.split_congested(*args)
        cell_counts.append(postings.select("cell").distinct().count())
        return postings

    monkeypatch.setattr(crowds, "split_congested", spy_split_congested)
    assert sorted(
        rows(group_near_duplicates(make_documents_df(spark, texts)))
    ) == brute_force_near_duplicates(texts)
    assert cell_counts[0] > 100


def test_fraction_of_pairs_compared_decreases_as_templated_bucket_grows(spark):
    template = generate_random_words(16, 300)
    rule = SimilarityRule(shingle_words=4)
    pair_fractions = []
    for n_pages in (100, 2000):
        choices = generate_slot_choices(n_pages, 30, 17, range(7, 10))
        shingles_df = materialize(
            shingle_sets(
                make_documents_df(
                    spark, [" ".join(fill_template(template, row)) for row in choices]
                ),
                4,
            )
        )
        postings = shingles_df.selectExpr(
            "*",
            "1L AS value",
            "0L AS main",
            "doc_id AS component_id",
            "999L AS reach",
            "true AS is_stray",
        )
        cooccurrences = np.zeros((n_pages, n_pages), int)
        for _, members in (
            pigeonholes.split_congested(postings, shingles_df, rule, 3000)
            .toPandas()
            .groupby("value")
        ):
            cooccurrences[np.ix_(members.doc_id, members.doc_id)] += 1
        # Changing eight slots leaves 265 of 329 shingles shared (above the threshold); nine leaves 261 of 333 (below it).
        is_match = ((choices[:, None] != choices).sum(axis=2) <= 8) & ~np.eye(
            n_pages, dtype=bool
        )
        assert is_match.any() and cooccurrences[is_match].all()
        pair_fractions.append(cooccurrences.mean())
    assert pair_fractions[0] == 1 and pair_fractions[1] < 0.15


def test_candidate_pairs_are_linear_in_group_size_and_ignore_boilerplate(spark):
    base = generate_random_words(9, 200)
    boilerplate = generate_random_words(10, 30)
    texts = [replace_random_words(base, 1, seed) for seed in range(1000)] + [
        [*boilerplate, *generate_random_words(seed, 200)] for seed in range(20, 1020)
    ]
    sketches = shingle_sets(make_documents_df(spark, map(" ".join, texts)), 5, 64)
    pairs = rows(
        generate_candidate_pairs(
            build_inverted_lists(sketches, lit(SimilarityRule().least_agreement))
        )
    )
    assert 999 <= len(pairs) < 3000 and max(map(max, pairs)) < 1000


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    base_words = generate_random_words(11, 80)
    other_text = " ".join(generate_random_words(12, 80))
    texts = [
        " ".join(replace_random_words(base_words, 1, 1)),
        " ".join(base_words),
        " ".join(base_words),
        other_text,
        other_text,
        other_text,
        None,
        "",
    ]
    docs = add_extra_columns(
        make_documents_df(spark, texts, [9, -4, -4, 2**62, None, None, 5, 6]),
        "kept",
        "hashes",
        "_hash",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [-4, 2**62, None, None, 5, 6]
    )
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100, 164), 64)
    edges = [
        *zip(path, path[1:]),
        *((50, leaf) for leaf in range(3, 40)),
        (70, 70),
        (71, None),
    ]
    expected = [(node, 3) for node in (*range(4, 40), 50)] + [
        (node, 100) for node in range(101, 164)
    ]
    assert (
        sorted(
            rows(connected_components(spark.createDataFrame(edges, "a long, b long")))
        )
        == expected
    )


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityRule(threshold=0)


def test_job_matches_sql_spec(spark, tables):
    assert_matches_sql(
        near_duplicate_groups(spark, tables),
        tables,
        build_spec_sql("near_duplicate_groups"),
    )
