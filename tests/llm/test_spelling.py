"""Test spelling variant grouping against a brute-force pairwise comparison of words. The misspellings are synthetic."""

import random
import re
from collections import Counter
from itertools import accumulate
from os.path import commonprefix

import pytest

from martwright.llm.jobs import spelling_variants
from martwright.llm.spelling import group_spelling_variants, word_occurrences
from martwright.llm.tries import shared_prefix_paths
from martwright.specs import build_spec_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, add_extra_columns
from tests.support import assert_matches_sql, keyed, rows


def is_one_edit_apart(left: str, right: str) -> bool:
    prefix_length = len(commonprefix([left, right]))
    return left != right and any(
        left[prefix_length + i :] == right[prefix_length + j :]
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def brute_force_corrections(
    texts: list[str | None], min_length: int = 7
) -> list[tuple]:
    token_counts = Counter(
        token
        for text in texts
        for token in re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode())
    )
    counts = {
        word: n
        for word, n in token_counts.items()
        if len(word) >= min_length and n >= 2
    }
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    )


def test_trie_nodes_map_one_to_one_to_shared_prefixes_across_blocks(spark):
    rng = random.Random(1)
    suffixes = ("".join(rng.choices("aé😀", k=rng.randint(1, 6))) for _ in range(300))
    spellings = sorted({"hot" * rng.randrange(2) + suffix for suffix in suffixes})
    words_by_id = dict(zip(accumulate(map(len, spellings), initial=0), spellings))
    paths_by_id = keyed(
        shared_prefix_paths(
            spark.createDataFrame(words_by_id.items(), "id long, spelling string"), 90
        ),
        "id",
    )
    prefix_counts = Counter(
        word[:depth] for word in spellings for depth in range(1, len(word) + 1)
    )
    node_prefixes = [
        (node, words_by_id[word_id][:depth])
        for word_id, row in paths_by_id.items()
        for depth, node in enumerate(row.nodes, 1)
    ]
    assert Counter(prefix for _, prefix in node_prefixes) == {
        prefix: count for prefix, count in prefix_counts.items() if count > 1
    }
    assert (
        len(set(node_prefixes))
        == len({node for node, _ in node_prefixes})
        == len({prefix for _, prefix in node_prefixes})
    )


def test_handles_transitive_corrections_ties_doubled_letters_and_edge_cases(spark):
    long_word = "".join(random.Random(2).choices("abc", k=50_000))
    counts = {
        "necessary": 20_000,
        "neccessary": 2000,
        "neccessarry": 200,
        "neccessarrry": 20,
        "xneccessarrry": 2,
    }
    counts |= {
        "ÉTÉRNAL": 20,
        "Éternal": 2,
        "ÉtÀrnal": 20,
        "almostten": 19,
        "almosttem": 2,
        "almosttenn": 1,
    }
    counts |= {
        "shorty": 90,
        "shortyy": 2,
        long_word: 20,
        long_word[:700] + long_word[701:]: 2,
        "a" * 3000: 20,
        "a" * 3001: 2,
    }
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{word}-1 " * n for word, n in counts.items()),
        "repeated",
        "repeated",
    ]
    docs = add_extra_columns(
        make_documents_df(spark, texts, [None] * len(texts)), "word", "n", "id"
    )
    actual = sorted(rows(group_spelling_variants(word_occurrences(docs))))
    assert actual == brute_force_corrections(texts)
    assert ("xneccessarrry", "neccessarrry", "necessary", 2, 1, 20) in actual
    assert ("Éternal", "ÉtÀrnal", "ÉtÀrnal", 2, 2, 20) in actual
    assert ("almosttem", None, "almosttem", 2, 1, None) in actual


def test_dense_vocabulary_matches_brute_force_across_blocks(spark, as_if_large):
    rng = random.Random(3)
    words = ["".join(rng.choices("abÿ", k=rng.randint(1, 7))) for _ in range(600)]
    texts = [f"{word} " * rng.choice([1, 2, 2, 3, 20, 30, 300]) for word in words]
    variants_df = group_spelling_variants(
        word_occurrences(make_documents_df(spark, texts), 1),
        min_length=1,
        block_characters=200,
    )
    assert sorted(rows(variants_df)) == brute_force_corrections(texts, 1)


def test_handles_empty_input_and_rejects_invalid_dominance(spark):
    occurrences = word_occurrences(make_documents_df(spark, []))
    assert group_spelling_variants(occurrences).collect() == []
    with pytest.raises(ValueError, match="more frequent"):
        group_spelling_variants(occurrences, dominance=1)


def test_job_matches_sql_spec(spark, tables):
    assert_matches_sql(
        spelling_variants(spark, tables), tables, build_spec_sql("spelling_variants")
    )
