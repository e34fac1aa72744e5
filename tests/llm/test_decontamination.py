"""Test block-max WAND against brute-force scoring, and decontamination on texts with injected synthetic items."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from martwright.llm.bm25 import Bm25Index
from martwright.llm.decontamination import (
    drop_contaminated,
    match_items,
    report_contamination,
    route_texts,
    split_items,
)
from martwright.llm.item_index import ContaminationRule, build_shards
from martwright.llm.jobs import benchmark_contamination
from martwright.llm.ragged import Ragged
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    generate_random_words,
    add_extra_columns,
)
from tests.support import keyed, read_source, rows

QUESTION = "Which river flows through the old Straße quarter of Veldane before it reaches the salt marshes?"
ANSWER = "The Orrin, a tributary of the Hask"


def make_items_df(spark, *items: tuple):
    return spark.createDataFrame(items, "item_id long, question string, answer string")


def compute_normalized_bm25(
    query: set[int], entry: list[int], entries: list[list[int]]
) -> float:
    def score_term(term: int) -> float:
        doc_freq = sum(term in other for other in entries)
        term_freq = entry.count(term)
        length_norm = 1.2 * (
            0.25 + 0.75 * len(entry) * len(entries) / sum(map(len, entries))
        )
        return (
            math.log(1 + (len(entries) - doc_freq + 0.5) / (doc_freq + 0.5))
            * term_freq
            * 2.2
            / (term_freq + length_norm)
        )

    return sum(map(score_term, query & set(entry))) / sum(map(score_term, set(entry)))


@pytest.mark.parametrize(
    ("block_postings", "threshold"), [(1, 0.31), (3, 0.62), (16, 0.15), (4, 1.0)]
)
def test_block_max_wand_returns_all_entries_above_threshold(block_postings, threshold):
    rng = random.Random(block_postings)

    def sample_terms(max_terms: int) -> list[int]:
        return [
            int(rng.paretovariate(0.4)) % 90 for _ in range(rng.randint(1, max_terms))
        ]

    entries = [sample_terms(14) for _ in range(70)]
    queries = [sample_terms(40) for _ in range(40)]
    entry_terms = Ragged.of_lengths(np.concatenate(entries), list(map(len, entries)))
    index = Bm25Index.of(entry_terms, block_postings=block_postings)
    query_terms = Ragged.of_lengths(
        index.term_numbers(np.concatenate(queries)), list(map(len, queries))
    )
    known_terms = query_terms.where(query_terms.values >= 0)
    actual = {
        (query, entry): score
        for query, entry, score in index.search(
            known_terms.owners(), known_terms.values, threshold
        )
    }
    scores = {
        (query, entry): compute_normalized_bm25(
            set(queries[query]), entries[entry], entries
        )
        for query in range(len(queries))
        for entry in range(len(entries))
    }
    assert actual and actual == pytest.approx(
        {key: s for key, s in scores.items() if s >= threshold - 1e-9}, abs=1e-5
    )


@pytest.mark.parametrize("term_words", [1, 2])
def test_matches_item_at_any_offset(spark, term_words):
    filler = generate_random_words(1, 260)
    texts = [
        " ".join([*filler[:offset], QUESTION, ANSWER, *filler[offset:]])
        for offset in range(len(filler) + 1)
    ]
    items = make_items_df(spark, (5, QUESTION, ANSWER))
    matches = match_items(
        make_documents_df(spark, texts), items, ContaminationRule(term_words=term_words)
    )
    assert sorted(rows(matches)) == [
        (doc_id, 5, 1.0, 1.0, 1.0, True) for doc_id in range(len(texts))
    ]
    assert get_physical_plan(matches).count("ArrowEvalPython") == 1


def test_contamination_requires_both_question_and_answer_overlap(spark):
    essay = generate_random_words(2, 500)
    cases = [
        (f"Q: {QUESTION.upper()}\n(a) none (b) {ANSWER.lower()}!", 1),
        (f"{QUESTION.replace('old', 'ancient')} {ANSWER}", 1),
        (" ".join([*generate_random_words(3, 200_000), *essay]), 2),
        (f"{QUESTION} Nobody knows.", None),
        (ANSWER, None),
        (" ".join(sorted(f"{QUESTION} {ANSWER}".split())), None),
        (" ".join(essay[:100]), None),
        ("it is so, of the", None),
        ("it is so, of course", 3),
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]
    items = [
        *[(1, QUESTION, ANSWER)] * 2,
        (2, " ".join(essay), None),
        (3, "of course", ""),
        (None,) * 3,
    ]
    docs = add_extra_columns(
        make_documents_df(spark, (text for text, _ in cases)),
        "item_id",
        "score",
        "found",
    )
    report = keyed(report_contamination(docs, make_items_df(spark, *items)), "doc_id")
    for doc_id, (_, item_id) in enumerate(cases):
        assert (report[doc_id].contaminated, report[doc_id].n_leaked) == (
            item_id is not None,
            item_id is not None,
        )
        assert item_id is None or report[doc_id].item_id == item_id
    assert (
        report[3].n_retrieved,
        report[3].question_overlap,
        report[3].answer_overlap,
    ) == (1, 1.0, 0.0)
    sharded_matches = match_items(
        docs, make_items_df(spark, *items), shard_bytes=1000
    ).where("leaked")
    assert rows(sharded_matches, "doc_id", "item_id") == [
        (0, 1),
        (1, 1),
        (2, 2),
        (8, 3),
    ]
    assert get_physical_plan(sharded_matches).count("ArrowEvalPython") == 1


def test_matches_and_scores_are_independent_of_shard_size(spark):
    preamble = " ".join(generate_random_words(40, 25))
    questions = [
        f"{preamble} {' '.join(generate_random_words(seed, 4 + seed, 60))}"
        for seed in range(24)
    ]
    items = make_items_df(
        spark,
        *((item_id, question, None) for item_id, question in enumerate(questions)),
    )
    docs = make_documents_df(
        spark,
        [preamble, *(question[: len(question) * 9 // 10] for question in questions)],
    )
    single_shard_matches = sorted(rows(match_items(docs, items)))
    assert (
        len(single_shard_matches) > 12
        and sorted(rows(match_items(docs, items, shard_bytes=800)))
        == single_shard_matches
    )
    assert match_items(
        docs, make_items_df(spark, (1, "too short", None)), shard_bytes=8
    ).isEmpty()


def test_report_handles_short_and_unspaced_items_ties_and_duplicate_ids(spark):
    items = [
        (8, "Who wrote Middlemarch?", "Eliot"),
        (7, "who wrote middlemarch", "ELIOT"),
        (3, "Zugzwang", None),
    ]
    items += [(4, "法国的首都是哪里？", "巴黎"), (5, "ใครเขียนเรื่องนี้", None)]
    cases = [
        (None, "Quiz: Who wrote Middlemarch? Eliot.", (True, 2, 7)),
        (None, "Eliot, who wrote Middlemarch, was born in 1819.", (False, 0, 7)),
        (1, " ".join([*generate_random_words(1, 128), "zugzwang"]), (True, 1, 3)),
        (1, "zug zwang", (False, 0, None)),
        (2, "老师问法国的首都是哪里？巴黎是正确答案。", (True, 1, 4)),
        (3, "我去年去过巴黎。", (False, 0, None)),
        (4, "ถามว่าใครเขียนเรื่องนี้ครับ", (True, 1, 5)),
    ]
    ids, texts, expected = zip(*cases)
    report = report_contamination(
        make_documents_df(spark, texts, ids), make_items_df(spark, *items)
    )
    assert Counter(
        rows(report, "doc_id", "contaminated", "n_leaked", "item_id")
    ) == Counter((doc_id, *outcome) for doc_id, outcome in zip(ids, expected))


@pytest.mark.parametrize("memory_bytes", [1 << 20, 0])
def test_in_memory_and_routed_indexes_match_brute_force(
    spark, as_if_large, memory_bytes
):
    def get_bigrams(
        words: list[str], start: int = 0, end: int | None = None
    ) -> list[tuple]:
        return list(zip(words, words[1:]))[start:end]

    rng = random.Random(5)
    rule = ContaminationRule(stride_words=8, min_overlap=0, exact_words=0)
    items = [generate_random_words(seed, 1 + seed % 19, 25) for seed in range(30)]
    texts = [
        [
            *generate_random_words(100 + seed, rng.randrange(30), 25),
            *rng.choice(items)[seed % 3 :],
        ]
        for seed in range(40)
    ]
    chunk_bounds = {
        item_id: np.linspace(0, len(item), -(-len(item) // 8) + 1, dtype=int)
        for item_id, item in enumerate(items)
    }
    chunks = [
        (item_id, items[item_id][a:b])
        for item_id, bounds in chunk_bounds.items()
        for a, b in zip(bounds, bounds[1:])
    ]
    entries = [get_bigrams(chunk) or chunk for _, chunk in chunks]
    expected_scores = {}
    for doc_id, words in enumerate(texts):
        for start in range(0, max(len(words) - 8, 1), 8):
            passage = {
                *get_bigrams(words, start, start + 16),
                *words[start : start + 16],
            }
            for (item_id, _), entry in zip(chunks, entries):
                if (
                    score := compute_normalized_bm25(passage, entry, entries)
                ) >= rule.min_score:
                    expected_scores.setdefault((doc_id, item_id), []).append(
                        pytest.approx(score, abs=1e-5)
                    )

    docs = add_extra_columns(
        make_documents_df(spark, [*map(" ".join, texts), None]), "_matches", "digest"
    )
    items_df = make_items_df(
        spark, *((item_id, " ".join(item), None) for item_id, item in enumerate(items))
    )
    matches = keyed(
        match_items(docs, items_df, rule, shard_bytes=400, memory_bytes=memory_bytes),
        "doc_id",
        "item_id",
    )
    assert set(matches) == set(expected_scores) and all(
        row.score in expected_scores[key] for key, row in matches.items()
    )


def test_routes_texts_only_to_shards_with_matching_terms(spark):
    questions = [
        " ".join(["what is", *generate_random_words(seed, 20)]) for seed in range(40)
    ]
    items = make_items_df(
        spark,
        *((item_id, question, None) for item_id, question in enumerate(questions)),
    )
    texts = make_documents_df(spark, [*questions[:10], "what is new"]).selectExpr(
        "binary(string(doc_id)) AS digest", "text"
    )
    shards = build_shards(items, ContaminationRule(), 600)
    routes = rows(route_texts(texts, shards, ContaminationRule()).distinct(), "digest")
    assert shards.count() > 5 and routes == [
        (str(doc_id).encode(),) for doc_id in range(10)
    ]


def test_drop_contaminated_filters_by_text_not_doc_id(spark, as_if_large):
    leaked_text = f"{QUESTION} {ANSWER}"
    items = make_items_df(spark, (None, QUESTION, ANSWER))
    docs = add_extra_columns(
        make_documents_df(
            spark,
            [leaked_text, "clean", leaked_text, None, "clean"],
            [1, 1, None, None, 1],
        ),
        "_listed",
    )
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns and rows(
        clean_docs, "doc_id", "text"
    ) == [(1, "clean"), (1, "clean"), (None, None)]
    assert drop_contaminated(docs, make_items_df(spark)).count() == 5
    assert (
        drop_contaminated(docs.limit(0), items).count()
        == report_contamination(docs.limit(0), items).count()
        == 0
    )


def test_splits_items_at_question_mark_or_into_prompt_and_completion(spark):
    texts = ["Who? Why so? Because!", "a b c\nd e f?", None]
    split_df = split_items(make_documents_df(spark, texts).toDF("item_id", "text"))
    assert rows(split_df) == [
        (0, "Who? Why so?", " Because!"),
        (1, "a b c d", "e f?"),
        (2, "", ""),
    ]


def test_flags_exactly_the_documents_containing_benchmark_items(spark, tables):
    items = [text.casefold() for text in read_source(tables, "benchmark").text]
    docs = read_source(tables, "documents")
    expected = {
        doc.doc_id: any(item in doc.text.casefold() for item in items)
        for doc in docs.itertuples()
    }
    assert (
        dict(rows(benchmark_contamination(spark, tables), "doc_id", "contaminated"))
        == expected
    )
    assert any(expected.values())
