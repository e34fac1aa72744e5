"""Test the hidden Markov model against state path enumeration and naive counts, and check held-out likelihood."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import markov, word_counts
from martwright.llm.jobs import language_model_scores
from martwright.llm.markov import TrainingConfig, score_texts, train_markov_model
from martwright.llm.ragged import Ragged
from martwright.llm.tallies import combined
from martwright.llm.trellis import (
    END_SYMBOL,
    HmmParameters,
    expected_counts,
    log10_chances,
)
from martwright.operators.passes import ConvergenceWarning
from martwright.specs import build_spec_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_words,
    add_extra_columns,
    split_words,
)
from tests.support import assert_matches_sql, assert_same_rows, rows


def make_random_chain(n_states: int, n_symbols: int) -> HmmParameters:
    """Return random HMM parameters with the given number of states and symbols, plus an end state and end symbol."""
    sample_dirichlet = np.random.default_rng(1).dirichlet
    emissions = np.pad(sample_dirichlet(np.ones(n_symbols), n_states), (1, 0))
    emissions[END_SYMBOL, END_SYMBOL] = 1
    return HmmParameters(
        sample_dirichlet(np.ones(n_states + 1), n_states + 1), emissions
    )


def tokens(text: str | None) -> list[str]:
    return [*split_words((text or "").encode().lower().decode()), ""]


@pytest.mark.parametrize("lanes", [1, 2, 5, 7, 24, 100, None])
def test_forward_backward_matches_path_enumeration_for_any_lane_count(lanes):
    hmm = make_random_chain(3, 4)
    words = [[3], [1, 2, 4, 4, 3, 1, 2], [2, 2], [], [4, 1, 3, 3, 2, 1], [3, 4]]
    sequences = [[*text, END_SYMBOL] for text in words]
    likelihoods = []
    expected = HmmParameters(*map(np.zeros_like, hmm))
    for symbols in sequences:
        paths = [
            (END_SYMBOL, *states, END_SYMBOL)
            for states in product((1, 2, 3), repeat=len(symbols) - 1)
        ]
        path_indices = [
            HmmParameters((path[:-1], path[1:]), (path[1:], symbols)) for path in paths
        ]
        path_probs = [
            math.prod(matrix[idx].prod() for matrix, idx in zip(hmm, indices))
            for indices in path_indices
        ]
        likelihoods.append(sum(path_probs))
        for indices, prob in zip(path_indices, path_probs):
            for matrix, idx in zip(expected, indices):
                np.add.at(matrix, idx, prob / likelihoods[-1])
    batch = Ragged.of_lengths(np.concatenate(sequences), list(map(len, sequences)))
    log_likelihoods = np.add.reduceat(
        log10_chances(hmm, batch.values, lanes), batch.bounds[:-1]
    )
    assert log_likelihoods == pytest.approx(np.log10(likelihoods))
    total, counts = expected_counts(hmm, batch.values, lanes)
    assert total == pytest.approx(np.log10(likelihoods).sum())
    assert all(map(np.allclose, counts, expected))


def test_float32_counts_match_float64_on_long_sequence():
    hmm = make_random_chain(8, 5000)
    symbols = np.append(np.random.default_rng(2).integers(1, 5001, 300_000), END_SYMBOL)
    (total_f32, counts_f32), (total_f64, counts_f64) = (
        expected_counts(HmmParameters(*map(dtype, hmm)), symbols)
        for dtype in (np.float32, np.float64)
    )
    assert total_f32 == pytest.approx(
        total_f64
    ) and counts_f64.transitions.sum() == pytest.approx(len(symbols))
    assert all(
        np.allclose(*matrices, rtol=1e-4, atol=1e-3)
        for matrices in zip(counts_f32, counts_f64)
    )


def test_partial_aggregation_preserves_counts_at_memory_limit():
    word_batches = [generate_random_words(seed, 200, 300) for seed in range(30)]
    partial_counts = (
        pa.table({"word": batch, "n": [1] * len(batch)}) for batch in word_batches
    )
    result = pa.Table.from_batches(
        combined(partial_counts, ["word"], limit=4500)
    ).to_pandas()
    assert 300 < len(result) < 3000 and result.groupby(
        "word"
    ).n.sum().to_dict() == Counter(sum(word_batches, []))


def test_scores_match_naive_forward_algorithm_over_full_vocabulary(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(word_counts, "COMMON_RARITY", 800)
    train_texts = [
        " ".join(generate_random_words(seed, 40, 20 + seed % 2 * 900))
        for seed in range(60)
    ]
    train_texts += [
        *EDGE_CASE_TEXTS,
        "The THE the É é",
        ("long" * 20 + " ") * 30,
        train_texts[0],
    ]
    texts = [
        *train_texts,
        "never seen w3",
        " ".join(generate_random_words(99, 30_000, 1200)),
    ]
    ids = [None, None, 7, 7, *range(10, 6 + len(texts))]
    model = train_markov_model(
        add_extra_columns(
            make_documents_df(spark, train_texts), "symbols", "token", "n"
        ),
        TrainingConfig(states=3),
    )
    scored_df = score_texts(
        add_extra_columns(
            make_documents_df(spark, texts, ids), "row", "score", "uncommon"
        ),
        model,
    )

    counts = Counter(sum(map(tokens, train_texts), []))
    symbols = model.words.symbols
    hmm = model.chain
    assert (model.words.n_tokens, model.words.n_distinct) == (
        counts.total(),
        len(counts),
    )
    assert 0 < symbols.n_own < len(symbols.common) < len(counts) / 4
    vocab = sorted({token for text in texts for token in tokens(text)})
    symbol_ids = dict(
        zip(vocab, symbols.look_up(pa.array(vocab).cast(pa.binary()))[0].tolist())
    )
    symbol_totals = Counter(
        dict.fromkeys(range(1, word_counts.NUM_SPELLING_CLASSES), 1)
    )
    for token, count in counts.items():
        symbol_totals[symbol_ids[token]] += count + 1

    def compute_expected_row(doc_id: int | None, doc_tokens: list[str]) -> tuple:
        base_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in doc_tokens
        )
        state_probs = hmm.transitions[END_SYMBOL]
        score = 0.0
        for token in doc_tokens:
            state_probs = (
                state_probs
                * hmm.emissions[:, symbol_ids[token]]
                * (counts[token] + 1)
                / symbol_totals[symbol_ids[token]]
            )
            score = score + math.log10(state_probs.sum())
            state_probs = state_probs / state_probs.sum() @ hmm.transitions
        return (
            doc_id,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            base_score,
            score,
            10 ** (-score / len(doc_tokens)),
        )

    assert_same_rows(
        rows(scored_df), map(compute_expected_row, ids, map(tokens, texts))
    )


def test_training_is_monotonic_and_independent_of_partitioning(spark, monkeypatch):
    def generate_phrases(seed: int) -> list[str]:
        return [
            word
            for noun in generate_random_words(seed, 30, 5)
            for word in ("the", noun)
        ]

    docs = make_documents_df(
        spark, [" ".join(generate_phrases(seed)) for seed in range(40)]
    )
    config = TrainingConfig(2, 0, 6)
    with pytest.warns(ConvergenceWarning):
        baseline = train_markov_model(docs.coalesce(1), config)
        monkeypatch.setattr(markov, "_MIN_TOKENS_PER_TASK", 100)
        partitioned = train_markov_model(docs.repartition(5), config)
    assert baseline.progress == sorted(
        baseline.progress
    ) and partitioned.progress == pytest.approx(baseline.progress, abs=1e-5)
    assert np.allclose(baseline.chain.emissions, partitioned.chain.emissions, atol=1e-5)
    assert all(np.allclose(matrix.sum(axis=-1), 1) for matrix in partitioned.chain)


def test_handles_empty_input(spark):
    model = train_markov_model(make_documents_df(spark, []))
    assert rows(
        score_texts(make_documents_df(spark, [None, "a b"]), model),
        "n_tokens",
        "n_known",
        "base_score",
    ) == [
        (1, 0, 0.0),
        (3, 0, 0.0),
    ]
    assert score_texts(make_documents_df(spark, []), model).count() == 0


def test_hmm_outperforms_unigram_baseline_on_held_out_documents(spark, tables):
    scored_df = language_model_scores(spark, tables).cache()
    assert_matches_sql(
        scored_df, tables, build_spec_sql("unigram_scores"), ["score", "perplexity"]
    )
    gain, n_held_out = (
        scored_df.where("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)", "count(*)")
        .first()
    )
    assert gain > 0.2 and n_held_out > 100
