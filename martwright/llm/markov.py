"""Train a hidden Markov language model on a corpus and score texts by their likelihood.

A hidden state emits a symbol, which emits one of its tokens with probability proportional to the token's count plus
one (see ``word_counts``). Every corpus token therefore has its own probability in every state, while the number of
parameters that Baum-Welch must estimate and send to each task stays bounded. Each spelling class reserves one count
for unseen tokens.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, monotonically_increasing_id

from martwright.llm.ragged import Ragged
from martwright.llm.texts import SLICE_BYTES, Columns, slice_by_size, with_text_metrics
from martwright.llm.trellis import (
    BATCH_SYMBOLS,
    END_SYMBOL,
    HmmParameters,
    expected_counts,
    log10_chances,
)
from martwright.llm.word_counts import (
    SYMBOL_DTYPE,
    SymbolTable,
    WordCounts,
    count_words,
    tokenize_texts,
)
from martwright.operators.passes import Batch, BatchAggregator, warn_if_unconverged
from martwright.operators.sampling import SEED
from martwright.runtime import materialize

# Each task returns counts for all parameters, so smaller tasks are not worth the overhead.
_MIN_TOKENS_PER_TASK = 2_000_000

# Initially a state lasts about this many tokens, so states specialize on whole passages rather than single words.
_INITIAL_SELF_TRANSITION_WEIGHT = 200


@dataclass(frozen=True)
class TrainingConfig:
    """Baum-Welch settings. Training stops when a pass improves log10 probability per token by less than ``tolerance``.

    The model starts with ``states`` hidden states that favor self-transitions and whose emissions are random
    perturbations of the corpus distribution. An extra state marks the end of a text, and its outgoing transitions
    serve as the initial state distribution.
    """

    states: int = 8
    tolerance: float = 0.002
    max_passes: int = 100
    seed: int = SEED


@dataclass(frozen=True)
class MarkovModel:
    """Corpus word counts and HMM parameters. ``progress`` is the symbol log10 probability per token for each pass."""

    words: WordCounts
    chain: HmmParameters
    progress: list[float]


def train_markov_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MarkovModel:
    """Train on all tokens in the ``text`` column. Null texts are treated as empty, and duplicate rows all count.

    Texts are encoded as symbols and materialized once. In each pass, tasks run the forward-backward algorithm on their
    texts and the expected counts are summed across partitions. An empty input returns the initial model.
    """
    word_counts = count_words(docs)
    params, progress = _initialize_chain(word_counts.symbols.masses, config), []
    if not word_counts.n_tokens:
        return MarkovModel(word_counts, params, progress)
    encoded = materialize(
        with_text_metrics(
            docs.select("text"),
            partial(_encode_symbols, word_counts.symbols),
            "symbols binary",
        ).drop("text")
    )
    aggregator = BatchAggregator(
        encoded.coalesce(math.ceil(word_counts.n_tokens / _MIN_TOKENS_PER_TASK))
    )
    for _ in range(config.max_passes):
        (totals,) = aggregator.sparse_sums(
            [partial(_expectation_step, params)],
            [1 + sum(matrix.size for matrix in params)],
        )
        params = _maximization_step(totals[1:].reshape(config.states + 1, -1))
        progress.append(float(totals[0]) / word_counts.n_tokens)
        if len(progress) > 1 and progress[-1] - progress[-2] < config.tolerance:
            break
    else:
        warn_if_unconverged(["the hidden Markov model"], config.max_passes)
    return MarkovModel(word_counts, params, progress)


def score_texts(docs: DataFrame, model: MarkovModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for every row.

    ``score`` is the log10 probability of the text and its end token, summed over all state paths. ``base_score`` is
    the log10 probability under an add-one smoothed unigram baseline, which the HMM should beat. ``n_known`` counts the
    tokens seen in training. A null or blank text has only the end token. Rows are scored independently, even if they
    share an id.

    Texts are never shuffled; only occurrences of uncommon tokens are, to join them with their counts. Both sides of
    that join are materialized, so adaptive query execution can split the skewed partition of a token that is rare in
    training but frequent here.
    """
    word_counts = model.words
    schema = "n_tokens long, n_common long, common_weight double, symbol_score double, uncommon array<binary>"
    score_fn = partial(_score_batch, word_counts.symbols, model.chain)
    metrics = with_text_metrics(
        docs.select("doc_id", "text"), score_fn, schema, 2 * SLICE_BYTES
    )
    metrics = materialize(
        metrics.drop("text").withColumn("row", monotonically_increasing_id())
    )
    uncommon_stats = (
        metrics.select("row", explode("uncommon").alias("token"))
        .join(word_counts.table, "token")
        .groupBy("row")
        .agg(count("*").alias("n_joined"), expr("sum(log10(n + 1)) AS joined_weight"))
    )
    weight = expr("common_weight + coalesce(joined_weight, 0)")
    scored = metrics.join(uncommon_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        expr("n_common + coalesce(n_joined, 0) AS n_known"),
        (
            weight
            - col("n_tokens")
            * math.log10(word_counts.n_tokens + word_counts.n_distinct + 1)
        ).alias("base_score"),
        (weight + col("symbol_score")).alias("score"),
    )
    return scored.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def _initialize_chain(masses: np.ndarray, config: TrainingConfig) -> HmmParameters:
    n_states = config.states
    state_weights = (
        np.random.default_rng(config.seed)
        .dirichlet(np.full(n_states, 0.5), len(masses))
        .T
    )
    transition_probs = (
        1 + _INITIAL_SELF_TRANSITION_WEIGHT * n_states * np.eye(n_states)
    ) / (n_states * (1 + _INITIAL_SELF_TRANSITION_WEIGHT))
    transition_counts = np.pad(
        masses.sum() * transition_probs, (1, 0), constant_values=masses[END_SYMBOL]
    )
    return _maximization_step(
        np.column_stack(
            [transition_counts, np.vstack([masses, state_weights * masses])]
        )
    )


def _maximization_step(counts: np.ndarray) -> HmmParameters:
    """Estimate HMM parameters from one row of counts per state.

    Each emission and transition is smoothed with one pseudocount, divided evenly among the states.
    """
    transitions, emissions = np.hsplit(counts + 1 / (len(counts) - 1), [len(counts)])
    emissions *= np.equal.outer(
        *(np.arange(size) == END_SYMBOL for size in emissions.shape)
    )
    return HmmParameters(
        *(
            matrix / matrix.sum(axis=1, keepdims=True)
            for matrix in (transitions, emissions)
        )
    )


def _expectation_step(params: HmmParameters, batch: Batch) -> np.ndarray:
    """Return the batch's log10 probability, followed by each state's expected transition and emission counts."""
    sequences = batch["symbols"]
    totals = 0.0
    params = HmmParameters(*map(np.float32, params))
    lengths = (
        np.fromiter(map(len, sequences), np.int64, len(sequences))
        // SYMBOL_DTYPE.itemsize
    )
    for rows in slice_by_size(lengths, BATCH_SYMBOLS):
        log_likelihood, counts = expected_counts(
            params, np.frombuffer(b"".join(sequences[rows]), SYMBOL_DTYPE)
        )
        totals = totals + np.append(log_likelihood, np.column_stack(counts))
    return totals


def _encode_symbols(symbols: SymbolTable, texts: pa.Array) -> Columns:
    token_ids, vocabulary = tokenize_texts(texts)
    return {
        "symbols": Ragged(
            symbols.look_up(vocabulary)[0][token_ids.values], token_ids.bounds
        ).to_binary()
    }


def _score_batch(
    symbols: SymbolTable, params: HmmParameters, texts: pa.Array
) -> Columns:
    """Compute the score components of each text and list its uncommon tokens.

    P(token) = P(symbol) * (count + 1) / mass. The weight is the sum of log10(count + 1) over the tokens.
    """
    token_ids, vocabulary = tokenize_texts(texts)
    symbol_ids, counts = symbols.look_up(vocabulary)
    uncommon = token_ids.where((counts == 0)[token_ids.values])

    def sum_per_text(token_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(token_values[token_ids.values], token_ids.bounds[:-1])

    log_likelihoods = np.add.reduceat(
        log10_chances(params, symbol_ids[token_ids.values]), token_ids.bounds[:-1]
    )
    return {
        "n_tokens": token_ids.lengths(),
        "n_common": token_ids.lengths() - uncommon.lengths(),
        "common_weight": sum_per_text(np.log10(counts + 1)),
        "symbol_score": log_likelihoods
        - sum_per_text(np.log10(symbols.masses[symbol_ids])),
        "uncommon": pa.ListArray.from_arrays(
            uncommon.bounds, vocabulary.take(uncommon.values)
        ),
    }
