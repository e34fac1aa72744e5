"""Scaled forward-backward algorithm for a hidden Markov model (Rabiner 1989), applied to one batch of texts.

Every text ends with ``END_SYMBOL``. Only the state with that index emits it, and that state emits nothing else. The
chain therefore resets after each text, so a batch can be treated as one long sequence. The sequence is split into
equal-length lanes that are vectorised together, regardless of text lengths. The split is exact: each lane's effect on
the state is a small transfer matrix, and these matrices are chained first to obtain each lane's initial distribution.
"""

import math
from typing import NamedTuple

import numpy as np

END_SYMBOL = 0

# Target number of symbols per batch; the backward pass needs three values per symbol and state.
BATCH_SYMBOLS = 1 << 18


class HmmParameters(NamedTuple):
    """Transition and emission matrices, holding either probabilities or expected counts."""

    transitions: np.ndarray
    emissions: np.ndarray


def log10_chances(
    hmm: HmmParameters, symbols: np.ndarray, num_lanes: int | None = None
) -> np.ndarray:
    """Return the log10 probability of each symbol of complete texts given its prefix, summed over all state paths."""
    return _ForwardPass(hmm, symbols, num_lanes).log10_chances()


def expected_counts(
    hmm: HmmParameters, symbols: np.ndarray, num_lanes: int | None = None
) -> tuple[float, HmmParameters]:
    """Return the log10 likelihood of complete texts and their expected transition and emission counts."""
    forward = _ForwardPass(hmm, symbols, num_lanes)
    return forward.log10_chances().sum(dtype=float), forward.expected_counts()


class _ForwardPass:
    """Forward pass, computed in the model's dtype. Per-step arrays have one row per state and one column per lane.

    A belief is the state distribution given the symbols so far; its scaling factor is the conditional probability of
    the latest symbol. The last lanes are padded with empty texts, which are excluded from the results.
    """

    def __init__(self, hmm: HmmParameters, symbols: np.ndarray, num_lanes: int | None):
        num_lanes = num_lanes or math.isqrt(2 * len(symbols))
        self.chain = hmm
        self.count = len(symbols)
        self.padding = -len(symbols) % num_lanes
        self.symbols = (
            np.pad(symbols, (0, self.padding))
            .reshape(num_lanes, -1)
            .T.astype(np.intp, order="C")
        )
        self.emitted = [
            hmm.emissions.take(step_symbols, axis=1) for step_symbols in self.symbols
        ]
        self.effects = _transfer_matrices(hmm, self.emitted)
        initial_beliefs = _propagate_beliefs(
            self.effects, np.eye(len(hmm.transitions))[END_SYMBOL]
        )
        self.beliefs = [initial_beliefs.astype(hmm.transitions.dtype)]
        self.scales = []
        for emission_probs in self.emitted:
            joint = hmm.transitions.T @ self.beliefs[-1] * emission_probs
            self.scales.append(joint.sum(axis=0))
            self.beliefs.append(joint / self.scales[-1])

    def log10_chances(self) -> np.ndarray:
        return np.log10(self.scales).T.ravel()[: self.count]

    def expected_counts(self) -> HmmParameters:
        """Run the backward pass. ``beta`` is the scaled probability of the remaining symbols given each state."""
        transitions, emissions = self.chain
        final_betas = _propagate_beliefs(
            self.effects[::-1].transpose(0, 2, 1), np.ones(len(transitions))
        )[:, ::-1]
        beta = (final_betas / (final_betas * self.beliefs[-1]).sum(axis=0)).astype(
            transitions.dtype
        )
        transition_weights = np.zeros(transitions.shape)
        posteriors = np.empty((len(transitions), *self.symbols.shape), beta.dtype)
        for step in reversed(range(len(self.symbols))):
            np.multiply(self.beliefs[step + 1], beta, out=posteriors[:, step])
            weighted_beta = self.emitted[step] / self.scales[step] * beta
            transition_weights += self.beliefs[step] @ weighted_beta.T
            beta = transitions @ weighted_beta
        emission_counts = [
            np.bincount(self.symbols.ravel(), posterior.ravel(), emissions.shape[1])
            for posterior in posteriors
        ]
        counts = HmmParameters(
            transition_weights * transitions, np.array(emission_counts)
        )
        for matrix in counts:
            matrix[END_SYMBOL, END_SYMBOL] = max(
                matrix[END_SYMBOL, END_SYMBOL] - self.padding, 0
            )
        return counts


def _transfer_matrices(
    hmm: HmmParameters, emission_probs: list[np.ndarray]
) -> np.ndarray:
    """Return P(symbols, final state | initial state) for each lane, up to a scale factor, with final states as rows."""
    num_states, num_lanes = emission_probs[0].shape
    matrices = np.eye(num_states, dtype=hmm.transitions.dtype)[:, :, None].repeat(
        num_lanes, axis=2
    )
    propagated = np.empty_like(matrices)
    ones = np.ones(num_states * num_states, matrices.dtype)
    for step_probs in emission_probs:
        np.dot(
            hmm.transitions.T,
            matrices.reshape(num_states, -1),
            out=propagated.reshape(num_states, -1),
        )
        np.multiply(
            propagated,
            (step_probs / (ones @ propagated.reshape(-1, num_lanes)))[:, None],
            out=matrices,
        )
    return matrices.transpose(2, 0, 1).astype(float, order="C")


def _propagate_beliefs(matrices: np.ndarray, initial: np.ndarray) -> np.ndarray:
    """Return one column per lane: ``initial`` propagated through the preceding lanes' matrices and normalised."""
    beliefs = [initial]
    for matrix in matrices[:-1]:
        belief = matrix.dot(beliefs[-1])
        beliefs.append(belief / belief.sum())
    return np.array(beliefs).T
