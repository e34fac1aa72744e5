"""Test that sharing feature products across mixture models in the E-step preserves their sufficient statistics."""

import numpy as np

from martwright.operators.clustering.mixture import (
    MixtureSpec,
    _expectation_step,
    _maximisation_step,
    _compute_weighted_moments,
)


def test_shared_expectation_step_matches_per_model_statistics():
    rng = np.random.default_rng(8)
    models = []
    expected = []
    batch = {"a": rng.normal(3, 2, (30_000, 3)), "b": rng.normal(0, 1, (30_000, 2))}
    for spec in (
        MixtureSpec("a", 2, "diag"),
        MixtureSpec("b", 3, "tied"),
        MixtureSpec("a", 4, "full"),
    ):
        vectors = batch[spec.space]
        initial_responsibilities = rng.dirichlet(np.ones(spec.k), 20)
        models.append(
            _maximisation_step(
                spec,
                np.append(
                    _compute_weighted_moments(vectors[:20], initial_responsibilities), 0
                ),
            )
        )
        responsibilities, log_likelihoods = models[-1].explain(batch)
        expected += [
            *_compute_weighted_moments(vectors, responsibilities),
            log_likelihoods.sum(),
        ]
    assert np.allclose(_expectation_step(models, batch), expected, rtol=1e-10)
