"""Utilities shared by the model families: the fit result type and a batched least-squares solver."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Maps candidate indices and their parameters, of shape (candidates, variants, parameters), to residuals of shape
# (candidates, variants, times), so that a single call evaluates all finite differences.
ResidualFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]

# A fit converges once the relative change in its squared error is within TOLERANCE. It is reported as failed if it has
# not converged after MAX_STEPS iterations, about a hundred times the typical number.
TOLERANCE = 1e-9
MAX_STEPS = 5000

# Series are scaled to about 1. An error tending to 0 would never meet a purely relative tolerance, so this is added to
# it in the convergence check.
_NEAR_EXACT_FIT_TOLERANCE = 1e-3
_FINITE_DIFFERENCE_STEP = 1e-6

# Approximate number of parameter sets per call: large enough to amortize call overhead, small enough to fit in cache.
_TRIALS_AT_ONCE = 4096


class FitResult(NamedTuple):
    """A candidate's forecast and, if its model family has them, its AIC, standard errors, coefficients and residuals."""

    forecast: np.ndarray
    aic: float | None = None
    standard_errors: np.ndarray | None = None
    ar: np.ndarray | None = None
    ma: np.ndarray | None = None
    fitted_mean: float | None = None
    residuals: np.ndarray | None = None


def get_scale_factors(magnitudes: np.ndarray) -> np.ndarray:
    """Return a column vector of divisors for normalizing series of these magnitudes, using 1 for all-zero series."""
    return np.where(magnitudes == 0, 1.0, magnitudes)[:, None]


def solve_least_squares(
    errors: ResidualFunction,
    initial_params: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run bounded Levenberg-Marquardt on each row of ``initial_params``; return the solutions and convergence flags.

    Equal bounds fix a parameter. Rows are solved independently, and pending rows replace finished ones in the active
    batch, so a slow row does not block the others.
    """
    variable_indices = np.flatnonzero((lower < upper).any(axis=0))
    diagonal = np.arange(len(variable_indices))
    basis = np.eye(initial_params.shape[1])[variable_indices]
    perturbations = np.vstack(
        [np.zeros(initial_params.shape[1]), _FINITE_DIFFERENCE_STEP * basis]
    )
    step_sizes = np.append(1, np.full(len(variable_indices), _FINITE_DIFFERENCE_STEP))

    def compute_gram_matrices(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Compute the inner products of the residuals and their Jacobian, which fully determine a step."""
        # Preserve the residuals' memory layout: reordering them costs more than the matrix product.
        residuals = errors(rows, points[:, None] + perturbations)
        base_residuals = residuals[:, :1].copy("K")
        residuals -= base_residuals
        residuals[:, :1] = base_residuals
        return residuals @ residuals.swapaxes(1, 2) / np.outer(step_sizes, step_sizes)

    best_params = initial_params.copy()
    damping = np.full(len(initial_params), 0.1)
    iterations = np.zeros(len(initial_params), int)
    converged = np.zeros(len(initial_params), bool)
    active = np.zeros(0, int)
    gram = np.zeros((0, len(perturbations), len(perturbations)))
    pending = np.arange(len(initial_params))
    batch_size = max(_TRIALS_AT_ONCE // len(perturbations), 1)
    while len(active) or len(pending):
        if len(pending) and 4 * len(active) <= 3 * batch_size:
            new_rows, pending = np.split(pending, [batch_size - len(active)])
            active = np.append(active, new_rows)
            gram = np.concatenate(
                [gram, compute_gram_matrices(new_rows, best_params[new_rows])]
            )
        params = best_params[active]
        low = lower[active]
        high = upper[active]
        is_free = np.where(
            gram[:, 0, 1:] > 0,
            (params > low)[:, variable_indices],
            (params < high)[:, variable_indices],
        )
        gradient = gram[:, 0, 1:] * is_free
        hessian = gram[:, 1:, 1:]
        damped_hessian = hessian * (is_free[:, :, None] & is_free[:, None])
        damped_hessian[:, diagonal, diagonal] = (
            damped_hessian[:, diagonal, diagonal] * (1 + damping[active, None]) + 1e-10
        )
        trial_params = (
            params
            - np.linalg.solve(damped_hessian, gradient[:, :, None])[:, :, 0] @ basis
        ).clip(low, high)
        trial_gram = compute_gram_matrices(active, trial_params)
        step = (trial_params - params).take(variable_indices, axis=1)
        sse = gram[:, 0, 0]
        trial_sse = trial_gram[:, 0, 0]
        predicted_reduction = -np.vecdot(
            step, 2 * gradient + (hessian @ step[:, :, None])[:, :, 0]
        )
        improved = np.isfinite(trial_gram.trace(axis1=1, axis2=2)) & (trial_sse < sse)
        best_params[active[improved]] = trial_params[improved]
        damping[active] = np.maximum(
            damping[active]
            * np.where(
                improved,
                _compute_damping_factor(sse - trial_sse, predicted_reduction),
                8,
            ),
            1e-12,
        )
        converged[active] = np.abs(trial_sse - sse) <= TOLERANCE * (
            sse + _NEAR_EXACT_FIT_TOLERANCE
        )
        iterations[active] += 1
        trial_gram[~improved] = gram[~improved]
        still_active = ~converged[active] & (iterations[active] < MAX_STEPS)
        active = active[still_active]
        gram = trial_gram[still_active]
    return best_params, converged


def _compute_damping_factor(
    actual_reduction: np.ndarray, predicted_reduction: np.ndarray
) -> np.ndarray:
    """Return the damping multiplier to apply after an accepted step (Nielsen, 1999).

    A step that reduces the error far less than predicted has overshot, and more damping prevents oscillation.
    """
    gain_ratio = np.minimum(
        actual_reduction / np.maximum(predicted_reduction, np.finfo(float).eps), 1
    )
    return np.maximum(1 - (2 * np.maximum(gain_ratio, 0) - 1) ** 3, 1 / 4)
