"""Newton's method for log loss with a ridge penalty, run one iteration at a time.

The caller aggregates :func:`loss_sums` over local or distributed data and passes the total to the
solver. This lets multiple solvers share a single scan per iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_MAX_STEPS = 500
# Take the final step once the predicted decrease is below this fraction of the objective.
# Convergence is quadratic, so that step reaches the optimum to about ten digits.
_TOLERANCE = 1e-10
# A single outlier can dominate the curvature and falsely signal convergence while the curvature
# is still dropping sharply between iterations. At the optimum the curvature is stable.
_CURVATURE_DRIFT = 0.05
_LARGEST_TERM = 1e10


def _total_log_loss(
    log_odds: np.ndarray, loans: np.ndarray, defaults: np.ndarray
) -> float:
    misclassified = np.where(log_odds > 0, loans - defaults, defaults)
    return (
        loans * np.log1p(np.exp(-np.abs(log_odds))) + misclassified * np.abs(log_odds)
    ).sum()


def log_loss(
    weights: np.ndarray, inputs: np.ndarray, loans: np.ndarray, defaults: np.ndarray
) -> float:
    """Return the total log loss.

    Column j of ``inputs`` represents ``loans[j]`` loans, of which ``defaults[j]`` defaulted.
    """
    return _total_log_loss(weights[0] + weights[1:] @ inputs, loans, defaults)


def loss_sums(
    weights: np.ndarray, inputs: np.ndarray, loans: np.ndarray, defaults: np.ndarray
) -> np.ndarray:
    """Return the :func:`log_loss`, gradient and Hessian as one vector that is additive over rows.

    Inputs should be scaled by their typical magnitude. A row over ten billion times that magnitude
    only constrains the sign of its own log-odds, and would cause the other rows to be rounded out
    of the Hessian. Such a row is scaled down uniformly to that limit, which preserves the sign.
    """
    terms = np.vstack([np.ones(len(loans)), inputs])
    terms /= np.maximum(np.abs(terms).max(axis=0) / _LARGEST_TERM, 1)
    log_odds = weights @ terms
    exp_neg_abs = np.exp(-np.abs(log_odds))
    # Compute both probabilities directly, since 1 - p loses precision when p is close to 1.
    p_default, p_survival = (
        np.where(z > 0, 1, exp_neg_abs) / (1 + exp_neg_abs)
        for z in (log_odds, -log_odds)
    )
    gradient = terms @ ((loans - defaults) * p_default - defaults * p_survival)
    hessian = (terms * (loans * p_default * p_survival)) @ terms.T
    return np.concatenate(
        [[_total_log_loss(log_odds, loans, defaults)], gradient, hessian.ravel()]
    )


class NewtonSolver:
    """Minimises ``loss + sum(penalty * w**2) / 2``. Weight 0 is the unpenalised intercept."""

    def __init__(self, penalties: Sequence[float], defaults: int, loans: int):
        self._ridge = np.array([0.0, *penalties])
        self.weights = np.array(
            [np.log(defaults / (loans - defaults))] + [0.0] * len(penalties)
        )
        self.done = False
        self._accepted = self.weights
        self._objective = np.inf
        self._curvature = np.inf
        self._steps, self._stride = 0, 1.0

    def advance(self, sums: np.ndarray) -> None:
        """Take a step using :func:`loss_sums` at ``weights``; backtrack if the objective rose."""
        self._steps += 1
        if self._steps > _MAX_STEPS:
            raise ArithmeticError(
                f"the logistic fit did not converge in {_MAX_STEPS} steps"
            )
        dim = len(self.weights)
        objective = sums[0] + self._ridge @ self.weights**2 / 2
        if not objective <= self._objective * (1 + _TOLERANCE):
            self.weights, self._stride = (
                self.weights + self._accepted
            ) / 2, self._stride / 2
            return
        gradient = sums[1 : dim + 1] + self._ridge * self.weights
        hessian = sums[dim + 1 :].reshape(dim, dim) + np.diag(self._ridge)
        curvature = np.maximum(np.diag(hessian), np.finfo(float).tiny)
        # Scale the Hessian to a unit diagonal to keep the system well conditioned.
        scale = 1 / np.sqrt(curvature)
        step = (
            scale
            * np.linalg.lstsq(hessian * np.outer(scale, scale), scale * gradient)[0]
        )
        is_stable = np.allclose(
            self._curvature, curvature, rtol=_CURVATURE_DRIFT, atol=0
        )
        self.done = (
            is_stable
            and gradient @ step <= _TOLERANCE * objective
            and self._stride == 1
        )
        self._accepted, self._objective, self._curvature = (
            self.weights,
            objective,
            curvature,
        )
        self._stride = min(2 * self._stride, 1.0)
        self.weights = self.weights - self._stride * step
