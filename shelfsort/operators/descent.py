"""Vector-free L-BFGS over distributed coefficient partitions (Chen, Wang and Zhou, 2014).

Each L-BFGS step is a linear combination of a few recent steps and gradients, and computing its
weights requires only their inner products. The optimizer therefore works on a Gram matrix of at
most 13 x 13 regardless of model size, and each partition updates its own slice of the vectors.

The objective is ``c`` times the class-balanced loss plus half the squared L2 norm of the
coefficients. Spark ML would standardize every feature to unit variance. With rare n-grams that
makes the problem so ill-conditioned that it needs hundreds of passes; unscaled, it needs one or
two dozen.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Hashable, Iterable, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from shelfsort.operators.softmax import INTERCEPT_SLOT, SparseColumns

MAX_ITERATIONS = 2000

# With the L2 penalty, half the squared gradient norm measures how far the objective is above its
# minimum. Optimization stops when that falls below this fraction of the objective.
TOLERANCE = 1e-6

# Six (step, gradient difference) pairs, followed by the latest gradient.
_BASIS_VECTORS = 13


class StepUpdate(NamedTuple):
    """Whether to accept the last trial (``stands``) and the next step's weights (``shares``)."""

    stands: bool
    shares: np.ndarray


class TrialResult(NamedTuple):
    """A trial's objective ``value`` and the inner ``products`` of its newest basis vectors.

    Summing the results of all partitions gives the result for the whole model.
    """

    value: float
    products: np.ndarray

    def __add__(self, other: TrialResult) -> TrialResult:
        return TrialResult(self.value + other.value, self.products + other.products)


@dataclass(frozen=True)
class CoefficientPartition:
    """Coefficients and L-BFGS history for a subset of features. Each vector has a row per label.

    Column 0 holds the intercept in one partition of a model and stays 0 in all others. The
    optimizer centres the features and takes smaller steps for the intercepts, which affect every
    example. Neither changes the optimum, but together they save most of the passes.

    Attributes:
        point: The last accepted iterate; ``basis`` holds the basis vectors at that point.
        step: The offset from ``point`` to the current trial; ``trial_basis`` holds the trial's
            basis vectors once it has been evaluated.
    """

    c: float
    class_weights: np.ndarray
    centre: np.ndarray
    intercept_step: float
    point: np.ndarray
    step: np.ndarray
    basis: tuple[np.ndarray, ...] = ()
    trial_basis: tuple[np.ndarray, ...] = ()

    @classmethod
    def start(
        cls, summary: np.ndarray, c: float, has_intercept: bool = True
    ) -> CoefficientPartition:
        """Initialize a partition at zero from its columns of the summed :meth:`Block.summary`."""
        class_counts = summary[:, INTERCEPT_SLOT]
        class_weights = class_counts.mean() / class_counts
        feature_means = class_weights @ summary[:, 1:] / class_counts.sum()
        if len(class_counts) == 2:
            # One binomial coefficient is split over two opposite rows, which halves its penalty.
            c /= 2
        # Tuned empirically for the fewest passes on hundreds to tens of thousands of examples.
        intercept_step = (
            has_intercept * (1 + 1.5 * np.sqrt(c * class_counts.sum())) ** -0.5
        )
        zeros = np.zeros_like(summary)
        return cls(c, class_weights, feature_means, intercept_step, zeros, zeros)

    def theta(self) -> np.ndarray:
        """Return the trial coefficients; column 0 is this partition's part of the intercepts."""
        theta = self.point + self.step
        offsets = np.einsum("ij,j", theta[:, 1:], self.centre)
        theta[:, INTERCEPT_SLOT] = (
            theta[:, INTERCEPT_SLOT] * self.intercept_step - offsets
        )
        return theta

    def moved(self, update: StepUpdate) -> CoefficientPartition:
        """Apply ``update`` and return the partition at its next trial point."""
        point, basis = self.point, self.basis
        if update.stands:
            point, basis = point + self.step, self.trial_basis
        step = np.zeros_like(point)
        for weight, vector in zip(update.shares, basis):
            step += weight * vector
        return replace(self, point=point, basis=basis, step=step, trial_basis=())

    def measured(
        self, loss: float, loss_gradient: SparseColumns
    ) -> tuple[CoefficientPartition, TrialResult]:
        """Record the trial's gradient and return the updated partition and its result.

        Only the partition that holds the intercept includes the loss, so it is counted once.
        """
        coefficients = self.theta()[:, 1:]
        gradient = self.c * loss_gradient.dense(self.point.shape[1])
        gradient[:, 1:] += coefficients - gradient[:, :1] * self.centre
        gradient[:, INTERCEPT_SLOT] *= self.intercept_step
        new_vectors = (
            (self.step, gradient - self.basis[-1], gradient)
            if self.basis
            else (gradient,)
        )
        basis = (*self.basis[:-1], *new_vectors)[-_BASIS_VECTORS:]
        inner_products = [
            [np.einsum("ij,ij", u, v) for v in basis] for u in new_vectors
        ]
        penalty = np.einsum("ij,ij", coefficients, coefficients) / 2
        objective = penalty + self.c * loss * (self.intercept_step > 0)
        return replace(self, trial_basis=basis), TrialResult(
            objective, np.array(inner_products)
        )


def minimize(
    fit_ids: Iterable[Hashable],
    evaluate_trials: Callable[
        [dict[Hashable, StepUpdate]], Mapping[Hashable, TrialResult]
    ],
) -> dict[Hashable, StepUpdate]:
    """Run L-BFGS for each fit and return the final update that takes it to its optimum.

    All unfinished fits are batched into each call to ``evaluate_trials``.
    """
    optimizers = {fit_id: _run_lbfgs() for fit_id in fit_ids}
    pending_updates = {
        fit_id: next(optimizer) for fit_id, optimizer in optimizers.items()
    }
    final_updates = {}
    while pending_updates:
        for fit_id, result in evaluate_trials(dict(pending_updates)).items():
            try:
                pending_updates[fit_id] = optimizers[fit_id].send(result)
            except StopIteration as stop:
                final_updates[fit_id] = stop.value
                del pending_updates[fit_id]
    return final_updates


def _run_lbfgs() -> Generator[StepUpdate, TrialResult, StepUpdate]:
    """Run the L-BFGS iteration with a backtracking line search (Nocedal, 1980)."""
    zero_step = np.zeros(0)
    objective, gram_matrix = yield StepUpdate(False, zero_step)
    for _ in range(MAX_ITERATIONS):
        if gram_matrix[-1, -1] / 2 <= TOLERANCE * objective:
            break
        weights = _search_direction_weights(gram_matrix)
        trial = yield StepUpdate(True, weights)
        while trial.value > objective + 1e-4 * (gram_matrix[-1] @ weights):
            weights = weights / 2
            trial = yield StepUpdate(False, weights)
        if trial.products[0, -2] <= 0:
            return StepUpdate(False, zero_step)
        retained = slice(len(gram_matrix) + 2 - trial.products.shape[1], -1)
        retained_rows = np.hstack(
            [gram_matrix[retained, retained], trial.products[:, :-3].T]
        )
        objective = trial.value
        gram_matrix = np.vstack([retained_rows, trial.products])
    return StepUpdate(True, zero_step)


def _search_direction_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Compute the search direction as basis weights, using the L-BFGS two-loop recursion."""
    weights = np.zeros(len(gram_matrix))
    step_indices = range(0, len(gram_matrix) - 1, 2)
    weights[-1] = -1
    if not step_indices:
        return weights / np.sqrt(gram_matrix[-1, -1])
    alpha = {}
    for i in reversed(step_indices):
        alpha[i] = gram_matrix[i] @ weights / gram_matrix[i, i + 1]
        weights[i + 1] -= alpha[i]
    weights *= gram_matrix[-3, -2] / gram_matrix[-2, -2]
    for i in step_indices:
        weights[i] += alpha[i] - gram_matrix[i + 1] @ weights / gram_matrix[i, i + 1]
    return weights
