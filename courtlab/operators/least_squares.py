"""Executor-side least squares solver that fits one linear model to rows aggregated into cells.

It needs no design matrix, so time and memory scale with the number of observed cells.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from courtlab.operators.encoding import NO_SLOT

_TOLERANCE = 1e-11
# Ridge fits with at most this many features start from the closed-form solution to avoid iterating.
_NARROW_MAX_WIDTH = 64


class Penalty(NamedTuple):
    """MLlib's ``regParam`` (λ) and ``elasticNetParam`` (α), with MLlib's scaling.

    A fit minimizes ``MSE/2 + λα·Σ sd(x)·|w| + λ(1-α)/(2·sd(y))·Σ var(x)·w²``, using population
    moments and an unpenalized intercept. α = 0 is ridge and α = 1 is lasso.
    """

    reg_param: float
    elastic_net: float = 0.0


class Cells(NamedTuple):
    """Sufficient statistics per cell, where a cell is a distinct combination of one-hot features.

    ``slots[i]`` lists the active slots of cell ``i``, padded with ``NO_SLOT``. ``counts[i]`` is its
    row count, ``sums[i]`` its sum of labels and ``squares[i]`` its sum of squared labels.
    """

    slots: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    squares: np.ndarray

    def take(self, indices: slice | np.ndarray) -> "Cells":
        """Return the cells at ``indices``."""
        return Cells(*(values[indices] for values in self))


class FitResult(NamedTuple):
    """A fitted model. ``support`` counts the rows, out of ``n_fitted``, with each slot active."""

    reg_param: float
    elastic_net: float
    n_fitted: int
    intercept: float
    weights: np.ndarray
    support: np.ndarray


def bootstrap_cells(
    cells: Cells, replicates: int, rng: np.random.Generator
) -> Iterator[Cells]:
    """Resample rows with replacement, using multinomial draws over cells of identical rows."""
    # Input order is nondeterministic, so sort the cells to give a retried task the same samples.
    order = np.lexsort([cells.sums / cells.counts, *cells.slots.T])
    slots, counts, sums, squares = cells.take(order)
    for _ in range(replicates):
        n_sampled = rng.multinomial(counts.sum(), counts / counts.sum())
        yield Cells(
            slots,
            n_sampled,
            n_sampled * (sums / counts),
            n_sampled * (squares / counts),
        )


def fit_cells(cells: Cells, n_features: int, penalty: Penalty) -> FitResult:
    """Fit one model. A constant feature gets weight 0, and a constant label makes all weights 0."""
    slots, counts, sums, squares = cells
    n = int(counts.sum())
    y_mean = sums.sum() / n
    y_variance = squares.sum() / n - y_mean**2
    support = _sum_by_slot(slots, counts, n_features).astype(np.int64)
    varying_slots = np.flatnonzero((support > 0) & (support < n))
    weights = np.zeros(n_features)
    if varying_slots.size and y_variance > 1e-14 * y_mean**2:
        x_mean = support[varying_slots] / n
        x_std = np.sqrt(x_mean * (1 - x_mean))
        rhs = _sum_by_slot(slots, sums - counts * y_mean, n_features)[varying_slots] / (
            n * x_std
        )
        l1 = penalty.reg_param * penalty.elastic_net
        l2 = max(
            penalty.reg_param * (1 - penalty.elastic_net) / np.sqrt(y_variance),
            _TOLERANCE,
        )

        # Remap slots to indices into ``varying_slots``; all others map to a final sentinel index.
        slot_to_index = np.full(n_features + 1, varying_slots.size)
        slot_to_index[varying_slots] = np.arange(varying_slots.size)
        feature_indices = slot_to_index[slots.T]
        cell_freqs = counts / n
        unscaled = np.zeros(varying_slots.size + 1)

        def apply_hessian(direction: np.ndarray) -> np.ndarray:
            unscaled[:-1] = direction / x_std
            fitted = unscaled[feature_indices].sum(axis=0)
            centered = (fitted - fitted @ cell_freqs) * cell_freqs
            feature_sums = sum(
                np.bincount(column, centered, unscaled.size)
                for column in feature_indices
            )
            return feature_sums[:-1] / x_std + l2 * direction

        initial_weights = np.zeros(varying_slots.size)
        if l1 == 0 and l2 > _TOLERANCE and varying_slots.size <= _NARROW_MAX_WIDTH:
            covariance = _cooccurrence_rates(
                feature_indices, cell_freqs, varying_slots.size
            ) - np.outer(x_mean, x_mean)
            correlation = covariance / np.outer(x_std, x_std)
            initial_weights = np.linalg.solve(
                correlation + l2 * np.eye(varying_slots.size), rhs
            )
        # Lipschitz bound: no eigenvalue of a single column's correlation matrix exceeds 2.
        weights[varying_slots] = (
            _minimise(
                apply_hessian, 2 * len(feature_indices) + l2, rhs, l1, initial_weights
            )
            / x_std
        )
    return FitResult(
        *map(float, penalty), n, float(y_mean - weights @ support / n), weights, support
    )


def _sum_by_slot(slots: np.ndarray, values: np.ndarray, n_features: int) -> np.ndarray:
    return np.bincount(
        slots.ravel() - NO_SLOT, values.repeat(slots.shape[1]), n_features + 1
    )[1:]


def _cooccurrence_rates(
    feature_indices: np.ndarray, cell_freqs: np.ndarray, size: int
) -> np.ndarray:
    """Return the fraction of rows with each feature pair active, excluding the sentinel index."""
    pairs = feature_indices[:, None] * (size + 1) + feature_indices
    totals = np.bincount(
        pairs.ravel(), np.tile(cell_freqs, len(feature_indices) ** 2), (size + 1) ** 2
    )
    return totals.reshape(size + 1, size + 1)[:-1, :-1]


def _minimise(
    apply_hessian: Callable,
    lipschitz: float,
    rhs: np.ndarray,
    l1: float,
    weights: np.ndarray,
) -> np.ndarray:
    """Minimize ``wᵀ·apply_hessian(w)/2 - rhsᵀw + l1·|w|₁`` over standardized weights.

    A proximal gradient step selects the active set of non-zero weights, and conjugate gradient
    then optimizes them jointly. Neither step increases the objective.
    """
    while True:
        new_weights = weights + (rhs - apply_hessian(weights)) / lipschitz
        new_weights -= new_weights.clip(-l1 / lipschitz, l1 / lipschitz)
        if (
            not np.abs(new_weights - weights).max()
            > _TOLERANCE * np.abs([rhs, weights]).max()
        ):
            return new_weights
        weights = new_weights
        while _descend_active_set(apply_hessian, rhs, l1, weights):
            pass


def _descend_active_set(
    apply_hessian: Callable, rhs: np.ndarray, l1: float, weights: np.ndarray
) -> bool:
    """Update the active weights in place using conjugate gradient.

    Returns True if the descent stopped because a weight reached 0.
    """
    is_active = (weights != 0) | (l1 == 0)
    residual = is_active * (rhs - l1 * np.sign(weights) - apply_hessian(weights))
    direction = residual
    residual_sq = residual @ residual
    tolerance_sq = (_TOLERANCE / 10 * np.abs(rhs).max()) ** 2
    for _ in range(4 * np.count_nonzero(is_active)):
        if residual_sq <= tolerance_sq:
            break
        hessian_product = is_active * apply_hessian(direction)
        step_size = residual_sq / (direction @ hessian_product)
        if l1:
            shrinkage = -step_size * direction / np.where(is_active, weights, 1)
            if shrinkage[blocking_index := shrinkage.argmax()] >= 1:
                weights += step_size * direction / shrinkage[blocking_index]
                weights[blocking_index] = 0
                return True
        weights += step_size * direction
        residual = residual - step_size * hessian_product
        prev_residual_sq = residual_sq
        residual_sq = residual @ residual
        direction = residual + residual_sq / prev_residual_sq * direction
    return False
