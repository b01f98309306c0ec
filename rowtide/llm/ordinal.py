"""Cumulative-link (proportional odds) regression on a sparse matrix, following McCullagh (1980).

``P(grade > j) = sigmoid(score - thresholds[j])``: all grades share one linear score.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_PHASES = 6
_STEPS = 150
_INITIAL_ACTIVE_FEATURES = 64
_RIDGE = 0.01
_SIGNIFICANT_Z_SCORE = 3
_ENTRIES_PER_BATCH = 1 << 17


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def parts(self) -> Iterator["SparseRows"]:
        """Yield the entries in batches to avoid allocating full-size temporary arrays."""
        for start in range(0, len(self.rows), _ENTRIES_PER_BATCH):
            yield SparseRows(
                *(array[start : start + _ENTRIES_PER_BATCH] for array in self)
            )


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade >= g)`` for each score: one column per grade, then a column of zeros."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return 0.5 + 0.5 * np.tanh((scores[:, None] - edges) / 2)


def fit_cumulative_link(
    matrix: SparseRows, grades: np.ndarray, n_grades: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and increasing thresholds by L1-penalised maximum likelihood.

    Uses the adaptive lasso (Huang, Ma and Zhang, 2008): features with a weaker marginal association
    with the grades are penalised more. Each phase adds the features whose gradients most exceed
    their penalties to the active set and optimises only that set, so most of the vocabulary costs
    only one pass per phase.
    """
    weights = np.zeros(matrix.columns.max() + 1)
    raw_thresholds = np.zeros(n_grades - 1)
    norms = np.sqrt(
        sum(np.bincount(p.columns, p.values**2, len(weights)) for p in matrix.parts())
    )
    penalties = (
        penalty
        * (_SIGNIFICANT_Z_SCORE / (_covariance_z_scores(matrix, grades, norms) + 1e-3))
        ** 2
    )
    for phase in range(_PHASES):
        weight_grad, _ = _gradients(matrix, grades, weights, raw_thresholds)
        violations = np.where(
            weights == 0, (np.abs(weight_grad) - penalties) / norms, 0
        )
        candidates = np.argsort(-violations, kind="stable")[
            : _INITIAL_ACTIVE_FEATURES << phase
        ]
        is_active = weights != 0
        is_active[candidates[violations[candidates] > 0]] = True
        entry_mask = is_active[matrix.columns]
        active_cols = (np.cumsum(is_active, dtype=np.int32) - 1)[
            matrix.columns[entry_mask]
        ]
        active_matrix = SparseRows(
            matrix.rows[entry_mask], active_cols, matrix.values[entry_mask]
        )
        weights[is_active], raw_thresholds = _run_proximal_adam(
            active_matrix,
            grades,
            weights[is_active],
            raw_thresholds,
            penalties[is_active],
        )
    return weights, _thresholds(raw_thresholds)


def _covariance_z_scores(
    matrix: SparseRows, grades: np.ndarray, norms: np.ndarray
) -> np.ndarray:
    """Return the absolute z-score of each feature's covariance with the grades."""
    standardised_grades = (grades - grades.mean()) / (grades.std() or 1)
    products, sums = np.zeros((2, len(norms)))
    for rows, columns, values in matrix.parts():
        products += np.bincount(columns, values * standardised_grades[rows], len(norms))
        sums += np.bincount(columns, values, len(norms))
    # Add one to the sum of squared deviations to downweight features seen in only a row or two.
    return np.abs(products) / np.sqrt(
        np.maximum(norms**2 - sums**2 / len(grades), 0) + 1
    )


def _thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Convert an unconstrained first threshold and log increments into increasing thresholds."""
    return np.cumsum(np.concatenate([raw_thresholds[:1], np.exp(raw_thresholds[1:])]))


def _gradients(
    matrix: SparseRows,
    grades: np.ndarray,
    weights: np.ndarray,
    raw_thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients for the weights and the raw thresholds."""
    scores = np.zeros(len(grades))
    weight_grad = np.zeros(len(weights))
    for rows, columns, values in matrix.parts():
        scores += np.bincount(rows, weights[columns] * values, len(grades))
    tails = tail_probabilities(scores, _thresholds(raw_thresholds))
    row_ids = np.arange(len(grades))
    p_below = 1 - tails[row_ids, grades]
    p_above = tails[row_ids, grades + 1]
    for rows, columns, values in matrix.parts():
        weight_grad += np.bincount(
            columns, (p_above - p_below)[rows] * values, len(weights)
        )
    # A grade's probability is (1 - p_below) * (1 - p_above) * (1 - exp(-interval width)).
    widths = np.exp(raw_thresholds[1:])
    n_grades = len(raw_thresholds) + 1
    threshold_grad = (
        np.bincount(grades, p_below, n_grades)[1:]
        - np.bincount(grades, p_above, n_grades)[:-1]
    )
    raw_grad = np.cumsum(threshold_grad[::-1])[::-1]
    inner_counts = np.bincount(grades, minlength=n_grades)[1:-1]
    raw_grad[1:] = widths * (
        raw_grad[1:] + inner_counts * np.exp(-widths) / np.expm1(-widths)
    )
    return weight_grad, raw_grad


def _run_proximal_adam(
    matrix: SparseRows,
    grades: np.ndarray,
    weights: np.ndarray,
    raw_thresholds: np.ndarray,
    penalties: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run proximal Adam with a linearly decaying learning rate."""
    n_weights = len(weights)
    params = np.concatenate([weights, raw_thresholds])
    is_weight = np.arange(len(params)) < n_weights
    l1 = np.pad(penalties, (0, len(raw_thresholds)))
    base_lr = np.where(np.arange(len(params)) > n_weights, 0.05, 0.5)
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, _STEPS + 1):
        grad = np.concatenate(
            _gradients(matrix, grades, params[:n_weights], params[n_weights:])
        )
        grad += _RIDGE * params * is_weight
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.1 * (grad**2 - second_moment)
        bias_correction = 1 - 0.9**step
        lr = (
            base_lr
            * (1 - step / (_STEPS + 1))
            / (np.sqrt(second_moment / bias_correction) + 1)
        )
        params -= lr * first_moment / bias_correction
        params = np.sign(params) * np.maximum(np.abs(params) - lr * l1, 0)
    return params[:n_weights], params[n_weights:]
