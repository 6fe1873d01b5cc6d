"""Logistic regression with an L1 penalty, for a sample that fits in memory."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from gridspill.llm.arrays import lengths_to_offsets, list_sums

_MAX_SWEEPS = 200
_TOLERANCE = 1e-3

# Maximum number of features added to the active set per sweep. Adding those with the largest gradients first avoids
# needless updates to the others.
_MAX_NEW_ACTIVE_FEATURES = 16


class SparseColumns(NamedTuple):
    """A matrix in compressed sparse column (CSC) format.

    Column ``j`` has ``values[bounds[j]:bounds[j + 1]]`` at the distinct row indices ``rows[bounds[j]:bounds[j + 1]]``.
    """

    rows: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def build_sparse_columns(
    columns: Sequence[tuple[np.ndarray, np.ndarray]],
) -> SparseColumns:
    """Build a sparse matrix from one ``(rows, values)`` pair per column."""
    rows = np.concatenate([np.zeros(0, np.int64), *(rows for rows, _ in columns)])
    values = np.concatenate([np.zeros(0), *(values for _, values in columns)])
    return SparseColumns(
        rows, values, lengths_to_offsets([len(rows) for rows, _ in columns])
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_lasso(
    features: SparseColumns, targets: np.ndarray, is_train: np.ndarray, penalty: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit the ``is_train`` rows by coordinate descent. Return the intercept, weights and probabilities for all rows.

    Minimises the total log loss plus ``penalty`` times the L1 norm of the weights. The intercept gets a pseudocount of
    0.5 per class, so it stays finite when a class is missing or there are no training rows.
    """
    intercept = float(
        np.log((targets[is_train].sum() + 0.5) / ((1 - targets[is_train]).sum() + 0.5))
    )
    weights = np.zeros(len(features.bounds) - 1)
    log_odds = np.full(len(targets), intercept)
    for _ in range(_MAX_SWEEPS):
        residuals = (sigmoid(log_odds) - targets) * is_train
        abs_gradients = np.abs(
            list_sums(residuals[features.rows] * features.values, features.bounds)
        ) * (weights == 0)
        new_active = [
            j
            for j in np.argsort(-abs_gradients, kind="stable")[
                :_MAX_NEW_ACTIVE_FEATURES
            ]
            if abs_gradients[j] > penalty
        ]

        max_step = 0.0
        for j in [*np.flatnonzero(weights), *new_active]:
            column = slice(features.bounds[j], features.bounds[j + 1])
            rows = features.rows[column]
            values = features.values[column]
            gradient, hessian = _derivatives(
                log_odds[rows], targets[rows], values * is_train[rows]
            )
            unpenalised = weights[j] * hessian - gradient
            step = _clip_step(
                np.sign(unpenalised) * max(abs(unpenalised) - penalty, 0) / hessian
                - weights[j]
            )
            weights[j] += step
            log_odds[rows] += step * values
            max_step = max(max_step, abs(step))

        gradient, hessian = _derivatives(
            np.append(log_odds, intercept),
            np.append(targets, 0.5),
            np.append(is_train, 1.0),
        )
        step = _clip_step(-gradient / hessian)
        intercept = intercept + step
        log_odds = log_odds + step
        if max(max_step, abs(step)) < _TOLERANCE:
            break
    return intercept, weights, sigmoid(log_odds)


def _derivatives(
    log_odds: np.ndarray, targets: np.ndarray, values: np.ndarray
) -> tuple[float, float]:
    """Return the first and second derivatives of the log loss with respect to one coefficient."""
    probs = sigmoid(log_odds)
    return (
        np.sum(values * (probs - targets)),
        np.sum(values * values * probs * (1 - probs)) + 1e-9,
    )


def _clip_step(step: float) -> float:
    """Clip a Newton step to [-1, 1] to avoid overshooting where the loss is nearly flat."""
    return min(max(float(step), -1.0), 1.0)
