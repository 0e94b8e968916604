"""Cumulative-link ordinal regression (McCullagh, 1980) on a bounded, sparse sample.

All grades share one score, a weighted sum of the features. Ascending thresholds partition its range into
grades: the odds of exceeding grade k are exp(score - thresholds[k]).
"""

import numpy as np

from tillhouse.llm.arrays import counts_to_offsets

_MAX_ITERATIONS = 200
_NEW_FEATURES_PER_ITERATION = 32
_TOLERANCE = 1e-4


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability of a grade above each threshold, for each score."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    ranks: np.ndarray,
    width: int,
    l1: float,
    l2: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and ascending thresholds by maximum likelihood with an elastic-net penalty.

    Uses coordinate descent with Newton steps. Each iteration updates the thresholds, the active weights, and a
    few inactive weights with the most negative gradients.

    Args:
        rows, columns, values: The non-zero entries (COO format) of a feature matrix with `width` columns.
        ranks: Each row's grade, encoded as consecutive integers from 0.
    """
    cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    weights = np.zeros(width)
    thresholds = np.log(cdf / (1 - cdf))
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    # The lower and upper cutpoints of each row's grade, minus its score.
    margins = np.stack([cutpoints[ranks], cutpoints[ranks + 1]])
    column_order = np.argsort(columns, kind="stable")
    offsets = counts_to_offsets(np.bincount(columns, minlength=width))

    prev_objective = np.inf
    for _ in range(_MAX_ITERATIONS):
        for k in range(len(thresholds)):
            affected = np.flatnonzero((ranks == k) | (ranks == k + 1))
            thresholds[k] += _coordinate_descent_step(
                margins,
                affected,
                np.stack([ranks[affected] > k, ranks[affected] == k]) * 1.0,
            )

        neg_gradient = np.bincount(
            columns, values * (_sigmoid(margins).sum(axis=0) - 1)[rows], width
        )
        candidates = np.flatnonzero((weights == 0) & (neg_gradient > l1))
        for column in [
            *np.flatnonzero(weights),
            *candidates[
                np.argsort(-neg_gradient[candidates])[:_NEW_FEATURES_PER_ITERATION]
            ],
        ]:
            entries = column_order[offsets[column] : offsets[column + 1]]
            weight = weights[column]
            direction = np.broadcast_to(-values[entries], (2, len(entries)))
            weights[column] += _coordinate_descent_step(
                margins, rows[entries], direction, l1 + l2 * weight, l2, -weight
            )

        objective = _loss(margins) + l1 * weights.sum() + l2 * weights @ weights / 2
        if prev_objective - objective <= _TOLERANCE * objective:
            break
        prev_objective = objective
    return weights, thresholds


def _coordinate_descent_step(
    margins: np.ndarray,
    rows: np.ndarray,
    direction: np.ndarray,
    penalty_gradient: float = 0.0,
    penalty_hessian: float = 0.0,
    min_step: float = -np.inf,
) -> float:
    """Take a backtracking Newton step on one parameter, update `margins` in place for `rows`, and return the step."""
    current = margins[:, rows]
    cdf = _sigmoid(current)
    gap_factor = 1 / np.expm1(current[1] - current[0])
    gap_slope = direction[1] - direction[0]
    gradient = (
        (direction * cdf).sum()
        - direction[1].sum()
        - gap_slope @ gap_factor
        + penalty_gradient
    )
    hessian = (direction**2 * cdf * (1 - cdf)).sum() + gap_slope**2 @ (
        gap_factor * (1 + gap_factor)
    )
    step = max(-gradient / (hessian + penalty_hessian + 1e-12), min_step)
    loss = _loss(current)
    while abs(step) > 1e-9:
        proposed = current + step * direction
        penalty = step * penalty_gradient + step**2 * penalty_hessian / 2
        if (proposed[0] < proposed[1]).all() and _loss(proposed) + penalty <= loss:
            margins[:, rows] = proposed
            return step
        step /= 2
    return 0.0


def _loss(margins: np.ndarray) -> float:
    """Compute the negative log-likelihood, -sum(log(sigmoid(upper) - sigmoid(lower))), without overflow."""
    lower, upper = margins
    return (
        np.logaddexp(0, lower)
        + np.logaddexp(0, -upper)
        - np.log(-np.expm1(lower - upper))
    ).sum()


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
