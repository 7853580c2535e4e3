"""Maximum likelihood fitting of the cumulative logit model (McCullagh, "Regression Models for Ordinal Data", 1980).

A row with score s exceeds level k with probability sigmoid(s - threshold[k]). All levels share the same feature
weights. To keep the thresholds ordered, they are parameterised as the first threshold and the log of each increment.
"""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable, Iterable, Sequence

import numpy as np

from airshed.llm.text_features import SparseRows

logger = logging.getLogger(__name__)

# Prevents features that occur in only one or two rows from ranking as informative.
_SMOOTHING = 2
_LBFGS_HISTORY_SIZE = 8
_MAX_ITERATIONS = 500
_RELATIVE_TOLERANCE = 1e-3


def select_top_features(
    chunks_by_level: Sequence[Iterable[SparseRows]], width: int, top_k: int
) -> np.ndarray:
    """Return a mask of the `top_k` features with the highest ratio of between-level to total sum of squares.

    Each level's rows are processed in chunks to keep intermediate arrays small.
    """
    total_rows = 0
    totals = np.zeros(width)
    sum_squares = np.zeros(width)
    ss_between = np.zeros(width)
    for chunks in chunks_by_level:
        num_rows, sums = 0, np.zeros(width)
        for chunk in chunks:
            num_rows += len(chunk.sizes)
            sums += np.bincount(chunk.columns, chunk.values, width)
            sum_squares += np.bincount(chunk.columns, chunk.values**2, width)
        total_rows = total_rows + num_rows
        totals = totals + sums
        ss_between = ss_between + sums**2 / num_rows
    ss_between = ss_between - totals**2 / total_rows
    ss_total = sum_squares - totals**2 / total_rows
    feature_mask = np.zeros(width, bool)
    feature_mask[
        np.argsort(-ss_between / (ss_total + _SMOOTHING), kind="stable")[:top_k]
    ] = True
    return feature_mask


def fit_cumulative_logit(
    features: SparseRows, levels: np.ndarray, width: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit `width` weights and increasing thresholds. `levels` are numbered from 0, and every level must occur.

    The loss is the negative log-likelihood plus an L2 term: `penalty` times half the sum of squared weights.
    """

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum([params[width], *np.exp(params[width + 1 :])])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:width]
        bounds = np.array([-np.inf, *unpack_thresholds(params), np.inf])
        scores = features.times(weights)
        # Split the likelihood sigmoid(upper) - sigmoid(lower) into three factors for numerical stability.
        lower = bounds[levels] - scores
        upper = bounds[levels + 1] - scores
        log_sf_lower = -np.logaddexp(0, lower)
        log_cdf_upper = -np.logaddexp(0, -upper)
        gap_factor = -np.expm1(lower - upper)
        loss = penalty / 2 * (weights @ weights) - np.sum(
            log_sf_lower + log_cdf_upper + np.log(gap_factor)
        )

        grad_lower = 1 / gap_factor - np.exp(log_sf_lower)
        grad_upper = np.exp(log_cdf_upper) - 1 / gap_factor
        grad_bounds = np.bincount(levels, grad_lower, len(bounds)) + np.bincount(
            levels + 1, grad_upper, len(bounds)
        )
        grad_increments = np.cumsum(grad_bounds[-2:0:-1])[::-1] * [
            1,
            *np.exp(params[width + 1 :]),
        ]
        grad_weights = penalty * weights - features.transposed_times(
            grad_lower + grad_upper, width
        )
        return loss, np.concatenate([grad_weights, grad_increments])

    cumulative_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    log_odds = np.log(cumulative_probs / (1 - cumulative_probs))
    solution = _minimise(
        loss_and_gradient,
        np.concatenate([np.zeros(width), log_odds[:1], np.log(np.diff(log_odds))]),
    )
    return solution[:width], unpack_thresholds(solution)


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search until the loss plateaus over the history window."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    losses = deque([np.inf], maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        if losses[0] - loss <= _RELATIVE_TOLERANCE * loss:
            return params
        losses.append(loss)
        step = _lbfgs_direction(gradient, history)
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        if step @ (trial[1] - gradient) > 1e-12:
            history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    logger.warning(
        "The fit had not converged after %d steps; consider a greater penalty.",
        _MAX_ITERATIONS,
    )
    return params


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the quasi-Newton direction from past steps and gradient differences, using the two-loop recursion."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
