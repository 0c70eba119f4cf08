"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse binary features.

All grades share one linear score: ``P(grade > j) = sigmoid(score - thresholds[j])``.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

from hoopmart.llm.arrays import offsets_to_segment_ids

_TOLERANCE = 1e-7
_LBFGS_HISTORY_SIZE = 12


class Examples(NamedTuple):
    """Weighted training examples in compressed sparse row (CSR) layout.

    Row ``i`` has label ``grades[i]``, occurs ``counts[i]`` times, and has the active features
    ``features[offsets[i]:offsets[i + 1]]``.
    """

    features: np.ndarray
    offsets: np.ndarray
    grades: np.ndarray
    counts: np.ndarray


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -x))


def fit_cumulative_link(
    examples: Examples, feature_count: int, l2_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds to maximise log-likelihood minus ``l2_penalty / 2 * |weights|**2``.

    Grades must be consecutive from 0. Weights are parameterised as squares to stay non-negative.
    Thresholds are parameterised as the first value and log increments, which keeps them ordered.
    """
    sizes = np.bincount(examples.grades, examples.counts)
    return fit_from_loss_sums(
        partial(loss_sums, examples), sizes, feature_count, l2_penalty
    )


def fit_from_loss_sums(
    compute_loss_sums: Callable[[np.ndarray, np.ndarray], np.ndarray],
    sizes: np.ndarray,
    feature_count: int,
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model from a ``loss_sums`` callback and the example count per grade (``sizes``).

    Equivalent to ``fit_cumulative_link``, but the examples need not be held locally.
    """
    if len(sizes) < 2:
        return np.zeros(feature_count), np.zeros(0)
    cumulative_counts = np.cumsum(sizes)[:-1]
    initial_thresholds = np.log(cumulative_counts / (sizes.sum() - cumulative_counts))

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sqrt_weights, first_threshold, log_increments = np.split(
            params, [feature_count, feature_count + 1]
        )
        return sqrt_weights**2, np.append(first_threshold, np.exp(log_increments))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, increments = unpack(params)
        totals = compute_loss_sums(weights, np.cumsum(increments))
        (loss,), weight_grad, threshold_grad = np.split(totals, [1, feature_count + 1])
        increment_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, increments[1:]
        )
        gradient = np.append(
            2 * params[:feature_count] * (weight_grad + l2_penalty * weights),
            increment_grad,
        )
        return loss + l2_penalty / 2 * weights @ weights, gradient

    initial_params = np.concatenate(
        [
            np.full(feature_count, 0.1),
            initial_thresholds[:1],
            np.log(np.diff(initial_thresholds)),
        ]
    )
    weights, increments = unpack(_minimise_lbfgs(objective, initial_params))
    return weights, np.cumsum(increments)


def loss_sums(
    examples: Examples, weights: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the loss, weight gradient and threshold gradient as one vector, additive over examples."""
    row_ids = offsets_to_segment_ids(examples.offsets)
    scores = np.bincount(row_ids, weights[examples.features], len(examples.grades))
    loss, score_grad, threshold_grad = _loss_and_gradients(scores, thresholds, examples)
    weight_grad = np.bincount(examples.features, score_grad[row_ids], len(weights))
    return np.concatenate([[loss], weight_grad, threshold_grad])


def _loss_and_gradients(
    scores: np.ndarray, thresholds: np.ndarray, examples: Examples
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients with respect to scores and thresholds."""
    grades, counts = examples.grades, examples.counts
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    upper_cdf = sigmoid(cutpoints[grades + 1] - scores)
    lower_cdf = sigmoid(cutpoints[grades] - scores)
    # Work in log space, because the probability of an example with many features can underflow.
    neg_log_likelihood = (
        np.logaddexp(0, scores - cutpoints[grades + 1])
        + np.logaddexp(0, cutpoints[grades] - scores)
        - np.log(-np.expm1(-np.diff(cutpoints)))[grades]
    )
    gap_term = (1 / np.expm1(np.diff(cutpoints)))[grades]
    upper_grad = counts * (upper_cdf - 1 - gap_term)
    lower_grad = counts * (lower_cdf + gap_term)
    cutpoint_grad = np.bincount(
        np.append(grades + 1, grades), np.append(upper_grad, lower_grad), len(cutpoints)
    )
    return counts @ neg_log_likelihood, -(upper_grad + lower_grad), cutpoint_grad[1:-1]


def _minimise_lbfgs(objective, params: np.ndarray) -> np.ndarray:
    """Run L-BFGS with backtracking line search until the improvement is within tolerance."""
    loss, gradient = objective(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        with np.errstate(all="ignore"):
            while (
                not (trial := objective(params + step))[0]
                <= loss + 1e-4 * gradient @ step
            ):
                step /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= _TOLERANCE * (1 + loss):
            return params
        if step @ grad_delta > 0:
            history = [*history, (step, grad_delta)][-_LBFGS_HISTORY_SIZE:]


def _apply_inverse_hessian(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / (1 + np.linalg.norm(gradient))
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ gradient / (step @ grad_delta))
        gradient = gradient - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    gradient = gradient * (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        gradient = (
            gradient
            + (alphas.pop() - grad_delta @ gradient / (step @ grad_delta)) * step
        )
    return gradient
