"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

All grades share one score: ``P(grade above k) = sigmoid(score - thresholds[k])``, where the score
is the sum of the active features' weights and the thresholds are in ascending order.
"""

import numpy as np

_NUM_STEPS = 400
_LEARNING_RATE = 0.2


def fit_ordinal(
    rows: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    penalties: np.ndarray,
    ridge: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and ascending thresholds by projected Adam on the penalised loss.

    Example ``rows[i]`` has feature ``features[i]``. ``labels`` encodes the grades as consecutive
    integers from 0. A weight ``w`` adds its feature's ``penalty * (w + ridge * w**2 / 2)`` to the
    loss.
    """
    # Parameter layout: the weights, the first threshold, then the log of each threshold increment.
    parameters = np.zeros(len(penalties) + labels.max())
    weights, raw_thresholds = np.split(parameters, [len(penalties)])
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _NUM_STEPS + 1):
        scores = np.bincount(rows, weights[features], len(labels))
        score_grad, threshold_grad = _compute_gradients(
            scores, labels, _compute_thresholds(raw_thresholds)
        )
        weight_grad = np.bincount(features, score_grad[rows], len(weights))
        raw_threshold_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.exp(raw_thresholds[1:])
        )
        gradient = np.append(
            weight_grad + penalties * (1 + ridge * weights), raw_threshold_grad
        )

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
        parameters -= _LEARNING_RATE * (1 - step / _NUM_STEPS) * direction
        np.maximum(weights, 0, out=weights)
    return weights, _compute_thresholds(raw_thresholds)


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability of a grade above each threshold, for every score."""
    return _sigmoid(scores[:, None] - thresholds)


def _compute_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(raw_thresholds[:1], np.exp(raw_thresholds[1:])))


def _compute_gradients(
    scores: np.ndarray, labels: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to scores and thresholds."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    prob_below = _sigmoid(bounds[labels] - scores)
    prob_above = _sigmoid(scores - bounds[labels + 1])
    widths = np.diff(bounds)
    width_term = (np.exp(-widths) / -np.expm1(-widths))[labels]
    lower_grad = np.bincount(labels, prob_below + width_term)
    upper_grad = np.bincount(labels, -prob_above - width_term)
    return prob_above - prob_below, lower_grad[1:] + upper_grad[:-1]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
