"""Positive-unlabelled (PU) learning of a logistic model with the non-negative risk estimator of Kiryo et al. (2017).

Unlabelled rows contain positives at the rate of the class prior. The negative-class risk is therefore the loss of all
unlabelled rows treated as negatives, minus the prior times the loss of the positives treated as negatives. The true
risk cannot be below zero; when this estimate is, the model is overfitting, and the gradient step is reversed.

The loss is the squared error of the probability. It gives calibrated scores, and because it is bounded, a slightly
wrong prior shifts the scores only slightly.
"""

from typing import NamedTuple

import numpy as np

_MOMENTUM, _SQUARED_MOMENTUM = 0.9, 0.999


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def transposed_times(self, gradients: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * gradients[self.rows], n_columns)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def compute_risk_gradients(
    logits: np.ndarray, is_positive: np.ndarray, prior: float, non_negative: bool = True
) -> tuple[np.ndarray, float]:
    """Return the per-logit gradient of the non-negative (or unbiased) risk, and the estimated negative-class risk."""
    pos_weights = prior * is_positive / is_positive.sum()
    neg_weights = ~is_positive / (~is_positive).sum() - pos_weights
    probs = sigmoid(logits)
    negative_risk = float(neg_weights @ probs**2)
    is_overfitting = non_negative and negative_risk < 0
    prob_grads = (
        -neg_weights * probs
        if is_overfitting
        else pos_weights * (probs - 1) + neg_weights * probs
    )
    return 2 * prob_grads * probs * (1 - probs), negative_risk


def fit_non_negative_pu(
    examples: SparseRows,
    n_features: int,
    is_positive: np.ndarray,
    prior: float,
    steps: int,
    lr: float,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias with full-batch Adam and a linearly decaying learning rate.

    ``is_positive`` marks the labelled positive rows. Features are evidence for the positive class, so weights are
    clipped at 0 and a row with no features scores lowest. The bias cannot overfit, so it always uses the gradient of
    the unbiased risk.
    """
    parameters = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, steps + 1):
        logits = examples.times(parameters) + parameters[-1]
        logit_grads, _ = compute_risk_gradients(logits, is_positive, prior)
        weight_grads = (
            examples.transposed_times(logit_grads, n_features)
            + l2_penalty * parameters[:-1]
        )
        gradient = np.append(
            weight_grads,
            compute_risk_gradients(logits, is_positive, prior, non_negative=False)[
                0
            ].sum(),
        )
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SQUARED_MOMENTUM) * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - _MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - _SQUARED_MOMENTUM**step)) + 1e-8)
        )
        parameters -= lr * (1 - (step - 1) / steps) * direction
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])
