"""A linear-chain conditional random field (CRF) with binary labels (Lafferty et al., 2001).

The score of a label sequence is the sum of ``features @ weights`` over positions labelled True,
minus ``switch_cost`` for each transition between different labels.
"""

import itertools
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np

_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-7

type ValueAndSlope = tuple[float, np.ndarray]


@dataclass(frozen=True)
class LinearChainCRF:
    weights: tuple[float, ...]
    switch_cost: float

    def viterbi(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the highest-scoring labels for each chain of feature rows. Ties resolve to True."""
        scores = (features @ np.array(self.weights)).tolist()
        switch_cost = self.switch_cost
        labels = [True] * len(scores)
        for start, stop in itertools.pairwise(offsets.tolist()):
            # Forward pass: each score becomes the margin of the best path ending in True over the
            # best path ending in False.
            for t in range(start + 1, stop):
                margin = scores[t - 1]
                scores[t] += max(margin, -switch_cost) - max(margin - switch_cost, 0.0)
            threshold = 0.0
            for t in range(stop - 1, start - 1, -1):
                labels[t] = scores[t] >= threshold
                threshold = -switch_cost if labels[t] else switch_cost
        return np.array(labels, bool)

    def refit(
        self, features: np.ndarray, labels: np.ndarray, prior_strength: float
    ) -> Self:
        """Fit a MAP estimate on equal-length labelled chains, using this model as the prior mean.

        ``features`` has shape (chains, positions, features) and ``labels`` (chains, positions).
        """
        prior = np.array([*self.weights, self.switch_cost])
        observed = np.append(
            features[labels].sum(axis=0), -np.count_nonzero(np.diff(labels))
        )

        def compute_loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, expected = _forward_backward(
                features, parameters[:-1], parameters[-1]
            )
            deviation = parameters - prior
            loss = (
                log_partition
                - parameters @ observed
                + prior_strength * deviation @ deviation / 2
            )
            return loss, expected - observed + prior_strength * deviation

        *weights, switch_cost = _minimise(compute_loss, prior).tolist()
        return LinearChainCRF(tuple(weights), switch_cost)


def _forward_backward(
    features: np.ndarray, weights: np.ndarray, switch_cost: float
) -> ValueAndSlope:
    """Compute the log partition function and its gradient with the forward-backward algorithm."""
    log_odds = features @ weights
    log_partition = 0.0
    for t in range(1, log_odds.shape[1]):
        log_scale = np.logaddexp(log_odds[:, t - 1] - switch_cost, 0)
        log_odds[:, t] += np.logaddexp(log_odds[:, t - 1], -switch_cost) - log_scale
        log_partition += log_scale.sum()
    log_partition += np.logaddexp(log_odds[:, -1], 0).sum()

    marginals = _sigmoid(log_odds)
    expected_switches = 0.0
    for t in range(log_odds.shape[1] - 2, -1, -1):
        p_true_true = marginals[:, t + 1] * _sigmoid(log_odds[:, t] + switch_cost)
        p_true_false = (1 - marginals[:, t + 1]) * _sigmoid(
            log_odds[:, t] - switch_cost
        )
        marginals[:, t] = p_true_true + p_true_false
        expected_switches += (marginals[:, t + 1] - p_true_true + p_true_false).sum()
    return log_partition, np.append(
        np.tensordot(marginals, features), -expected_switches
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _minimise(
    loss_fn: Callable[[np.ndarray], ValueAndSlope], x: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function using BFGS with a backtracking line search."""
    (loss, grad), inv_hessian = loss_fn(x), np.eye(len(x))
    for _ in range(_MAX_ITERATIONS):
        step = -inv_hessian @ grad
        while (trial := loss_fn(x + step))[0] > loss + 1e-4 * grad @ step:
            step /= 2
        if loss - trial[0] <= _CONVERGENCE_TOLERANCE * abs(loss):
            break
        grad_delta = trial[1] - grad
        projection = np.eye(len(x)) - np.outer(step, grad_delta) / (step @ grad_delta)
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(step, step) / (
            step @ grad_delta
        )
        x, (loss, grad) = x + step, trial
    return x
