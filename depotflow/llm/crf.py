"""A linear-chain conditional random field with binary labels.

A labelling's score is the sum of the feature weights of its positive tokens, plus a transition
weight for each adjacent pair of positive tokens. With two labels, the other transitions reduce to a
change of bias. Sequences are concatenated, and ``continues`` is false at the first token of each.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_MAX_LOG_ODDS = 40


class Tokens(NamedTuple):
    """Token sequences with sparse features: token ``token[i]`` has feature ``feature[i]``."""

    continues: np.ndarray
    token: np.ndarray
    feature: np.ndarray


@dataclass(frozen=True)
class Crf:
    """A CRF whose parameters are the feature weights, then the bias and the transition weight."""

    parameters: np.ndarray

    @classmethod
    def fit(
        cls, batches: Sequence[tuple[Tokens, np.ndarray]], num_features: int, l2: float
    ) -> "Crf":
        """Maximise the L2-regularised likelihood of ``batches`` of complete sequences and labels."""

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss = l2 * np.sum(parameters**2) / 2
            gradient = l2 * parameters
            for tokens, labels in batches:
                chain = _ForwardBackward(cls(parameters), tokens)
                both_positive = labels & np.roll(labels, 1) & tokens.continues
                gold_score = (
                    np.log(chain.odds[labels]).sum()
                    + np.log(chain.coupling[both_positive]).sum()
                )
                loss += np.log1p(chain.forward).sum() - gold_score
                error = chain.marginals() - labels
                gradient[:-2] += np.bincount(
                    tokens.feature, error[tokens.token], num_features
                )
                gradient[-2:] += (
                    error.sum(),
                    chain.pair_marginals().sum() - both_positive.sum(),
                )
            return loss, gradient

        num_positive = sum(labels.sum() for _, labels in batches)
        num_tokens = sum(len(labels) for _, labels in batches)
        initial_params = np.zeros(num_features + 2)
        initial_params[-2] = np.log(
            (num_positive + 0.5) / (num_tokens - num_positive + 1)
        )
        return cls(
            _minimise_lbfgs(objective, initial_params) if num_tokens else initial_params
        )

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return the probability that each token is positive, given its entire sequence."""
        return _ForwardBackward(self, tokens).marginals()


class _ForwardBackward:
    """Forward and backward messages, each stored as the odds of a positive label per token."""

    def __init__(self, model: Crf, tokens: Tokens):
        bias, transition = model.parameters[-2:]
        self._continues = tokens.continues
        scores = np.bincount(
            tokens.token, model.parameters[tokens.feature], len(tokens.continues)
        )
        self.odds = _exp(scores + bias)
        self.coupling = np.where(tokens.continues, _exp(transition), 1.0)
        self.forward = _filtered_odds(self.odds, self.coupling)
        self.backward = _filtered_odds(
            self.odds[::-1], np.roll(self.coupling, -1)[::-1]
        )[::-1]

    def marginals(self) -> np.ndarray:
        joint = self.forward * self.backward
        return joint / (joint + self.odds)

    def pair_marginals(self) -> np.ndarray:
        """Return the probability that a token and its predecessor in the sequence are both positive."""
        prev_forward = np.roll(self.forward, 1)
        joint = prev_forward * self.coupling * self.backward
        return self._continues * joint / (1 + prev_forward + self.backward + joint)


def _exp(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))


def _filtered_odds(odds: np.ndarray, coupling: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = odds[t] * (1 + coupling[t] * x[t - 1]) / (1 + x[t - 1])``."""
    return _prefix_scan(odds * coupling, odds, np.ones(len(odds)))


def _prefix_scan(p: np.ndarray, q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Apply the maps ``x -> (p * x + q) / (r * x + 1)`` in order from 0, and return every result.

    These maps are closed under composition. Composing adjacent pairs halves the chain, so a text
    of any length takes linear work in a logarithmic number of array operations.
    """
    if len(q) < 2:
        return q
    p1, q1, r1 = p[:-1:2], q[:-1:2], r[:-1:2]
    p2, q2, r2 = p[1::2], q[1::2], r[1::2]
    scale = 1 / (r2 * q1 + 1)
    x = np.empty(len(q))
    x[0] = q[0]
    x[1::2] = _prefix_scan(
        (p2 * p1 + q2 * r1) * scale, (p2 * q1 + q2) * scale, (r2 * p1 + r1) * scale
    )
    x[2::2] = (p[2::2] * x[1:-1:2] + q[2::2]) / (r[2::2] * x[1:-1:2] + 1)
    return x


def _minimise_lbfgs(
    objective: Callable, params: np.ndarray, max_iterations: int = 60
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    history = deque(maxlen=10)
    loss, gradient = objective(params)
    for _ in range(max_iterations):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= np.abs(gradient).max() + 1
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        if -gradient @ direction < 1e-5 * (1 + loss):
            break

        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    return params
