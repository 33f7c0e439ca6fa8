"""Learning a classifier from trusted positives and unlabelled rows.

The risk of calling unlabelled rows negative is corrected by the class prior, the
share of positives among them, and kept from going below zero, which would mean that
the model is fitting single unlabelled positives.  Rows are sparse: each has some
feature numbers, with a value each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class SparseRows:
    """Rows as flat arrays: row ``i`` has the features ``index[start[i]:start[i + 1]]``."""

    index: np.ndarray
    value: np.ndarray
    start: np.ndarray

    @classmethod
    def from_lists(cls, indexes: list[np.ndarray], values: list[np.ndarray]) -> SparseRows:
        start = np.zeros(len(indexes) + 1, np.int64)
        start[1:] = np.cumsum([len(x) for x in indexes])
        empty = [np.zeros(0)]
        return cls(
            np.concatenate(indexes or empty).astype(np.int32), np.concatenate(values or empty).astype(np.float32), start
        )

    def __len__(self) -> int:
        return len(self.start) - 1

    def only(self, wanted: np.ndarray) -> SparseRows:
        """The same rows with those features that ``wanted`` marks."""
        kept = wanted[self.index]
        return SparseRows(self.index[kept], self.value[kept], np.concatenate([[0], np.cumsum(kept)])[self.start])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(weights[self.index] * self.value, dtype=np.float64)])
        return sums[self.start[1:]] - sums[self.start[:-1]]

    def spread(self, per_row: np.ndarray, features: int) -> np.ndarray:
        """Sum over rows of ``per_row`` times the row, the gradient of ``dot``."""
        return np.bincount(self.index, np.repeat(per_row, np.diff(self.start)) * self.value, features)


@dataclass
class LinearModel:
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, rows: SparseRows) -> np.ndarray:
        """Chance between 0 and 1 that each row is positive."""
        return _sigmoid(rows.dot(self.weights) + self.bias)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_positive_unlabelled(
    positive: SparseRows,
    unlabelled: SparseRows,
    features: int,
    prior: float,
    steps: int = 200,
    rate: float = 0.05,
    decay: float = 1e-5,
) -> LinearModel:
    """A logistic model with the least non-negative risk

    ``prior * E_pos[loss(+)] + max(0, E_unl[loss(-)] - prior * E_pos[loss(-)])``,

    found by Adam steps over all rows.  While the second part is below zero the steps
    only undo it.  At the end the intercept is set so that unlabelled rows score the
    class prior on average.  Without positives or without unlabelled rows the model knows
    nothing but the prior and scores every row with it.
    """
    bias = float(np.log(prior / (1 - prior)))
    parameters = np.zeros(features + 1)
    parameters[-1] = bias
    if not len(positive) or not len(unlabelled):
        return LinearModel(parameters[:-1], bias, prior)
    mean, square = np.zeros(features + 1), np.zeros(features + 1)
    for step in range(1, steps + 1):
        in_pos = positive.dot(parameters[:-1]) + parameters[-1]
        in_unl = unlabelled.dot(parameters[:-1]) + parameters[-1]
        negative_risk = np.logaddexp(0, in_unl).mean() - prior * np.logaddexp(0, in_pos).mean()
        of_pos = -prior * _sigmoid(in_pos) / len(positive)
        of_unl = _sigmoid(in_unl) / len(unlabelled)
        if negative_risk < 0:
            of_pos, of_unl = -of_pos, -of_unl
        else:
            of_pos = of_pos - prior * _sigmoid(-in_pos) / len(positive)
        gradient = np.append(positive.spread(of_pos, features) + unlabelled.spread(of_unl, features), of_pos.sum() + of_unl.sum())
        gradient[:-1] += decay * parameters[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        parameters -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    shift = _shift_to_mean(unlabelled.dot(parameters[:-1]) + parameters[-1], prior)
    return LinearModel(parameters[:-1], float(parameters[-1]) + shift, prior)


def _shift_to_mean(logits: np.ndarray, mean: float) -> float:
    """What to add to ``logits`` for their chances to have the given mean."""
    low, high = -20.0, 20.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (low, middle) if _sigmoid(logits + middle).mean() > mean else (middle, high)
    return low


def estimate_prior(positive_scores: np.ndarray, unlabelled_scores: np.ndarray) -> float:
    """Share of positives among unlabelled rows, from scores of rows not fitted on.

    Above any cut, unlabelled rows hold at least ``prior`` times the share of positives
    found there, so the least ratio of the two shares bounds the prior; a cut must keep
    a fifth of the positives, which keeps chance out of the ratio.
    """
    cuts = np.quantile(positive_scores, np.linspace(0, 0.8, 81))
    found = np.array([(positive_scores >= c).mean() for c in cuts])
    there = np.array([(unlabelled_scores >= c).mean() for c in cuts])
    return float(np.clip((there / found).min(), 0.01, 0.99))
