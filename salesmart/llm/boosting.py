"""Gradient-boosted trees for a small labelled sample, compiled to SQL so that scoring needs no Python.

Trees are fitted to the gradient and Hessian of the log loss (Friedman, Hastie and Tibshirani, 2000), and their sum is
calibrated to a probability on held-out rows with Platt scaling (Platt, 1999).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

NUM_TREES = 24
MAX_DEPTH = 3

_LEARNING_RATE = 0.5
_L2_PENALTY = 1.0
_MIN_GAIN = 0.5


def _logistic(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class Leaf:
    value: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        return np.full(len(features), self.value)

    def sql(self, columns: Sequence[str]) -> str:
        return f"{self.value}D"


@dataclass(frozen=True)
class Split:
    feature: int
    at_most: int
    low: Leaf | Split
    high: Leaf | Split

    def predict(self, features: np.ndarray) -> np.ndarray:
        is_left = features[:, self.feature] <= self.at_most
        return np.where(
            is_left, self.low.predict(features), self.high.predict(features)
        )

    def sql(self, columns: Sequence[str]) -> str:
        return f"if({columns[self.feature]} <= {self.at_most}, {self.low.sql(columns)}, {self.high.sql(columns)})"


def _grow(
    features: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> Leaf | Split:
    total_grad = gradients.sum()
    total_hess = hessians.sum()
    best_gain = total_grad**2 / (total_hess + _L2_PENALTY) + _MIN_GAIN
    best_split = None
    for feature, column in enumerate(features.T if depth else ()):
        values, bins = np.unique(column, return_inverse=True)
        left_grad, left_hess = (
            np.cumsum(np.bincount(bins, weights))[:-1]
            for weights in (gradients, hessians)
        )
        gains = left_grad**2 / (left_hess + _L2_PENALTY)
        gains += (total_grad - left_grad) ** 2 / (total_hess - left_hess + _L2_PENALTY)
        if gains.max(initial=0) > best_gain:
            split_idx = gains.argmax()
            best_gain = gains[split_idx]
            best_split = (feature, int(values[split_idx] + values[split_idx + 1]) // 2)
    if best_split is None:
        return Leaf(
            round(float(-_LEARNING_RATE * total_grad / (total_hess + _L2_PENALTY)), 4)
        )
    is_left = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow(features[mask], gradients[mask], hessians[mask], depth - 1)
        for mask in (is_left, ~is_left)
    )
    return Split(*best_split, *children)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to calibrated log-odds. With few rows they stay near 1 and 0."""
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    # A fixed upper bound on the Hessian guarantees that every step decreases the loss.
    params = prior
    inv_hessian = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    for _ in range(1000):
        params = params - inv_hessian @ (
            inputs.T @ (_logistic(inputs @ params) - targets) + params - prior
        )
    return round(float(params[0]), 4), round(float(params[1]), 4)


def _select_threshold(scores: np.ndarray, labels: np.ndarray, fn_cost: float) -> float:
    """Return the threshold with the lowest misclassification cost. Ties go to the one nearest the Bayes optimum."""
    thresholds = np.linspace(0.01, 0.99, 99)
    predictions = scores >= thresholds[:, None]
    costs = fn_cost * (~predictions & labels).sum(axis=1) + (predictions & ~labels).sum(
        axis=1
    )
    return round(
        float(
            thresholds[np.lexsort([np.abs(thresholds - 1 / (1 + fn_cost)), costs])[0]]
        ),
        2,
    )


@dataclass(frozen=True)
class BoostedTrees:
    """A calibrated binary classifier over integer features, with its decision threshold."""

    trees: tuple[Leaf | Split, ...]
    slope: float
    intercept: float
    threshold: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        held_out: np.ndarray,
        fn_cost: float,
    ) -> BoostedTrees:
        """Train on the rows that are not ``held_out`` and calibrate on the rest. With no rows, predict negative.

        ``fn_cost`` is the cost of a false negative relative to a false positive.
        """
        train_features = features[~held_out]
        train_labels = labels[~held_out]
        trees = [
            Leaf(
                round(
                    float(
                        np.log(
                            (train_labels.sum() + 0.01) / ((~train_labels).sum() + 1)
                        )
                    ),
                    4,
                )
            )
        ]
        margins = trees[0].predict(train_features)
        for _ in range(NUM_TREES):
            probs = _logistic(margins)
            trees.append(
                _grow(
                    train_features, probs - train_labels, probs * (1 - probs), MAX_DEPTH
                )
            )
            margins += trees[-1].predict(train_features)
            if isinstance(trees[-1], Leaf):
                break
        margins = sum(tree.predict(features[held_out]) for tree in trees)
        slope, intercept = _fit_platt_scaling(margins, labels[held_out])
        threshold = _select_threshold(
            _logistic(slope * margins + intercept), labels[held_out], fn_cost
        )
        return cls(tuple(trees), slope, intercept, threshold)

    def sql(self, columns: Sequence[str]) -> str:
        """Return a SQL expression that computes the predicted probability from the given feature columns."""
        margin = " + ".join(tree.sql(columns) for tree in self.trees)
        return f"1 / (1 + exp(-({self.slope}D * ({margin}) + {self.intercept}D)))"
