"""Gradient-boosted trees trained on a bounded sample of integer features and compiled to a single SQL expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEARNING_RATE = 0.4
LEAF_PENALTY = 1.0
MIN_GAIN = 0.1


@dataclass(frozen=True)
class Leaf:
    value: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        return np.full(len(features), self.value)

    def sql(self, column: str) -> str:
        return f"{self.value!r}D"


@dataclass(frozen=True)
class Split:
    feature: int
    limit: int
    low: Leaf | Split
    high: Leaf | Split

    def predict(self, features: np.ndarray) -> np.ndarray:
        is_left = features[:, self.feature] <= self.limit
        return np.where(
            is_left, self.low.predict(features), self.high.predict(features)
        )

    def sql(self, column: str) -> str:
        return f"if({column}[{self.feature}] <= {self.limit}, {self.low.sql(column)}, {self.high.sql(column)})"


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble whose positive-class log-odds are `slope * sum(tree outputs) + intercept`."""

    trees: tuple[Leaf | Split, ...]
    slope: float = 1.0
    intercept: float = 0.0

    @staticmethod
    def fit(
        features: np.ndarray, labels: np.ndarray, n_trees: int = 30, max_depth: int = 4
    ) -> BoostedTrees:
        """Fit the ensemble by minimising logistic loss with one Newton step per tree."""
        levels, codes = zip(
            *(np.unique(column, return_inverse=True) for column in features.T)
        )
        trees, log_odds = [], np.zeros(len(labels))
        for _ in range(n_trees):
            probs = _sigmoid(log_odds)
            trees.append(
                _grow_tree(
                    np.array(codes),
                    levels,
                    labels - probs,
                    probs * (1 - probs),
                    max_depth,
                )
            )
            log_odds += trees[-1].predict(features)
        return BoostedTrees(tuple(trees))

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy calibrated with Platt scaling. The given rows must be held out from training."""
        n_positive = labels.sum()
        n_negative = len(labels) - labels.sum()
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        inputs = np.column_stack([self._sum(features), np.ones(len(labels))])
        weights = np.zeros(2)
        for _ in range(25):
            probs = _sigmoid(inputs @ weights)
            hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-6 * np.eye(2)
            weights += np.linalg.solve(hessian, inputs.T @ (targets - probs))
        return BoostedTrees(self.trees, *weights.tolist())

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self._sum(features) + self.intercept)

    def probability_sql(self, column: str) -> str:
        """Return the SQL equivalent of `probability` for an array column of features."""
        total = " + ".join(tree.sql(column) for tree in self.trees)
        return f"1 / (1 + exp(-({self.slope!r}D * ({total}) + {self.intercept!r}D)))"

    def _sum(self, features: np.ndarray) -> np.ndarray:
        return sum(tree.predict(features) for tree in self.trees)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _grow_tree(
    codes: np.ndarray,
    levels: tuple[np.ndarray, ...],
    residuals: np.ndarray,
    weights: np.ndarray,
    depth: int,
) -> Leaf | Split:
    """Grow a tree greedily. `codes[feature, row]` is the index of that row's value in `levels[feature]`."""
    total_residual = residuals.sum()
    total_weight = weights.sum()
    best_score = total_residual**2 / (total_weight + LEAF_PENALTY) + MIN_GAIN
    best_split = None
    for feature, column in enumerate(codes if depth else ()):
        left_residual, left_weight = (
            np.cumsum(np.bincount(column, values)) for values in (residuals, weights)
        )
        split_scores = left_residual**2 / (left_weight + LEAF_PENALTY)
        split_scores += (total_residual - left_residual) ** 2 / (
            total_weight - left_weight + LEAF_PENALTY
        )
        if split_scores.max() > best_score:
            best_score = split_scores.max()
            best_split = (feature, split_scores.argmax())
    if best_split is None:
        return Leaf(
            float(LEARNING_RATE * total_residual / (total_weight + LEAF_PENALTY))
        )
    feature, code = best_split
    is_left = codes[feature] <= code
    children = (
        _grow_tree(codes[:, mask], levels, residuals[mask], weights[mask], depth - 1)
        for mask in (is_left, ~is_left)
    )
    return Split(feature, int(levels[feature][code]), *children)
