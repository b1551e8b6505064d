"""Gradient-boosted decision trees that are fitted on a bounded sample and applied as SQL."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from holdfast.llm.logistic import sigmoid

_RIDGE = 1.0
_MIN_GAIN = 0.5


@dataclass(frozen=True)
class Split:
    """Node that routes a row to ``low`` if its feature is at most ``limit``. Leaves are floats."""

    feature: int
    limit: float
    low: Split | float
    high: Split | float


Tree = Split | float


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 30,
    max_depth: int = 4,
    learning_rate: float = 0.5,
) -> tuple[Tree, ...]:
    """Fit trees by Newton boosting on log loss. Their outputs sum to the predicted log odds."""
    feature_bins = [np.unique(column, return_inverse=True) for column in features.T]

    def build_tree(rows: np.ndarray, depth_left: int) -> Tree:
        grad_sum = neg_gradients[rows].sum()
        hess_sum = hessians[rows].sum()
        best_gain = _gain(grad_sum, hess_sum) + _MIN_GAIN
        best_split = None
        for feature, (values, bin_indices) in enumerate(
            feature_bins if depth_left else []
        ):
            left_grad, left_hess = (
                np.bincount(bin_indices[rows], weights[rows], len(values)).cumsum()[:-1]
                for weights in (neg_gradients, hessians)
            )
            gains = _gain(left_grad, left_hess) + _gain(
                grad_sum - left_grad, hess_sum - left_hess
            )
            if len(gains) and gains[idx := gains.argmax()] > best_gain:
                best_gain = gains[idx]
                best_split = (feature, float(values[idx : idx + 2].mean()))
        if best_split is None:
            return round(float(learning_rate * grad_sum / (hess_sum + _RIDGE)), 4)
        mask = features[rows, best_split[0]] <= best_split[1]
        return Split(
            *best_split,
            build_tree(rows[mask], depth_left - 1),
            build_tree(rows[~mask], depth_left - 1),
        )

    trees, log_odds = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probabilities = sigmoid(log_odds)
        neg_gradients, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        trees.append(build_tree(np.arange(len(labels)), max_depth))
        log_odds += apply_trees(trees[-1:], features)
    return tuple(trees)


def apply_trees(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Return the sum of the tree predictions for each row of ``features``."""

    def predict(tree: Tree) -> np.ndarray | float:
        if not isinstance(tree, Split):
            return tree
        return np.where(
            features[:, tree.feature] <= tree.limit,
            predict(tree.low),
            predict(tree.high),
        )

    return sum(map(predict, trees), np.zeros(len(features)))


def trees_to_sql(trees: Sequence[Tree], columns: Sequence[str]) -> str:
    """Build a SQL expression over the feature ``columns`` that sums the tree predictions."""

    def to_sql(tree: Tree) -> str:
        if not isinstance(tree, Split):
            return f"{tree}D"
        return f"if({columns[tree.feature]} <= {tree.limit}D, {to_sql(tree.low)}, {to_sql(tree.high)})"

    return " + ".join(map(to_sql, trees))


def _gain(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
    """Return twice the loss reduction of the optimal leaf for these gradient and Hessian sums."""
    return grad_sum**2 / (hess_sum + _RIDGE)
