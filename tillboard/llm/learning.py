"""Utilities for fitting small models to samples of bounded size."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_NEWTON_STEPS = 30
_SOLVER_STEPS = 60


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, matrix: np.ndarray) -> SparseMatrix:
        """Build a sparse matrix from the nonzero entries of a dense matrix."""
        rows, columns = np.nonzero(matrix)
        return cls(rows, columns, matrix[rows, columns], matrix.shape)

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> SparseMatrix:
        """Return the transpose."""
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: SparseMatrix, targets: np.ndarray, l2_penalty: float = 1.0
) -> np.ndarray:
    """Fit a ridge logistic regression and return its weights. Targets may be probabilities."""
    weights = np.zeros(features.shape[1])
    transposed = features.transposed()

    def loss(candidate: np.ndarray) -> float:
        logits = features.times(candidate)
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + l2_penalty / 2 * candidate @ candidate
        )

    def hessian_matvec(vector: np.ndarray) -> np.ndarray:
        return (
            transposed.times(probs * (1 - probs) * features.times(vector))
            + l2_penalty * vector
        )

    for _ in range(_NEWTON_STEPS):
        probs, previous_loss = sigmoid(features.times(weights)), loss(weights)
        step = _solve_conjugate_gradient(
            hessian_matvec, transposed.times(probs - targets) + l2_penalty * weights
        )
        while loss(weights - step) > previous_loss:
            step /= 2
        weights = weights - step
        if previous_loss - loss(weights) < 1e-6:
            break
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system using the conjugate gradient method."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    for _ in range(_SOLVER_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= 1e-6 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / residual_norm_sq * direction
    return solution


class SplitNode(NamedTuple):
    """An internal decision tree node. Rows whose feature is at most ``limit`` go to ``low``."""

    feature: int
    limit: int
    low: SplitNode | float
    high: SplitNode | float


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 4,
    learning_rate: float = 0.3,
) -> list[SplitNode | float]:
    """Fit gradient-boosted trees with logistic loss. Features must be small non-negative integers."""
    trees, logits = [], np.zeros(len(labels))
    for _ in range(num_trees):
        probs = sigmoid(logits)
        trees.append(
            _grow_tree(
                features,
                learning_rate * (labels - probs),
                probs * (1 - probs),
                max_depth,
            )
        )
        logits += predict_tree(trees[-1], features)
    return trees


def predict_tree(tree: SplitNode | float, features: np.ndarray) -> np.ndarray:
    """Return the leaf value for each row."""
    if not isinstance(tree, SplitNode):
        return np.full(len(features), tree)
    low = predict_tree(tree.low, features)
    high = predict_tree(tree.high, features)
    return np.where(features[:, tree.feature] <= tree.limit, low, high)


def tree_to_sql(tree: SplitNode | float, features_col: str) -> str:
    """Convert a tree to a SQL expression over a feature array."""
    if not isinstance(tree, SplitNode):
        return f"{tree!r}D"
    low = tree_to_sql(tree.low, features_col)
    high = tree_to_sql(tree.high, features_col)
    return f"if({features_col}[{tree.feature}] <= {tree.limit}, {low}, {high})"


def _grow_tree(
    features: np.ndarray,
    neg_gradients: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
) -> SplitNode | float:
    """Grow a tree whose leaves are Newton steps, given per-row negative gradients and Hessians."""
    best_gain = neg_gradients.sum() ** 2 / (hessians.sum() + 1) + 1e-3
    best_split = None
    for feature, values in enumerate(features.T if max_depth and len(features) else []):
        cum_grad, cum_hess = (
            np.bincount(values, weights).cumsum()
            for weights in (neg_gradients, hessians)
        )
        gains = cum_grad**2 / (cum_hess + 1) + (cum_grad[-1] - cum_grad) ** 2 / (
            cum_hess[-1] - cum_hess + 1
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return float(neg_gradients.sum() / (hessians.sum() + 1))
    is_low = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(features[mask], neg_gradients[mask], hessians[mask], max_depth - 1)
        for mask in (is_low, ~is_low)
    )
    return SplitNode(*best_split, *children)
