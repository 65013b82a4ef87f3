"""Gradient-boosted trees for binary classification, fitted on a bounded sample, scored in SQL."""

from dataclasses import dataclass

import numpy as np

# L2 regularisation strength for leaf values.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Split:
    """A decision node. Rows whose `feature` is at most `limit` go `below`, the others `above`."""

    feature: int
    limit: float
    below: "Split | float"
    above: "Split | float"


Tree = Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the log-odds of the positive class."""

    trees: tuple[Tree, ...]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of `features`."""
        return sum(
            (_values(tree, features) for tree in self.trees), np.zeros(len(features))
        )

    def sql(self, features_col: str) -> str:
        """Return a SQL expression that predicts the log-odds from the array `features_col`."""
        return " + ".join(_sql(tree, features_col) for tree in self.trees)


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    count: int = 40,
    max_depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit `count` trees to minimise the logistic loss, with one Newton step per tree."""
    binned = [np.unique(column, return_inverse=True) for column in features.T]
    trees, log_odds = [], np.zeros(len(labels))
    for _ in range(count):
        probs = 1 / (1 + np.exp(-log_odds))
        grad_hess = np.array([learning_rate * (labels - probs), probs * (1 - probs)])
        trees.append(_grow_tree(binned, grad_hess, np.arange(len(labels)), max_depth))
        log_odds += _values(trees[-1], features)
    return BoostedTrees(tuple(trees))


def _grow_tree(
    binned: list[tuple], grad_hess: np.ndarray, rows: np.ndarray, depth: int
) -> Tree:
    """Greedily grow a tree on `rows`, given each row's scaled negative gradient and Hessian."""
    node_stats = grad_hess[:, rows]
    total = node_stats.sum(axis=1, keepdims=True)
    best_gain = _gain(total).item() + 1e-6
    best_split = None
    for feature, (values, bins) in enumerate(binned if depth else []):
        left_sums = np.cumsum(
            [np.bincount(bins[rows], stat, len(values)) for stat in node_stats], axis=1
        )
        gains = _gain(left_sums) + _gain(total - left_sums)
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, gains.argmax())
    if best_split is None:
        return (total[0] / (total[1] + _L2_PENALTY)).item()
    feature, split_bin = best_split
    values, bins = binned[feature]
    is_left = bins[rows] <= split_bin
    branches = (
        _grow_tree(binned, grad_hess, rows[mask], depth - 1)
        for mask in (is_left, ~is_left)
    )
    return Split(feature, float(values[split_bin]), *branches)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _values(tree: Tree, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    is_left = features[:, tree.feature] <= tree.limit
    return np.where(
        is_left, _values(tree.below, features), _values(tree.above, features)
    )


def _sql(tree: Tree, features_col: str) -> str:
    if not isinstance(tree, Split):
        return f"({tree!r}D)"
    branches = f"{_sql(tree.below, features_col)}, {_sql(tree.above, features_col)}"
    return f"IF({features_col}[{tree.feature}] <= {tree.limit!r}D, {branches})"
