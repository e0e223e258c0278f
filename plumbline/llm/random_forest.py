"""A binary random forest classifier, fitted on a bounded sample and evaluated as plain SQL expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Split:
    """An internal tree node. A leaf is a float: the fraction of its training examples that are positive."""

    feature: int
    at_most: float
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class RandomForest:
    features: tuple[str, ...]
    trees: tuple[Split | float, ...]

    def probability(self) -> Column:
        """Return the mean prediction of all trees, computed from the columns named in `features`."""
        # In an array, each tree compiles to its own method; a single sum would be too large for the JIT compiler.
        votes = F.array(*(F.expr(self._case(tree)) for tree in self.trees))
        return F.aggregate(votes, F.lit(0.0), lambda acc, vote: acc + vote) / len(
            self.trees
        )

    def _case(self, node: Split | float) -> str:
        if not isinstance(node, Split):
            return f"{node!r}D"
        condition = f"`{self.features[node.feature]}` <= {node.at_most!r}D"
        return f"IF({condition}, {self._case(node.low)}, {self._case(node.high)})"


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    features: Sequence[str],
    trees: int = 32,
    max_depth: int = 9,
    min_leaf: int = 2,
) -> RandomForest:
    """Fit each tree on a bootstrap sample, choosing each split by Gini impurity over a random subset of features."""
    rng = np.random.default_rng(0)
    max_features = int(np.ceil(np.sqrt(len(features))))

    def build_tree(rows: np.ndarray, depth_left: int) -> Split | float:
        positive_rate = float(labels[rows].mean())
        if not depth_left or positive_rate in (0, 1):
            return positive_rate
        non_constant = (
            feature
            for feature in rng.permutation(len(features))
            if np.ptp(samples[rows, feature]) > 0
        )
        splits = [
            (*_find_best_split(samples[rows, i], labels[rows], min_leaf), i)
            for i, _ in zip(non_constant, range(max_features))
        ]
        impurity, threshold, feature = min(splits, default=(np.inf, 0, 0))
        if impurity == np.inf:
            return positive_rate
        is_low = samples[rows, feature] <= threshold
        return Split(
            int(feature),
            threshold,
            build_tree(rows[is_low], depth_left - 1),
            build_tree(rows[~is_low], depth_left - 1),
        )

    bootstrap_indices = (
        rng.integers(len(labels), size=len(labels)) for _ in range(trees)
    )
    return RandomForest(
        tuple(features),
        tuple(build_tree(rows, max_depth) for rows in bootstrap_indices),
    )


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """Return the best split's weighted Gini impurity and threshold. The impurity is infinite if no split is valid."""
    order = np.argsort(values)
    values = values[order]
    positives = np.cumsum(labels[order])
    n_left = np.arange(1, len(values))
    positives_left = positives[:-1]
    n_right = len(values) - n_left
    positives_right = positives[-1] - positives_left
    impurity = positives_left * (1 - positives_left / n_left) + positives_right * (
        1 - positives_right / n_right
    )
    midpoints = (values[:-1] + values[1:]) / 2
    impurity[(midpoints >= values[1:]) | (np.minimum(n_left, n_right) < min_leaf)] = (
        np.inf
    )
    return float(impurity.min()), float(midpoints[impurity.argmin()])
