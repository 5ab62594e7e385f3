"""Gradient-boosted decision trees for binary classification, evaluated as a single SQL expression.

Each tree is fitted to the first and second derivatives of the logistic loss (Friedman, "Greedy Function Approximation",
2001; Chen and Guestrin, "XGBoost", 2016). Split finding uses histograms over the quantile bins of each feature.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Split:
    """A tree node that routes rows with `feature` <= `threshold` to `low`. Leaves are log-odds contributions."""

    feature: str
    threshold: float
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    base: float
    trees: tuple[Split | float, ...]

    def probability(self) -> Column:
        """Return the positive-class probability, computed from numeric columns named after the features."""
        terms = [_tree_to_sql(tree) for tree in (self.base, *self.trees)]
        # Sum pairwise to keep the expression shallow even with many trees.
        while len(terms) > 1:
            terms = [
                f"({' + '.join(terms[i : i + 2])})" for i in range(0, len(terms), 2)
            ]
        return F.expr(f"1 / (1 + exp(-{terms[0]}))")


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. `ridge` is the L2 leaf penalty, and `min_gain` the minimum loss reduction per split."""

    n_trees: int = 40
    depth: int = 4
    learning_rate: float = 0.3
    ridge: float = 1.0
    min_gain: float = 0.1
    bins: int = 64

    def fit(
        self, feature_names: Sequence[str], features: np.ndarray, labels: np.ndarray
    ) -> BoostedTrees:
        """Fit to a feature matrix and 0/1 labels. With no examples, the model slightly favours the negative class."""
        base_margin = float(
            np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))
        )
        if not len(labels):
            return BoostedTrees(base_margin, ())
        thresholds = [
            _compute_split_thresholds(values, self.bins) for values in features.T
        ]
        binned = np.column_stack(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(thresholds, features.T)
            ]
        )
        margins = np.full(len(labels), base_margin)

        def grow_tree(rows: np.ndarray, depth: int) -> Split | float:
            probs = 1 / (1 + np.exp(-margins[rows]))
            residuals = labels[rows] - probs
            hessians = probs * (1 - probs)
            if depth and (split := self._best_split(binned[rows], residuals, hessians)):
                feature_index, split_bin = split
                is_low = binned[rows, feature_index] <= split_bin
                children = grow_tree(rows[is_low], depth - 1), grow_tree(
                    rows[~is_low], depth - 1
                )
                return Split(
                    feature_names[feature_index],
                    float(thresholds[feature_index][split_bin]),
                    *children,
                )
            leaf_value = float(
                self.learning_rate * residuals.sum() / (hessians.sum() + self.ridge)
            )
            margins[rows] += leaf_value
            return leaf_value

        return BoostedTrees(
            base_margin,
            tuple(
                grow_tree(np.arange(len(labels)), self.depth)
                for _ in range(self.n_trees)
            ),
        )

    def _best_split(
        self, binned: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
    ) -> tuple[int, int] | None:
        """Return the best split as (feature index, last bin of the low child), or None if its gain is too small."""

        def cumulative_histogram(weights: np.ndarray) -> np.ndarray:
            return np.cumsum(
                [np.bincount(column, weights, self.bins) for column in binned.T], axis=1
            )

        def score(residual_sums: np.ndarray, hessian_sums: np.ndarray) -> np.ndarray:
            return residual_sums**2 / (hessian_sums + self.ridge) / 2

        low_residual = cumulative_histogram(residuals)
        low_hessian = cumulative_histogram(hessians)
        scores = score(low_residual, low_hessian) + score(
            residuals.sum() - low_residual, hessians.sum() - low_hessian
        )
        if scores.max() - score(residuals.sum(), hessians.sum()) <= max(
            self.min_gain, 1e-9
        ):
            return None
        return divmod(int(scores.argmax()), self.bins)


def _compute_split_thresholds(values: np.ndarray, bins: int) -> np.ndarray:
    """Return fewer than `bins` midpoints between adjacent distinct values, chosen by quantile if there are too many."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= bins:
        return midpoints
    indices = np.searchsorted(midpoints, np.quantile(values, np.arange(1, bins) / bins))
    return np.unique(midpoints.take(indices, mode="clip"))


def _tree_to_sql(tree: Split | float) -> str:
    if isinstance(tree, Split):
        return f"IF({tree.feature} <= {tree.threshold!r}D, {_tree_to_sql(tree.low)}, {_tree_to_sql(tree.high)})"
    return f"({tree!r}D)"
