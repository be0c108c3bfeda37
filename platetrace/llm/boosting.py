"""Gradient-boosted trees that are fitted on a small sample and applied as a SQL expression.

Spark ML's models score one vector per row through a JVM function. As nested ``CASE`` expressions,
trees can also score every element of an array, in place and without a shuffle.
"""

from dataclasses import dataclass

import numpy as np

_MAX_BINS = 32
_L2_REGULARISATION = 1.0
_MIN_GAIN = 0.5


@dataclass(frozen=True)
class Split:
    """A decision node: feature values <= ``threshold`` go to ``low``. Float children are leaves."""

    feature: int
    threshold: float
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble that predicts log-odds as ``slope * sum(tree outputs) + intercept``."""

    trees: tuple[Split | float, ...]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int,
        depth: int,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on the logistic loss, using quantile-binned features."""
        bin_edges = [_compute_bin_edges(column) for column in features.T]
        bins = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, features.T)
            ]
        )

        def build_tree(
            indices: np.ndarray, probs: np.ndarray, remaining_depth: int
        ) -> Split | float:
            residuals = (labels - probs)[indices]
            hessians = (probs * (1 - probs))[indices]
            split = (
                _find_best_split(bins[indices], residuals, hessians)
                if remaining_depth
                else None
            )
            if split is None:
                return float(
                    learning_rate
                    * residuals.sum()
                    / (hessians.sum() + _L2_REGULARISATION)
                )
            feature, split_bin = split
            is_low = bins[indices, feature] <= split_bin
            children = (
                build_tree(indices[mask], probs, remaining_depth - 1)
                for mask in (is_low, ~is_low)
            )
            return Split(feature, float(bin_edges[feature][split_bin]), *children)

        fitted_trees = []
        margins = np.zeros(len(features))
        for _ in range(trees):
            fitted_trees.append(
                build_tree(np.arange(len(features)), _sigmoid(margins), depth)
            )
            margins += _predict_tree(fitted_trees[-1], features)
        return cls(tuple(fitted_trees))

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Refit slope and intercept on held-out rows using Platt scaling with smoothed targets."""
        positives = labels.sum()
        negatives = len(labels) - labels.sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        design = np.column_stack([self._sums(features), np.ones(len(features))])
        coefficients = np.zeros(2)
        for _ in range(30):
            probs = _sigmoid(design @ coefficients)
            hessian = design.T * (probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
            coefficients += np.linalg.solve(hessian, design.T @ (targets - probs))
        return BoostedTrees(self.trees, *map(float, coefficients))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return _sigmoid(self.slope * self._sums(features) + self.intercept)

    def probability_sql(self, features: str) -> str:
        """Return Spark SQL for the positive-class probability; ``features`` names a double array."""

        def node_to_sql(node: Split | float) -> str:
            if not isinstance(node, Split):
                return f"{node!r}D"
            condition = f"{features}[{node.feature}] <= {node.threshold!r}D"
            return f"CASE WHEN {condition} THEN {node_to_sql(node.low)} ELSE {node_to_sql(node.high)} END"

        sum_sql = f"aggregate(array({', '.join(map(node_to_sql, self.trees))}), 0D, (a, b) -> a + b)"
        return f"1 / (1 + exp(-({self.slope!r}D * {sum_sql} + {self.intercept!r}D)))"

    def _sums(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(tree, features) for tree in self.trees)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    values = np.unique(column)
    if len(values) > _MAX_BINS:
        values = np.unique(
            np.quantile(column, np.linspace(0, 1, _MAX_BINS), method="nearest")
        )
    return (values[:-1] + values[1:]) / 2


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[int, int] | None:
    """Return the best split's feature and last low-side bin, or None if its gain is too small."""
    low_residuals, low_hessians = (
        np.array([np.bincount(column, weights, _MAX_BINS) for column in bins.T]).cumsum(
            axis=1
        )
        for weights in (residuals, hessians)
    )
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    gains = (
        low_residuals**2 / (low_hessians + _L2_REGULARISATION)
        + (residual_sum - low_residuals) ** 2
        / (hessian_sum - low_hessians + _L2_REGULARISATION)
        - residual_sum**2 / (hessian_sum + _L2_REGULARISATION)
    )
    return divmod(int(gains.argmax()), _MAX_BINS) if gains.max() >= _MIN_GAIN else None


def _predict_tree(node: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(node, Split):
        return np.full(len(features), node)
    is_low = features[:, node.feature] <= node.threshold
    return np.where(
        is_low, _predict_tree(node.low, features), _predict_tree(node.high, features)
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
