"""Isolation forest anomaly scoring from random tree path lengths (Liu, Ting and Zhou, 2008)."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """One complete binary tree per array row; node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A leaf above the maximum depth has an infinite threshold, so points follow left children to the
    last level. There, ``path_lengths`` stores the leaf's depth plus the expected path length of
    its unbuilt subtree.
    """

    features: np.ndarray
    thresholds: np.ndarray
    path_lengths: np.ndarray
    tree_points: int

    @classmethod
    def fit(cls, points: np.ndarray, trees: int, tree_points: int) -> "IsolationForest":
        """Fit each tree on its own random subsample of up to ``tree_points`` rows of ``points``."""
        rng = np.random.default_rng(0)
        sample_size = min(tree_points, len(points))
        shape = (trees, 2 << _max_tree_depth(sample_size))
        forest = cls(
            np.zeros(shape, np.int16),
            np.full(shape, np.inf),
            np.zeros(shape),
            sample_size,
        )
        for tree in range(trees):
            forest._grow(
                tree, 0, 0, points[rng.permutation(len(points))[:sample_size]], rng
            )
        return forest

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Score each row from 0 to 1: about 0.5 or less is normal, and near 1 is anomalous."""
        if self.tree_points < 2:
            return np.full(len(points), 0.5)
        trees = np.arange(len(self.features))
        nodes = np.zeros((len(points), len(trees)), np.intp)
        for _ in range(_max_tree_depth(self.tree_points)):
            values = np.take_along_axis(points, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return 2 ** (
            -self.path_lengths[trees, nodes].mean(axis=1)
            / _average_path_length(self.tree_points)
        )

    def _grow(
        self,
        tree: int,
        node: int,
        depth: int,
        points: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        remaining_depth = _max_tree_depth(self.tree_points) - depth
        varying_features = np.flatnonzero((points != points[:1]).any(axis=0))
        if not remaining_depth or not len(varying_features):
            self.path_lengths[tree, (node + 1 << remaining_depth) - 1] = (
                depth + _average_path_length(len(points))
            )
            return
        feature = self.features[tree, node] = varying_features[
            rng.integers(len(varying_features))
        ]
        values = points[:, feature]
        threshold = self.thresholds[tree, node] = rng.uniform(
            values.min(), values.max()
        )
        self._grow(tree, 2 * node + 1, depth + 1, points[values <= threshold], rng)
        self._grow(tree, 2 * node + 2, depth + 1, points[values > threshold], rng)


def _max_tree_depth(sample_size: int) -> int:
    return max(sample_size - 1, 0).bit_length()


def _average_path_length(sample_size: int) -> float:
    """Return the expected path length in a random tree built on ``sample_size`` points."""
    return 2 * sum(1 / n for n in range(2, sample_size + 1))
