"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies are isolated by fewer random splits.

A tree's split thresholds lie within the range of its training sample, so on their own they score a
point far outside that range like one on its boundary. Each node therefore also accounts for the
probability that its split would have isolated the new point, had that point been in the sample.
"""

from dataclasses import dataclass

import numpy as np

_SCORING_BATCH_SIZE = 64


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored as arrays, one row per tree. Node n has children 2n and 2n + 1.

    A point goes right if its ``feature`` exceeds the threshold ``cut``. ``length`` is a node's
    contribution to the path length: 1 for a split node, the expected remaining depth for a leaf, and
    0 below a leaf. ``low`` and ``high`` define the bounding box of a node's training points.
    """

    feature: np.ndarray
    cut: np.ndarray
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sample_size: int

    @classmethod
    def fit(
        cls, points: np.ndarray, trees: int = 100, sample_size: int = 256, seed: int = 0
    ) -> "IsolationForest":
        """Fit each tree on its own random subsample, which must contain at least two points."""
        rng = np.random.default_rng(seed)
        sample_size = min(sample_size, len(points))
        shape = (trees, 2 << (sample_size - 1).bit_length())
        feature = np.zeros(shape, np.intp)
        cut = np.zeros(shape)
        length = np.zeros(shape)
        low, high = np.zeros((2, *shape, points.shape[1]), np.float32)
        for tree in range(trees):
            stack = [(1, points[rng.choice(len(points), sample_size, replace=False)])]
            while stack:
                node, node_points = stack.pop()
                mins = node_points.min(axis=0)
                maxs = node_points.max(axis=0)
                low[tree, node], high[tree, node] = mins, maxs
                splittable_features = np.flatnonzero(mins < maxs)
                if 2 * node >= shape[1] or not len(splittable_features):
                    length[tree, node] = average_path_length(len(node_points) + 1)
                    continue
                split_feature = splittable_features[
                    rng.integers(len(splittable_features))
                ]
                threshold = min(
                    rng.uniform(mins[split_feature], maxs[split_feature]),
                    np.nextafter(maxs[split_feature], -np.inf),
                )
                feature[tree, node], cut[tree, node], length[tree, node] = (
                    split_feature,
                    threshold,
                    1,
                )
                goes_right = node_points[:, split_feature] > threshold
                stack += [
                    (2 * node, node_points[~goes_right]),
                    (2 * node + 1, node_points[goes_right]),
                ]
        return cls(feature, cut, length, low, high, sample_size)

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return each point's anomaly score, between 0 and 1. Inliers score below about 0.5."""
        mean_lengths = np.empty(len(points))
        for start in range(0, len(points), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            mean_lengths[batch] = self._path_lengths(points[batch]).mean(axis=1)
        return 2 ** (-mean_lengths / average_path_length(self.sample_size + 1))

    def _path_lengths(self, points: np.ndarray) -> np.ndarray:
        """Return the expected number of splits needed to isolate each point in each tree."""
        n_trees, n_nodes, n_features = self.low.shape
        tree_offsets = np.arange(n_trees) * n_nodes
        node = np.ones((len(points), n_trees), np.intp)
        values = points[:, None].astype(np.float32)
        feature_ones = np.ones(n_features, np.float32)
        lengths = np.zeros(node.shape)
        survival_prob = np.ones(node.shape)
        for _ in range(n_nodes.bit_length() - 1):
            flat_idx = tree_offsets + node
            low, high = (
                bound.reshape(-1, n_features).take(flat_idx, axis=0)
                for bound in (self.low, self.high)
            )
            widths = np.maximum(high, values) - np.minimum(low, values)
            outside_fraction = (widths - (high - low)) / np.maximum(
                widths, np.finfo(np.float32).tiny
            )
            node_length = self.length.take(flat_idx)
            isolation_prob = (
                outside_fraction
                @ feature_ones
                / np.maximum(np.sign(widths) @ feature_ones, 1)
                * (node_length > 0)
            )
            lengths += survival_prob * (
                isolation_prob + (1 - isolation_prob) * node_length
            )
            survival_prob *= 1 - isolation_prob
            node = 2 * node + (
                np.take_along_axis(points, self.feature.take(flat_idx), axis=1)
                > self.cut.take(flat_idx)
            )
        return lengths


def average_path_length(n_points: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``n_points`` points."""
    if n_points <= 2:
        return max(n_points - 1.0, 0.0)
    return 2 * (np.log(n_points - 1) + np.euler_gamma) - 2 * (n_points - 1) / n_points
