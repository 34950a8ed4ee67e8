"""An isolation forest (Liu, Ting and Zhou, 2008) that also detects values outside the training range."""

from dataclasses import dataclass

import numpy as np

_FEATURE, _SPLIT, _LOWEST, _HIGHEST, _ROWS = range(5)


@dataclass(frozen=True)
class IsolationForest:
    """Random trees stored in heap order: the root is node 1, and node i has children 2i and 2i + 1.

    `nodes[field, tree, node]` stores each node's feature, split threshold, feature range and row count.
    """

    nodes: np.ndarray
    height: int

    @classmethod
    def grow(
        cls, points: np.ndarray, trees: int, rows_per_tree: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on its own random subsample, splitting on random features at random thresholds."""
        rng = np.random.default_rng(seed)
        sample_size = min(rows_per_tree, len(points))
        height = max(sample_size - 1, 1).bit_length()
        nodes = np.zeros((5, trees, 2 << height))
        for tree in range(trees):
            stack = [(1, points[rng.choice(len(points), sample_size, replace=False)])]
            while stack:
                node, rows = stack.pop()
                nodes[_ROWS, tree, node] = len(rows)
                if len(rows) > 1 and node < 1 << height:
                    feature = rng.integers(points.shape[1])
                    values = rows[:, feature]
                    threshold = rng.uniform(values.min(), values.max())
                    nodes[:_ROWS, tree, node] = (
                        feature,
                        threshold,
                        values.min(),
                        values.max(),
                    )
                    stack += [
                        (2 * node, rows[values <= threshold]),
                        (2 * node + 1, rows[values > threshold]),
                    ]
        return cls(nodes, height)

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1. Inliers score about 0.5 or less, and shorter paths score higher.

        If a point outside a node's range had been in its training rows, the split would have isolated it
        with probability gap / (gap + range). Scores use the expected path length under that probability,
        so a point far outside the training range scores higher than the most extreme training row.
        """
        fields = self.nodes.reshape(len(self.nodes), -1)
        tree_offsets = np.arange(self.nodes.shape[1]) * self.nodes.shape[2]
        node = np.ones((len(points), len(tree_offsets)), np.int64)
        survival_prob = np.ones(node.shape)
        path_length = np.zeros(node.shape)
        for _ in range(self.height):
            feature, threshold, min_value, max_value, row_counts = fields.take(
                tree_offsets + node, axis=1
            )
            is_internal = row_counts > 1
            value = np.take_along_axis(points, feature.astype(np.int64), axis=1)
            gap = np.maximum(min_value - value, value - max_value) * is_internal
            path_length += survival_prob * is_internal
            survival_prob *= np.divide(
                max_value - min_value,
                max_value - min_value + gap,
                out=np.ones(node.shape),
                where=gap > 0,
            )
            node = np.where(is_internal, 2 * node + (value > threshold), node)
        avg_path_lengths = _average_path_length(fields[_ROWS])
        return 2 ** -(
            (path_length + survival_prob * avg_path_lengths[tree_offsets + node]).mean(
                axis=1
            )
            / max(avg_path_lengths[1], 1)
        )


def _average_path_length(row_counts: np.ndarray) -> np.ndarray:
    """Return the average number of splits needed to isolate one row, for each row count."""
    clipped_counts = np.maximum(row_counts, 3)
    return np.where(
        row_counts > 2,
        2
        * (
            np.log(clipped_counts - 1)
            + np.euler_gamma
            - (clipped_counts - 1) / clipped_counts
        ),
        row_counts > 1,
    )
