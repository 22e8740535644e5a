"""Gradient-boosted trees for binary classification (Friedman, 2001), stored as NumPy arrays for use on executors."""

from dataclasses import dataclass

import numpy as np

_BINS = 32
_LEARNING_RATE = 0.3
_L2 = 2.0
_ROWS_PER_TREE = 6000
_FEATURE_SHARE = 0.6


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in heap order. A row goes right when its feature value exceeds the threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        node = np.zeros(len(rows), np.int64)
        for _ in range(len(self.features).bit_length()):
            node = (
                2 * node
                + 1
                + (
                    values.take(row_offsets + self.features.take(node))
                    > self.thresholds.take(node)
                )
            )
        return self.leaves.take(node - len(self.features))


def log_odds(trees: list[Tree], rows: np.ndarray) -> np.ndarray:
    return sum((tree.predict(rows) for tree in trees), np.zeros(len(rows)))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, count: int, depth: int
) -> list[Tree]:
    """Fit `count` trees by Newton boosting on the logistic loss, using histogram-based splits.

    Each tree uses a random feature subset and a weighted row sample that favours large gradients.
    """
    edges = np.quantile(rows, np.arange(_BINS) / _BINS, axis=0, method="lower").T
    bins = np.stack(
        [np.searchsorted(edge, column) for edge, column in zip(edges, rows.T)], axis=1
    ).astype(np.uint8)
    rng = np.random.default_rng(0)
    margins = np.zeros(len(rows))
    trees = []
    for _ in range(count):
        probabilities = np.exp(-np.logaddexp(0, -margins))
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        importance = np.abs(gradients) + 1e-9
        sample_probs = np.minimum(
            1, _ROWS_PER_TREE * (importance / importance.sum() + 1 / len(rows)) / 2
        )
        sampled_rows = np.flatnonzero(rng.random(len(rows)) < sample_probs)
        sampled_features = rng.permutation(rows.shape[1])[
            : int(np.ceil(_FEATURE_SHARE * rows.shape[1]))
        ]
        weighted = (
            values[sampled_rows] / sample_probs[sampled_rows]
            for values in (gradients, hessians)
        )
        features, split_bins, leaves = _grow_tree(
            bins[sampled_rows][:, sampled_features], *weighted, depth
        )
        trees.append(
            Tree(
                sampled_features[features],
                edges[sampled_features[features], split_bins],
                leaves,
            )
        )
        margins += trees[-1].predict(rows)
    return trees


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree level by level. Return each split's feature and last left-side bin, and the leaf values."""
    num_rows, num_features = bins.shape
    bin_offsets, node, splits = (
        np.arange(num_features) * (_BINS + 1) + bins,
        np.zeros(num_rows, np.int64),
        [],
    )
    for level in range(depth):
        shape = (1 << level, num_features, _BINS + 1)
        hist_indices = (
            node[:, None] * num_features * (_BINS + 1) + bin_offsets
        ).ravel()
        grad_sum, hess_sum = (
            np.bincount(hist_indices, values.repeat(num_features), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in (gradients, hessians)
        )
        gains = grad_sum**2 / (hess_sum + _L2) + (
            grad_sum[..., -1:] - grad_sum
        ) ** 2 / (hess_sum[..., -1:] - hess_sum + _L2)
        feature, split_bin = np.divmod(
            gains[..., :-1].reshape(1 << level, -1).argmax(axis=1), _BINS
        )
        splits.append((feature, split_bin))
        node = 2 * node + (bins[np.arange(num_rows), feature[node]] > split_bin[node])
    grad_sum, hess_sum = (
        np.bincount(node, values, 1 << depth) for values in (gradients, hessians)
    )
    return *map(np.concatenate, zip(*splits)), -_LEARNING_RATE * grad_sum / (
        hess_sum + _L2
    )
