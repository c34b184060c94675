"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

NUM_BINS = 64


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. Leaves need ``min_leaf_rows``; ``ridge`` is their L2 penalty."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    min_leaf_rows: int = 2
    ridge: float = 1.0
    # Fraction of features sampled per tree, so that the forest does not rely on a single feature.
    feature_share: float = 0.5


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per array row, where node n has children 2n + 1 and 2n + 2.

    A sample goes right if its feature exceeds the threshold. Unsplit nodes have an infinite
    threshold, so all paths have the same length.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of class 1, vectorized over samples and trees at each level."""
        trees = np.arange(len(self.leaves))
        num_internal = self.features.shape[1]
        nodes = np.zeros((len(samples), len(trees)), np.int64)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.prior + self.leaves[trees, nodes - num_internal].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> Forest:
    """Minimize log loss on labels in [0, 1] by Newton boosting. Empty input gives a constant 0.5."""
    base_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    num_trees = config.trees if len(samples) else 0
    num_internal = 2**config.depth - 1
    forest = Forest(
        float(np.log(base_rate / (1 - base_rate))),
        np.zeros((num_trees, num_internal), np.int64),
        np.zeros((num_trees, num_internal)),
        np.zeros((num_trees, num_internal + 1)),
    )
    edges = np.array([_bin_edges(column) for column in samples.T])
    binned = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, samples.T)], np.uint8
    )
    margins = np.full(len(samples), forest.prior)
    rng = np.random.default_rng(0)
    for tree in range(num_trees):
        probabilities = _sigmoid(margins)
        gradients, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        sampled_features = rng.permutation(len(binned))[
            : max(1, round(config.feature_share * len(binned)))
        ]
        nodes = np.zeros(len(samples), np.int64)
        for num_nodes in 2 ** np.arange(config.depth):
            best_idx, split_bins = _find_best_splits(
                binned[sampled_features], nodes, num_nodes, gradients, hessians, config
            )
            features = sampled_features[best_idx]
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            forest.features[tree, level] = features
            forest.thresholds[tree, level] = edges[features, split_bins]
            nodes = 2 * nodes + (
                binned[features[nodes], np.arange(len(samples))] > split_bins[nodes]
            )
        grad_sums, hess_sums = (
            np.bincount(nodes, values, num_internal + 1)
            for values in (gradients, hessians)
        )
        forest.leaves[tree] = (
            config.learning_rate * grad_sums / (hess_sums + config.ridge)
        )
        margins += forest.leaves[tree, nodes]
    return forest


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges midway between observed values, at quantiles and the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    quantile_ranks = np.linspace(
        0, len(values), NUM_BINS - NUM_BINS // 4, endpoint=False
    )[1:]
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: NUM_BINS // 4]
    lower_idx = np.union1d(
        np.searchsorted(np.cumsum(counts), quantile_ranks), widest_gaps
    )
    lower_idx = lower_idx[lower_idx < len(distinct) - 1]
    edges = (distinct[lower_idx] + distinct[lower_idx + 1]) / 2
    return np.pad(edges, (0, NUM_BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split for each node of a level: the feature and the last bin that goes left."""
    histograms = [
        [
            np.bincount(bin_ids, weights, num_nodes * NUM_BINS)
            for weights in (gradients, hessians, None)
        ]
        for bin_ids in binned + nodes * NUM_BINS
    ]
    # Axes after the transpose: statistic (gradient, hessian, count), node, feature, bin.
    left = (
        np.reshape(histograms, (-1, 3, num_nodes, NUM_BINS))
        .transpose(1, 2, 0, 3)
        .cumsum(axis=3)
    )
    parent = left[..., -1:]
    right = parent - left

    def node_score(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + config.ridge)

    is_valid = np.minimum(left[2], right[2]) >= config.min_leaf_rows
    gains = np.where(
        is_valid, node_score(left) + node_score(right) - node_score(parent), 0
    ).reshape(num_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), NUM_BINS)
    return features, np.where(gains.max(axis=1) > 0, split_bins, NUM_BINS - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
