"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. ``feature_share`` is the fraction of features randomly sampled for each tree."""

    trees: int = 100
    depth: int = 4
    learning_rate: float = 0.12
    bins: int = 128
    l2: float = 1.0
    min_leaf_rows: int = 2
    min_gain: float = 3.0
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """A fitted tree ensemble with all nodes in one set of arrays. ``examples`` is the training set size.

    At each node, a row moves to ``left``, or to ``left + 1`` if its ``feature`` value exceeds ``threshold``.
    Leaves point to themselves, so traversal is vectorised across all rows and trees without branching.
    """

    examples: int
    prior: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return sigmoid(self.prior + self.value[nodes].sum(axis=1))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_forest(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> Forest:
    """Fit one tree per Newton step to minimise log loss. With no training rows, the model predicts 0.5."""
    edges = [_bin_edges(column, config.bins) for column in features.T]
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, features.T)
        ]
    )
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    logits = np.full(len(labels), prior)
    rng = np.random.default_rng(config.seed)
    roots, nodes = [], []
    for _ in range(config.trees):
        probs = sigmoid(logits)
        sampled_features = rng.permutation(len(edges))[
            : max(1, round(config.feature_share * len(edges)))
        ]
        roots.append(len(nodes))
        logits += _grow_tree(
            nodes,
            binned,
            edges,
            sampled_features,
            probs - labels,
            probs * (1 - probs),
            config,
        )
    return Forest(
        len(labels), prior, config.depth, np.array(roots), *map(np.array, zip(*nodes))
    )


def _bin_edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Compute bin edges midway between adjacent distinct values: most near quantiles, the rest in the widest gaps."""
    values, counts = np.unique(column, return_counts=True)
    quantiles = np.searchsorted(
        np.cumsum(counts), np.linspace(0, len(column), bins - bins // 4 + 1)[1:-1]
    )
    lower = np.union1d(
        quantiles[quantiles + 1 < len(values)],
        np.argsort(-np.diff(values), kind="stable")[: bins // 4],
    )
    return (values[lower] + values[lower + 1]) / 2


def _grow_tree(
    nodes: list,
    binned: np.ndarray,
    edges: list[np.ndarray],
    sampled_features: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    config: BoostingConfig,
) -> np.ndarray:
    """Append a new tree's (feature, threshold, left, value) tuples to ``nodes`` and return each row's leaf value."""

    def build_histograms(rows: np.ndarray) -> np.ndarray:
        weights = gradient[rows], hessian[rows], None
        columns = [binned[feature, rows] for feature in sampled_features]
        return np.array(
            [
                [np.bincount(bins, weight, config.bins) for bins in columns]
                for weight in weights
            ]
        )

    updates = np.zeros(len(gradient))
    all_rows = np.arange(len(gradient))
    stack = [(len(nodes), all_rows, build_histograms(all_rows), config.depth)]
    nodes.append(None)
    while stack:
        node, rows, hist, remaining_depth = stack.pop()
        split = _best_split(hist, config) if remaining_depth else None
        if split is None:
            updates[rows] = value = (
                -config.learning_rate
                * gradient[rows].sum()
                / (hessian[rows].sum() + config.l2)
            )
            nodes[node] = (0, np.inf, node, value)
            continue
        feature, last_bin, left = sampled_features[split[0]], split[1], len(nodes)
        nodes[node] = (feature, edges[feature][last_bin], left, 0.0)
        nodes += [None, None]
        left_mask = binned[feature, rows] <= last_bin
        # Histogram subtraction: scan only the smaller child and derive its sibling's histograms from the parent's.
        smaller, larger = sorted(
            [(left, rows[left_mask]), (left + 1, rows[~left_mask])],
            key=lambda x: len(x[1]),
        )
        smaller_hist = build_histograms(smaller[1])
        stack += [
            (*smaller, smaller_hist, remaining_depth - 1),
            (*larger, hist - smaller_hist, remaining_depth - 1),
        ]
    return updates


def _best_split(hist: np.ndarray, config: BoostingConfig) -> tuple[int, int] | None:
    """Return the highest-gain (feature, last left bin) from gradient, hessian and row count histograms, or None."""

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + config.l2)

    left = np.cumsum(hist, axis=2)
    parent = left[:, :, -1:]
    right = parent - left
    gains = score(left) + score(right) - score(parent)
    gains[np.minimum(left[2], right[2]) < max(config.min_leaf_rows, 1)] = -np.inf
    return (
        np.unravel_index(gains.argmax(), gains.shape)
        if gains.max() > config.min_gain
        else None
    )
