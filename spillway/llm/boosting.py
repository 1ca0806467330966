"""Gradient-boosted trees for two classes, on binned features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees of equal depth: split feature and bin per inner node, value per leaf."""

    edges: list[np.ndarray]
    features: np.ndarray
    bins: np.ndarray
    leaves: np.ndarray
    start: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        binned = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(self.edges)], 1).astype(np.uint8)
        flat, base = binned.ravel(), np.arange(len(x)) * x.shape[1]
        out = np.full(len(x), self.start)
        for features, bins, leaves in zip(self.features, self.bins, self.leaves):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(features):
                node = 2 * node + 1 + (flat[base + features[node]] > bins[node])
            out += leaves[node - len(features)]
        return out


def fit_trees(x: np.ndarray, y: np.ndarray, weight: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, n_bins: int = 32, penalty: float = 3.0) -> BoostedTrees:
    """Newton boosting of the logistic loss; histogram splits, level by level."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, n_bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)], 1)
    share = np.clip((weight * y).sum() / weight.sum(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    score = np.full(len(y), start)
    inner = 2**depth - 1
    features, bins, leaves = np.zeros((trees, inner), np.int64), np.full((trees, inner), n_bins), np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = weight * (y - p), weight * p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            gain = np.full((width, x.shape[1], n_bins), -np.inf)
            for f in range(x.shape[1]):
                cell = (node - first) * n_bins + binned[:, f]
                g = np.bincount(cell, slope, width * n_bins).reshape(width, n_bins)
                h = np.bincount(cell, bend, width * n_bins).reshape(width, n_bins)
                left_g, left_h = g.cumsum(1), h.cumsum(1)
                all_g, all_h = left_g[:, -1:], left_h[:, -1:]
                gain[:, f] = left_g**2 / (left_h + penalty) + (all_g - left_g) ** 2 / (all_h - left_h + penalty) - all_g**2 / (all_h + penalty)
            best = gain.reshape(width, -1).argmax(1)
            features[t, first : first + width], bins[t, first : first + width] = best // n_bins, best % n_bins
            node = 2 * node + 1 + (binned[np.arange(len(y)), features[t, node]] > bins[t, node])
        leaf = node - inner
        leaves[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + penalty)
        score += leaves[t, leaf]
    return BoostedTrees(edges, features, bins, leaves, start)
