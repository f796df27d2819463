"""Gradient-boosted decision trees for yes/no labels, on binned features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Full binary trees in level order: feature and threshold of each split, value of each leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        score = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.features, self.thresholds, self.values, strict=True):
            at = np.zeros(len(x), np.int64)
            while len(feature) and at[:1].size and at[0] < len(feature):
                at = 2 * at + 1 + (x[rows, feature[at]] > threshold[at])
            score += value[at - len(feature)] if len(x) else 0
        return 1 / (1 + np.exp(-score))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
              bins: int = 32, least: float = 5.0) -> Trees:
    """Each tree follows the gradient of the logistic loss left by the trees before it."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T, strict=True)], 1)
    share = float(np.clip(y.mean(), 1e-3, 1 - 1e-3))
    start = float(np.log(share / (1 - share)))
    score = np.full(len(x), start)
    inner = 2 ** depth - 1
    features, thresholds = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    values = np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        at = np.zeros(len(x), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            place = at - first
            gains = np.full((width, x.shape[1], bins), -np.inf)
            for f in range(x.shape[1]):
                slot = place * bins + binned[:, f]
                g, h = (np.bincount(slot, w, width * bins).reshape(width, bins).cumsum(1) for w in (slope, curve))
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g ** 2 / (h + 1) + rest_g ** 2 / (rest_h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                ok = (h * 4 >= least) & (rest_h * 4 >= least) & (np.arange(bins) < len(edges[f]))
                gains[:, f] = np.where(ok, gain, -np.inf)
            best = gains.reshape(width, -1).argmax(1)
            for node in range(width):
                f, b = divmod(int(best[node]), bins)
                if gains[node, f, b] > 1e-6:
                    features[t, first + node], thresholds[t, first + node] = f, edges[f][b]
            at = 2 * at + 1 + (x[np.arange(len(x)), features[t, at]] > thresholds[t, at])
        leaf = at - inner
        g, h = (np.bincount(leaf, w, inner + 1) for w in (slope, curve))
        values[t] = rate * g / (h + 1)
        score += values[t][leaf]
    return Trees(features, thresholds, values, start)
