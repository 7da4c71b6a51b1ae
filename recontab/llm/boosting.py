"""Gradient-boosted decision trees for a yes-or-no label, on numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees of equal depth, level by level."""
    features: np.ndarray  # (trees, inner nodes)
    limits: np.ndarray  # (trees, inner nodes): larger values go right
    leaves: np.ndarray  # (trees, leaves)
    start: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < len(features):
                node = 2 * node + 1 + (x[rows, features[node]] > limits[node])
            total += leaves[node - len(features)]
        return total


def boost(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.3, bins: int = 16,
          penalty: float = 2.0) -> Trees:
    """Fit trees one after another to what the ones before leave unexplained."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)])  # a value at a cut goes left
    share = y.mean().clip(1e-3, 1 - 1e-3)
    model = Trees(np.zeros((trees, 2**depth - 1), np.int64), np.full((trees, 2**depth - 1), np.inf),
                  np.zeros((trees, 2**depth)), float(np.log(share / (1 - share))))
    total = np.full(len(y), model.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        pull, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        half = slice(t % 2, None, 2)  # each tree is shaped by every other row
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.zeros(width)
            here = (node[half] - first) * bins
            for f, cut in enumerate(cuts):
                if not len(cut):
                    continue
                g, h = (np.bincount(here + binned[f, half], v[half], width * bins).reshape(width, bins).cumsum(1)
                        for v in (pull, weight))
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = (g**2 / (h + penalty) + rest_g**2 / (rest_h + penalty) - g[:, -1:]**2 / (h[:, -1:] + penalty))
                gain = gain[:, :len(cut)]
                k = gain.argmax(1)
                better = gain[np.arange(width), k] > best + 1e-9
                best = np.where(better, gain[np.arange(width), k], best)
                model.features[t, first:first + width][better] = f
                model.limits[t, first:first + width][better] = cut[k[better]]
            node = 2 * node + 1 + (x[np.arange(len(x)), model.features[t, node]] > model.limits[t, node])
        leaf = node - (2**depth - 1)
        g, h = np.bincount(leaf, pull, 2**depth), np.bincount(leaf, weight, 2**depth)
        model.leaves[t] = rate * g / (h + penalty)
        total += model.leaves[t][leaf]
    return model
