"""Gradient-boosted decision trees for two classes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LEAST_WEIGHT = 1.0
SHRINK = 1.0


@dataclass
class BoostedTrees:
    """Complete trees of equal depth over binned features.

    ``edges`` has the bin limits of each feature; ``trees`` the (feature, bin)
    splits of each tree level by level, and its leaf values.
    """

    edges: list[np.ndarray]
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    start: float = 0.0

    def _binned(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, rows[:, k]) for k, edges in enumerate(self.edges)], axis=1).astype(np.int16)

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of class 1 for each row of features."""
        return self._sum(self._binned(rows))

    def _sum(self, binned: np.ndarray) -> np.ndarray:
        total, every = np.full(len(binned), self.start), np.arange(len(binned))
        for features, limits, leaves in self.trees:
            total += leaves[self._leaf(binned, every, features, limits)]
        return total

    @staticmethod
    def _leaf(binned: np.ndarray, every: np.ndarray, features: np.ndarray, limits: np.ndarray) -> np.ndarray:
        node = np.zeros(len(binned), np.int64)
        for _ in range((len(features) + 1).bit_length() - 1):
            node = 2 * node + 1 + (binned[every, features[node]] > limits[node])
        return node - len(features)


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 180, depth: int = 4, rate: float = 0.3,
        bins: int = 32, share: float = 0.3, seed: int = 5) -> BoostedTrees:
    """Fit on features ``rows`` and 0/1 ``labels`` with logistic loss; each
    tree sees a random ``share`` of the features."""
    rng = np.random.default_rng(seed)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    model = BoostedTrees(edges)
    binned = model._binned(rows)
    every, width = np.arange(len(rows)), bins + 1
    model.start = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    total = np.full(len(rows), model.start)
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        features, limits = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, width)
        node = np.zeros(len(rows), np.int64)
        seen = rng.choice(rows.shape[1], max(1, int(share * rows.shape[1])), replace=False)
        for level in range(depth):
            first, many = 2**level - 1, 2**level
            best = np.full(many, 1e-6)
            for k in seen:
                cell = (node - first) * width + binned[:, k]
                g = np.bincount(cell, slope, many * width).reshape(many, width).cumsum(axis=1)
                h = np.bincount(cell, weight, many * width).reshape(many, width).cumsum(axis=1)
                left, right = g ** 2 / (h + SHRINK), (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + SHRINK)
                gain = left + right - (g[:, -1:] ** 2 / (h[:, -1:] + SHRINK))
                gain[(h < LEAST_WEIGHT) | (h[:, -1:] - h < LEAST_WEIGHT)] = 0
                top = gain.argmax(axis=1)
                better = np.flatnonzero(gain[np.arange(many), top] > best)
                best[better] = gain[better, top[better]]
                features[first + better], limits[first + better] = k, top[better]
            node = 2 * node + 1 + (binned[every, features[node]] > limits[node])
        leaf = node - (2**depth - 1)
        leaves = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, weight, 2**depth) + SHRINK)
        total += leaves[leaf]
        model.trees.append((features, limits, leaves))
    return model
