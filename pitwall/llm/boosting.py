"""Gradient-boosted trees for two classes, small enough to learn in one task and score anywhere."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Complete trees of one depth: node n of a tree has children 2n + 1 and 2n + 2."""

    feature: np.ndarray  # trees x inner nodes
    above: np.ndarray  # a row goes right if its feature exceeds this
    value: np.ndarray  # trees x leaves
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of class 1."""
        total, inner = np.full(len(x), self.start), self.feature.shape[1]
        for feature, above, value in zip(self.feature, self.above, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            while len(x) and node[0] < inner:  # all rows are on one level
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > above[node])
            total += value[node - inner]
        return total


def boost(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, penalty: float = 1.0) -> BoostedTrees:
    """Fit trees to the gradient of the logistic loss, with splits at quantiles of each feature."""
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)
    inner, features = (1 << depth) - 1, x.shape[1]
    p = np.clip(y.mean(), 0.01, 0.99)
    model = BoostedTrees(np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), float(np.log(p / (1 - p))))
    total = np.full(len(x), model.start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, curve = y - chance, chance * (1 - chance)
        node = np.zeros(len(x), dtype=np.int64)
        for n in range(inner):
            at = np.flatnonzero(node == n)
            cell = (binned[at] + np.arange(features) * BINS).ravel()
            g, h = (np.bincount(cell, np.repeat(v[at], features), features * BINS).reshape(features, BINS).cumsum(axis=1) for v in (gradient, curve))
            gain = (g**2 / (h + penalty) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + penalty) - g[:, -1:] ** 2 / (h[:, -1:] + penalty))[:, :-1]
            feature, cut = np.unravel_index(np.argmax(gain), gain.shape)
            if gain[feature, cut] > 1e-6:
                model.feature[tree, n], model.above[tree, n] = feature, edges[feature, cut]
            node[at] = 2 * n + 1 + (x[at, model.feature[tree, n]] > model.above[tree, n])
        leaf = node - inner
        model.value[tree] = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, curve, inner + 1) + penalty)
        total += model.value[tree][leaf]
    return model
