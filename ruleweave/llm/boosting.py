"""Gradient-boosted regression trees for a yes-or-no label, in numpy."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Complete binary trees of one depth, kept as arrays: a node's children are
    at ``2 * node + 1`` and ``2 * node + 2``."""

    def __init__(self, depth: int = 4, trees: int = 40, rate: float = 0.3, cuts: int = 24):
        self.depth, self.trees, self.rate, self.cuts = depth, trees, rate, cuts
        self.feature = np.zeros((trees, 2**depth - 1), np.int64)
        self.split = np.full((trees, 2**depth - 1), np.inf)
        self.value = np.zeros((trees, 2**depth))

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        shares = np.linspace(0, 1, self.cuts + 2)[1:-1]
        kinds = [np.unique(column) for column in rows.T]
        # Each of a few values gets a cut of its own, so that a rare one is not lost between quantiles.
        cuts = [kind[1:] if 1 < len(kind) <= self.cuts else np.unique(np.quantile(column, shares)) for kind, column in zip(kinds, rows.T)]
        places = [np.searchsorted(cut, column, side="right") for cut, column in zip(cuts, rows.T)]
        logit = np.zeros(len(rows))
        for tree in range(self.trees):
            p = 1 / (1 + np.exp(-logit))
            slope, curve = labels - p, p * (1 - p)
            leaf = self._grow(tree, cuts, places, slope, curve)
            self.value[tree] = self.rate * np.bincount(leaf, slope, 2**self.depth) / (np.bincount(leaf, curve, 2**self.depth) + 1)
            logit += self.value[tree][leaf]
        return self

    def _grow(self, tree: int, cuts: list, places: list, slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
        """Split every node of a level where it gains most; returns each row's leaf."""
        node = np.zeros(len(slope), np.int64)
        for level in range(self.depth):
            width = 2**level
            best = np.full(width, 1e-6)
            for k, (cut, place) in enumerate(zip(cuts, places)):
                cells = len(cut) + 1
                where = node * cells + place
                g = np.bincount(where, slope, width * cells).reshape(width, cells).cumsum(axis=1)
                h = np.bincount(where, curve, width * cells).reshape(width, cells).cumsum(axis=1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = (g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1))[:, :-1]
                if gain.shape[1]:
                    at = gain.argmax(axis=1)
                    better = np.flatnonzero(gain[np.arange(width), at] > best)
                    best[better] = gain[better, at[better]]
                    self.feature[tree, width - 1 + better], self.split[tree, width - 1 + better] = k, cut[at[better]]
            split = self.split[tree, width - 1 + node]
            own = self.feature[tree, width - 1 + node]
            right = np.zeros(len(node), np.int64)
            for k in np.unique(own):
                here = own == k
                right[here] = (places[k][here] > np.searchsorted(cuts[k], split[here])) & np.isfinite(split[here])
            node = 2 * node + right
        return node

    def logit(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, value in zip(self.feature, self.split, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, feature[node]] >= split[node])
            total += value[node - (2**self.depth - 1)]
        return total
