"""Histogram gradient-boosted trees for yes-or-no labels, as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth: node k has the children 2k + 1 and 2k + 2.

    ``feature`` and ``threshold`` are (trees, inner nodes), ``leaf`` is (trees,
    leaves) and ``bias`` the log odds before any tree.
    """

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row, walking all rows down a tree at once."""
        total = np.full(len(rows), self.bias)
        inner, every = self.feature.shape[1], np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15,
        ridge: float = 2.0, least: float = 2.0) -> Trees:
    """Boost trees on the log loss.

    ``ridge`` shrinks leaves, and a child needs a summed curvature of ``least``.
    Without rows, or with one label only, every score is the smoothed share of label 1.
    """
    inner = 2**depth - 1
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return Trees(bias, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    n, width = rows.shape
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T)], axis=1)
    cells = binned + np.arange(width) * bins
    edges = np.full((width, bins), np.inf)
    for edge, cut in zip(edges, cuts):
        edge[:len(cut)] = cut
    margin = np.full(n, bias)
    found = []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = labels - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, many = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (width * bins) + cells).ravel()
            below = [np.bincount(at, np.repeat(w, width), many * width * bins).reshape(many, width, bins).cumsum(2)
                     for w in (slope, curve)]
            (g, h), (g_all, h_all) = below, (b[:, :, -1:] for b in below)
            gain = g**2 / (h + ridge) + (g_all - g)**2 / (h_all - h + ridge) - g_all**2 / (h_all + ridge)
            gain[(h < least) | (h_all - h < least)] = 0
            best = gain.reshape(many, -1).argmax(1)
            splits = gain.reshape(many, -1).max(1) > 1e-9
            feature[first:first + many] = best // bins
            threshold[first:first + many] = np.where(splits, edges[best // bins, best % bins], np.inf)
            node = 2 * node + 1 + (rows[np.arange(n), feature[node]] > threshold[node])
        g, h = (np.bincount(node - inner, w, inner + 1) for w in (slope, curve))
        leaf = rate * g / (h + ridge)
        margin += leaf[node - inner]
        found.append((feature, threshold, leaf))
    return Trees(bias, *(np.stack(part) for part in zip(*found)))
