"""Histogram gradient-boosted trees for yes-or-no labels, kept as flat arrays that whole batches traverse at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Full binary trees of one depth: node i has the children 2i + 1 and 2i + 2; a row goes right above the limit."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        trees, inner = self.feature.shape
        at, tree = np.zeros((len(rows), trees), dtype=np.int64), np.arange(trees)
        for _ in range((inner + 1).bit_length() - 1):
            seen = np.take_along_axis(rows, self.feature[tree, at], axis=1)
            at = 2 * at + 1 + (seen > self.limit[tree, at])
        total = self.base + self.value[tree, at - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def train(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.2,
          bins: int = 32, least: float = 5.0, smooth: float = 1.0) -> Trees:
    """Fit ``trees`` trees to the gradient of the log loss. Features are put into ``bins`` bins of about equal counts,
    so a split is found from sums over bins. A leaf has at least ``least`` rows. Without rows every score is 0.5."""
    n, width = rows.shape
    inner, leaves = 2 ** depth - 1, 2 ** depth
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)), 0.0)
    if not n:
        return model
    share = (labels.sum() + 1) / (n + 2)
    model.base = float(np.log(share / (1 - share)))
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0, method="lower").T
    binned = np.stack([np.searchsorted(e, rows[:, f], "left") for f, e in enumerate(edges)], axis=1)
    total, slot = np.full(n, model.base), binned + np.arange(width) * bins
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        sums, node = (labels - p, p * (1 - p), np.ones(n)), np.zeros(n, dtype=np.int64)
        for level in range(depth):
            nodes, first = 2 ** level, 2 ** level - 1
            places = (slot + (node - first)[:, None] * (width * bins)).ravel()
            g, h, c = (np.bincount(places, np.repeat(s, width), nodes * width * bins).reshape(nodes, width, bins).cumsum(axis=2) for s in sums)
            gain = g ** 2 / (h + smooth) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + smooth) - g[..., -1:] ** 2 / (h[..., -1:] + smooth)
            gain[(c < least) | (c[..., -1:] - c < least)] = 0
            best = gain[..., :-1].reshape(nodes, -1).argmax(axis=1)
            f, cut = np.divmod(best, bins - 1)
            good = gain[np.arange(nodes), f, cut] > 1e-9
            model.feature[t, first:first + nodes] = f
            model.limit[t, first:first + nodes] = np.where(good, edges[f, cut], np.inf)
            node = 2 * node + 1 + (rows[np.arange(n), model.feature[t, node]] > model.limit[t, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, s, leaves) for s in sums[:2])
        model.value[t] = rate * g / (h + smooth)
        total += model.value[t, leaf]
    return model
