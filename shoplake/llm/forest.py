"""A random forest for two classes, kept as plain arrays so that any task can apply it."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class RandomForest:
    """The nodes of all trees. A leaf points to itself, so walking ``depth`` steps always ends on one."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray
    depth: int

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """The mean, over the trees, of the share of positive examples in each row's leaf."""
        nodes = np.repeat(self.roots[:, None], len(rows), axis=1)
        for _ in range(self.depth):
            is_low = (
                rows[np.arange(len(rows)), self.feature[nodes]] <= self.threshold[nodes]
            )
            nodes = np.where(is_low, self.low[nodes], self.high[nodes])
        return self.share[nodes].mean(axis=0)


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 48,
    depth: int = 12,
    seed: int = 0,
) -> RandomForest:
    """Grow each tree on a bootstrap sample, splitting by Gini impurity among a random few of the features."""
    random, nodes = np.random.default_rng(seed), []

    def grow(members: np.ndarray, levels: int) -> int:
        node, share = len(nodes), labels[members].mean()
        nodes.append((0, 0.0, node, node, share))
        tried = random.choice(
            rows.shape[1], math.isqrt(rows.shape[1] - 1) + 1, replace=False
        )
        if (
            levels
            and 0 < share < 1
            and (split := _find_best_split(rows[members][:, tried], labels[members]))
        ):
            feature, threshold = tried[split[0]], split[1]
            is_low = rows[members, feature] <= threshold
            low = grow(members[is_low], levels - 1)
            high = grow(members[~is_low], levels - 1)
            nodes[node] = (feature, threshold, low, high, share)
        return node

    roots = [
        grow(random.integers(len(rows), size=len(rows)), depth) for _ in range(trees)
    ]
    return RandomForest(np.array(roots), *map(np.array, zip(*nodes)), depth)


def _find_best_split(rows: np.ndarray, labels: np.ndarray) -> tuple[int, float] | None:
    order = np.argsort(rows, axis=0)
    values = np.take_along_axis(rows, order, axis=0)
    positives = np.cumsum(labels[order], axis=0)[:-1]
    sizes = np.arange(1, len(rows))[:, None]
    purity = positives**2 / sizes + (labels.sum() - positives) ** 2 / (
        len(rows) - sizes
    )
    purity[np.isclose(values[1:], values[:-1])] = -1
    place, column = np.unravel_index(purity.argmax(), purity.shape)
    return (
        (column, values[place : place + 2, column].mean())
        if purity[place, column] >= 0
        else None
    )
