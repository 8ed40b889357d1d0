"""Exact Shapley values of a tree ensemble.

A prediction is the sum of the leaves that a row reaches. With only some inputs
known, a row takes its own branch where a tree splits on a known input, and both
branches by their share of the fitting rows elsewhere. A leaf's worth is then its
value times one factor for each input on its path: 1 or 0 if the input is known,
depending on whether it leads there, and the product of the shares if not. So what an
input adds depends on nothing but which of the path's inputs lead there. That is
worked out once for each leaf and every such pattern, a table of
``leaves x 2^depth x depth`` numbers; rows only look their patterns up.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from math import factorial, prod

import numpy as np

# Rows that are compared with all paths at a time.
BLOCK_ROWS = 128


@dataclass(frozen=True)
class Node:
    """A node of a tree: a leaf if ``left`` is None. Values up to ``threshold`` go left."""

    value: float
    rows: int
    column: int = -1
    threshold: float = 0.0
    left: int | None = None
    right: int | None = None


def leaf_paths(tree: dict[int, Node], inputs: list[int]) -> list[tuple[float, dict[int, list]]]:
    """Each leaf's value, and for each input on its path the share of rows that it leads there and its bounds.

    ``inputs`` names the input that each column holds. Bounds are a mapping from
    column to ``(above, up to)``.
    """
    found, open_paths = [], [(0, {})]
    while open_paths:
        at, path = open_paths.pop()
        node = tree[at]
        if node.left is None:
            found.append((node.value, path))
            continue
        own = inputs[node.column]
        for child, is_left in ((node.left, True), (node.right, False)):
            share, bounds = path.get(own, (1.0, {}))
            above, up_to = bounds.get(node.column, (-np.inf, np.inf))
            above, up_to = (above, min(up_to, node.threshold)) if is_left else (max(above, node.threshold), up_to)
            share *= tree[child].rows / node.rows
            open_paths.append((child, {**path, own: (share, {**bounds, node.column: (above, up_to)})}))
    return found


def _pattern_table(value: float, shares: list[float]) -> np.ndarray:
    """What each input of a path adds, for every pattern of inputs that lead to the leaf."""
    m = len(shares)
    leads = (np.arange(1 << m)[:, None] >> np.arange(m)) & 1
    weights = [factorial(k) * factorial(m - 1 - k) / factorial(m) for k in range(m)]
    table = np.zeros((m, 1 << m))
    for j in range(m):
        # Coefficient k: the sum over all sets of k other known inputs.
        sets = np.zeros((1 << m, m))
        sets[:, 0] = 1.0
        for i in (i for i in range(m) if i != j):
            sets[:, 1:] = sets[:, 1:] * shares[i] + sets[:, :-1] * leads[:, i:i + 1]
            sets[:, 0] *= shares[i]
        table[j] = value * (leads[:, j] - shares[j]) * (sets @ weights)
    return table


class Attribution:
    """Contributions of ``n_inputs`` inputs to the weighted sum of ``trees``, times ``scale``."""

    def __init__(self, trees: list[dict[int, Node]], weights: list[float], inputs: list[int], n_inputs: int, scale: float = 1.0):
        self.n_inputs, self.base = n_inputs, 0.0
        tests, conditions, tables, start = [], [], [], 0
        leaf = 0
        for tree, weight in zip(trees, weights):
            for value, path in leaf_paths(tree, inputs):
                shares = [share for share, _ in path.values()]
                self.base += scale * weight * value * prod(shares)
                if not path:
                    continue
                tables.append(_pattern_table(scale * weight * value, shares).ravel())
                for bit, (own, (_, bounds)) in enumerate(path.items()):
                    tests += [(len(conditions), column, *limits) for column, limits in bounds.items()]
                    conditions.append((leaf, own, 1 << bit, start))
                    start += 1 << len(path)
                leaf += 1
        self.tables = np.concatenate(tables) if tables else np.zeros(0)
        self.leaf, self.input, self.bit, self.start = np.array(conditions, int).reshape(-1, 4).T
        tests = np.array(tests, float).reshape(-1, 4)
        self.column, self.above, self.up_to = tests[:, 1].astype(int), tests[:, 2], tests[:, 3]
        self.first_test = np.searchsorted(tests[:, 0], np.arange(len(conditions)))
        self.first_condition = np.searchsorted(self.leaf, np.arange(leaf))
        self.order = np.argsort(self.input, kind="stable")
        self.used, self.first_used = np.unique(self.input[self.order], return_index=True)

    def contributions(self, columns: np.ndarray) -> np.ndarray:
        """Contribution of each input to each row's prediction; ``columns`` has a row for each row."""
        out = np.zeros((len(columns), self.n_inputs))
        if not len(self.tables):
            return out
        for at in range(0, len(columns), BLOCK_ROWS):
            values = columns[at:at + BLOCK_ROWS, self.column]
            leads = np.logical_and.reduceat((values > self.above) & (values <= self.up_to), self.first_test, axis=1)
            patterns = np.add.reduceat(leads * self.bit, self.first_condition, axis=1)
            added = self.tables[self.start + patterns[:, self.leaf]]
            out[at:at + BLOCK_ROWS, self.used] = np.add.reduceat(added[:, self.order], self.first_used, axis=1)
        return out
