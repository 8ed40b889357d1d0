import random
from itertools import combinations
from math import factorial

import numpy as np
import pytest

from riskspark.operators.attribution import Attribution, Node


def grow(draw, rows, depth, columns):
    """A random tree whose nodes split whole numbers of rows."""
    tree = {}

    def add(rows, depth):
        at = len(tree)
        tree[at] = Node(draw.gauss(0, 1), rows)
        if depth and rows > 3:
            left = draw.randrange(1, rows)
            column, threshold = draw.randrange(columns), draw.choice([0.25, 0.5, 0.75])
            tree[at] = Node(0.0, rows, column, threshold, add(left, depth - 1), add(rows - left, depth - 1))
        return at

    add(rows, depth)
    return tree


def worth(tree, row, known, inputs, at=0):
    """The prediction when only the inputs in ``known`` are known."""
    node = tree[at]
    if node.left is None:
        return node.value
    if inputs[node.column] in known:
        return worth(tree, row, known, inputs, node.left if row[node.column] <= node.threshold else node.right)
    return sum(worth(tree, row, known, inputs, child) * tree[child].rows / node.rows for child in (node.left, node.right))


def test_contributions_equal_all_subsets():
    draw = random.Random(2)
    inputs, n = [0, 1, 1, 2, 4], 5  # Columns 1 and 2 hold the same input; no column holds input 3.
    trees = [grow(draw, 200, depth, len(inputs)) for depth in (0, 1, 2, 3, 4, 5, 5)]
    weights = [1.0] + [0.3] * 6
    rows = np.array([[draw.choice([0.25, 0.5, 0.6, 0.9, 0.1]) for _ in inputs] for _ in range(40)])
    found = Attribution(trees, weights, inputs, n, scale=2.0)
    total = lambda row, known: 2.0 * sum(w * worth(t, row, known, inputs) for t, w in zip(trees, weights))
    assert found.base == pytest.approx(total(rows[0], set()))
    values = found.contributions(rows)
    for row, added in zip(rows, values):
        for j in range(n):
            others = [i for i in range(n) if i != j]
            expected = sum(factorial(k) * factorial(n - 1 - k) / factorial(n) * (total(row, {*known, j}) - total(row, set(known)))
                           for k in range(n) for known in combinations(others, k))
            assert added[j] == pytest.approx(expected, abs=1e-12)
        assert added.sum() + found.base == pytest.approx(total(row, set(range(n))))
    assert (values[:, 3] == 0).all()


def test_trees_without_splits_add_nothing():
    found = Attribution([{0: Node(1.5, 10)}], [1.0], [0], 2)
    assert found.base == 1.5 and (found.contributions(np.ones((3, 1))) == 0).all()
