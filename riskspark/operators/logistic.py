"""Weighted logistic regression with an L2 penalty, by Newton's method.

A step needs one pass over the rows: each task adds up the loss, its gradient and
its second derivatives, and only these sums reach the driver. About ten steps
reach the optimum however unevenly the inputs are scaled or correlated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MAX_STEPS = 100
TOLERANCE = 1e-10


def _sums(rows: DataFrame, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss, gradient and second derivatives over all rows, without the penalty."""
    size = len(beta)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, gradient, curvature = 0.0, np.zeros(size), np.zeros((size, size))
        for batch in batches:
            x = np.ones((batch.num_rows, size))
            x[:, 1:] = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, size - 1)
            y, w = batch.column("y").to_numpy(), batch.column("w").to_numpy()
            margin = x @ beta
            p = 0.5 * (1.0 + np.tanh(margin / 2.0))
            loss += float(w @ (np.logaddexp(0.0, margin) - y * margin))
            gradient += (w * (p - y)) @ x
            curvature += (x * (w * p * (1.0 - p))[:, None]).T @ x
        yield pa.RecordBatch.from_pydict({"sums": [np.concatenate([[loss], gradient, curvature.ravel()])]})

    total = np.zeros(1 + size + size * size)
    for row in rows.mapInArrow(added, "sums array<double>").collect():
        total += np.array(row["sums"])
    return float(total[0]), total[1:size + 1], total[size + 1:].reshape(size, size)


def fit_logistic(rows: DataFrame, size: int) -> np.ndarray:
    """Intercept and ``size`` coefficients b that minimise sum of w * log-loss + 0.5 * |b|^2.

    ``rows`` has ``x`` (array of doubles), ``y`` (0 or 1, both present) and ``w``; it is read
    once a step. The intercept isn't penalised.
    """
    penalty = np.ones(size + 1)
    penalty[0] = 0.0
    beta, step, best = np.zeros(size + 1), np.zeros(size + 1), np.inf
    for _ in range(MAX_STEPS):
        loss, gradient, curvature = _sums(rows, beta + step)
        loss += 0.5 * float(penalty @ (beta + step) ** 2)
        if loss > best + 1e-12 * abs(best):
            step = step / 2.0  # Too far: try half the way.
            continue
        beta, best = beta + step, loss
        step = -np.linalg.solve(curvature + np.diag(penalty), gradient + penalty * beta)
        if np.abs(step).max() < TOLERANCE:
            break
    return beta
