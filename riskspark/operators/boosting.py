"""Gradient-boosted trees for two classes, fitted to binned inputs.

Every input is cut into bins once, and a row keeps one byte for each. A level of a
tree needs one pass over the rows: each task adds up its rows by node, input and bin,
and only these sums reach the driver, which picks the splits. Of two sibling nodes
only the smaller one is added up; the other is what is left of their parent. So the
work of a pass grows with the rows, and what leaves the tasks doesn't.

Loss, residuals and leaf values are those of MLlib's ``GBTClassifier``. Missing values
go to the side of a split that suits them better.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 16_384
SUMMARY_ROWS = 65_536
# Rounds after which the rows' predictions are stored anew; passes add the trees since then.
STORED_ROUNDS = 10

Block = tuple[np.ndarray, np.ndarray, np.ndarray, bool, np.ndarray]  # codes by input, sign, weight, held out, prediction


@dataclass(frozen=True)
class Split:
    """Bins of ``column`` up to ``bin`` go left, and the bin ``missing`` if there is one given."""

    node: int
    column: int
    bin: int
    missing: int | None
    gain: float
    left: int
    right: int


@dataclass
class Tree:
    """Splits, parents first, and the rows, their weight and the weighted sum of their residuals by node."""

    sums: list[np.ndarray]
    splits: list[Split] = field(default_factory=list)

    def values(self) -> np.ndarray:
        return np.array([residuals / weight for _, weight, residuals in self.sums])


def bin_thresholds(rows: DataFrame, inputs: list[Column], max_bins: int) -> list[np.ndarray]:
    """Upper limits of each input's bins: between its values if they are few, else between quantiles.

    The last one lies above all values. An input without values has none. Tasks sum up
    every ``SUMMARY_ROWS`` rows, each input by its values and their counts or by
    ``2 * max_bins`` quantiles, so a limit is off by a fraction of a bin at most.
    """

    def summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= SUMMARY_ROWS:
                yield summary(waiting)
                waiting = []
        if waiting:
            yield summary(waiting)

    def summary(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        found = []
        for column in pa.Table.from_batches(batches).columns:
            values, counts = np.unique(column.drop_null().to_numpy(), return_counts=True)
            if len(values) > max_bins:
                last = np.cumsum(counts)
                values = values[np.searchsorted(last, np.linspace(1, last[-1], 2 * max_bins))]
                counts = np.full(len(values), last[-1] / len(values))
            found.append((values.tobytes(), counts.astype(float).tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(range(len(found)), pa.int32()), *map(pa.array, zip(*found))],
                                          names=["input", "found", "counts"])

    parts: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in inputs]
    narrow = rows.select(*[v.alias(f"x{i}") for i, v in enumerate(inputs)])
    for i, values, counts in narrow.mapInArrow(summaries, "input int, found binary, counts binary").collect():
        parts[i].append((np.frombuffer(values), np.frombuffer(counts)))
    limits = []
    for part in parts:
        values, place = np.unique(np.concatenate([v for v, _ in part]), return_inverse=True)
        if len(values) > max_bins:
            upto = np.cumsum(np.bincount(place, np.concatenate([c for _, c in part])))
            places = np.searchsorted(upto, np.linspace(0.0, upto[-1], max_bins))
            values = values[np.unique(np.minimum(places, len(values) - 1))]
        limits.append(np.concatenate([values[:-1] + np.diff(values) / 2.0, values[-1:] + (1.0 + np.abs(values[-1:])) / 2.0]))
    return limits


def binned_rows(rows: DataFrame, inputs: list[Column], limits: list[np.ndarray], label: Column, weight: Column,
                held_out: Column, partitions: int) -> RDD:
    """Blocks of rows with one byte for each input, cached. Missing values have the last bin to themselves."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.empty((len(limits), batch.num_rows), np.uint8)
            for i, limit in enumerate(limits):
                values = batch.column(i).to_numpy(zero_copy_only=False).astype(float)
                codes[i] = np.where(np.isnan(values), len(limit), np.searchsorted(limit[:-1], values))
            y, w, held = (batch.column(len(limits) + k).to_numpy(zero_copy_only=False) for k in range(3))
            for kind in (False, True):
                own = np.flatnonzero(held == kind)
                if len(own):
                    yield pa.RecordBatch.from_pydict({
                        "codes": [codes[:, own].tobytes()], "sign": [(2.0 * y[own] - 1.0).tobytes()],
                        "weight": [w[own].tobytes()], "held_out": [kind]})

    narrow = rows.select(*[v.alias(f"x{i}") for i, v in enumerate(inputs)], label.cast("double").alias("y"),
                         weight.cast("double").alias("w"), held_out.alias("held"))
    blocks = narrow.mapInArrow(encode, "codes binary, sign binary, weight binary, held_out boolean").repartition(partitions)
    return blocks.rdd.mapPartitions(_joined(len(limits))).persist(StorageLevel.MEMORY_AND_DISK)


def _joined(n_inputs: int) -> Callable[[Iterable], Iterator[Block]]:
    """Join small blocks, so that a pass makes few calls."""

    def block(parts: list, held_out: bool) -> Block:
        codes, sign, weight = (np.concatenate(x, axis=-1) for x in zip(*parts))
        return codes, sign, weight, held_out, np.zeros(len(sign))

    def run(rows: Iterable) -> Iterator[Block]:
        waiting: dict[bool, list] = {False: [], True: []}
        for row in rows:
            parts = waiting[row["held_out"]]
            parts.append((np.frombuffer(row["codes"], np.uint8).reshape(n_inputs, -1),
                          np.frombuffer(row["sign"]), np.frombuffer(row["weight"])))
            if sum(len(p[1]) for p in parts) >= BLOCK_ROWS:
                yield block(parts, row["held_out"])
                parts.clear()
        yield from (block(parts, kind) for kind, parts in waiting.items() if parts)

    return run


def _nodes(codes: np.ndarray, splits: list[Split]) -> np.ndarray:
    """The node that each row has reached."""
    at = np.zeros(codes.shape[1], np.int16)
    for s in splits:
        left = codes[s.column] <= s.bin
        if s.missing is not None:
            left |= codes[s.column] == s.missing
        here = at == s.node
        np.putmask(at, here & left, s.left)
        np.putmask(at, here & ~left, s.right)
    return at


def _predicted(codes: np.ndarray, prediction: np.ndarray, trees: list[tuple[list[Split], np.ndarray]]) -> np.ndarray:
    for splits, values in trees:
        prediction = prediction + values[_nodes(codes, splits)]
    return prediction


def _compact(sums: np.ndarray) -> list[np.ndarray]:
    """What a task sends off: residuals, the last ones, in single precision, and others where that is exact.

    Moving these sums takes longer than adding them up unless a task has very many rows.
    """
    single = sums.astype(np.float32)
    return [*(s if (s == x).all() else x for s, x in zip(single[:-1], sums)), single[-1]]


class Boosting:
    """A fit in progress: its trees, and passes over the rows."""

    def __init__(self, rows: RDD, limits: list[np.ndarray], step_size: float, max_depth: int, min_rows: int):
        self.rows, self.step_size, self.max_depth, self.min_rows = rows, step_size, max_depth, min_rows
        self.widths = np.array([len(x) + 1 for x in limits])
        self.ends = np.cumsum(self.widths)
        self.trees: list[Tree] = []
        self.losses: list[float] = []  # Mean loss of the held-out rows after each round.
        self._added: list[tuple[list[Split], np.ndarray]] = []
        self._stored, self._n_stored = rows, 0

    def _pass(self, splits: list[Split], wanted: list[int]) -> np.ndarray:
        """Rows, weights and residuals by wanted node and bin; a pass for the root also measures the loss."""
        recent, first, widths, ends = self._added[self._n_stored:], not self.trees, self.widths, self.ends
        slots = np.full(2 << self.max_depth, -1)
        slots[wanted] = np.arange(len(wanted))
        at_root = not splits
        # Rows and weights of the root stay as the first tree found them.
        kinds = 1 if at_root and not first else 3

        def run(blocks: Iterable[Block]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
            sums, loss = np.zeros((kinds, len(wanted), ends[-1])), np.zeros(2)
            for codes, sign, weight, held_out, prediction in blocks:
                if held_out and not at_root:
                    continue
                margin = 2.0 * sign * _predicted(codes, prediction, recent)
                if held_out:
                    loss += weight @ (2.0 * np.logaddexp(0.0, -margin)), weight.sum()
                    continue
                if not wanted:
                    continue
                residual = weight * (sign if first else 4.0 * sign / (1.0 + np.exp(margin)))
                if at_root:
                    own, start = slice(None), 0
                else:
                    slot = slots[_nodes(codes, splits)]
                    own = np.flatnonzero(slot >= 0)
                    start = slot[own]
                added = (None, weight[own], residual[own])[-kinds:]
                for code, width, end in zip(codes, widths, ends):
                    place = start * width + code[own].astype(np.intp)
                    for total, x in zip(sums, added):
                        total[:, end - width:end] += np.bincount(place, x, len(wanted) * width).reshape(-1, width)
            yield _compact(sums), loss

        sums, loss = np.zeros((kinds, len(wanted), ends[-1])), np.zeros(2)
        for part, part_loss in self._stored.mapPartitions(run).collect():
            for total, x in zip(sums, part):
                total += x
            loss += part_loss
        if at_root and self.trees and loss[1]:
            self.losses.append(loss[0] / loss[1])
        if at_root and wanted:
            if first:
                self._root = sums[:2]
            else:
                sums = np.concatenate([self._root, sums])
        return sums

    def _best_split(self, sums: np.ndarray) -> tuple[float, int, int, bool, np.ndarray] | None:
        """Gain, input, bin, whether missing values go left, and the sums of the left side."""
        total = sums[:, :self.ends[0]].sum(axis=1)
        upto = np.cumsum(sums, axis=1)
        before = np.concatenate([np.zeros((3, 1)), upto[:, self.ends[:-1] - 1]], axis=1)
        upto -= np.repeat(before, self.widths, axis=1)
        best = None
        for missing_left in (False, True):
            left = upto + np.repeat(sums[:, self.ends - 1], self.widths, axis=1) if missing_left else upto
            right = total[:, None] - left
            fits = (left[0] >= self.min_rows) & (right[0] >= self.min_rows)
            fits[self.ends - 1] = False
            places = np.flatnonzero(fits)
            if not len(places):
                continue
            (_, wl, rl), (_, wr, rr) = left[:, places], right[:, places]
            gains = (rl * rl / wl + rr * rr / wr - total[2] ** 2 / total[1]) / total[1]
            top = int(np.argmax(gains))
            if gains[top] > (best[0] if best else 0.0):
                column = int(np.searchsorted(self.ends, places[top], side="right"))
                start = self.ends[column] - self.widths[column]
                best = float(gains[top]), column, int(places[top] - start), missing_left, left[:, places[top]].copy()
        return best

    def add_tree(self) -> None:
        """Fit one more tree, level by level."""
        sums = {0: self._pass([], [0])[:, 0]}
        tree = Tree([sums[0][:, :self.ends[0]].sum(axis=1)])
        for depth in range(self.max_depth):
            made = []
            for node, own in sums.items():
                found = self._best_split(own)
                if found:
                    gain, column, bin_, missing_left, left = found
                    made.append(Split(node, column, bin_, int(self.widths[column]) - 1 if missing_left else None, gain,
                                      len(tree.sums), len(tree.sums) + 1))
                    tree.sums += [left, tree.sums[node] - left]
            tree.splits += made
            if not made or depth + 1 == self.max_depth:
                break
            smaller = [min(s.left, s.right, key=lambda n: tree.sums[n][0]) for s in made]
            counted, parents, sums = self._pass(tree.splits, smaller), sums, {}
            for i, s in enumerate(made):
                sums[smaller[i]] = counted[:, i]
                sums[s.left + s.right - smaller[i]] = parents[s.node] - counted[:, i]
        self._added.append((tree.splits, tree.values() * (self.step_size if self.trees else 1.0)))
        self.trees.append(tree)
        if len(self.trees) % STORED_ROUNDS == 0:
            self._store_predictions()

    def _store_predictions(self) -> None:
        added, old = list(self._added), self._stored
        self._stored = self.rows.map(lambda b: (*b[:4], _predicted(b[0], b[4], added))).persist(StorageLevel.MEMORY_AND_DISK)
        self._n_stored = len(added)
        if old is not self.rows:
            old.unpersist()

    def measure(self) -> None:
        """Loss after the last tree."""
        self._pass([], [])

    def close(self) -> None:
        if self._stored is not self.rows:
            self._stored.unpersist()


def fit_trees(rows: RDD, limits: list[np.ndarray], rounds: int, step_size: float, max_depth: int, min_rows: int,
              rounds_to_keep: Callable[[list[float]], tuple[int, bool]] | None = None) -> list[Tree]:
    """Up to ``rounds`` trees; the first counts in full, the others by ``step_size``.

    ``rounds_to_keep`` takes the held-out losses so far and returns how many rounds to keep
    and whether that is final; no more trees are fitted then.
    """
    fit = Boosting(rows, limits, step_size, max_depth, min_rows)
    try:
        for _ in range(rounds):
            fit.add_tree()
            if rounds_to_keep and fit.losses and rounds_to_keep(fit.losses)[1]:
                break
        else:
            if rounds_to_keep:
                fit.measure()
        return fit.trees[:rounds_to_keep(fit.losses)[0]] if rounds_to_keep and fit.losses else fit.trees
    finally:
        fit.close()
