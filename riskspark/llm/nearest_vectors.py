"""Nearest neighbours of many query vectors by shifted Hilbert curves.

Vectors are projected onto a few random directions and ordered along Hilbert
curves, each through another projection and shift. Vectors that are near each
other are near on some curve. A curve is cut into buckets of like size; a query
is compared with the buckets around its own on every curve, and the best of all
curves are merged. How many curves and buckets that takes is measured: some
queries are searched exhaustively, and of all settings that cover the wanted
share of their true neighbours the one with the fewest buckets is taken. On
clustered vectors that is a small part of the table, on vectors without any
structure most of it, along a single curve.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.llm.storage import stored

CURVES, DIMENSIONS, BITS = 4, 8, 6
BUCKET_ROWS = 4096
FIT_ROWS, TRIAL_QUERIES = 4096, 64


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of cell coordinates (Skilling's transform)."""
    x = cells.astype(np.int64).T.copy()
    bit = 1 << (bits - 1)
    while bit > 1:
        for row in x:
            high = (row & bit) != 0
            swap = np.where(high, 0, (x[0] ^ row) & (bit - 1))
            x[0] ^= np.where(high, bit - 1, swap)
            row ^= swap
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << b), (1 << b) - 1, 0)
    x ^= flip
    key = np.zeros_like(flip)
    for b in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> b & 1)
    return key


class Curves:
    """Projections and shifts of all curves, with cells scaled to a bounded sample of the vectors."""

    def __init__(self, sample: np.ndarray):
        random = np.random.default_rng(17)
        width = sample.shape[1]
        self.directions = random.normal(size=(CURVES, width, min(DIMENSIONS, width))) / math.sqrt(width)
        self.shifts = random.random((CURVES, self.directions.shape[2])) / 2
        self.steps = [np.sort(sample @ d, axis=0) for d in self.directions]

    def keys(self, vectors: np.ndarray) -> list[np.ndarray]:
        found = []
        for directions, shift, steps in zip(self.directions, self.shifts, self.steps):
            projected = vectors @ directions
            place = np.stack([np.searchsorted(s, p) for s, p in zip(steps.T, projected.T)], axis=1) / len(steps)
            found.append(hilbert_keys(((place / 2 + shift) * ((1 << BITS) - 1)).astype(np.int64), BITS))
        return found


def _matrix(column: pa.Array) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1)


def _clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes of doubles, without those that are null, zero or not finite throughout."""
    for batch in batches:
        rows = [np.asarray([np.nan] if v is None else [np.nan if x is None else x for x in v], np.float64)
                for v in batch.column("vector").to_pylist()]
        keep = [i for i, v in enumerate(rows) if len(v) and np.isfinite(v).all() and v.any()]
        # Adding zero turns a negative zero into a positive one, so that equal vectors have equal bytes.
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(keep, pa.int64())), batch.column("asked").take(pa.array(keep, pa.int64())),
             pa.array([(rows[i] + 0.0).tobytes() for i in keep], pa.binary())], names=["id", "asked", "vector"])


def _best(queries: np.ndarray, names: np.ndarray, vectors: np.ndarray, nodes: np.ndarray, count: int) -> Iterator[tuple]:
    """The ``count`` best vectors of each query; of equal ones those that come first."""
    for start in range(0, len(queries), 512):
        scores = queries[start:start + 512] @ vectors.T
        best = np.ones(scores.shape, bool)
        if count < len(nodes):
            last = np.partition(scores, len(nodes) - count, axis=1)[:, len(nodes) - count, None]
            above, equal = scores > last, scores == last
            best = above | equal & (np.cumsum(equal, axis=1) <= count - above.sum(axis=1, keepdims=True))
        query, vector = np.nonzero(best)
        yield names[start:start + 512][query], nodes[vector], scores[query, vector]


def _pairs(found: tuple) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["query", "node", "score"])


def cheapest_search(apart: np.ndarray, buckets: int, recall: float) -> tuple[int, int]:
    """How many curves to use, and how many buckets on either side of a query's own.

    ``apart`` has a row per curve and a column per true neighbour: the buckets
    between the neighbour and its query.
    """
    own = np.arange(buckets)
    settings = []
    for curves in range(1, len(apart) + 1):
        reach = int(np.quantile(apart[:curves].min(axis=0), recall, method="higher"))
        visited = np.minimum(own + reach, buckets - 1) - np.maximum(own - reach, 0) + 1
        settings.append((curves * visited.sum(), curves, reach))
    return min(settings)[1:]


def _measured_search(nodes: DataFrame, cuts: list[np.ndarray], count: int, recall: float) -> tuple[int, int]:
    """The cheapest search with the wanted recall, from an exhaustive search of a few queries."""
    keys = [f"key{c}" for c in range(CURVES)]
    trial = nodes.filter("asked").orderBy("node").limit(TRIAL_QUERIES).toPandas()
    if trial.empty:
        return 1, 0
    queries, names = np.stack([np.frombuffer(v, np.float64) for v in trial["vector"]]), trial["node"].to_numpy()

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for found in _best(queries, names, _matrix(batch.column("vector")), batch.column("node").to_numpy(), count):
                    yield _pairs(found)

    order = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    best = (nodes.select("node", "vector").mapInArrow(search, "query long, node long, score double")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).join(nodes.select("node", *keys), "node"))
    true = best.select("query", *keys).toPandas().merge(trial[["node", *keys]], left_on="query", right_on="node", suffixes=("", "_own"))
    apart = np.stack([np.abs(np.searchsorted(c, true[k], "right") - np.searchsorted(c, true[f"{k}_own"], "right"))
                      for k, c in zip(keys, cuts)])
    return cheapest_search(apart, len(cuts[0]) + 1, recall)


def nearest_vectors(vectors: DataFrame, asked: Column, count: int = 20, recall: float = 0.95,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``count`` rows with the largest inner product for each row where ``asked`` holds.

    Returns ``query_id``, ``rank`` from 1, the id column and ``score``; equal
    scores rank by id. A row is no neighbour of itself. Null vectors, zero ones
    and those with null or non-finite components take no part. Equal vectors
    are searched once: only the smallest ids among them can be a result. All
    vectors must have the same length; ids must be unique.
    """
    rows = stored(vectors.select(vectors[id_col].cast("long").alias("id"), F.coalesce(asked, F.lit(False)).alias("asked"),
                                 vectors[vector_col].alias("vector"))
                  .mapInArrow(_clean, "id long, asked boolean, vector binary").withColumn("node", F.xxhash64("vector")), "vectors")
    distinct = rows.groupBy("node").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked"), F.min("id").alias("least"))
    sample = rows.orderBy("node").limit(FIT_ROWS).select("vector").toPandas()["vector"]
    schema = f"query_id long, rank int, {id_col} long, score double"
    if sample.empty:
        return rows.sparkSession.createDataFrame([], schema)
    curves = Curves(np.stack([np.frombuffer(v, np.float64) for v in sample]))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = curves.keys(_matrix(batch.column("vector")))
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, keys)],
                                                 names=["node", "vector", "asked", "least", *(f"key{c}" for c in range(CURVES))])

    nodes = stored(distinct.mapInArrow(place, "node long, vector binary, asked boolean, least long, " + ", ".join(f"key{c} long" for c in range(CURVES))), "nodes")
    buckets = max(1, math.ceil(nodes.count() / BUCKET_ROWS))
    shares = np.linspace(0, 1, buckets + 1)[1:-1].tolist()
    cuts = [np.asarray(c, np.float64) for c in nodes.approxQuantile([f"key{c}" for c in range(CURVES)], shares, 0.1 / buckets)] if shares else [np.zeros(0)] * CURVES
    used, reach = _measured_search(nodes, cuts, count, recall)

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector in its bucket of every curve, and each query in the buckets within reach."""
        for batch in batches:
            wanted = np.flatnonzero(batch.column("asked").to_numpy(zero_copy_only=False))
            for curve in range(used):
                own = np.searchsorted(cuts[curve], batch.column(f"key{curve}").to_numpy(), "right")
                for step in range(-reach, reach + 1):
                    at = wanted[(own[wanted] + step >= 0) & (own[wanted] + step < buckets)]
                    yield _placed(batch, at, curve, own[at] + step, True)
                yield _placed(batch, np.arange(batch.num_rows), curve, own, False)

    near = (nodes.mapInArrow(spread, "curve int, bucket int, query boolean, least long, node long, vector binary")
            .repartition("curve", "bucket").sortWithinPartitions("curve", "bucket", "query", "least")
            .mapInArrow(_search(count + 1), "query long, node long, score double"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "least_id")
    members = Window.partitionBy("node").orderBy("id")
    first = rows.select("node", "id").withColumn("place", F.row_number().over(members)).filter(F.col("place") <= count + 1)
    ids = first.groupBy("node").agg(F.sort_array(F.collect_list("id")).alias("ids"), F.min("id").alias("least_id"))
    best = (near.groupBy("query", "node").agg(F.max("score").alias("score")).join(ids, "node")
            .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= count + 1)
            .select("query", "score", F.explode("ids").alias("found")))
    top = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    best = best.withColumn("place", F.row_number().over(top)).filter(F.col("place") <= count + 1)
    # A query's own id is among the first count + 1 or not at all; without it, the rest moves up.
    found = best.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "found", "score"))).alias("best"))
    others = F.slice(F.filter("best", lambda b: b["found"] != F.col("id")), 1, count)
    return (rows.filter("asked").select("id", F.col("node").alias("query")).join(found, "query")
            .select("id", F.posexplode(others).alias("place", "b"))
            .select(F.col("id").alias("query_id"), (F.col("place") + 1).alias("rank"), F.col("b.found").alias(id_col), F.col("b.score").alias("score")))


def _placed(batch: pa.RecordBatch, at: np.ndarray, curve: int, bucket: np.ndarray, query: bool) -> pa.RecordBatch:
    take = pa.array(at)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(at), curve, np.int32)), pa.array(bucket.astype(np.int32)), pa.array(np.full(len(at), query)),
         *(batch.column(c).take(take) for c in ("least", "node", "vector"))], names=["curve", "bucket", "query", "least", "node", "vector"])


def _search(count: int):
    """Compare the queries of each bucket with its vectors, which come first, in order of their least id."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, vectors, nodes = None, [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            curve, bucket = batch.column("curve").to_numpy(), batch.column("bucket").to_numpy()
            query = batch.column("query").to_numpy(zero_copy_only=False)
            node, matrix = batch.column("node").to_numpy(), _matrix(batch.column("vector"))
            edges = np.flatnonzero((np.diff(curve) != 0) | (np.diff(bucket) != 0) | (np.diff(query.astype(int)) != 0)) + 1
            for a, b in zip([0, *edges], [*edges, len(node)]):
                if place != (curve[a], bucket[a]):
                    place, vectors, nodes = (curve[a], bucket[a]), [], []
                if not query[a]:
                    vectors.append(matrix[a:b])
                    nodes.append(node[a:b])
                elif nodes:
                    vectors, nodes = [np.concatenate(vectors)], [np.concatenate(nodes)]
                    for found in _best(matrix[a:b], node[a:b], vectors[0], nodes[0], count):
                        yield _pairs(found)

    return run
