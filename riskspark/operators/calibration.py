"""Isotonic regression: the best non-decreasing map from scores to observed rates.

Neighbouring scores whose rates fall instead of rise are pooled, and their common
rate counts for all of them. Pooling the pools of neighbouring ranges gives the
same result as pooling all scores in one list, so ranges of scores are pooled
where they lie and only their pools meet. Rates of 0/1 labels that rise from pool
to pool are all different fractions; n rows have room for no more than about
n^(2/3) of them, a few hundred thousand for a billion rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .evaluation import score_label_counts
from .ranking import MAX_BUCKETS, ROWS_PER_BUCKET

POOLS = "lowest double, highest double, rows bigint, positives bigint"


def pool_violators(pools: Iterable[tuple]) -> list[tuple]:
    """Merge neighbours of ``(lowest, highest, rows, positives)`` until rates rise from each to the next."""
    merged: list[tuple] = []
    for lowest, highest, rows, positives in pools:
        while merged and merged[-1][3] * rows >= positives * merged[-1][2]:
            lowest, _, more, also = merged.pop()
            rows, positives = rows + more, positives + also
        merged.append((lowest, highest, rows, positives))
    return merged


def _pool_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pools: list[tuple] = []
    for batch in batches:
        score, rows, positives = (c.to_pylist() for c in batch.columns)
        pools = pool_violators([*pools, *zip(score, score, rows, positives)])
    if pools:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*pools)], ["lowest", "highest", "rows", "positives"])


def fit_isotonic(df: DataFrame, label: str, score: str) -> DataFrame:
    """``(lowest, highest, rows, positives, value)`` of each pool, by score.

    Rows without a label or score are skipped; without any row there is no pool.
    """
    counts = score_label_counts(df.where(F.col(score).isNotNull()), label, score).select(
        F.col("score").cast("double"), (F.col("pos") + F.col("neg")).alias("rows"), F.col("pos").alias("positives"))
    ranges = int(min(MAX_BUCKETS, -(-df.count() // ROWS_PER_BUCKET) or 1))
    pools = counts.repartitionByRange(ranges, "score").sortWithinPartitions("score").mapInArrow(_pool_range, POOLS)
    merged = pool_violators(sorted(map(tuple, pools.collect())))
    return df.sparkSession.createDataFrame([(*p, p[3] / p[2]) for p in merged], f"{POOLS}, value double")


def apply_isotonic(df: DataFrame, pools: DataFrame, score: str, output: str) -> DataFrame:
    """Add the value of the pool that each score falls into, or of the last one below it.

    Scores under the first pool get its value; missing scores get NULL.
    """
    rows = pools.select("lowest", "value").orderBy("lowest").collect()
    if not rows:
        return df.withColumn(output, F.lit(None).cast("double"))
    place = Bucketizer(splits=[-np.inf, *[r["lowest"] for r in rows], np.inf], inputCol=score, outputCol="__pool", handleInvalid="keep")
    values = df.sparkSession.createDataFrame(
        [(float(i), r["value"]) for i, r in enumerate([rows[0], *rows])], f"__pool double, `{output}` double")
    return place.transform(df).join(values, "__pool", "left").select(*df.columns, output)
