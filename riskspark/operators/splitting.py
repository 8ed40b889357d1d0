"""Exact, stratified, seeded train/valid/test splits.

Sizes follow fixed arithmetic: with N labelled rows the holdout is
``ceil(0.30 N)`` and the test part ``ceil(0.50 holdout)``. Each cut is
stratified by largest remainder: a class gets the floor of its
proportional share and the places left go to the largest fractional
parts. Which rows go where is decided by a seeded 64-bit hash of the key,
so the assignment is reproducible whatever the partitioning, and ranks
inside each class are computed with bucketed ranks (no single-task sort).
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import bucket_count, hash_bucket, ranked_within


def largest_remainder(counts: dict[int, int], take: int) -> dict[int, int]:
    """Split ``take`` places over classes in proportion to ``counts``.

    Floors first; the places left go to the largest fractional parts, ties
    to the smaller label.
    """
    total = sum(counts.values())
    if total == 0:
        return {c: 0 for c in counts}
    shares = {c: Fraction(n * take, total) for c, n in counts.items()}
    out = {c: int(s) for c, s in shares.items()}
    left = take - sum(out.values())
    order = sorted(counts, key=lambda c: (-(shares[c] - out[c]), c))
    for c in order[:left]:
        out[c] += 1
    return out


def split_sizes(counts: dict[int, int], holdout: float = 0.30, test_share: float = 0.50) -> dict:
    """Per-class (train, valid, test) sizes for the two stratified cuts."""
    n = sum(counts.values())
    hold_frac, test_frac = Fraction(str(holdout)), Fraction(str(test_share))
    n_hold = -(-(n * hold_frac.numerator) // hold_frac.denominator)
    n_test = -(-(n_hold * test_frac.numerator) // test_frac.denominator)
    hold = largest_remainder(counts, n_hold)
    test = largest_remainder(hold, n_test)
    return {c: (counts[c] - hold[c], hold[c] - test[c], test[c]) for c in counts}


def stratified_split(df: DataFrame, key: str = "SK_ID_CURR", label: str = "TARGET",
                     holdout: float = 0.30, test_share: float = 0.50, seed: int = 42) -> DataFrame:
    """Add a ``split`` column ('train', 'valid', 'test') to labelled rows.

    Keys must be unique and non-NULL. Within each class, rows ordered by
    ``xxhash64(seed, key)`` (then key) take test places first, then valid,
    then train.
    """
    counts = {r[label]: r["n"] for r in
              df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = split_sizes(counts, holdout, test_share)
    n_buckets = bucket_count(sum(counts.values()))
    hashed = df.withColumn("__h", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = ranked_within(hashed, [label], hash_bucket(F.col("__h"), n_buckets),
                           [F.col("__h"), F.col(key)], n_buckets, "__rank")
    test_cut = reduce(lambda acc, c: acc.when(F.col(label) == c, F.lit(sizes[c][2])),
                      sizes, F.when(F.lit(False), F.lit(0)))
    hold_cut = reduce(lambda acc, c: acc.when(F.col(label) == c, F.lit(sizes[c][1] + sizes[c][2])),
                      sizes, F.when(F.lit(False), F.lit(0)))
    split = (F.when(F.col("__rank") < test_cut, F.lit("test"))
             .when(F.col("__rank") < hold_cut, F.lit("valid"))
             .otherwise(F.lit("train")))
    return ranked.withColumn("split", split).drop("__h", "__rank")


def split_report(df: DataFrame, label: str = "TARGET") -> DataFrame:
    """Size, positives, negatives and label shares per split."""
    return (df.groupBy("split")
            .agg(F.count(F.lit(1)).cast("bigint").alias("size"),
                 F.count_if(F.col(label) == 1).cast("bigint").alias("positives"),
                 F.count_if(F.col(label) == 0).cast("bigint").alias("negatives"))
            .select("split", "size", "positives", "negatives",
                    (F.col("positives") / F.col("size")).alias("share_1"),
                    (F.col("negatives") / F.col("size")).alias("share_0")))


def union_splits(*parts: DataFrame) -> DataFrame:
    """Append splits by column name, keeping repeats."""
    return reduce(DataFrame.unionByName, parts)
