"""Exact global ranks without a single-task sort.

A global ``row_number`` over a whole table puts every row on one task.
Instead rows are cut into ordered buckets (hash ranges or quantile
ranges), rows are counted per bucket, the small per-bucket table is
prefix-summed, and its offsets are broadcast back; ranks then come from a
``row_number`` inside each bucket. The offsets table has at most
``groups x buckets`` rows, a bound fixed before it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BUCKETS = 65536
ROWS_PER_BUCKET = 200_000


def bucket_count(n_rows: int) -> int:
    """Buckets for ``n_rows`` rows: about 200k rows each, at most 65,536."""
    return int(max(1, min(MAX_BUCKETS, -(-n_rows // ROWS_PER_BUCKET))))


def hash_bucket(h: Column, n_buckets: int) -> Column:
    """Monotone bucket of a signed 64-bit hash: equal-width ranges of the hash."""
    unit = h.cast("double") / F.lit(2.0 ** 64) + F.lit(0.5)
    return F.least(F.floor(unit * n_buckets).cast("int"), F.lit(n_buckets - 1))


def ranked_within(df: DataFrame, group_cols: list[str], bucket: Column, order: list[Column],
                  n_buckets: int, rank_col: str = "rank") -> DataFrame:
    """0-based rank of each row within its group, in ``order``.

    ``bucket`` must be monotone in ``order`` within a group (every row of
    bucket b sorts before every row of bucket b + 1).
    """
    if n_buckets > MAX_BUCKETS:
        raise ValueError(f"at most {MAX_BUCKETS} buckets, got {n_buckets}")
    tagged = df.withColumn("__bucket", bucket)
    per_bucket = tagged.groupBy(*group_cols, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    # At most len(groups) * n_buckets rows: the window and broadcast are bounded.
    w = Window.partitionBy(*group_cols).orderBy("__bucket")
    offsets = per_bucket.select(*group_cols, "__bucket",
                                (F.sum("__n").over(w) - F.col("__n")).alias("__offset"))
    joined = tagged.join(F.broadcast(offsets), [*group_cols, "__bucket"])
    inner = Window.partitionBy(*group_cols, "__bucket").orderBy(*order)
    return joined.withColumn(rank_col, F.col("__offset") + F.row_number().over(inner) - 1).drop(
        "__bucket", "__offset")


def with_totals_before(df: DataFrame, groups: list[str], order: str, sums: list[str], n_rows: int,
                       rows_per_range: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``<name>_before`` for each of ``sums``: its total over the rows of the group that sort before.

    ``df`` has about ``n_rows`` rows, and no two of a group are equal in ``order``.
    NULL is a group of its own.
    """
    n_ranges = int(max(1, min(MAX_BUCKETS, -(-n_rows // rows_per_range))))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c, w: F.coalesce(F.sum(c).over(before(w)), F.lit(0))
    if n_ranges == 1:
        return df.select("*", *[total(c, Window.partitionBy(*groups).orderBy(order)).alias(f"{c}_before") for c in sums])
    # Written out, as borders drawn once more could differ.
    placed = (df.repartitionByRange(n_ranges, *groups, order)
              .withColumn("__range", F.spark_partition_id()).checkpoint())
    earlier = Window.partitionBy(*groups).orderBy("__range")
    # Only ranges that go on with a group begun in an earlier one: fewer rows than ranges.
    offsets = (placed.groupBy(*groups, "__range").agg(*[F.sum(c).alias(c) for c in sums])
               .select(*[F.col(g).alias(f"__group{i}") for i, g in enumerate(groups)], F.col("__range").alias("__at"),
                       F.row_number().over(earlier).alias("__nth"), *[total(c, earlier).alias(f"__{c}") for c in sums])
               .where("__nth > 1"))
    same = F.col("__range") == F.col("__at")
    for i, g in enumerate(groups):
        same &= F.col(g).eqNullSafe(F.col(f"__group{i}"))
    inside = Window.partitionBy(*groups, "__range").orderBy(order)
    return placed.join(F.broadcast(offsets), same, "left").select(
        *df.columns, *[(F.coalesce(F.col(f"__{c}"), F.lit(0)) + total(c, inside)).alias(f"{c}_before") for c in sums])
