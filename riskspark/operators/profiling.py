"""Table profiles and data-quality checks.

Wide profiles are computed in one aggregate over the table (one partial
aggregate per task, one tiny final merge) and then unpivoted, so a table
is scanned once however many columns it has. Only one-row aggregates or
``k``-row top lists ever reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import clean_missing, is_floating, is_missing
from .key_filter import with_likely_keys


def _unpivot_row(agg_row: DataFrame, entries: list[tuple[str, list[Column]]],
                 names: list[str]) -> DataFrame:
    """Explode one aggregated row into one row per entry."""
    structs = [F.struct(F.lit(label).alias(names[0]),
                        *[v.alias(n) for v, n in zip(values, names[1:])])
               for label, values in entries]
    return agg_row.select(F.inline(F.array(*structs)))


def missing_counts(df: DataFrame) -> DataFrame:
    """``(column, rows, missing)`` for every column, NULL or NaN being missing."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)])
    return _unpivot_row(agg, [(c, [F.col("__rows"), F.col(f"m{i}")]) for i, c in enumerate(cols)],
                        ["column", "rows", "missing"])


def null_ratios(df: DataFrame) -> DataFrame:
    """``(column, rows, missing, missing_ratio)`` for every column."""
    return missing_counts(df).withColumn(
        "missing_ratio", F.try_divide(F.col("missing").cast("double"), F.col("rows")))


def top_missing(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` columns with the largest missing share; ties by name."""
    ranked = null_ratios(df).select("column", F.col("missing_ratio").alias("null_ratio"))
    top = ranked.orderBy(F.desc("null_ratio"), F.asc("column")).limit(k)
    return top.select(
        F.row_number().over(_tiny_window(F.desc("null_ratio"), F.asc("column"))).alias("rank"),
        "column", "null_ratio")


def _tiny_window(*order: Column):
    """A global window, used only on results bounded by column or label count."""
    from pyspark.sql import Window
    return Window.orderBy(*order) if order else Window.partitionBy()


def table_overview(df: DataFrame, name: str, max_cols: int = 10) -> DataFrame:
    """Rows, width, first column names and total missing cells of a table."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"),
                 *[F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)])
    return agg.select(
        F.lit(name).alias("table_name"), "n_rows", F.lit(len(cols)).cast("bigint").alias("n_columns"),
        F.array(*[F.lit(c) for c in cols[:max_cols]]).cast("array<string>").alias("first_columns"),
        array_total([F.col(f"m{i}") for i in range(len(cols))]).alias("missing_cells"))


def array_total(values: list[Column]) -> Column:
    """Sum of many columns as one flat array fold (no deep expression tree)."""
    if not values:
        return F.lit(0).cast("bigint")
    return F.aggregate(F.array(*[v.cast("bigint") for v in values]), F.lit(0).cast("bigint"),
                       lambda acc, x: acc + x)


def column_type_counts(df: DataFrame) -> list[tuple[str, int]]:
    """Columns per Spark simple type name, from the schema alone."""
    counts: dict[str, int] = {}
    for f in df.schema.fields:
        counts[f.dataType.simpleString()] = counts.get(f.dataType.simpleString(), 0) + 1
    return sorted(counts.items())


def min_max_missing(df: DataFrame) -> DataFrame:
    """One row: per column, min and max over non-missing values and missing count."""
    aggs = []
    for i, c in enumerate(df.columns):
        v = clean_missing(df, c)
        aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
                 F.count_if(is_missing(df, c)).alias(f"m{i}")]
    return df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)


def shortest_double(text: Column) -> Column:
    """The shortest text that reads back to the double in ``text``, which Java may print with digits to spare."""
    rounded = F.transform(F.sequence(F.lit(0), F.lit(16)), lambda digits: F.call_function(
        "format_string", F.concat(F.lit("%."), digits.cast("string"), F.lit("E")), text.try_cast("double")))
    first = F.get(F.filter(rounded, lambda t: t.try_cast("double") == text.try_cast("double")), F.lit(0))
    # 2E+23 is written 2.0E23, as all other values are.
    shorter = F.regexp_replace(F.regexp_replace(first, r"^(-?\d)E", "$1.0E"), r"E\+?(-?)0*(\d)", "E$1$2")
    significant = lambda t: F.length(F.regexp_replace(F.regexp_replace(
        F.substring_index(t, "E", 1), "[^0-9]", ""), "^0+|0+$", ""))
    return F.when(significant(first) < significant(text), shorter).otherwise(text)


def constant_columns(df: DataFrame) -> DataFrame:
    """Columns with at most one distinct non-missing value.

    A column is constant when its minimum equals its maximum over
    non-missing values, or when it has no such value; one scan decides it
    for every column. ``value`` is the single value as text (NULL for an
    all-missing column).
    """
    cols = df.columns
    stats = min_max_missing(df)
    entries = [(c, [F.col(f"lo{i}").eqNullSafe(F.col(f"hi{i}")),
                    F.col(f"lo{i}").cast("string"), F.col(f"m{i}")])
               for i, c in enumerate(cols)]
    long = _unpivot_row(stats, entries, ["column", "is_constant", "value", "n_missing"])
    floating = F.col("column").isin([f.name for f in df.schema.fields if is_floating(f.dataType)])
    return long.where("is_constant").select(
        "column", F.when(floating, shortest_double(F.col("value"))).otherwise(F.col("value")).alias("value"), "n_missing")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct non-missing values and missing cells per column.

    Columns are unpivoted by type family into ``(column, value)`` pairs and
    de-duplicated with a two-level aggregate, which spreads a high-
    cardinality column over all reducers instead of one buffer per column.
    """
    families: dict[str, list[str]] = {}
    for f in df.schema.fields:
        dt = f.dataType
        if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            fam = "bigint"
        elif isinstance(dt, (T.FloatType, T.DoubleType)):
            fam = "double"
        else:
            fam = "string"
        families.setdefault(fam, []).append(f.name)
    parts = []
    for fam, cols in families.items():
        pairs = F.array(*[F.struct(F.lit(c).alias("column"),
                                   clean_missing(df, c).cast(fam).alias("value")) for c in cols])
        long = df.select(F.inline(pairs)).where(F.col("value").isNotNull())
        parts.append(long.distinct().groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct")))
    distinct = reduce(DataFrame.unionByName, parts)
    missing = missing_counts(df).select("column", F.col("missing").alias("n_missing"))
    return (missing.join(distinct, "column", "left")
            .select("column", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
                    "n_missing"))


def approx_distinct_counts(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct values per column (NULL and NaN ignored), one scan.

    Uses mergeable HLL sketches (``hll_sketch_agg``): about 0.8 % relative
    error at ``lg_k=14``, exact for very small counts, and a compact
    per-task buffer whatever the table size. Floating values are sketched
    by their text form after folding -0.0 into 0.0.
    """
    cols = df.columns
    aggs = []
    for i, c in enumerate(cols):
        dt = df.schema[c].dataType
        if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            v = F.col(c).cast("bigint")
        elif isinstance(dt, T.StringType):
            v = F.col(c)
        else:
            v = (clean_missing(df, c) + F.lit(0.0)).cast("string") if is_floating(dt) else F.col(c).cast("string")
        if not isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            v = F.concat(F.lit("="), v)  # The sketch leaves out empty strings.
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(v, lg_k)).alias(f"d{i}"))
    agg = df.agg(*aggs)
    return _unpivot_row(agg, [(c, [F.col(f"d{i}").cast("bigint")]) for i, c in enumerate(cols)],
                        ["column", "approx_distinct"])


def table_summary(df: DataFrame, id_prefix: str = "SK_ID", top_k: int = 10) -> DataFrame:
    """Shape, ID columns, constant-column count and the emptiest columns.

    One scan: row count plus, per column, min, max and missing count. The
    top list is ordered by missing share, largest first, ties by name.
    """
    cols = df.columns
    stats = min_max_missing(df)
    constant = array_total([F.col(f"lo{i}").eqNullSafe(F.col(f"hi{i}")) for i in range(len(cols))])

    def ratio(i: int) -> Column:
        return F.try_divide(F.col(f"m{i}").cast("double"), F.col("__rows"))

    entries = F.array(*[F.struct((-ratio(i)).alias("neg"), F.lit(c).alias("column"),
                                 ratio(i).alias("null_ratio")) for i, c in enumerate(cols)])
    top = F.transform(F.slice(F.array_sort(entries), 1, top_k),
                      lambda e: F.struct(e["column"].alias("column"), e["null_ratio"].alias("null_ratio")))
    return stats.select(
        F.col("__rows").alias("n_rows"),
        F.lit(len(cols)).cast("bigint").alias("n_columns"),
        F.array(*[F.lit(c) for c in cols if c.startswith(id_prefix)]).cast("array<string>").alias("id_columns"),
        constant.alias("n_constant_columns"),
        top.alias("top_null_columns"))


def key_profile(df: DataFrame, key: str, name: str, k: int = 5) -> DataFrame:
    """Grain of one key column: rows, distinct keys, NULL keys, rows per key, top keys.

    Rows per key keeps NULL-key rows in the numerator and is NULL without
    keys. The top list holds the ``k`` most frequent non-NULL keys, ties by
    key, computed as a per-partition top-k merged on the driver.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    summary = counts.agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(key).cast("bigint").alias("n_unique"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("missing"))
    summary = summary.select(
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "n_unique", "missing",
        F.try_divide(F.coalesce("rows", F.lit(0)).cast("double"), F.col("n_unique")).alias("avg_rows_per_key"),
        F.lit(None).cast("array<struct<key:bigint,count:bigint>>").alias("top"))
    top = (counts.where(F.col(key).isNotNull()).orderBy(F.desc("n"), F.asc(key)).limit(k)
           .agg(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("neg"), F.col(key).cast("bigint").alias("k"))))
                .alias("s"))
           .select(F.lit(None).cast("bigint").alias("rows"), F.lit(None).cast("bigint").alias("n_unique"),
                   F.lit(None).cast("bigint").alias("missing"), F.lit(None).cast("double").alias("avg_rows_per_key"),
                   F.transform("s", lambda e: F.struct(e["k"].alias("key"), (-e["neg"]).alias("count")))
                   .cast("array<struct<key:bigint,count:bigint>>").alias("top")))
    both = summary.unionByName(top)
    return both.agg(F.max("rows").alias("rows"), F.max("n_unique").alias("n_unique"),
                    F.max("missing").alias("missing"), F.max("avg_rows_per_key").alias("avg_rows_per_key"),
                    F.coalesce(F.max("top"), F.array().cast("array<struct<key:bigint,count:bigint>>"))
                    .alias("top_5_key_counts")).select(
        F.lit(name).alias("table_name"), F.lit(key).alias("key"), "rows", "n_unique", "missing",
        "avg_rows_per_key", "top_5_key_counts")


def duplicate_key_count(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows beyond the first per key value; NULL keys form one group."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                      F.count(F.lit(1)).cast("bigint").alias("distinct_keys")).select(
        F.lit(name).alias("table_name"), F.lit(key).alias("key"), "rows", "distinct_keys",
        (F.col("rows") - F.col("distinct_keys")).alias("duplicate_rows"))


class DuplicateKeyError(ValueError):
    """A table that must hold one row per key repeats keys."""


class RowCountChangedError(ValueError):
    """A join changed the row count of its left side."""


def repeated_rows(df: DataFrame, name: str, key: str | None = None, number: str | None = None) -> DataFrame:
    """Rows, distinct rows (NULL = NULL, NaN = NaN) and repeated rows of a table.

    Rows can only be equal if they have the same ``key``, say a loan, and the same
    whole ``number`` within it, say a month. Where no number comes twice, rows are
    only counted; all others are shuffled whole and compared. Without these columns
    every row is compared.
    """
    present = lambda column: F.col(column) if column in df.columns else F.lit(0)
    numbers = F.coalesce(present(number).try_cast("bigint"), F.lit(0).cast("bigint"))
    # A group is a key with 64 numbers that follow each other, one bit for each.
    grouped = df.withColumn("__group", F.xxhash64(present(key), F.shiftright(numbers, 6)))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), numbers.bitwiseAND(63).cast("int"))
    count = F.count(F.lit(1))
    unclear = grouped.groupBy("__group").agg((F.bit_count(F.bit_or(bit)) < count).alias("__again")).where("__again")
    copies = (with_likely_keys(grouped, unclear, "__group").groupBy(*df.columns).agg(count.alias("__rows"))
              .agg(F.coalesce(F.sum(F.col("__rows") - 1), F.lit(0)).alias("repeated_rows")))
    return df.agg(count.alias("rows")).crossJoin(copies).select(
        F.lit(name).alias("table_name"), "rows",
        (F.col("rows") - F.col("repeated_rows")).alias("distinct_rows"), "repeated_rows")


def label_distribution(df: DataFrame, label: str = "TARGET") -> DataFrame:
    """Count and share per non-NULL label, ranked by count then label."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    # The windows below run over the aggregated counts: one row per label.
    total = F.sum("count").over(_tiny_window())
    return counts.select(
        F.col(label).alias("label"), F.col("count").cast("bigint").alias("count"),
        (F.col("count") / total).alias("share"),
        F.row_number().over(_tiny_window(F.desc("count"), F.asc(label))).alias("rank"))


def heavy_keys(df: DataFrame, key: str, k: int = 5) -> DataFrame:
    """The ``k`` keys with the most rows, smaller keys first among equals.

    Rows are counted before the shuffle and each task keeps its own top ``k``,
    so neither a heavy key nor the number of keys fills a task.
    """
    counted = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("approx_rows"))
    return counted.orderBy(F.desc("approx_rows"), F.asc(key)).limit(k).select(
        F.col(key).cast("bigint").alias("key"), F.col("approx_rows").cast("bigint"))
