"""Weight of evidence: how a label's rate runs over the values of many columns at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import finite_or_null
from .ranking import ROWS_PER_BUCKET, with_totals_before


def default_profile(df: DataFrame, label: str, columns: list[str], n_bins: int = 10) -> DataFrame:
    """One row per column and non-empty bin, with its rows by label and its weight of evidence.

    Bin 0 holds missing values (NULL, NaN, infinities). Numbers, rounded to six
    decimals so that the order of a sum can't move them, fall into ``n_bins`` bins
    of like size; equal ones share a bin. Of strings each distinct text is a bin,
    numbered in code-point order. ``label`` is 0 or 1 in every row. Half a row is
    added to each count, so that a bin without one of the labels has a finite
    weight; ``information_value`` sums up a column's bins. Both are NULL if a label
    never occurs.
    """
    def value(name: str):
        text = isinstance(df.schema[name].dataType, T.StringType)
        number = F.lit(None).cast("double") if text else F.round(finite_or_null(F.col(f"`{name}`").cast("double")), 6)
        return F.struct(F.lit(name).alias("feature"), number.alias("number"),
                        (F.col(f"`{name}`") if text else F.lit(None).cast("string")).alias("category"))

    filled = F.col("number").isNotNull() | F.col("category").isNotNull()
    # Equal values combine before the shuffle, so a frequent one costs a row per task.
    counts = (df.select(F.col(label).alias("label"), F.inline(F.array(*[value(c) for c in columns])))
              .groupBy("feature", F.struct("number", "category").alias("value"))
              .agg(F.count_if(F.col("label") == 0).alias("n_0"), F.count_if(F.col("label") == 1).alias("n_1"))
              .select("feature", "value", "value.*", "n_0", "n_1").withColumn("one", filled.cast("long"))
              .withColumn("filled", F.col("one") * (F.col("n_0") + F.col("n_1")))).checkpoint()
    n_values = counts.count()
    # One row per column.
    totals = F.broadcast(counts.groupBy("feature").agg(
        F.sum("filled").alias("all_filled"), F.sum("n_0").alias("all_0"), F.sum("n_1").alias("all_1")))
    placed = with_totals_before(counts, ["feature"], "value", ["one", "filled"], n_values, ROWS_PER_BUCKET).join(totals, "feature")
    number = (F.when(F.col("one") == 0, 0).when(F.col("category").isNotNull(), 1 + F.col("one_before"))
              .otherwise(1 + F.expr(f"({n_bins} * filled_before) div all_filled")))
    bins = placed.groupBy("feature", number.cast("int").alias("bin")).agg(
        F.max("category").alias("category"), F.min("number").alias("lowest"), F.max("number").alias("highest"),
        F.sum("n_0").alias("n_0"), F.sum("n_1").alias("n_1"))
    share = lambda i: F.when((F.col("all_0") > 0) & (F.col("all_1") > 0), (F.col(f"n_{i}") + 0.5) / F.col(f"all_{i}"))
    weighed = bins.join(totals, "feature").withColumns({
        "weight_of_evidence": F.ln(share(1) / share(0)), "part": (share(1) - share(0)) * F.ln(share(1) / share(0))})
    information = weighed.groupBy("feature").agg(F.sum("part").alias("information_value"))
    return weighed.join(F.broadcast(information), "feature").select(
        "feature", "bin", "category", "lowest", "highest", "n_0", "n_1", "weight_of_evidence", "information_value")
