"""Referential checks between the lending tables and feature-coverage reports.

Child tables are aggregated to one row per key (map-side partial
aggregation absorbs catch-all keys) before they meet the parent's key set,
so the joins never see a skewed key with millions of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import POS_INF, NEG_INF

# (child table, key, parent table) pairs whose orphans the joins drop.
ORPHAN_LINKS = [
    ("bureau_balance", "SK_ID_BUREAU", "bureau"),
    ("pos_cash_balance", "SK_ID_PREV", "previous_application"),
    ("installments_payments", "SK_ID_PREV", "previous_application"),
    ("credit_card_balance", "SK_ID_PREV", "previous_application"),
    ("bureau", "SK_ID_CURR", "application"),
    ("previous_application", "SK_ID_CURR", "application"),
]

HISTORY_TABLES = ["pos_cash_balance", "installments_payments", "credit_card_balance"]


def orphan_report(child: DataFrame, parent: DataFrame, key: str,
                  child_name: str, parent_name: str) -> DataFrame:
    """Child rows whose non-NULL key is absent from the parent's key column."""
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    parent_keys = parent.select(key).where(F.col(key).isNotNull()).distinct()
    orphans = per_key.where(F.col(key).isNotNull()).join(parent_keys, key, "left_anti")
    totals = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.lit(None).cast("bigint").alias("orphan_rows"), F.lit(None).cast("bigint").alias("orphan_keys"))
    orphan_totals = orphans.agg(
        F.lit(None).cast("bigint").alias("rows"), F.lit(None).cast("bigint").alias("null_key_rows"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).cast("bigint").alias("orphan_keys"))
    merged = totals.unionByName(orphan_totals).agg(*[F.max(c).alias(c) for c in
                                                     ["rows", "orphan_rows", "orphan_keys", "null_key_rows"]])
    return merged.select(F.lit(child_name).alias("child_table"), F.lit(key).alias("key"),
                         F.lit(parent_name).alias("parent_table"),
                         "rows", "orphan_rows", "orphan_keys", "null_key_rows")


def owner_conflicts(history: DataFrame, previous: DataFrame, name: str) -> DataFrame:
    """History rows whose stated customer is not an owner of their loan.

    A matched row's loan occurs in ``previous``; it conflicts when its
    ``SK_ID_CURR`` is NULL or differs from every owner of that loan.
    """
    pair = ["SK_ID_PREV", "SK_ID_CURR"]
    per_pair = history.groupBy(*pair).agg(F.count(F.lit(1)).alias("n"))
    owners = previous.select(*pair).dropna().distinct().withColumn("owned", F.lit(True))
    # Joined on both keys, then summed per loan: a loan with very many customers fills no task.
    per_loan = per_pair.join(owners, pair, "left").groupBy("SK_ID_PREV").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("owned").isNull(), F.col("n")).otherwise(0)).alias("conflicts"))
    loans = previous.select("SK_ID_PREV").dropna().distinct().withColumn("known", F.lit(True))
    marked = per_loan.join(loans, "SK_ID_PREV", "left").withColumn("known", F.col("known").isNotNull())
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
    return marked.agg(
        total("n").alias("rows"), total(F.when(F.col("known"), F.col("n"))).alias("matched_rows"),
        total(F.when(F.col("known"), F.col("conflicts"))).alias("conflict_rows"),
        F.count_if(F.col("known") & (F.col("conflicts") > 0)).alias("conflict_loans"),
    ).select(F.lit(name).alias("table_name"), "*")


def coverage(applicants: DataFrame, parent: DataFrame, family: str,
             history: DataFrame | None = None, loan_key: str | None = None) -> DataFrame:
    """Applicants with no parent rows, parent rows but no history, and history."""
    owners = (parent.select("SK_ID_CURR").where(F.col("SK_ID_CURR").isNotNull())
              .distinct().withColumn("has_parent", F.lit(True)))
    apps = applicants.select("SK_ID_CURR").join(owners, "SK_ID_CURR", "left")
    if history is not None:
        hist_loans = history.select(loan_key).where(F.col(loan_key).isNotNull()).distinct()
        with_hist = (parent.select("SK_ID_CURR", loan_key).join(hist_loans, loan_key, "left_semi")
                     .select("SK_ID_CURR").distinct().withColumn("has_history", F.lit(True)))
        apps = apps.join(with_hist, "SK_ID_CURR", "left")
        return apps.agg(
            F.count(F.lit(1)).cast("bigint").alias("applicants"),
            F.count_if(F.col("has_parent").isNull()).cast("bigint").alias("no_parent"),
            F.count_if(F.col("has_parent") & F.col("has_history").isNull()).cast("bigint")
            .alias("parent_without_history"),
            F.count_if(F.col("has_parent") & F.col("has_history")).cast("bigint").alias("with_history"),
        ).select(F.lit(family).alias("family"), "*")
    return apps.agg(
        F.count(F.lit(1)).cast("bigint").alias("applicants"),
        F.count_if(F.col("has_parent").isNull()).cast("bigint").alias("no_parent"),
        F.lit(None).cast("bigint").alias("parent_without_history"),
        F.count_if(F.col("has_parent").isNotNull()).cast("bigint").alias("with_history"),
    ).select(F.lit(family).alias("family"), "*")


def feature_missing_ratios(model: DataFrame, features: list[str]) -> DataFrame:
    """Missing share and infinity counts of each engineered feature; one scan."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    entries = []
    for i, c in enumerate(features):
        col = F.col(c).cast("double")
        aggs += [F.count_if(col.isNull() | F.isnan(col)).alias(f"m{i}"),
                 F.count_if(col == F.lit(POS_INF)).alias(f"p{i}"),
                 F.count_if(col == F.lit(NEG_INF)).alias(f"n{i}")]
        entries.append(F.struct(F.lit(c).alias("feature"),
                                F.try_divide(F.col(f"m{i}").cast("double"), F.col("__rows")).alias("missing_ratio"),
                                F.col(f"p{i}").cast("bigint").alias("pos_inf"),
                                F.col(f"n{i}").cast("bigint").alias("neg_inf"),
                                F.col("__rows").cast("bigint").alias("n_rows")))
    return model.agg(*aggs).select(F.inline(F.array(*entries)))
