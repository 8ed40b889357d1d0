"""Grouped statistics and the loan-to-customer rollup pattern.

History tables are first aggregated per loan (or credit), then bridged to
the owning customer through the parent table, then aggregated per
customer. Each level is a hash aggregate with map-side partial
aggregation, so a catch-all key holding a large share of the rows costs
one partial row per map task, not one oversized reduce task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import clean_missing, nan_mean, zero_sum

STAT_BUILDERS = {
    "mean": nan_mean,
    "max": F.max,
    "min": F.min,
    "sum": zero_sum,
}


def grouped_stats(df: DataFrame, key: str, columns: Sequence[str], stats: Sequence[str],
                  prefix: str, count_name: str | None = None,
                  count_column: str | None = None) -> DataFrame:
    """``{prefix}_{column}_{stat}`` for every listed column present, per key.

    Rows with a NULL key are dropped. NaN counts as missing. Means and
    maxima of all-missing groups are NULL; sums are 0. ``count_name``
    adds a row count (or a count of ``count_column`` when given).
    Columns absent from ``df`` are skipped, so their outputs are omitted.
    """
    present = [c for c in columns if c in df.columns]
    projected = df.where(F.col(key).isNotNull()).select(
        key, *[clean_missing(df, c).alias(c) for c in present],
        *([F.col(count_column)] if count_column and count_column not in present else []))
    aggs: list[Column] = []
    for c in present:
        for stat in stats:
            aggs.append(STAT_BUILDERS[stat](F.col(c)).alias(f"{prefix}_{c}_{stat}"))
    if count_name:
        counted = F.count(F.col(count_column)) if count_column else F.count(F.lit(1))
        aggs.append(counted.alias(count_name))
    return projected.groupBy(key).agg(*aggs)


def bridge_join(parent: DataFrame, per_loan: DataFrame, loan_key: str,
                customer_key: str = "SK_ID_CURR") -> DataFrame:
    """Attach per-loan figures to the loan's owner taken from the parent.

    The parent is projected to its two keys; rows with either key NULL are
    dropped, duplicates are kept (a loan listed twice counts twice), and
    history loans absent from the parent fall away. Loans without history
    stay with NULL figures.
    """
    bridge = (parent.select(customer_key, loan_key)
              .where(F.col(customer_key).isNotNull() & F.col(loan_key).isNotNull()))
    return bridge.join(per_loan, on=loan_key, how="left")


def two_level_rollup(history: DataFrame, parent: DataFrame, loan_key: str,
                     loan_aggs: Sequence[Column], customer_aggs: Sequence[Column],
                     customer_key: str = "SK_ID_CURR") -> DataFrame:
    """Aggregate per loan, bridge to the owner, aggregate per customer.

    This is a mean of means: every loan weighs once at the customer level,
    whatever its history length.
    """
    per_loan = history.where(F.col(loan_key).isNotNull()).groupBy(loan_key).agg(*loan_aggs)
    bridged = bridge_join(parent, per_loan, loan_key, customer_key)
    return bridged.groupBy(customer_key).agg(*customer_aggs)
