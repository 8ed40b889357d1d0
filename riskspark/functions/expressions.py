"""Column expressions with the lending data's missing-value rules.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation. The rules they encode:

* NULL and NaN both mean "missing" and are skipped by aggregates.
* ``x / 0`` is signed infinity, ``0 / 0`` is missing.
* A comparison with a missing value is false, never NULL.
* Infinity is a real value until a model reads it; then it is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

POS_INF = float("inf")
NEG_INF = float("-inf")


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def is_numeric(dtype: T.DataType) -> bool:
    """Numbers for modelling purposes; booleans are not numbers."""
    return isinstance(dtype, T.NumericType)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values, infinities included, pass."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def clean_missing(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into NULL when it is floating."""
    dtype = df.schema[name].dataType
    return nan_to_null(F.col(name)) if is_floating(dtype) else F.col(name)


def is_missing(df: DataFrame, name: str) -> Column:
    """True for a NULL cell, or a NaN cell in a floating column."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if is_floating(dtype) else c.isNull()


def finite_or_null(c: Column | str) -> Column:
    """Model input cleaning: NaN and both infinities become NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(POS_INF)), c)


def signed_ratio(num: Column, den: Column) -> Column:
    """``num / den`` with positive/0 = +inf, negative/0 = -inf, 0/0 = NULL.

    A missing operand gives NULL. Written as a guarded branch because ANSI
    division raises on zero and ``try_divide`` would drop the row.
    """
    num = nan_to_null(num.cast("double"))
    den = nan_to_null(den.cast("double"))
    return (F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
            .when(den != 0, num / den)
            .when(num > 0, F.lit(POS_INF))
            .when(num < 0, F.lit(NEG_INF))
            .otherwise(F.lit(None).cast("double")))


def nan_mean(c: Column | str) -> Column:
    """Mean skipping NULL; a mean over both infinities is NULL, not NaN."""
    return nan_to_null(F.avg(c))


def zero_sum(c: Column | str) -> Column:
    """Sum skipping NULL, 0 when every value is missing.

    The sum of values holding both infinities is NaN, which becomes NULL.
    ``coalesce`` widens the literal to the sum's type (bigint or double).
    """
    return nan_to_null(F.coalesce(F.sum(c), F.lit(0)))


def status_severity(df: DataFrame, column: str = "STATUS") -> Column:
    """Delay severity of a monthly status code.

    Exactly '1' to '5' give 1 to 5; 'C', 'X', '0', NULL, any other text
    (case and spaces included) and an absent column give 0.
    """
    if column not in df.columns:
        return F.lit(0)
    codes = F.col(column)
    return (F.when(codes.isin("1", "2", "3", "4", "5"), codes.cast("int"))
            .otherwise(F.lit(0)))


def late_flag(df: DataFrame, column: str = "SK_DPD") -> Column:
    """1 when days past due is positive; missing and absent count as 0."""
    if column not in df.columns:
        return F.lit(0)
    return F.when(F.col(column) > 0, F.lit(1)).otherwise(F.lit(0))


def late_days(df: DataFrame, column: str = "SK_DPD") -> Column:
    """Days past due; an absent column gives 0."""
    if column not in df.columns:
        return F.lit(0).cast("bigint")
    return F.col(column)


def payment_delay(df: DataFrame) -> Column:
    """Signed payment delay in days; missing when either day is missing."""
    return (nan_to_null(F.col("DAYS_ENTRY_PAYMENT").cast("double"))
            - nan_to_null(F.col("DAYS_INSTALMENT").cast("double")))


def payment_gap(df: DataFrame) -> Column:
    """Paid minus due amount; 0.0 for every row when a column is absent."""
    if "AMT_PAYMENT" not in df.columns or "AMT_INSTALMENT" not in df.columns:
        return F.lit(0.0)
    return (nan_to_null(F.col("AMT_PAYMENT").cast("double"))
            - nan_to_null(F.col("AMT_INSTALMENT").cast("double")))


def card_utilization(df: DataFrame) -> Column:
    """Balance over credit limit, unclipped, with the signed-ratio rules."""
    if "AMT_BALANCE" not in df.columns or "AMT_CREDIT_LIMIT_ACTUAL" not in df.columns:
        return F.lit(None).cast("double")
    return signed_ratio(F.col("AMT_BALANCE"), F.col("AMT_CREDIT_LIMIT_ACTUAL"))


def apply_threshold(probability: Column, threshold: float = 0.5, inclusive: bool = True) -> Column:
    """Class 1 when the probability reaches the threshold (or passes it)."""
    hit = probability >= threshold if inclusive else probability > threshold
    return F.when(probability.isNull(), F.lit(None).cast("int")).when(hit, F.lit(1)).otherwise(F.lit(0))


def numeric_columns(df: DataFrame, exclude: tuple = ()) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: tuple = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]
