"""Fitted statistics and fixed-score metrics over the applicant table.

The fitting rows are applicants with a known outcome (TARGET 0 or 1);
every statistic is fitted on exactly the rows it is given. The fixed
applicant score ``1 - EXT_SOURCE_1`` (0.5 when missing) is a yardstick
for the metric jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import apply_threshold, nan_to_null, numeric_columns, string_columns
from ..operators.evaluation import classification_report, roc_auc, roc_auc_binned
from ..operators.preprocessing import (
    approx_medians, category_modes, category_vocabulary, class_weights, exact_medians, fit_design,
    scaling_stats,
)
from ..sources.catalog import Catalog
from .modeling import train_logistic

KEY, LABEL = "SK_ID_CURR", "TARGET"


def fitting_rows(spark: SparkSession, data_root: str) -> DataFrame:
    app = Catalog(spark, data_root).checked_scan("application")
    return app.where(F.col(LABEL).isin(0, 1))


def _numeric(df: DataFrame) -> list[str]:
    return numeric_columns(df, exclude=(KEY, LABEL))


def _strings(df: DataFrame) -> list[str]:
    return string_columns(df, exclude=(KEY, LABEL))


def fixed_score(df: DataFrame) -> DataFrame:
    """Labelled rows with ``score = 1 - EXT_SOURCE_1`` (0.5 when missing)."""
    return df.select(F.col(LABEL).cast("int").alias(LABEL),
                     (F.lit(1.0) - F.coalesce(nan_to_null(F.col("EXT_SOURCE_1").cast("double")), F.lit(0.5)))
                     .alias("score"))


def roc_auc_exact(spark: SparkSession, data_root: str) -> DataFrame:
    """Exact ROC-AUC of the fixed score, ties counted half."""
    return roc_auc(fixed_score(fitting_rows(spark, data_root)), LABEL, "score")


def roc_auc_binned_approx(spark: SparkSession, data_root: str) -> DataFrame:
    """Approximate ROC-AUC of the fixed score from 10,000 equal-width bins."""
    return roc_auc_binned(fixed_score(fitting_rows(spark, data_root)), LABEL, "score", 10_000)


def classification_report_fixed(spark: SparkSession, data_root: str) -> DataFrame:
    """Class report of the fixed score at threshold 0.5 (class 1 when score >= 0.5)."""
    scored = fixed_score(fitting_rows(spark, data_root)).withColumn(
        "prediction", apply_threshold(F.col("score"), 0.5, inclusive=True))
    return classification_report(scored, LABEL, "prediction")


def train_column_medians(spark: SparkSession, data_root: str) -> DataFrame:
    """Exact median of each numeric applicant column over the fitting rows."""
    rows = fitting_rows(spark, data_root)
    return exact_medians(rows, _numeric(rows))


def train_column_medians_approx(spark: SparkSession, data_root: str) -> DataFrame:
    """Approximate medians (rank error at most 1/10,000 of the values) in one scan."""
    rows = fitting_rows(spark, data_root)
    return approx_medians(rows, _numeric(rows))


def train_scaling_stats(spark: SparkSession, data_root: str) -> DataFrame:
    """Mean and population deviation of each numeric column after median filling."""
    rows = fitting_rows(spark, data_root)
    med = {r["column"]: r["median"] for r in exact_medians(rows, _numeric(rows)).collect()}
    stats = scaling_stats(rows, {c: m for c, m in med.items() if m is not None})
    ordered = [(c, *stats[c]) for c in _numeric(rows) if c in stats]
    return spark.createDataFrame(ordered, "column string, mean double, scale double")


def train_category_modes(spark: SparkSession, data_root: str) -> DataFrame:
    """Most frequent value of each string applicant column over the fitting rows."""
    rows = fitting_rows(spark, data_root)
    return category_modes(rows, _strings(rows))


def train_category_vocabulary(spark: SparkSession, data_root: str) -> DataFrame:
    """One-hot vocabulary of each string column, fitted after mode filling."""
    rows = fitting_rows(spark, data_root)
    modes = {r["column"]: r["mode"] for r in category_modes(rows, _strings(rows)).collect()}
    return category_vocabulary(rows, modes)


def class_weights_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Balanced and fixed 1:5 row weights per label over the fitting rows."""
    rows = fitting_rows(spark, data_root)
    counts = {int(r[LABEL]): r["n"] for r in
              rows.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    balanced = class_weights(rows, LABEL, "balanced")
    fixed = {0: 1.0, 1: 5.0}
    out = [("balanced", k, counts[k], balanced[k]) for k in sorted(counts)]
    out += [("fixed", k, counts[k], fixed[k]) for k in sorted(counts)]
    return spark.createDataFrame(out, "scheme string, label tinyint, rows bigint, weight double")


def design_matrix_long(spark: SparkSession, data_root: str) -> DataFrame:
    """Every applicant's model inputs in long form: scaled numeric slots, then one-hot slots."""
    app = Catalog(spark, data_root).checked_scan("application")
    rows = app.where(F.col(LABEL).isin(0, 1))
    spec = fit_design(rows, _numeric(rows), _strings(rows))
    return spec.long_form(app, KEY)


def logistic_coefficients_fit(spark: SparkSession, data_root: str) -> DataFrame:
    """Coefficients of the balanced, L2-penalised logistic model on the design matrix."""
    rows = fitting_rows(spark, data_root)
    fit = train_logistic(rows, _numeric(rows), _strings(rows))
    return spark.createDataFrame(fit.coefficients(), "slot int, feature string, coefficient double")
