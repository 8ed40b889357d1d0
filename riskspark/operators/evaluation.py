"""Model evaluation as Spark aggregates: exact and binned ROC-AUC, class report.

Exact AUC groups rows by distinct score into positive and negative
counts, then needs, for every score, the number of negatives scored
strictly lower. These come from totals of score ranges and running sums
inside each range, so no step sorts the whole table on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ranking import ROWS_PER_BUCKET, with_totals_before


class SingleClassError(ValueError):
    """ROC-AUC is undefined when only one label is present."""


def score_label_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    """``(score, pos, neg)`` per distinct score; rows with a NULL label are skipped."""
    return (df.where(F.col(label).isNotNull())
            .groupBy(F.col(score).alias("score"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")))


def _check_two_classes(n_pos: int, n_neg: int) -> None:
    if not n_pos or not n_neg:
        raise SingleClassError(f"ROC-AUC needs both labels; got {n_pos} positive, {n_neg} negative")


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """One row ``(n_pos, n_neg, roc_auc)``: exact AUC with ties counted half.

    Fails with ``SingleClassError`` when only one label is present.
    """
    counts = score_label_counts(df, label, score).persist()
    try:
        stats = counts.agg(F.count(F.lit(1)).alias("n_scores"),
                           F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg")).first()
        n_pos, n_neg = int(stats["n_pos"] or 0), int(stats["n_neg"] or 0)
        _check_two_classes(n_pos, n_neg)
        below = with_totals_before(counts, [], "score", ["neg"], stats["n_scores"], ROWS_PER_BUCKET)
        wins = below.agg(F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)).alias("w")).first()["w"]
    finally:
        counts.unpersist()
    auc = float(wins) / (n_pos * n_neg)
    return df.sparkSession.createDataFrame([(n_pos, n_neg, auc)], "n_pos bigint, n_neg bigint, roc_auc double")


def roc_auc_value(df: DataFrame, label: str, score: str) -> float:
    return roc_auc(df, label, score).first()["roc_auc"]


def group_performance(df: DataFrame, groups: list[str], label: str, score: str, threshold: float = 0.5) -> DataFrame:
    """How a score treats each group: its size, defaults, flagged rows, error rates and exact ROC-AUC.

    Rows with that score or more are flagged. ``recall`` is the flagged share of
    label 1, ``false_alarm_rate`` that of label 0; both are NULL without such rows,
    and ``roc_auc`` (ties counted half) is NULL unless both labels occur. NULL is a
    group of its own. Rows with a NULL label are skipped.
    """
    counts = (df.where(F.col(label).isNotNull()).groupBy(*groups, F.col(score).alias("score"))
              .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))).checkpoint()
    below = with_totals_before(counts, groups, "score", ["neg"], counts.count(), ROWS_PER_BUCKET)
    rows, flagged = F.col("pos") + F.col("neg"), F.col("score") >= threshold
    flagged_sum = lambda c: F.sum(F.when(flagged, c).otherwise(0))
    wins = F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0))
    pairs = F.sum("pos").cast("double") * F.sum("neg")
    return below.groupBy(*groups).agg(
        F.sum(rows).alias("n_rows"), F.sum("pos").alias("n_defaults"), flagged_sum(rows).alias("n_flagged"),
        (F.sum(F.col("score") * rows) / F.sum(rows)).alias("mean_probability"),
        F.try_divide(flagged_sum(F.col("pos")), F.sum("pos")).alias("recall"),
        F.try_divide(flagged_sum(F.col("neg")), F.sum("neg")).alias("false_alarm_rate"),
        F.try_divide(wins, pairs).alias("roc_auc"))


def roc_auc_binned(df: DataFrame, label: str, score: str, n_bins: int = 10000) -> DataFrame:
    """One row ``(n_pos, n_neg, approx_auc)`` from equal-width score bins.

    Pairs inside one bin count half, so the error is at most half the share
    of positive-negative pairs sharing a bin. One scan, one tiny aggregate.
    """
    rows = df.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    bounds = rows.agg(F.min(score).alias("lo"), F.max(score).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    width = (hi - lo) if lo is not None and hi is not None and hi > lo else 1.0
    b = F.least(F.floor((F.col(score) - F.lit(lo if lo is not None else 0.0)) / F.lit(width) * n_bins)
                .cast("int"), F.lit(n_bins - 1))
    hist = (rows.groupBy(b.alias("bin"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")))
    # At most n_bins rows from here on.
    w = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("neg_below", F.sum("neg").over(w) - F.col("neg"))
    out = cum.agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
                  F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("w")).first()
    n_pos, n_neg = int(out["n_pos"] or 0), int(out["n_neg"] or 0)
    _check_two_classes(n_pos, n_neg)
    return df.sparkSession.createDataFrame(
        [(n_pos, n_neg, float(out["w"]) / (n_pos * n_neg))], "n_pos bigint, n_neg bigint, approx_auc double")


def _safe_div(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def confusion_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row of per-class precision, recall, F1 and support, accuracy, averages.

    A zero denominator gives 0.
    """
    y, p = F.col(label), F.col(prediction)
    c = df.where(y.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 0) & (p == 0)).alias("tp0"), F.count_if((y == 1) & (p == 1)).alias("tp1"),
        F.count_if(p == 0).alias("pp0"), F.count_if(p == 1).alias("pp1"),
        F.count_if(y == 0).alias("s0"), F.count_if(y == 1).alias("s1"))
    out = c
    for k in (0, 1):
        prec = _safe_div(F.col(f"tp{k}"), F.col(f"pp{k}"))
        rec = _safe_div(F.col(f"tp{k}"), F.col(f"s{k}"))
        out = out.withColumn(f"precision_{k}", prec).withColumn(f"recall_{k}", rec)
        out = out.withColumn(f"f1_{k}", _safe_div(2 * F.col(f"precision_{k}") * F.col(f"recall_{k}"),
                                                   F.col(f"precision_{k}") + F.col(f"recall_{k}")))
    return out.select(
        "*", _safe_div(F.col("tp0") + F.col("tp1"), F.col("n")).alias("accuracy"),
        ((F.col("f1_0") + F.col("f1_1")) / 2).alias("macro_f1"),
        _safe_div(F.col("f1_0") * F.col("s0") + F.col("f1_1") * F.col("s1"), F.col("n")).alias("weighted_f1"))


def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows '0', '1', 'accuracy', 'macro avg', 'weighted avg' with precision,
    recall, F1 and support."""
    m = confusion_metrics(df, label, prediction)
    n = F.col("n").cast("bigint")

    def row(name: str, prec: Column, rec: Column, f1: Column, support: Column) -> Column:
        return F.struct(F.lit(name).alias("label"), prec.cast("double").alias("precision"),
                        rec.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        support.cast("bigint").alias("support"))

    def wavg(a: str, b: str) -> Column:
        return _safe_div(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    rows = F.array(
        row("0", F.col("precision_0"), F.col("recall_0"), F.col("f1_0"), F.col("s0")),
        row("1", F.col("precision_1"), F.col("recall_1"), F.col("f1_1"), F.col("s1")),
        row("accuracy", F.lit(None), F.lit(None), F.col("accuracy"), n),
        row("macro avg", (F.col("precision_0") + F.col("precision_1")) / 2,
            (F.col("recall_0") + F.col("recall_1")) / 2, F.col("macro_f1"), n),
        row("weighted avg", wavg("precision_0", "precision_1"), wavg("recall_0", "recall_1"),
            F.col("weighted_f1"), n))
    return m.select(F.inline(rows))


def cheapest_threshold(df: DataFrame, label: str, score: str, cost_0: float = 1.0, cost_1: float = 5.0) -> float:
    """The threshold from 0 to 1 at which flagging rows with that score or more costs least.

    A flagged row of label 0 costs ``cost_0``, an unflagged one of label 1
    ``cost_1``. Only scores that occur, and 1 to flag none, can be best. Of equal
    costs the highest threshold is taken. Scores are probabilities; without rows
    the threshold is 1.
    """
    counts = score_label_counts(df, label, score).persist()
    try:
        stats = counts.agg(F.count(F.lit(1)).alias("n"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg"),
                           F.max("score").alias("top")).first()
        if not stats["n"]:
            return 1.0
        curve = with_totals_before(counts, [], "score", ["pos", "neg"], stats["n"], ROWS_PER_BUCKET)
        cost = cost_0 * (stats["neg"] - F.col("neg_before")) + cost_1 * F.col("pos_before")
        least = curve.agg(F.min(F.struct(cost.alias("cost"), (-F.col("score")).alias("t"))).alias("m")).first()["m"]
    finally:
        counts.unpersist()
    none_flagged = stats["top"] < 1.0 and cost_1 * stats["pos"] <= least["cost"]
    return 1.0 if none_flagged else -least["t"]
