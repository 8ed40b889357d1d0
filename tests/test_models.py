import random

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskspark.operators import logistic
from riskspark.operators.evaluation import roc_auc_value
from riskspark.operators.preprocessing import fit_design
from riskspark.plans import modeling as ml
from riskspark.plans import statistics as st


def test_logistic_matches_newton_solution(spark, sf001):
    rows = st.fitting_rows(spark, sf001)
    numeric, strings = st._numeric(rows), st._strings(rows)
    fit = ml.train_logistic(rows, numeric, strings)
    spec = fit_design(rows, numeric, strings)
    data = spec.vectors(rows, ["TARGET"]).collect()
    x = np.array([r["features"].toArray() for r in data])
    y = np.array([r["TARGET"] for r in data], dtype=float)
    w = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    xb = np.hstack([np.ones((len(y), 1)), x])
    penalty = np.eye(xb.shape[1])
    penalty[0, 0] = 0.0
    beta = np.zeros(xb.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-xb @ beta))
        step = np.linalg.solve((xb * (w * p * (1 - p))[:, None]).T @ xb + penalty,
                               xb.T @ (w * (p - y)) + penalty @ beta)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    coef = {slot: c for slot, _, c in fit.coefficients()}
    mine = np.array([coef[-1]] + [coef[i] for i in range(x.shape[1])])
    assert np.all(np.abs(mine - beta) <= np.maximum(1e-3 * np.abs(beta), 1e-5))


def _planted(spark, n=3000):
    rng = random.Random(5)
    rows = []
    for i in range(n):
        a = rng.random()
        b = None if rng.random() < 0.3 else rng.random()
        # Made-up signal: label depends on a, and on b being missing.
        p = 0.05 + 0.5 * (a > 0.7) + 0.3 * (b is None)
        rows.append((i, 1 if rng.random() < p else 0, a, b, float("inf") if i % 97 == 0 else rng.random()))
    return spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, a double, b double, noise double")


def test_boosted_learns_planted_signal_and_reloads(spark, tmp_path):
    df = _planted(spark)
    settings = ml.BoostedSettings(max_iter=15, max_bins=32)
    model = ml.train_boosted(df, ["a", "b", "noise"], settings)
    scored = ml.boosted_scores(model, df, ["SK_ID_CURR", "TARGET"])
    assert roc_auc_value(scored, "TARGET", "probability_default") > 0.75
    missing_b = scored.join(df.select("SK_ID_CURR", "b"), "SK_ID_CURR").groupBy(F.col("b").isNull().alias("m")) \
        .agg(F.avg("probability_default").alias("p")).collect()
    probs = {r["m"]: r["p"] for r in missing_b}
    assert probs[True] > probs[False]
    path = str(tmp_path / "m")
    model.write().overwrite().save(path)
    again = ml.boosted_scores(PipelineModel.load(path), df.repartition(3), ["SK_ID_CURR"])
    a = {r[0]: r[1] for r in scored.select("SK_ID_CURR", "probability_default").collect()}
    b = {r[0]: r[1] for r in again.select("SK_ID_CURR", "probability_default").collect()}
    assert a == b
    assert all(0.0 <= v <= 1.0 for v in a.values())


def test_fit_store_reuses_identical_fits(spark, tmp_path):
    df = _planted(spark, 400)
    settings = ml.BoostedSettings(max_iter=3, max_bins=16)
    first = ml.fit_or_load_boosted(df, ["a", "b"], str(tmp_path), settings)
    stored = list(tmp_path.iterdir())
    second = ml.fit_or_load_boosted(df.repartition(4), ["a", "b"], str(tmp_path), settings)
    assert len(stored) == 1 and list(tmp_path.iterdir()) == stored
    assert second.stages[-1].trees[0].toDebugString == first.stages[-1].trees[0].toDebugString


def test_rounds_end_after_ten_without_a_better_loss():
    noisy = [1.0, 0.9, 0.95, 0.8, 0.85, 0.7] + [0.75] * 9 + [0.6] + [0.65] * 10 + [0.1]
    assert ml.rounds_to_keep(noisy, 10) == 16
    assert ml.rounds_to_keep([3.0, 2.0, 1.0], 10) == 3


def test_a_weak_signal_above_the_threshold_is_not_given_up_at_the_first_bad_round(spark):
    df = _planted(spark, 2500)
    # A low threshold takes the early-stopping path without a large input.
    settings = ml.BoostedSettings(max_iter=30, max_bins=32, early_stop_above=1000)
    model = ml.train_boosted(df, ["a", "b", "noise"], settings)
    held_out = df.where(ml.validation_flag(settings)).withColumn("__y", F.col("TARGET").cast("double"))
    full = ml.train_boosted(df.where(~ml.validation_flag(settings)), ["a", "b", "noise"],
                            ml.BoostedSettings(max_iter=30, max_bins=32))
    losses = full.stages[-1].evaluateEachIteration(full.stages[1].transform(full.stages[0].transform(
        held_out.withColumn("__w", F.when(F.col("TARGET") == 1, 5.0).otherwise(1.0)))))
    assert len(model.stages[-1].trees) == ml.rounds_to_keep(losses, settings.patience)


def test_trees_keep_to_31_leaves(spark):
    rows = [(i, int(i * 7919 % 1024 % 3 == 0), float(i * 7919 % 1024), float(i % 61)) for i in range(4000)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, a double, b double")
    model = ml.train_boosted(df, ["a", "b"], ml.BoostedSettings(max_iter=4))
    leaves = [tree.toDebugString.count("Predict:") for tree in model.stages[-1].trees]
    assert 8 < max(leaves) <= 31


def test_fingerprint_tells_where_a_null_stands(spark):
    schema = "a int, b int"
    left, right = spark.createDataFrame([(5, None)], schema), spark.createDataFrame([(None, 5)], schema)
    assert ml.fingerprint(left, {}) != ml.fingerprint(right, {})


def test_a_half_written_model_is_fitted_again(spark, tmp_path):
    df, settings = _planted(spark, 400), ml.BoostedSettings(max_iter=2, max_bins=16)
    ml.fit_or_load_boosted(df, ["a", "b"], str(tmp_path), settings)
    (stored,) = tmp_path.iterdir()
    # What an interrupted save leaves: the model's metadata, no trees and no mark.
    (stored / "complete").rename(tmp_path / "mark")
    (stored / "model" / "stages").rename(tmp_path / "stages")
    again = ml.fit_or_load_boosted(df, ["a", "b"], str(tmp_path), settings)
    assert len(again.stages[-1].trees) == 2
    assert ml.completion_key(spark, str(stored))


def _probabilities(model, df):
    return [r[0] for r in ml.boosted_scores(model, df, ["SK_ID_CURR"]).orderBy("SK_ID_CURR").select("probability_default").collect()]


def test_first_rounds_equal_a_shorter_fit_and_reload(spark, tmp_path):
    df, inputs = _planted(spark, 1500), ["a", "b", "noise"]
    full, short = (ml.train_boosted(df, inputs, ml.BoostedSettings(max_iter=n, max_bins=32)) for n in (7, 4))
    cut = PipelineModel([*full.stages[:2], ml.first_rounds(full.stages[-1], 4)])
    cut.write().overwrite().save(str(tmp_path / "cut"))
    again = PipelineModel.load(str(tmp_path / "cut"))
    assert _probabilities(cut, df) == _probabilities(again, df) == _probabilities(short, df) != _probabilities(full, df)
    assert again.stages[-1].getMaxIter() == 4 and again.stages[-1].numFeatures == short.stages[-1].numFeatures


def test_early_stopping_fits_once(spark, monkeypatch):
    fits, fit = [], ml.GBTClassifier.fit
    monkeypatch.setattr(ml.GBTClassifier, "fit", lambda self, *a: fits.append(1) or fit(self, *a))
    monkeypatch.setattr(ml, "rounds_to_keep", lambda losses, patience: 2)
    model = ml.train_boosted(_planted(spark, 600), ["a", "b"], ml.BoostedSettings(max_iter=5, max_bins=16, early_stop_above=100))
    assert len(fits) == 1 and len(model.stages[-1].trees) == 2


def test_partitions_follow_the_cores_not_the_rows():
    assert [ml.boosting_partitions(n, 12) for n in (0, 3_000, 50_001, 600_000, 3_000_000)] == [1, 1, 2, 12, 12]
    assert ml.boosting_partitions(3_000_000, 12, fits=4) == 3
    assert ml.boosting_partitions(60_000_000, 12) == 60


def test_only_columns_without_gaps_need_a_median(spark, monkeypatch):
    calls, sketch = [], F.percentile_approx
    monkeypatch.setattr(F, "percentile_approx", lambda *a: calls.append(1) or sketch(*a))
    _, names = ml.missing_aware_encoder(_planted(spark, 300), ["a", "b", "noise"])
    assert len(calls) == 1 and len(names) == 5


def test_logistic_needs_few_passes_over_correlated_inputs(spark, monkeypatch):
    passes, sums = [], logistic._sums
    monkeypatch.setattr(logistic, "_sums", lambda *a: passes.append(1) or sums(*a))
    draw = random.Random(3)
    base = [draw.gauss(0, 1) for _ in range(2000)]
    rows = [([a, a + 1e-4 * draw.gauss(0, 1), 1e3 * draw.random()], float(draw.random() < 1 / (1 + np.exp(-a))), 1.0) for a in base]
    beta = logistic.fit_logistic(spark.createDataFrame(rows, "x array<double>, y double, w double"), 3)
    x, y = np.array([[1.0, *r[0]] for r in rows]), np.array([r[1] for r in rows])
    slope = x.T @ (1 / (1 + np.exp(-x @ beta)) - y) + np.array([0, 1, 1, 1]) * beta
    assert np.abs(slope).max() < 1e-5 and len(passes) < 15
