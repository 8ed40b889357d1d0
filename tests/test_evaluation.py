import random

import pytest

from riskspark.operators import evaluation as ev
from riskspark.operators import ranking


def _scored(spark, labels, scores):
    return spark.createDataFrame(list(zip(labels, scores)), "y int, s double")


def test_auc_fixture(spark):
    df = _scored(spark, [0, 0, 1, 0, 1], [0.1, 0.4, 0.4, 0.5, 0.8])
    assert ev.roc_auc_value(df, "y", "s") == pytest.approx(0.75)


def _brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_matches_brute_force_across_buckets(spark, monkeypatch):
    rng = random.Random(3)
    labels = [rng.random() < 0.2 for _ in range(600)]
    labels = [1 if y else 0 for y in labels]
    scores = [round(rng.random(), 2) for _ in range(600)]
    monkeypatch.setattr(ev, "ROWS_PER_BUCKET", 9)
    got = ev.roc_auc(_scored(spark, labels, scores).repartition(5), "y", "s").first()
    assert got["roc_auc"] == pytest.approx(_brute_auc(labels, scores), abs=1e-12)
    approx = ev.roc_auc_binned(_scored(spark, labels, scores), "y", "s", 1000).first()["approx_auc"]
    assert approx == pytest.approx(got["roc_auc"], abs=0.005)


def test_auc_single_class_fails(spark):
    with pytest.raises(ev.SingleClassError):
        ev.roc_auc(_scored(spark, [1, 1], [0.1, 0.2]), "y", "s")


def test_classification_report_fixture(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 0), (0, 1), (1, 1)], "y int, p int")
    rows = {r["label"]: r for r in ev.classification_report(df, "y", "p").collect()}
    assert rows["0"]["precision"] == pytest.approx(2 / 3) and rows["0"]["f1"] == pytest.approx(2 / 3)
    assert rows["1"]["recall"] == pytest.approx(0.5) and rows["1"]["support"] == 2
    assert rows["accuracy"]["f1"] == pytest.approx(0.6) and rows["accuracy"]["precision"] is None
    assert rows["macro avg"]["f1"] == pytest.approx(7 / 12)
    assert rows["weighted avg"]["f1"] == pytest.approx(0.6)


def test_zero_denominators_give_zero(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "y int, p int")
    rows = {r["label"]: r for r in ev.classification_report(df, "y", "p").collect()}
    assert rows["1"]["precision"] == 0.0 and rows["1"]["f1"] == 0.0


def test_fixed_score_auc_job(spark, sf001):
    from riskspark.plans import statistics
    exact = statistics.roc_auc_exact(spark, sf001).first()
    approx = statistics.roc_auc_binned_approx(spark, sf001).first()
    assert abs(exact["roc_auc"] - approx["approx_auc"]) <= 0.005
    assert (exact["n_pos"], exact["n_neg"]) == (approx["n_pos"], approx["n_neg"])
    assert ranking.bucket_count(1) == 1
