import math
import random

import pytest
from pyspark.sql import functions as F

from riskspark.plans import decisions, drift, explanation, scoring, training
from riskspark.plans import modeling as ml


@pytest.fixture()
def short_model(monkeypatch):
    # Few rounds keep these tests fast; the settings are not what is under test.
    monkeypatch.setattr(training, "BOOSTED_SETTINGS", ml.BoostedSettings(max_iter=6, max_bins=32))


def test_contributions_add_up_to_the_log_odds(spark, sf0001, short_model):
    scores = {r["SK_ID_CURR"]: r["probability_default"] for r in scoring.applicant_scoring_batch(spark, sf0001).collect()}
    rows = explanation.score_explanation(spark, sf0001)
    sums = rows.groupBy("SK_ID_CURR").agg(F.sum("contribution").alias("s"), F.min("base_value").alias("base"),
                                          F.count_distinct("column").alias("n"), F.count(F.lit(1)).alias("rows")).collect()
    assert len(sums) == len(scores) > 0
    for r in sums:
        p = scores[r["SK_ID_CURR"]]
        assert r["s"] + r["base"] == pytest.approx(math.log(p / (1 - p)), abs=1e-9) and r["n"] == r["rows"] == 111
    assert rows.where("contribution <> 0").count() > 0


def test_calibration_and_threshold_follow_their_laws(spark, sf0001, short_model):
    rows = decisions.probability_calibration(spark, sf0001).toPandas().sort_values("probability_default")
    valid = rows[rows["split"] == "valid"]
    assert set(rows["split"]) == {"valid", "test"} and rows["probability_calibrated"].between(0, 1).all()
    assert valid["probability_calibrated"].mean() == pytest.approx(valid["TARGET"].mean())
    assert rows["probability_calibrated"].is_monotonic_increasing

    report = decisions.decision_threshold_selection(spark, sf0001).toPandas().set_index(["rule", "split"])
    assert len(report) == 4
    for (_, split), row in report.iterrows():
        own = rows[rows["split"] == split]
        flagged = own["probability_default"] >= row["threshold"]
        assert row["cost"] == (flagged & (own["TARGET"] == 0)).sum() + 5 * (~flagged & (own["TARGET"] == 1)).sum()
    everyone = (valid["TARGET"] == 0).sum()
    assert report.loc[("lowest_cost", "valid"), "cost"] <= min(report.loc[("default", "valid"), "cost"], everyone)


def test_search_holds_the_champion(spark, sf0001, short_model):
    champion = training.champion_boosted_training(spark, sf0001).first()["roc_auc_valid"]
    found = training.boosted_settings_search(spark, sf0001).collect()
    aucs = {(r["max_depth"], r["learning_rate"]): r["roc_auc_valid"] for r in found}
    assert set(aucs) == {(3, 0.05), (3, 0.1), (6, 0.05), (6, 0.1)} and aucs[6, 0.05] == champion
    best = max(aucs, key=lambda c: (aucs[c], -c[0], -c[1]))
    assert [(r["max_depth"], r["learning_rate"]) for r in found if r["selected"]] == [best]


def _distance(a, b):
    share = lambda side, v: sum(x <= v for x in side) / len(side)
    return max(abs(share(a, v) - share(b, v)) for v in a + b)


@pytest.mark.parametrize("rows_per_range", [7, 10_000])
def test_distances_equal_brute_force(spark, monkeypatch, rows_per_range):
    monkeypatch.setattr(drift, "ROWS_PER_BUCKET", rows_per_range)
    draw = random.Random(8)
    value = lambda shift: None if draw.random() < 0.2 else round(draw.gauss(shift, 1), 1)
    new = [(value(0), value(1), None, None, 0.0) for _ in range(60)]
    old = [(value(0.5), value(-1), value(0), None, -0.0) for _ in range(90)]
    columns = ["a", "b b", "c", "d", "e"]
    frames = [spark.createDataFrame(side, ", ".join(f"`{c}` double" for c in columns)) for side in (new, old)]
    found = {r["feature"]: r for r in drift.compare_distributions(*frames, columns).collect()}
    for i, c in enumerate(columns):
        sides = [[r[i] for r in side if r[i] is not None] for side in (new, old)]
        expected = _distance(*sides) if all(sides) else None
        assert found[c]["distance"] == (pytest.approx(expected) if expected is not None else None)
        assert found[c]["missing_ratio_new"] == pytest.approx(1 - len(sides[0]) / 60)
    empty = {r["feature"]: r for r in drift.compare_distributions(frames[0].limit(0), frames[1], columns).collect()}
    assert len(empty) == 5 and all(r["distance"] is None and r["missing_ratio_new"] is None and r["n_old"] == 90 for r in empty.values())
