import random

import pytest

from riskspark.operators import calibration
from riskspark.operators import evaluation as ev


def one_list(rows):
    """Isotonic regression of ``(score, label)``: value = max over starts of the least mean up to an end."""
    scores = sorted({s for s, _ in rows})
    by_score = [[y for s, y in rows if s == x] for x in scores]
    mean = lambda i, j: sum(map(sum, by_score[i:j + 1])) / sum(map(len, by_score[i:j + 1]))
    return {x: max(min(mean(i, j) for j in range(k, len(scores))) for i in range(k + 1)) for k, x in enumerate(scores)}


@pytest.mark.parametrize("labels", [[0, 1], [0], [1]])
def test_calibration_equals_one_list(spark, monkeypatch, labels):
    monkeypatch.setattr(calibration, "ROWS_PER_BUCKET", 20)
    draw = random.Random(4)
    rows = [(round(draw.random() ** 2, 2), draw.choice(labels)) for _ in range(300)]
    rows = [(s, min(y, 1 if draw.random() < s + 0.3 else 0)) if len(labels) > 1 else (s, y) for s, y in rows]
    df = spark.createDataFrame([*rows, (0.5, None), (None, labels[0])], "p double, y int")
    pools = calibration.fit_isotonic(df, "y", "p")
    tried = spark.createDataFrame([(s,) for s in [*one_list(rows), -1.0, 2.0, None]], "p double")
    found = {r["p"]: r["c"] for r in calibration.apply_isotonic(tried, pools, "p", "c").collect()}
    expected = one_list(rows)
    assert {s: found[s] for s in expected} == pytest.approx(expected)
    assert found[-1.0] == found[min(expected)] and found[2.0] == found[max(expected)] and found[None] is None


def test_calibration_without_rows(spark):
    df = spark.createDataFrame([], "p double, y int")
    assert calibration.fit_isotonic(df, "y", "p").count() == 0
    assert calibration.apply_isotonic(df, calibration.fit_isotonic(df, "y", "p"), "p", "c").columns == ["p", "y", "c"]


@pytest.mark.parametrize("ratio,top", [(0.2, 0.99), (0.0, 0.99), (1.0, 0.99), (0.01, 0.4), (0.1, 1.0)])
def test_no_threshold_costs_less(spark, monkeypatch, ratio, top):
    monkeypatch.setattr(ev, "ROWS_PER_BUCKET", 15)
    draw = random.Random(6)
    rows = [(round(draw.random() * top, 2), int(draw.random() < ratio)) for _ in range(200)] + [(top, int(ratio == 1))] * 3
    cost = lambda t: sum(5 * y if s < t else 1 - y for s, y in rows)
    found = ev.cheapest_threshold(spark.createDataFrame(rows, "p double, y int").repartition(3), "y", "p")
    assert 0 <= found <= 1 and cost(found) == min(cost(t / 1000) for t in range(1001))
