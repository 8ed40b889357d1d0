import json
import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from riskspark.operators import evaluation, weight_of_evidence
from riskspark.operators.evaluation import group_performance
from riskspark.operators.weight_of_evidence import default_profile
from riskspark.plans import modeling as ml
from riskspark.plans import monitoring, scoring, training
from riskspark.streaming.jobs import request_monitoring_stream
from riskspark.streaming.requests import hourly_report


@pytest.fixture()
def short_model(monkeypatch):
    # Few rounds keep these tests fast; the settings are not what is under test.
    monkeypatch.setattr(training, "BOOSTED_SETTINGS", ml.BoostedSettings(max_iter=6, max_bins=32))


def _expected_profile(rows, at, text):
    """Bins of one column, by counting smaller values row by row."""
    missing = lambda v: v is None or (not text and not math.isfinite(v))
    values = [r[at] for r in rows if not missing(r[at])]
    bins = {}
    for *row, label in rows:
        v = row[at]
        if missing(v):
            n = 0
        elif text:
            n = 1 + sorted(set(values)).index(v)
        else:
            n = 1 + 10 * sum(w < v for w in values) // len(values)
        bins.setdefault(n, [0, 0])[label] += 1
    total = [sum(b[i] for b in bins.values()) for i in (0, 1)]
    share = {n: [(b[i] + 0.5) / total[i] for i in (0, 1)] for n, b in bins.items()}
    weights = {n: math.log(s[1] / s[0]) for n, s in share.items()}
    return bins, weights, sum((s[1] - s[0]) * weights[n] for n, s in share.items())


@pytest.mark.parametrize("rows_per_range", [9, 10_000])
def test_profile_equals_brute_force(spark, monkeypatch, rows_per_range):
    monkeypatch.setattr(weight_of_evidence, "ROWS_PER_BUCKET", rows_per_range)
    draw = random.Random(3)
    number = lambda: draw.choice([None, math.nan, math.inf, round(draw.gauss(0, 2), 1), round(draw.gauss(0, 2), 1), 0.0, -0.0])
    rows = [(number(), draw.choice(["b", "B", " b", "é", "", None]), None, draw.randrange(2)) for _ in range(150)]
    found = default_profile(spark.createDataFrame(rows, "`a b` double, t string, empty double, y int"), "y", ["a b", "t", "empty"]).collect()
    for at, name in enumerate(["a b", "t", "empty"]):
        bins, weights, value = _expected_profile(rows, at, name == "t")
        own = {r["bin"]: r for r in found if r["feature"] == name}
        assert {n: [r["n_0"], r["n_1"]] for n, r in own.items()} == bins
        for n, r in own.items():
            assert r["weight_of_evidence"] == pytest.approx(weights[n]) and r["information_value"] == pytest.approx(value)
            assert (r["category"] is not None) == (name == "t" and n > 0) and (r["lowest"] is not None) == (name == "a b" and n > 0)


def test_profile_without_one_label_has_no_weights(spark):
    rows = spark.createDataFrame([(1.0, 0), (2.0, 0)], "a double, y int")
    assert {(r["bin"], r["weight_of_evidence"], r["information_value"]) for r in default_profile(rows, "y", ["a"]).collect()} == {
        (1, None, None), (6, None, None)}
    assert default_profile(rows.limit(0), "y", ["a"]).count() == 0


@pytest.mark.parametrize("rows_per_range", [7, 10_000])
def test_group_figures_equal_brute_force(spark, monkeypatch, rows_per_range):
    monkeypatch.setattr(evaluation, "ROWS_PER_BUCKET", rows_per_range)
    draw = random.Random(5)
    rows = [(draw.choice(["x", "X", None, "y"]), draw.randrange(2), draw.randrange(11) / 10) for _ in range(120)] + [("only", 0, 0.9)]
    found = {r["g"]: r for r in group_performance(spark.createDataFrame(rows, "g string, y int, p double"), ["g"], "y", "p").collect()}
    assert set(found) == {"x", "X", None, "y", "only"}
    for group, r in found.items():
        pos, neg = ([p for g, y, p in rows if g == group and y == label] for label in (1, 0))
        flagged = [sum(p >= 0.5 for p in side) for side in (pos, neg)]
        assert (r["n_rows"], r["n_defaults"], r["n_flagged"]) == (len(pos + neg), len(pos), sum(flagged))
        assert r["mean_probability"] == pytest.approx(sum(pos + neg) / len(pos + neg))
        assert r["false_alarm_rate"] == pytest.approx(flagged[1] / len(neg))
        if not pos:
            assert r["recall"] is None and r["roc_auc"] is None
            continue
        wins = sum((a > b) + (a == b) / 2 for a in pos for b in neg)
        assert r["recall"] == pytest.approx(flagged[0] / len(pos)) and r["roc_auc"] == pytest.approx(wins / len(pos) / len(neg))


def test_segments_add_up_to_the_test_rows(spark, sf0001, short_model):
    test = training.test_set_evaluation(spark, sf0001).first()
    sums = monitoring.segment_performance_report(spark, sf0001).groupBy("attribute").agg(
        F.sum("n_rows").alias("rows"), F.sum(F.coalesce(F.col("recall") * F.col("n_defaults"), F.lit(0))).alias("caught")).collect()
    assert "age_decade" in {r["attribute"] for r in sums}
    for r in sums:
        assert r["rows"] == test["support_0"] + test["support_1"]
        assert r["caught"] == pytest.approx(test["recall_1"] * test["support_1"])


def test_both_scoring_routes_agree(spark, sf0001, short_model):
    rows = monitoring.serving_parity_check(spark, sf0001).collect()
    batch = {r["SK_ID_CURR"]: r["probability_default"] for r in scoring.applicant_scoring_batch(spark, sf0001).collect()}
    assert {r["SK_ID_CURR"] for r in rows} == set(batch)
    for r in rows:
        assert r["probability_request"] == r["probability_batch"] == pytest.approx(batch[r["SK_ID_CURR"]])
        assert json.loads(r["payload"]).keys() == {"features"}


def test_body_gives_back_every_number(spark):
    values = [0.1 + 0.2, 1e-300, -1.7976931348623157e308, 123456789012345680.0, None]
    names = [f"f {i}" for i in range(len(values))]
    applicants = spark.createDataFrame([(1, *values), (2, *[None] * 5)], "id long, " + ", ".join(f"`{n}` double" for n in names))
    bodies = monitoring.request_bodies(applicants, names, ["id"])
    decoded = scoring.decode_requests(bodies, names)
    found = {r["id"]: tuple(r)[1:] for r in decoded.select("id", "error", *scoring.request_input_columns(decoded, names)).collect()}
    assert found == {1: (None, *values), 2: (None, *[None] * 5)}


def test_hours_count_each_request_once(spark):
    start = datetime(2024, 5, 1, 10)
    row = lambda request, minutes, error, p: (request, start + timedelta(minutes=minutes), error, None if error else int(p >= 0.5), p)
    rows = [row("a", 70, None, 0.6), row("a", 50, None, 0.6), row("b", 10, "bad_json", None), row("c", 59, None, 0.2), row("c", 190, None, 0.2)]
    report = hourly_report(spark.createDataFrame(
        rows, "request string, received_at timestamp, error string, prediction int, probability_default double"))
    found = {(r["hour"] - start).seconds // 3600: tuple(r)[1:] for r in report.collect()}
    assert found == {0: (3, 3, 1, 1, pytest.approx(0.4)), 1: (1, 0, 0, 0, None), 3: (1, 0, 0, 0, None)}


def test_monitoring_equals_batch_scores(spark, sf0001, short_model):
    for _ in range(2):  # The second run starts from what the first has committed.
        report = request_monitoring_stream(spark, sf0001)
        total = report.agg(F.sum("deliveries"), F.sum("requests"), F.sum("failed")).first()
        requests = spark.read.parquet(f"{sf0001}/score_requests.parquet")
        failed = scoring.request_scoring_batch(spark, sf0001).where("error is not null").select("request_id").distinct().count()
        assert total[0] == requests.count() and total[1] == requests.select("request_id", "payload").distinct().count()
        assert total[2] >= failed > 0
