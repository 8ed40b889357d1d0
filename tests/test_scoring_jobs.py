import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskspark.plans import modeling as ml
from riskspark.plans import scoring, training
from riskspark.streaming import jobs as stream_jobs


@pytest.fixture()
def short_model(monkeypatch):
    # A five-round model keeps this plumbing test fast; the settings are not what is under test.
    monkeypatch.setattr(training, "BOOSTED_SETTINGS", ml.BoostedSettings(max_iter=5, max_bins=32))


def test_publish_and_score_batch_and_stream_agree(spark, sf0001, short_model):
    manifest = training.champion_model_publish(spark, sf0001).collect()
    assert [r["position"] for r in manifest] == list(range(len(manifest)))
    assert manifest[0]["column"] == "SK_ID_CURR" and len(manifest) == 111

    batch = scoring.request_scoring_batch(spark, sf0001)
    stream = stream_jobs.request_scoring_stream(spark, sf0001)
    assert batch.count() == spark.read.parquet(f"{sf0001}/score_requests.parquet").count()
    assert batch.exceptAll(stream).count() == 0 and stream.exceptAll(batch).count() == 0
    rerun = stream_jobs.request_scoring_stream(spark, sf0001)
    assert rerun.count() == batch.count()
    ok = batch.where(F.col("error").isNull())
    assert ok.where(F.col("probability_default").isNull()).count() == 0
    assert ok.where((F.col("probability_default") < 0) | (F.col("probability_default") > 1)).count() == 0
    assert batch.where(F.col("error").isNotNull() & F.col("prediction").isNotNull()).count() == 0

    apps = scoring.applicant_scoring_batch(spark, sf0001)
    unlabelled = spark.read.parquet(f"{sf0001}/application.parquet").where(F.col("TARGET").isNull()).count()
    assert apps.count() == unlabelled
    first = {r[0]: r[1] for r in apps.select("SK_ID_CURR", "probability_default").collect()}
    # Scoring again overwrites the score table; the numbers must not change.
    again = {r[0]: r[1] for r in scoring.applicant_scoring_batch(spark, sf0001)
             .select("SK_ID_CURR", "probability_default").collect()}
    assert first == again


def test_reloaded_published_model_scores_like_the_fitted_one(spark, sf0001, short_model):
    model, inputs = training.load_published(spark, sf0001)
    path = training.published_model_path(spark, sf0001)
    reloaded = PipelineModel.load(f"{path}/model")
    rows = spark.read.parquet(f"{sf0001}/application.parquet").select(
        F.col("SK_ID_CURR").alias("__key"), *[F.lit(None).cast("double").alias(c) for c in inputs if c != "SK_ID_CURR"],
        F.col("SK_ID_CURR").cast("double").alias("SK_ID_CURR"))
    a = ml.boosted_scores(model, rows, ["__key"]).orderBy("__key").collect()
    b = ml.boosted_scores(reloaded, rows.repartition(3), ["__key"]).orderBy("__key").collect()
    assert a == b


def test_inputs_follow_the_manifest(spark):
    df = spark.createDataFrame([("7", 2, float("inf"))], "extra string, b int, a double")
    row = df.select(*scoring.align_to_manifest(df, ["a", "absent", "b"]))
    assert row.dtypes == [("a", "double"), ("absent", "double"), ("b", "double")]
    assert tuple(row.first()) == (None, None, 2.0)


def _auc(label: np.ndarray, score: np.ndarray) -> float:
    good, bad = score[label == 0], score[label == 1]
    return float(((bad[:, None] > good).mean() + (bad[:, None] == good).mean() / 2))


def test_model_comparison_reports_the_areas_of_the_validation_scores(spark, sf0001, short_model):
    report = {r["model"]: r["roc_auc_valid"] for r in training.model_comparison_report(spark, sf0001).collect()}
    scores = training.validation_scores(spark, sf0001).toPandas()
    labels = spark.read.parquet(f"{sf0001}/application.parquet").select("SK_ID_CURR", "TARGET").toPandas()
    scores = scores.drop(columns="TARGET", errors="ignore").merge(labels, on="SK_ID_CURR")
    areas = sorted(_auc(own["TARGET"].to_numpy(), own["probability_default"].to_numpy()) for _, own in scores.groupby("model"))
    assert len(report) == 2 and sorted(report.values()) == pytest.approx(areas, abs=1e-9)
