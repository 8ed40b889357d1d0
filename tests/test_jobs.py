import math
import shutil
import statistics as pystats

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskspark.operators.evaluation import roc_auc_value
from riskspark.operators.splitting import split_sizes
from riskspark.plans import features as feat
from riskspark.plans import jobs, statistics, training
from riskspark.plans import modeling as ml
from riskspark.session import work_root
from riskspark.sources.catalog import MissingStageError, RAW_TABLES, read_stage


def _copy_root(src, dst, tables=RAW_TABLES.values()):
    dst.mkdir()
    for name in tables:
        shutil.copy(f"{src}/{name}", dst / name)
    return dst


def test_base_table_rejects_bad_labels_and_writes_nothing(spark, sf0001, tmp_path):
    root = _copy_root(sf0001, tmp_path / "raw", [t for t in RAW_TABLES.values() if t != "application.parquet"])
    app = pd.read_parquet(f"{sf0001}/application.parquet")
    # Made-up bad labels: two rows get outcomes that are neither 0 nor 1.
    app.loc[app.index[:2], "TARGET"] = [300, -1]
    app.to_parquet(root / "application.parquet", index=False)
    with pytest.raises(feat.InvalidLabelError, match="2 rows"):
        jobs.base_table_build(spark, str(root))
    with pytest.raises(MissingStageError):
        read_stage(spark, f"{jobs.work_root(spark, str(root))}/stages", "labels")


def test_raw_schema_validation_reports_missing_columns(spark, sf0001, tmp_path):
    root = _copy_root(sf0001, tmp_path / "raw", [t for t in RAW_TABLES.values() if t != "bureau.parquet"])
    pd.read_parquet(f"{sf0001}/bureau.parquet").drop(columns=["SK_ID_BUREAU"]).to_parquet(
        root / "bureau.parquet", index=False)
    rows = {r["table_name"]: r for r in jobs.raw_schema_validation(spark, str(root)).collect()}
    assert rows["bureau"]["missing_required"] == ["SK_ID_BUREAU"] and not rows["bureau"]["ok"]
    assert all(r["ok"] for t, r in rows.items() if t != "bureau")


def test_feature_missing_ratios_match_pandas(spark, sf001):
    model, _ = jobs.raw_to_model_table(spark, sf001)
    pdf = model.select(*feat.engineered_feature_names()).toPandas().astype(float)
    got = {r["feature"]: r for r in jobs.feature_missing_ratios(spark, sf001).collect()}
    assert len(got) == 50
    for c in pdf.columns:
        col = pdf[c]
        assert got[c]["missing_ratio"] == pytest.approx(col.isna().mean())
        assert got[c]["pos_inf"] == int(np.isposinf(col).sum()) and got[c]["neg_inf"] == int(np.isneginf(col).sum())
        assert got[c]["n_rows"] == len(col)


def test_design_matrix_long_matches_numpy(spark, sf0001):
    got = {(r["SK_ID_CURR"], r["slot"]): (r["feature"], r["value"])
           for r in statistics.design_matrix_long(spark, sf0001).collect()}
    app = pd.read_parquet(f"{sf0001}/application.parquet")
    fit = app[app["TARGET"].isin([0, 1])]
    numeric = [c for c in app.columns if c not in ("SK_ID_CURR", "TARGET") and app[c].dtype.kind in "if"]
    strings = [c for c in app.columns if app[c].dtype == object]
    want, slot = {}, 0
    for c in numeric:
        vals = fit[c].astype(float).replace([np.inf, -np.inf], np.nan).dropna()
        if vals.empty:
            continue
        med = pystats.median(vals.tolist())
        filled = fit[c].astype(float).replace([np.inf, -np.inf], np.nan).fillna(med)
        mean, sd = filled.mean(), filled.std(ddof=0)
        sd = sd if sd > 0 else 1.0
        for key, x in zip(app["SK_ID_CURR"], app[c].astype(float).replace([np.inf, -np.inf], np.nan).fillna(med)):
            want[(key, slot)] = (c, (x - mean) / sd)
        slot += 1
    for c in strings:
        counts = fit[c].dropna().value_counts()
        if counts.empty:
            continue
        mode = sorted(v for v, n in counts.items() if n == counts.max())[0]
        vocab = sorted(set(fit[c].dropna()))
        for key, v in zip(app["SK_ID_CURR"], app[c].fillna(mode)):
            if v in vocab:
                want[(key, slot + vocab.index(v))] = (f"{c}={v}", 1.0)
        slot += len(vocab)
    assert set(got) == set(want)
    for k, (name, value) in want.items():
        assert got[k][0] == name and math.isclose(got[k][1], value, rel_tol=1e-9, abs_tol=1e-9)


def test_split_report_sizes_follow_the_quota_rules(spark, sf001):
    rows = {r["split"]: r for r in training.split_label_report(spark, sf001).collect()}
    app = pd.read_parquet(f"{sf001}/application.parquet")
    counts = app["TARGET"].dropna().astype(int).value_counts().to_dict()
    sizes = split_sizes(counts)
    for k, name in enumerate(["train", "valid", "test"]):
        assert rows[name]["size"] == sum(v[k] for v in sizes.values())
        assert rows[name]["positives"] == sizes[1][k]
        assert rows[name]["share_1"] == pytest.approx(sizes[1][k] / rows[name]["size"])


def test_validation_scores_reproduce_reported_auc(spark, sf0001, monkeypatch):
    # A short boosted model keeps the test fast; the check is that scores and reported AUC agree.
    monkeypatch.setattr(training, "BOOSTED_SETTINGS", ml.BoostedSettings(max_iter=5, max_bins=32))
    champ = training.champion_boosted_training(spark, sf0001).first()
    base = training.baseline_logistic_training(spark, sf0001).first()
    scores = training.validation_scores(spark, sf0001)
    for name, reported in ((ml.BOOSTED, champ["roc_auc_valid"]), (ml.LOGISTIC, base["roc_auc_valid"])):
        part = scores.where(F.col("model") == name)
        assert roc_auc_value(part, "TARGET", "probability_default") == pytest.approx(reported, abs=1e-12)
    logistic = scores.where(F.col("model") == ml.LOGISTIC)
    assert logistic.where((F.col("probability_default") > 0.5) != (F.col("prediction") == 1)).count() == 0


def test_uniqueness_report_counts_repeats_and_joined_rows(spark):
    base = spark.createDataFrame([(1,), (2,), (3,)], "SK_ID_CURR long")
    sound = spark.createDataFrame([(1, 0.5)], "SK_ID_CURR long, x double")
    repeated = spark.createDataFrame([(1, 0.5), (1, 0.6), (9, 0.1), (9, 0.1), (None, 1.0)], "SK_ID_CURR long, x double")
    got = {r["family"]: tuple(r)[1:] for r in jobs.uniqueness_report(base, {"sound": sound, "repeated": repeated}).collect()}
    assert got == {"sound": (1, 0, 3, 3, True), "repeated": (5, 2, 3, 4, False)}


def test_no_model_table_after_a_repeated_customer(spark, sf0001, tmp_path, monkeypatch):
    root = str(_copy_root(sf0001, tmp_path / "raw"))
    sound = feat.feature_families
    # A faulty build: the first feature table has every customer twice.
    monkeypatch.setattr(feat, "feature_families", lambda tables: [f.union(f) if i == 0 else f for i, f in enumerate(sound(tables))])
    with pytest.raises(jobs.prof.DuplicateKeyError, match="bureau"):
        jobs.model_table_merge(spark, root)
    with pytest.raises(MissingStageError):
        read_stage(spark, f"{jobs.work_root(spark, root)}/stages", "model_table")


def test_metadata_describes_the_written_tables(spark, sf0001):
    applicants = spark.read.parquet(f"{sf0001}/application.parquet")
    jobs.base_table_build(spark, sf0001)
    base = spark.read.json(f"{work_root(spark, sf0001)}/reports/base_metadata").first()
    model = jobs.model_table_metadata(spark, sf0001).first()
    assert base["rows"] == model["rows"] == applicants.count() and base["has_target"] and model["has_target"]
    assert base["id_columns"] == model["id_columns"] == ["SK_ID_CURR"]
    assert base["n_features"] == len(applicants.columns) - 1 and model["n_features"] == base["n_features"] + 50
    assert model["n_added_features"] == 50
