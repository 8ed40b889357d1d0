"""Training-side jobs: split, fit, compare, evaluate on test and publish.

Each job takes ``(spark, data_root)``, rebuilds the model table from the
raw tables, and writes its stage tables, reports and models under the
per-dataset work folder. Training, test evaluation and publishing always fit;
reports and scores load a stored fit of identical rows and settings if there is
one (see ``modeling.fingerprint``).
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import __version__
from ..operators.evaluation import classification_report, confusion_metrics, roc_auc_value
from ..operators.preprocessing import DesignSpec
from ..operators.splitting import split_report, stratified_split, union_splits
from ..session import work_root
from ..sources.catalog import read_json_report, read_stage, write_csv_report, write_json_report, write_stage
from . import jobs
from . import modeling as ml

KEY, LABEL = ml.KEY, ml.LABEL

# Settings of the champion model: depth 4, 300 rounds, rate 0.05, 255 bins, weights 1:5, seed 42.
BOOSTED_SETTINGS = ml.BoostedSettings()


def _root(spark: SparkSession, data_root: str) -> str:
    return work_root(spark, data_root)


def _store(spark: SparkSession, data_root: str) -> str:
    return f"{_root(spark, data_root)}/models/fitted"


def published_model_path(spark: SparkSession, data_root: str) -> str:
    return f"{_root(spark, data_root)}/models/published"


# --------------------------------------------------------------------- split
def split_frame(spark: SparkSession, data_root: str) -> DataFrame:
    """Labelled applicants with their split, not yet written."""
    _, labels = jobs.build_base(spark, data_root)
    if labels is None:
        raise ValueError("application has no TARGET column: nothing to split")
    return stratified_split(labels, KEY, LABEL, 0.30, 0.50, 42)


def train_valid_test_split(spark: SparkSession, data_root: str) -> DataFrame:
    """Assign labelled applicants to train/valid/test; write splits and their report."""
    root = _root(spark, data_root)
    write_stage(split_frame(spark, data_root), f"{root}/stages", "splits", ["split"])
    splits = read_stage(spark, f"{root}/stages", "splits").select(KEY, LABEL, "split")
    write_json_report(split_report(splits, LABEL), root, "split_metadata")
    return splits


def split_label_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Size, positives and label shares per split."""
    splits = train_valid_test_split(spark, data_root)
    return split_report(splits, LABEL)


def labelled_model_table(spark: SparkSession, data_root: str, model: DataFrame | None = None) -> DataFrame:
    """Model-table rows of labelled applicants with TARGET and split, written by split.

    ``model`` is a model table already built (for example read back from its
    stage); without it the model table is built from the raw tables.
    """
    splits = train_valid_test_split(spark, data_root)
    if model is None:
        model, _ = jobs.raw_to_model_table(spark, data_root)
    joined = model.join(splits, KEY, "inner")
    root = _root(spark, data_root)
    write_stage(joined, f"{root}/stages", "model_splits", ["split"])
    return read_stage(spark, f"{root}/stages", "model_splits")


def _parts(data: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(data.where(F.col("split") == s) for s in ("train", "valid", "test"))


# ------------------------------------------------------------------- logistic
def _spec_to_json(spec: DesignSpec) -> str:
    return json.dumps(spec.__dict__)


def fit_or_load_logistic(train: DataFrame, numeric: list[str], categorical: list[str],
                         store: str, refit: bool = False) -> ml.LogisticFit:
    rows = train.select(*ml.unique_columns(KEY, LABEL, *numeric, *categorical))
    tag = ml.fingerprint(rows, {"numeric": numeric, "categorical": categorical, "kind": "logistic"})
    path = f"{store}/logistic-{tag}"
    spark = train.sparkSession
    if not refit and ml.completion_key(spark, path) == tag:
        spec_row = spark.read.text(f"{path}/spec").first()[0]
        raw = json.loads(spec_row)
        raw["scaling"] = {k: tuple(v) for k, v in raw["scaling"].items()}
        weights = {int(k): v for k, v in json.loads(spark.read.text(f"{path}/weights").first()[0]).items()}
        return ml.LogisticFit(DesignSpec(**raw), LogisticRegressionModel.load(f"{path}/model"), weights)
    fit = ml.train_logistic(rows, numeric, categorical)
    fit.model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(_spec_to_json(fit.spec),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/spec")
    spark.createDataFrame([(json.dumps(fit.weights),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/weights")
    ml.mark_complete(spark, path, tag)
    return fit


LOGISTIC_METRICS = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("roc_auc_valid", T.DoubleType()),
    T.StructField("class_weight", T.StringType()), T.StructField("n_numeric_features", T.LongType()),
    T.StructField("n_categorical_features", T.LongType())])

BOOSTED_METRICS = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("roc_auc_valid", T.DoubleType()),
    T.StructField("class_weight", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("n_features", T.LongType())])


def _logistic_fit(spark: SparkSession, data_root: str, data: DataFrame, refit: bool = False) -> tuple[ml.LogisticFit, list, list]:
    numeric, categorical = ml.model_inputs(data.drop(LABEL, "split"))
    train, _, _ = _parts(data)
    return fit_or_load_logistic(train, numeric, categorical, _store(spark, data_root), refit), numeric, categorical


def baseline_logistic_training(spark: SparkSession, data_root: str) -> DataFrame:
    """Fit the balanced logistic model on train rows; report validation AUC and input counts."""
    return _baseline(spark, data_root, labelled_model_table(spark, data_root), refit=True)


def _baseline(spark: SparkSession, data_root: str, data: DataFrame, refit: bool = False) -> DataFrame:
    fit, numeric, categorical = _logistic_fit(spark, data_root, data, refit)
    _, valid, _ = _parts(data)
    scored = fit.score(valid, [KEY, LABEL])
    auc = roc_auc_value(scored, LABEL, "probability_default")
    root = _root(spark, data_root)
    write_json_report(classification_report(scored, LABEL, "prediction"), root, "logistic_valid_report")
    metrics = spark.createDataFrame(
        [(ml.LOGISTIC, auc, "balanced", len(numeric), len(categorical))], LOGISTIC_METRICS)
    write_json_report(metrics, root, "metrics_baseline")
    return metrics


# -------------------------------------------------------------------- boosted
def _boosted_inputs(data: DataFrame) -> list[str]:
    numeric, _ = ml.model_inputs(data.drop(LABEL, "split"))
    return numeric


def champion_boosted_training(spark: SparkSession, data_root: str) -> DataFrame:
    """Fit weighted boosted trees on train rows; report validation AUC."""
    return _champion(spark, data_root, labelled_model_table(spark, data_root), refit=True)


def _champion(spark: SparkSession, data_root: str, data: DataFrame, refit: bool = False, fits: int = 1) -> DataFrame:
    inputs = _boosted_inputs(data)
    train, valid, _ = _parts(data)
    model = ml.fit_or_load_boosted(train, inputs, _store(spark, data_root), BOOSTED_SETTINGS, refit, fits=fits)
    scored = ml.boosted_scores(model, valid, [KEY, LABEL])
    auc = roc_auc_value(scored, LABEL, "probability_default")
    root = _root(spark, data_root)
    write_json_report(classification_report(scored, LABEL, "prediction"), root, "boosted_valid_report")
    metrics = spark.createDataFrame([(ml.BOOSTED, auc, {"0": 1.0, "1": 5.0}, len(inputs))], BOOSTED_METRICS)
    write_json_report(metrics, root, "metrics_champion")
    return metrics


# Limits on depth that the search tries, and the depth of level-wise trees that keep them and 31 leaves.
SEARCH_DEPTHS = {3: 3, 6: BOOSTED_SETTINGS.max_depth}
SEARCH_RATES = (0.05, 0.1)


def boosted_settings_search(spark: SparkSession, data_root: str) -> DataFrame:
    """Fit boosted trees of several depths and rates on train rows and select the best on validation rows.

    All candidates are fitted at once on one prepared table. Of equal ROC-AUCs the
    smaller depth, then the smaller rate is selected.
    """
    data = labelled_model_table(spark, data_root)
    inputs, store, root = _boosted_inputs(data), _store(spark, data_root), _root(spark, data_root)
    train, valid, _ = _parts(data)
    candidates = list(product(SEARCH_DEPTHS, SEARCH_RATES))
    table = ml.boosting_table(train.select(*ml.unique_columns(KEY, LABEL, *inputs)), inputs, BOOSTED_SETTINGS,
                              fits=len(candidates))
    valid = valid.select(*ml.unique_columns(KEY, LABEL, *inputs)).persist()

    def auc(candidate: tuple[int, float]) -> float:
        settings = replace(BOOSTED_SETTINGS, max_depth=SEARCH_DEPTHS[candidate[0]], step_size=candidate[1])
        model = ml.fit_or_load_boosted(train, inputs, store, settings, refit=True, table=table)
        return roc_auc_value(ml.boosted_scores(model, valid, [KEY, LABEL]), LABEL, "probability_default")

    try:
        with ThreadPoolExecutor(max_workers=len(candidates)) as pool:
            aucs = list(pool.map(auc, candidates))
    finally:
        table.rows.unpersist()
        valid.unpersist()
    best = max(range(len(candidates)), key=lambda i: (aucs[i], [-x for x in candidates[i]]))
    report = spark.createDataFrame([(*c, a, i == best) for i, (c, a) in enumerate(zip(candidates, aucs))],
                                   "max_depth int, learning_rate double, roc_auc_valid double, selected boolean")
    write_json_report(report, root, "boosted_settings_search")
    return report


def champion_scores(spark: SparkSession, data_root: str) -> tuple[DataFrame, str]:
    """Validation and test rows with the boosted model's probabilities, and the model's id.

    The model is fitted on train rows; a stored fit of the same rows is used if there is one.
    """
    data = labelled_model_table(spark, data_root)
    inputs = _boosted_inputs(data)
    train, _, _ = _parts(data)
    model = ml.fit_or_load_boosted(train, inputs, _store(spark, data_root), BOOSTED_SETTINGS)
    scored = ml.boosted_scores(model, data.where("split <> 'train'"), [KEY, "split", LABEL]).drop("prediction")
    return scored, model.stages[-1].uid


def model_comparison_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Validation AUC of both models side by side; also written as CSV."""
    data = labelled_model_table(spark, data_root)
    with ThreadPoolExecutor(max_workers=2) as pool:
        fits = [pool.submit(_baseline, spark, data_root, data), pool.submit(_champion, spark, data_root, data)]
        for fit in fits:
            fit.result()
    return _comparison(spark, data_root)


def _comparison(spark: SparkSession, data_root: str) -> DataFrame:
    root = _root(spark, data_root)
    base = read_json_report(spark, root, "metrics_baseline", LOGISTIC_METRICS)
    champ = read_json_report(spark, root, "metrics_champion", BOOSTED_METRICS)
    report = (base.select(F.lit("Baseline (Logistic)").alias("model"), "roc_auc_valid")
              .unionByName(champ.select(F.lit("Champion (HGB)").alias("model"), "roc_auc_valid")))
    write_csv_report(report, root, "model_comparison")
    return report


def _refit(spark: SparkSession, data_root: str, data: DataFrame, refit: bool = True,
           fits: int = 1) -> tuple[PipelineModel, list[str]]:
    inputs = _boosted_inputs(data)
    train, valid, _ = _parts(data)
    return ml.fit_or_load_boosted(union_splits(train, valid), inputs, _store(spark, data_root),
                                  BOOSTED_SETTINGS, refit, fits=fits), inputs


def refitted_model(spark: SparkSession, data_root: str, data: DataFrame) -> tuple[PipelineModel, list[str]]:
    """The boosted model of train plus valid rows and its inputs; a stored fit of the same rows is used if there is one."""
    return _refit(spark, data_root, data, refit=False)


def test_set_evaluation(spark: SparkSession, data_root: str) -> DataFrame:
    """Refit boosted trees on train plus valid; ROC-AUC and class report on test rows."""
    data = labelled_model_table(spark, data_root)
    return _test_evaluation(spark, data_root, data, _refit(spark, data_root, data)[0])


def _test_evaluation(spark: SparkSession, data_root: str, data: DataFrame, model: PipelineModel) -> DataFrame:
    _, _, test = _parts(data)
    scored = ml.boosted_scores(model, test, [KEY, LABEL]).persist()
    try:
        auc = roc_auc_value(scored, LABEL, "probability_default")
        m = confusion_metrics(scored, LABEL, "prediction")
        out = m.select(F.lit(ml.BOOSTED).alias("model"), F.lit(auc).alias("roc_auc_test"), "accuracy",
                       "precision_0", "recall_0", "f1_0", F.col("s0").cast("bigint").alias("support_0"),
                       "precision_1", "recall_1", "f1_1", F.col("s1").cast("bigint").alias("support_1"),
                       "macro_f1", "weighted_f1")
        rows = out.collect()
    finally:
        scored.unpersist()
    report = spark.createDataFrame(rows, out.schema)
    write_json_report(report, _root(spark, data_root), "test_report")
    return report


def champion_model_publish(spark: SparkSession, data_root: str) -> DataFrame:
    """Refit on train plus valid, save the model and its ordered input manifest."""
    data = labelled_model_table(spark, data_root)
    return _publish(spark, data_root, data, *_refit(spark, data_root, data))


def source_key(spark: SparkSession, data_root: str) -> str:
    """Digest of the files behind the lending tables: their names, sizes and times of change."""
    files = [table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
             for table in jobs.raw_tables(spark, data_root, jobs.LENDING_TABLES).values()]
    every = reduce(DataFrame.union, files)
    total = every.agg(F.sum(F.xxhash64(*every.columns).cast("decimal(38,0)"))).first()[0]
    return hashlib.sha1(f"{total} {BOOSTED_SETTINGS} {__version__}".encode()).hexdigest()[:16]


def _publish(spark: SparkSession, data_root: str, data: DataFrame, model: PipelineModel,
             inputs: list[str]) -> DataFrame:
    path = published_model_path(spark, data_root)
    model.write().overwrite().save(f"{path}/model")
    types = {f.name: f.dataType.simpleString() for f in data.schema.fields}
    ml.save_manifest(spark, inputs, types, f"{path}/manifest")
    ml.mark_complete(spark, path, source_key(spark, data_root))
    return spark.read.schema("position int, column string, type string").json(f"{path}/manifest") \
        .orderBy("position")


def load_published(spark: SparkSession, data_root: str, publish_if_missing: bool = True
                   ) -> tuple[PipelineModel, list[str]]:
    """The published model and its ordered inputs.

    Publishes first if there is no complete model, or if the tables have
    changed since it was fitted.
    """
    path = published_model_path(spark, data_root)
    if ml.completion_key(spark, path) != source_key(spark, data_root):
        if not publish_if_missing:
            raise FileNotFoundError(f"no model of the present tables at {path}")
        champion_model_publish(spark, data_root)
    manifest = spark.read.schema("position int, column string, type string").json(f"{path}/manifest")
    inputs = [r["column"] for r in manifest.orderBy("position").collect()]
    return PipelineModel.load(f"{path}/model"), inputs


def validation_scores(spark: SparkSession, data_root: str) -> DataFrame:
    """Both models' probability and class for every validation applicant."""
    data = labelled_model_table(spark, data_root)
    inputs = _boosted_inputs(data)
    train, valid, _ = _parts(data)
    with ThreadPoolExecutor(max_workers=2) as pool:
        logistic_job = pool.submit(_logistic_fit, spark, data_root, data)
        boosted_job = pool.submit(ml.fit_or_load_boosted, train, inputs, _store(spark, data_root), BOOSTED_SETTINGS)
        fit, _, _ = logistic_job.result()
        boosted = boosted_job.result()
    keep = [KEY, LABEL]
    both = (fit.score(valid, keep).select(KEY, F.lit(ml.LOGISTIC).alias("model"), LABEL,
                                          "probability_default", "prediction")
            .unionByName(ml.boosted_scores(boosted, valid, keep).select(
                KEY, F.lit(ml.BOOSTED).alias("model"), LABEL, "probability_default", "prediction")))
    root = _root(spark, data_root)
    write_stage(both, f"{root}/stages", "validation_scores")
    return read_stage(spark, f"{root}/stages", "validation_scores")


def end_to_end_training_run(spark: SparkSession, data_root: str) -> DataFrame:
    """Features, split, both models, comparison, test evaluation and published model."""
    jobs.base_table_build(spark, data_root)
    model_table = jobs.model_table_merge(spark, data_root)
    model_rows = model_table.count()
    data = labelled_model_table(spark, data_root, model_table)
    sizes = {r["split"]: r["n"] for r in data.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    # The three fits are independent and each boosted fit keeps about one core
    # busy, so they run as concurrent Spark jobs from driver threads.
    with ThreadPoolExecutor(max_workers=3) as pool:
        base_job = pool.submit(_baseline, spark, data_root, data, True)
        champ_job = pool.submit(_champion, spark, data_root, data, True, fits=2)
        refit_job = pool.submit(_refit, spark, data_root, data, fits=2)
        base, champ = base_job.result().first(), champ_job.result().first()
        model, inputs = refit_job.result()
    _comparison(spark, data_root)
    test = _test_evaluation(spark, data_root, data, model).first()
    n_inputs = _publish(spark, data_root, data, model, inputs).count()
    row = (model_rows, sizes.get("train", 0), sizes.get("valid", 0), sizes.get("test", 0),
           n_inputs, base["roc_auc_valid"], champ["roc_auc_valid"], test["roc_auc_test"])
    return spark.createDataFrame([row], "model_rows bigint, train_rows bigint, valid_rows bigint, "
                                        "test_rows bigint, n_inputs bigint, roc_auc_valid_logistic double, "
                                        "roc_auc_valid_boosted double, roc_auc_test double")


RESULT_COLUMNS = ["n_rows", "roc_auc", "accuracy", "precision_0", "recall_0", "f1_0", "support_0", "precision_1",
                  "recall_1", "f1_1", "support_1"]


def _result_row(scored: DataFrame, model: str, split: str) -> DataFrame:
    """ROC-AUC and class report of scored rows, in one row."""
    auc = roc_auc_value(scored, LABEL, "probability_default")
    measured = confusion_metrics(scored, LABEL, "prediction").withColumns({
        "support_0": F.col("s0").cast("bigint"), "support_1": F.col("s1").cast("bigint"), "roc_auc": F.lit(auc)})
    return measured.withColumn("n_rows", F.col("support_0") + F.col("support_1")).select(
        F.lit(model).alias("model"), F.lit(split).alias("split"), *RESULT_COLUMNS)


def model_results_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Both models on validation rows and the refitted boosted model on test rows, read back from the saved reports."""
    data = labelled_model_table(spark, data_root)
    train, valid, test = _parts(data)
    store, inputs, keep = _store(spark, data_root), _boosted_inputs(data), [KEY, LABEL]
    with ThreadPoolExecutor(max_workers=3) as pool:
        logistic = pool.submit(_logistic_fit, spark, data_root, data)
        boosted = pool.submit(ml.fit_or_load_boosted, train, inputs, store, BOOSTED_SETTINGS, fits=2)
        refitted = pool.submit(_refit, spark, data_root, data, False, fits=2)
        scored = {"results_logistic_valid": (logistic.result()[0].score(valid, keep), ml.LOGISTIC, "valid"),
                  "results_boosted_valid": (ml.boosted_scores(boosted.result(), valid, keep), ml.BOOSTED, "valid"),
                  "results_boosted_test": (ml.boosted_scores(refitted.result()[0], test, keep), ml.BOOSTED, "test")}
    root, saved = _root(spark, data_root), []
    for name, (rows, model, split) in scored.items():
        report = _result_row(rows, model, split)
        write_json_report(report, root, name)
        saved.append(read_json_report(spark, root, name, report.schema))
    return reduce(DataFrame.unionByName, saved)
