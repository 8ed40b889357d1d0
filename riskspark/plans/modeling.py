"""Model training, evaluation and publishing on the model table.

* Logistic baseline: class-balanced, L2-penalised logistic regression on
  median-filled, standardised numerics and one-hot strings (Newton's method;
  MLlib L-BFGS for more than ``MAX_NEWTON_SLOTS`` inputs).
* Boosted champion: gradient-boosted trees on numeric inputs with a
  missing-aware encoding, weights 1:5, learning rate 0.05. MLlib fits them to up
  to ``ROWS_PER_PARTITION`` rows and ``operators.boosting`` to more; either way
  the result is an MLlib model.

Fitted models are stored under the work folder, keyed by a fingerprint of
the exact training rows and settings, so that reports and scoring jobs can
load the fit that a training job made. Training jobs always fit.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass

import numpy as np
from pyspark import RDD
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression, LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import __version__
from ..functions.expressions import apply_threshold, finite_or_null, numeric_columns, string_columns
from ..operators.boosting import Tree, bin_thresholds, binned_rows, fit_trees
from ..operators.logistic import fit_logistic
from ..operators.preprocessing import DesignSpec, class_weights, fit_design, weight_column
from ..sources.catalog import is_missing_path

LOGISTIC = "logistic_regression_baseline"
BOOSTED = "hist_gradient_boosting_numeric_only"
KEY, LABEL = "SK_ID_CURR", "TARGET"
ROWS_PER_PARTITION = 50_000
MAX_ROWS_PER_PARTITION = 1_000_000
# Newton's method adds up the square of this many numbers in each task.
MAX_NEWTON_SLOTS = 1_000


def model_inputs(model: DataFrame) -> tuple[list[str], list[str]]:
    """Numeric inputs (key included, label excluded) and string inputs, in table order."""
    return numeric_columns(model, exclude=(LABEL, "split")), string_columns(model, exclude=("split",))


def unique_columns(*names: str) -> list[str]:
    """Names in first-seen order without repeats (the key is also a model input)."""
    return list(dict.fromkeys(names))


def fingerprint(df: DataFrame, settings: dict) -> str:
    """Digest of the rows (order-free) and the settings: one aggregate, no shuffle."""
    cols = sorted(df.columns)
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(*[x for c in cols for x in (F.isnull(c), F.col(c))])
                       .cast("decimal(38,0)")).alias("h")).first()
    text = json.dumps({"n": row["n"], "h": str(row["h"]), "cols": cols, "settings": settings,
                       "version": __version__},
                      sort_keys=True, default=str)
    return hashlib.sha1(text.encode()).hexdigest()[:16]


# ------------------------------------------------------------------ logistic
@dataclass
class LogisticFit:
    spec: DesignSpec
    model: LogisticRegressionModel
    weights: dict[int, float]

    def score(self, df: DataFrame, keep: list[str]) -> DataFrame:
        vec = self.spec.vectors(df, keep)
        scored = self.model.transform(vec)
        p = vector_to_array("probability")[1]
        return scored.select(*keep, p.alias("probability_default")).withColumn(
            "prediction", apply_threshold(F.col("probability_default"), 0.5, inclusive=False))

    def coefficients(self) -> list[tuple[int, str, float]]:
        coef = self.model.coefficients.toArray().tolist()
        rows = [(-1, "(intercept)", float(self.model.intercept))]
        return rows + [(slot, name, float(coef[slot])) for slot, name in self.spec.slots()]


def train_logistic(train: DataFrame, numeric: list[str], categorical: list[str],
                   max_iter: int = 1000, tol: float = 1e-12) -> LogisticFit:
    """Balanced, L2-penalised (strength 1 on coefficients) logistic regression.

    Objective: sum of weight * log-loss + 0.5 * |b|^2 with a free intercept.
    MLlib minimises mean weighted loss + regParam / 2 * |b|^2, so
    ``regParam = 1 / sum(weights)`` with ``standardization=False``.
    """
    spec = fit_design(train, numeric, categorical)
    weights = class_weights(train, LABEL, "balanced")
    counts = {r[LABEL]: r["n"] for r in train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    total_weight = sum(weights[int(k)] * n for k, n in counts.items())
    data = spec.vectors(train.withColumn("__w", weight_column(weights))
                        .withColumn("__y", F.col(LABEL).cast("double")), ["__y", "__w"])
    lr = LogisticRegression(featuresCol="features", labelCol="__y", weightCol="__w",
                            regParam=1.0 / total_weight, elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=max_iter, tol=tol)
    size = len(spec.slots())
    newton = len(counts) == 2 and 0 < size <= MAX_NEWTON_SLOTS
    if newton:
        data = data.select(vector_to_array("features").alias("x"), F.col("__y").alias("y"), F.col("__w").alias("w")) \
            .coalesce(train.sparkSession.sparkContext.defaultParallelism)
    data = data.persist()
    try:
        model = logistic_model(lr, fit_logistic(data, size)) if newton else lr.fit(data)
    finally:
        data.unpersist()
    return LogisticFit(spec, model, weights)


def logistic_model(settings: LogisticRegression, beta: np.ndarray) -> LogisticRegressionModel:
    """The MLlib model of an intercept and the coefficients after it."""
    spark = SparkSession.active()
    model = LogisticRegressionModel(spark._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        settings.uid, _py2java(spark.sparkContext, Vectors.dense(beta[1:])), float(beta[0])))
    return settings._copyValues(model)


# ------------------------------------------------------------------- boosted
@dataclass(frozen=True)
class BoostedSettings:
    """Boosted-tree settings; trees are grown level-wise by MLlib."""

    max_depth: int = 4  # Level-wise trees of this depth have at most 16 leaves.
    max_iter: int = 300
    step_size: float = 0.05
    min_instances_per_node: int = 20
    max_bins: int = 255
    seed: int = 42
    early_stop_above: int = 10_000
    validation_share: float = 0.10
    patience: int = 10
    positive_weight: float = 5.0

    def as_dict(self) -> dict:
        return dict(self.__dict__)


def missing_aware_encoder(train: DataFrame, inputs: list[str]) -> tuple[SQLTransformer, list[str]]:
    """Encode numeric inputs so trees can route missing values either way; returns the encoded columns too.

    Infinities and NaN count as missing. A column with gaps in training
    becomes two features, missing coded below its minimum and above its
    maximum; a column without gaps keeps one feature, and a gap first seen
    at scoring time takes the training median. A column's name ends in the
    position of its input.
    """
    aggs = []
    for i, c in enumerate(inputs):
        v = finite_or_null(F.col(c).cast("double"))
        aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"), F.count_if(v.isNull()).alias(f"m{i}")]
    row = train.agg(*aggs).first()
    whole = [i for i in range(len(inputs)) if row[f"lo{i}"] is not None and not row[f"m{i}"]]
    middle = train.agg(*[F.percentile_approx(finite_or_null(F.col(inputs[i]).cast("double")), 0.5, 10_000).alias(f"md{i}")
                         for i in whole]).first() if whole else None
    exprs, names = [], []
    for i, c in enumerate(inputs):
        clean = (f"CASE WHEN isnan(CAST(`{c}` AS DOUBLE)) OR abs(CAST(`{c}` AS DOUBLE)) = double('inf') "
                 f"THEN NULL ELSE CAST(`{c}` AS DOUBLE) END")
        lo, hi, gaps = row[f"lo{i}"], row[f"hi{i}"], row[f"m{i}"]
        if lo is None:
            encoded = ["0.0D"]
        elif gaps:
            outside = float(lo) - 1.0 - abs(float(lo)), float(hi) + 1.0 + abs(float(hi))
            encoded = [f"coalesce({clean}, {value!r}D)" for value in outside]
        else:
            encoded = [f"coalesce({clean}, {float(middle[f'md{i}'])!r}D)"]
        for expr in encoded:
            names.append(f"__x{len(names)}_{i}")
            exprs.append(f"{expr} AS `{names[-1]}`")
    statement = "SELECT *, " + ", ".join(exprs) + " FROM __THIS__"
    return SQLTransformer(statement=statement), names


def validation_flag(settings: BoostedSettings) -> F.Column:
    """Seeded 10 % inner holdout by key hash."""
    u = F.abs(F.xxhash64(F.lit(settings.seed + 1), F.col(KEY)) % 1000)
    return u < int(settings.validation_share * 1000)


def encoded_inputs(model: PipelineModel) -> list[int]:
    """Position of the input that each feature of a fitted model encodes."""
    return [int(name.rpartition("_")[2]) for name in model.stages[1].getInputCols()]


@dataclass
class BoostingTable:
    """Training rows encoded and cached once, for any number of fits.

    Large tables are binned: ``limits`` has the upper limits of each input's bins then.
    """

    encoder: SQLTransformer
    assembler: VectorAssembler
    rows: DataFrame | RDD
    n_rows: int
    limits: list[np.ndarray] | None = None


def boosting_partitions(n_rows: int, cores: int, fits: int = 1) -> int:
    """Partitions of a training table for ``fits`` fits that run side by side.

    Starting tasks costs more than their work below ``ROWS_PER_PARTITION`` rows; a single
    partition also adds up in the same order each time. Each partition sends off its
    sums at every level of every tree, so there are no more than the cores can work
    on at once, unless they would grow too large to cache.
    """
    by_rows = -(-n_rows // ROWS_PER_PARTITION)
    return max(1, min(by_rows, cores // fits), -(-n_rows // MAX_ROWS_PER_PARTITION))


def boosting_table(train: DataFrame, inputs: list[str], settings: BoostedSettings = BoostedSettings(),
                   n_train: int | None = None, fits: int = 1) -> BoostingTable:
    encoder, names = missing_aware_encoder(train, inputs)
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    n_train = train.count() if n_train is None else n_train
    data = (train.withColumn("__y", F.col(LABEL).cast("double"))
            .withColumn("__w", F.when(F.col(LABEL) == 1, F.lit(settings.positive_weight)).otherwise(F.lit(1.0))))
    partitions = boosting_partitions(n_train, train.sparkSession.sparkContext.defaultParallelism, fits)
    if n_train > ROWS_PER_PARTITION:
        values = [finite_or_null(F.col(c).cast("double")) for c in inputs]
        limits = bin_thresholds(data, values, settings.max_bins)
        held_out = validation_flag(settings) if n_train > settings.early_stop_above else F.lit(False)
        rows = binned_rows(data, values, limits, F.col("__y"), F.col("__w"), held_out, partitions)
        return BoostingTable(encoder, assembler, rows, n_train, limits)
    data = data.repartition(partitions, KEY)
    rows = assembler.transform(encoder.transform(data)).select(KEY, "features", "__y", "__w")
    return BoostingTable(encoder, assembler, rows.persist(), n_train)


def fit_boosted(table: BoostingTable, settings: BoostedSettings = BoostedSettings()) -> PipelineModel:
    """Fit boosted trees to a prepared table; the model takes rows of the inputs."""
    gbt = GBTClassifier(featuresCol="features", labelCol="__y", weightCol="__w",
                        maxDepth=settings.max_depth, maxIter=settings.max_iter, stepSize=settings.step_size,
                        minInstancesPerNode=settings.min_instances_per_node, maxBins=settings.max_bins,
                        seed=settings.seed, featureSubsetStrategy="all", subsamplingRate=1.0,
                        cacheNodeIds=False, checkpointInterval=10)
    if table.limits is not None:
        def keep(losses: list[float]) -> tuple[int, bool]:
            rounds = rounds_to_keep(losses, settings.patience)
            return rounds, len(losses) >= rounds + settings.patience

        trees = fit_trees(table.rows, table.limits, settings.max_iter, settings.step_size, settings.max_depth,
                          settings.min_instances_per_node, keep)
        fitted = boosted_model(gbt, trees, table)
    elif table.n_rows <= settings.early_stop_above:
        fitted = gbt.fit(table.rows)
    else:
        held_out = validation_flag(settings)
        fitted = gbt.fit(table.rows.where(~held_out))
        rounds = rounds_to_keep(fitted.evaluateEachIteration(table.rows.where(held_out)), settings.patience)
        fitted = first_rounds(fitted, rounds)
    return PipelineModel([table.encoder, table.assembler, fitted])


def boosted_model(settings: GBTClassifier, trees: list[Tree], table: BoostingTable) -> GBTClassificationModel:
    """The MLlib model of trees that were fitted to binned inputs.

    Of an input's two features, the first has missing values below all others and the
    second above. Nodes have no impurity: only MLlib's own fits use it.
    """
    spark = SparkSession.active()
    gateway, ml_classes = spark.sparkContext._gateway, spark._jvm.org.apache.spark.ml
    variance = spark._jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator
    features: dict[int, list[int]] = {}
    for position, name in enumerate(table.assembler.getInputCols()):
        features.setdefault(int(name.rpartition("_")[2]), []).append(position)
    n_features, unknown = len(table.assembler.getInputCols()), float("nan")

    def root(tree: Tree):
        splits, values = {s.node: s for s in tree.splits}, tree.values().tolist()

        def node(at: int):
            count, weight, residuals = tree.sums[at].tolist()
            sums = gateway.new_array(gateway.jvm.double, 3)
            sums[0], sums[1], sums[2] = weight, residuals, unknown
            stats = variance(sums, int(count))
            if at not in splits:
                return ml_classes.tree.LeafNode(values[at], unknown, stats)
            s = splits[at]
            test = ml_classes.tree.ContinuousSplit(features[s.column][0 if s.missing is not None else -1],
                                                   float(table.limits[s.column][s.bin]))
            return ml_classes.tree.InternalNode(values[at], unknown, s.gain, node(s.left), node(s.right), test, stats)

        return node(0)

    tree_class = ml_classes.regression.DecisionTreeRegressionModel
    fitted = gateway.new_array(tree_class, len(trees))
    weights = gateway.new_array(gateway.jvm.double, len(trees))
    for i, tree in enumerate(trees):
        fitted[i] = tree_class(f"{settings.uid}_{i}", root(tree), n_features)
        weights[i] = settings.getStepSize() if i else 1.0
    model = GBTClassificationModel(ml_classes.classification.GBTClassificationModel(
        settings.uid, fitted, weights, n_features, 2))
    return settings._copyValues(model, {settings.maxIter: len(trees)})


def train_boosted(train: DataFrame, inputs: list[str], settings: BoostedSettings = BoostedSettings(),
                  n_train: int | None = None, fits: int = 1) -> PipelineModel:
    """Fit encoder, assembler and MLlib GBT as one saveable ``PipelineModel``."""
    table = boosting_table(train, inputs, settings, n_train, fits)
    try:
        return fit_boosted(table, settings)
    finally:
        table.rows.unpersist()


def first_rounds(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The model as it was after its first ``rounds`` trees: what a fit of that many rounds gives."""
    if rounds >= len(model.trees):
        return model
    fitted, jvm = model._java_obj, SparkSession.active()._jvm
    cut = GBTClassificationModel(jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        model.uid, fitted.trees()[:rounds], fitted.treeWeights()[:rounds], model.numFeatures, model.numClasses))
    return model._copyValues(cut, {model.maxIter: rounds})


def rounds_to_keep(losses: list[float], patience: int) -> int:
    """Rounds up to the best loss before ``patience`` rounds in a row bring no better one."""
    best = 0
    for i, loss in enumerate(losses):
        if loss < losses[best]:
            best = i
        elif i - best >= patience:
            break
    return best + 1


def boosted_scores(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """Positive-class probability and class (probability >= 0.5)."""
    p = vector_to_array("probability")[1]
    return (model.transform(df).select(*keep, p.alias("probability_default"))
            .withColumn("prediction", apply_threshold(F.col("probability_default"), 0.5, inclusive=True)))


def fit_or_load_boosted(train: DataFrame, inputs: list[str], store: str,
                        settings: BoostedSettings = BoostedSettings(), refit: bool = False,
                        table: BoostingTable | None = None, fits: int = 1) -> PipelineModel:
    """Reload a boosted model fitted on the same rows and settings, or fit and store it.

    With ``refit`` the model is always fitted. ``table`` is the prepared table of
    the same rows, if there is one already; ``fits`` says how many fits run side by side.
    """
    rows = train.select(*unique_columns(KEY, LABEL, *inputs))
    tag = fingerprint(rows, {"inputs": inputs, **settings.as_dict()})
    path = f"{store.rstrip('/')}/boosted-{tag}"
    if not refit and completion_key(train.sparkSession, path) == tag:
        return PipelineModel.load(f"{path}/model")
    model = fit_boosted(table, settings) if table else train_boosted(rows, inputs, settings, fits=fits)
    model.write().overwrite().save(f"{path}/model")
    mark_complete(train.sparkSession, path, tag)
    return model


def mark_complete(spark, path: str, key: str) -> None:
    """Write the key of a saved model; done last, it says that everything before it is there."""
    spark.createDataFrame([(key,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/complete")


def completion_key(spark, path: str) -> str | None:
    """The key that a completely saved model was marked with, or None."""
    try:
        row = spark.read.text(f"{path}/complete").first()
        return row[0] if row else None
    except AnalysisException as err:
        if is_missing_path(err):
            return None
        raise


def save_manifest(spark, inputs: list[str], types: dict[str, str], path: str) -> DataFrame:
    """Ordered input columns of a published model, saved as JSON beside it."""
    manifest = spark.createDataFrame([(i, c, types[c]) for i, c in enumerate(inputs)],
                                     "position int, column string, type string")
    manifest.coalesce(1).write.mode("overwrite").json(path)
    return manifest
