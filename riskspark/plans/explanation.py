"""What each input adds to an applicant's score."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.attribution import Attribution, Node
from ..session import work_root
from ..sources.catalog import read_stage, write_json_report, write_stage
from . import modeling as ml
from . import scoring, training

# The model's log-odds are twice the sum of its trees.
LOG_ODDS = 2.0


def saved_trees(spark: SparkSession, path: str) -> list[dict[int, Node]]:
    """The trees of a boosted model saved under ``path``, in order."""
    rows = spark.read.parquet(f"{path}/stages/*_GBTClassifier_*/data").select("treeID", "nodeData.*")
    trees: dict[int, dict[int, Node]] = {}
    for row in rows.toLocalIterator():
        leaf = row["leftChild"] < 0
        split = {} if leaf else dict(column=row["split"]["featureIndex"], threshold=row["split"]["leftCategoriesOrThreshold"][0],
                                     left=row["leftChild"], right=row["rightChild"])
        trees.setdefault(row["treeID"], {})[row["id"]] = Node(row["prediction"], row["rawCount"], **split)
    return [trees[i] for i in sorted(trees)]


def attribution_of(spark: SparkSession, model: PipelineModel, path: str, n_inputs: int) -> Attribution:
    """Contributions to the log-odds of a model that is saved under ``path``."""
    return Attribution(saved_trees(spark, path), list(model.stages[-1].treeWeights), ml.encoded_inputs(model), n_inputs, LOG_ODDS)


def _contributions(attribution: Attribution) -> Callable:
    @F.arrow_udf("array<double>")
    def contributions(features: pa.Array) -> pa.Array:
        if not len(features):
            return pa.array([], pa.list_(pa.float64()))
        rows = features.flatten().to_numpy().reshape(len(features), -1)
        found = attribution.contributions(rows)
        offsets = np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))
    return contributions


def explain(rows: DataFrame, model: PipelineModel, attribution: Attribution, inputs: list[str], key: str) -> DataFrame:
    """One row per row and input: ``key``, ``column``, ``contribution`` and ``base_value``.

    Contributions and base value add up to the row's log-odds. An input that is
    encoded in two features counts as one.
    """
    encoded = model.stages[1].transform(model.stages[0].transform(rows))
    added = _contributions(attribution)(vector_to_array("features"))
    pairs = F.arrays_zip(F.array(*map(F.lit, inputs)).alias("column"), added.alias("contribution"))
    return encoded.select(key, F.inline(pairs)).withColumn("base_value", F.lit(attribution.base))


def score_explanation(spark: SparkSession, data_root: str) -> DataFrame:
    """What each input adds to the log-odds of every applicant without a known outcome.

    The inputs' importance, their mean absolute contribution, is written as a report.
    """
    model, inputs = training.load_published(spark, data_root)
    attribution = attribution_of(spark, model, f"{training.published_model_path(spark, data_root)}/model", len(inputs))
    explained = explain(scoring.applicant_inputs(spark, data_root, inputs), model, attribution, inputs, "__key")
    root = work_root(spark, data_root)
    write_stage(explained.withColumnRenamed("__key", ml.KEY), f"{root}/stages", "score_explanation")
    result = read_stage(spark, f"{root}/stages", "score_explanation")
    importance = result.groupBy("column").agg(F.avg(F.abs("contribution")).alias("importance"))
    write_json_report(importance.orderBy(F.desc("importance"), "column"), root, "input_importance")
    return result
