"""Watching the deployed model: its inputs, the groups it scores, and both of its scoring routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.evaluation import group_performance
from ..operators.weight_of_evidence import default_profile
from ..session import work_root
from ..sources.catalog import Catalog, read_stage, write_json_report, write_stage
from . import jobs, scoring, training
from . import modeling as ml
from .modeling import KEY, LABEL

DAYS_PER_DECADE = 3652.5


def input_default_profile(spark: SparkSession, data_root: str) -> DataFrame:
    """Default rate over the values of every column of the model table, and what each tells about default."""
    model, labels = jobs.raw_to_model_table(spark, data_root)
    known = labels.where(F.col(LABEL).isin(0, 1)).select(KEY, F.col(LABEL).alias("__label"))
    root = f"{work_root(spark, data_root)}/stages"
    write_stage(default_profile(model.join(known, KEY), "__label", model.columns), root, "input_default_profile")
    return read_stage(spark, root, "input_default_profile")


def segment_performance_report(spark: SparkSession, data_root: str) -> DataFrame:
    """How the deployed model treats each group of test applicants, by every string column and by decade of age."""
    data = training.labelled_model_table(spark, data_root)
    model, _ = training.refitted_model(spark, data_root, data)
    application = Catalog(spark, data_root).scan("application")
    texts = [f.name for f in application.schema if isinstance(f.dataType, T.StringType)]
    age = (-F.col("DAYS_BIRTH") / DAYS_PER_DECADE).cast("long").cast("string")
    test = data.where("split = 'test'").withColumn("segments", F.array(*[
        F.struct(F.lit(name).alias("attribute"), value.alias("value"))
        for name, value in [*((c, F.col(f"`{c}`")) for c in texts), ("age_decade", age)]]))
    scored = ml.boosted_scores(model, test, ["segments", LABEL])
    by_segment = scored.select(LABEL, "probability_default", F.inline("segments"))
    root = f"{work_root(spark, data_root)}/stages"
    write_stage(group_performance(by_segment, ["attribute", "value"], LABEL, "probability_default", scoring.THRESHOLD),
                root, "segment_performance")
    return read_stage(spark, root, "segment_performance")


def request_bodies(applicants: DataFrame, inputs: list[str], keep: list[str]) -> DataFrame:
    """A scoring request's body for each applicant, as ``payload``; missing inputs are left out."""
    features = F.struct(*[F.col(f"`{c}`") for c in inputs])
    return applicants.select(*keep, F.to_json(F.struct(features.alias("features"))).alias("payload"))


def serving_parity_check(spark: SparkSession, data_root: str) -> DataFrame:
    """Each new applicant's score by the request route beside that of the batch route.

    The request bodies are written as a table that a client can send. The saved
    report ``serving_parity`` counts the applicants whose scores differ.
    """
    model, inputs = training.load_published(spark, data_root)
    root = work_root(spark, data_root)
    # Both routes start from the same values: sums taken twice could differ in the last digit.
    write_stage(scoring.applicant_inputs(spark, data_root, inputs), f"{root}/stages", "applicant_inputs")
    applicants = read_stage(spark, f"{root}/stages", "applicant_inputs")
    with_body = request_bodies(applicants, inputs, ["__key", *inputs])
    batch = ml.boosted_scores(model, with_body, ["__key", "payload"])
    write_stage(batch.select(F.col("__key").alias("request_id"), F.lit(None).cast("timestamp").alias("received_at"), "payload",
                             F.col("probability_default").alias("probability_batch")),
                f"{root}/stages", "applicant_requests")
    requests = read_stage(spark, f"{root}/stages", "applicant_requests")
    known = scoring.request_model_inputs(Catalog(spark, data_root).scan("application"))
    scored = scoring.score_requests(requests, model, inputs, known, ("payload", "probability_batch"))
    write_stage(scored.select(F.col("request_id").alias(KEY), "payload", F.col("probability_default").alias("probability_request"),
                              "probability_batch"), f"{root}/stages", "serving_parity")
    result = read_stage(spark, f"{root}/stages", "serving_parity")
    differs = ~F.col("probability_request").eqNullSafe(F.col("probability_batch"))
    write_json_report(result.agg(F.count(F.lit(1)).alias("n_applicants"), F.count_if(differs).alias("n_different")), root, "serving_parity")
    return result
