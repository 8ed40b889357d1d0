"""Scoring: applicants in batch, and JSON scoring requests in batch.

A request body is ``{"features": {name: value, ...}}``. Decoding uses
Spark's JSON reader (bare NaN and Infinity tokens are numbers) and never
fails a job: each row gets an ``error`` value instead.

* ``bad_json``: the payload is not a JSON object;
* ``no_features``: it has no ``features`` member holding an object;
* ``bad_value``: a model input holds something other than a number, a
  numeric string or null.

Names are case-sensitive; order and unknown names do not matter; model
inputs not named are missing, and infinities become missing.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import finite_or_null, numeric_columns
from ..session import work_root
from ..sources.catalog import Catalog, read_stage, write_stage
from . import features as feat
from . import jobs
from . import modeling as ml
from . import training

STRING_MAP = T.MapType(T.StringType(), T.StringType())
FEATURES_ONLY = T.StructType([T.StructField("features", STRING_MAP)])
THRESHOLD = 0.5
STRICT = {"allowSingleQuotes": "false"}
# Decimal numbers and the names of the special ones; casts also take Java's suffixes and hexadecimals.
NUMBER = r"(?i)^\s*[+-]?(\d+\.?\d*(e[+-]?\d+)?|\.\d+(e[+-]?\d+)?|nan|inf|infinity)\s*$"


def request_model_inputs(application: DataFrame) -> list[str]:
    """Names a request may carry as model inputs: application numerics (no label) plus the 50 features."""
    return numeric_columns(application, exclude=("TARGET",)) + feat.engineered_feature_names()


def decode_requests(requests: DataFrame, inputs: list[str]) -> DataFrame:
    """Add ``features`` (map), ``error``, ``n_features`` and ``n_model_inputs``.

    Three JSON reads per row, all JVM-side: the body as a map (is it an
    object?), the body as ``struct<features: map>`` (is ``features`` an
    object, not a string that looks like one?) and the ``features`` text as
    a map of raw values.
    """
    def is_input(name: Column) -> Column:
        return name.isin(*inputs)

    # A payload is one JSON value if it is the only element of an array and of an
    # object put around it; the reader alone would ignore what follows a value.
    alone = ((F.size(F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), T.ArrayType(STRING_MAP), STRICT)) == 1)
             & (F.size(F.from_json(F.concat(F.lit('{"v":'), "payload", F.lit("}")), STRING_MAP, STRICT)) == 1))
    body = F.when(alone, F.from_json(F.col("payload"), STRING_MAP, STRICT))
    typed = F.from_json(F.col("payload"), FEATURES_ONLY, STRICT)["features"]
    decoded = requests.withColumns({"__body": body, "__typed": typed})
    values = F.from_json(F.col("__body")["features"], STRING_MAP, STRICT)
    decoded = decoded.withColumn("features", F.when(F.col("__typed").isNotNull(), values))
    bad_value = F.exists(F.map_entries("features"),
                         lambda e: is_input(e["key"]) & e["value"].isNotNull()
                         & ~e["value"].rlike(NUMBER))
    error = (F.when(F.col("__body").isNull(), F.lit("bad_json"))
             .when(F.col("features").isNull(), F.lit("no_features"))
             .when(bad_value, F.lit("bad_value")))
    has = F.col("features").isNotNull()
    return decoded.select(
        *requests.columns, "features", error.alias("error"),
        F.when(has, F.size("features")).cast("int").alias("n_features"),
        F.when(has, F.size(F.filter(F.map_keys("features"), is_input))).cast("int").alias("n_model_inputs"))


def validation_rows(requests: DataFrame, inputs: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    return decode_requests(requests, inputs).select(
        "request_id", "received_at", "error", "n_features", "n_model_inputs", *keep)


def request_input_columns(decoded: DataFrame, inputs: list[str]) -> list[Column]:
    """Model inputs from the feature map as doubles; missing, NaN and infinities are NULL."""
    return [finite_or_null(F.element_at(F.col("features"), F.lit(c)).try_cast("double")).alias(c)
            for c in inputs]


def score_requests(requests: DataFrame, model: PipelineModel, model_inputs: list[str],
                   request_inputs: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Score decoded requests; errored rows keep NULL prediction and probability."""
    decoded = decode_requests(requests, request_inputs)
    wide = decoded.select("request_id", "received_at", "error", *keep, *request_input_columns(decoded, model_inputs))
    scored = ml.boosted_scores(model, wide, ["request_id", "received_at", "error", *keep])
    ok = F.col("error").isNull()
    return scored.select(
        "request_id", "received_at",
        F.when(ok, F.col("prediction")).cast("int").alias("prediction"),
        F.when(ok, F.col("probability_default")).alias("probability_default"),
        F.lit(THRESHOLD).alias("threshold"), "error", *keep)


def align_to_manifest(df: DataFrame, inputs: list[str]) -> list[Column]:
    """Inputs by name in manifest order; absent ones are NULL; infinities become NULL."""
    return [finite_or_null(F.col(c).cast("double")).alias(c) if c in df.columns
            else F.lit(None).cast("double").alias(c) for c in inputs]


# ---------------------------------------------------------------------- jobs
def request_payload_validation(spark: SparkSession, data_root: str) -> DataFrame:
    """Classify every scoring request as valid or by error kind; quarantine the errors."""
    cat = Catalog(spark, data_root)
    inputs = request_model_inputs(cat.scan("application"))
    rows = validation_rows(cat.scan("score_requests"), inputs)
    root = f"{work_root(spark, data_root)}/stages"
    write_stage(rows, root, "request_validation")
    out = read_stage(spark, root, "request_validation")
    write_stage(out.where(F.col("error").isNotNull()), root, "request_quarantine")
    return out


def request_scoring_batch(spark: SparkSession, data_root: str) -> DataFrame:
    """Score every scoring request with the published model; errors become row values."""
    model, inputs = training.load_published(spark, data_root)
    cat = Catalog(spark, data_root)
    scored = score_requests(cat.scan("score_requests"), model, inputs,
                            request_model_inputs(cat.scan("application")))
    root = f"{work_root(spark, data_root)}/stages"
    write_stage(scored, root, "request_scores")
    return read_stage(spark, root, "request_scores")


def applicant_inputs(spark: SparkSession, data_root: str, inputs: list[str]) -> DataFrame:
    """Model inputs of applicants without a known outcome, beside their key as ``__key``."""
    base, _ = jobs.build_base(spark, data_root)
    app = Catalog(spark, data_root).checked_scan("application")
    unlabelled = app.where(F.col("TARGET").isNull()).select("SK_ID_CURR")
    # Only the unlabelled applicants' parent rows and loan histories are aggregated.
    tables = feat.restrict_to_customers(jobs.raw_tables(spark, data_root, jobs.LENDING_TABLES[1:]), unlabelled)
    rows = feat.model_table(base.join(unlabelled, "SK_ID_CURR", "left_semi"), feat.feature_families(tables))
    return rows.select(F.col("SK_ID_CURR").alias("__key"), *align_to_manifest(rows, inputs))


def applicant_scoring_batch(spark: SparkSession, data_root: str) -> DataFrame:
    """Score applicants without a known outcome with the published model."""
    model, inputs = training.load_published(spark, data_root)
    scored = ml.boosted_scores(model, applicant_inputs(spark, data_root, inputs), ["__key"]).select(
        F.col("__key").alias("SK_ID_CURR"), F.col("prediction").cast("int"), "probability_default",
        F.lit(THRESHOLD).alias("threshold"))
    root = f"{work_root(spark, data_root)}/stages"
    write_stage(scored, root, "applicant_scores")
    return read_stage(spark, root, "applicant_scores")
