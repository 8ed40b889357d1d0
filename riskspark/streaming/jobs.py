"""Streaming jobs over a dataset's scoring requests, run to completion.

The request table is read as a stream (``availableNow``): each run picks
up only files it has not committed before, so rerunning after a stop
neither loses nor repeats rows. The result is the sink read back, for the
files that the table consists of now: a replaced file's new rows take the
place of its old ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..plans import modeling as ml
from ..plans import scoring, training
from ..session import work_root
from ..sources.catalog import Catalog
from .requests import (StreamPaths, await_all, current_rows, hourly_report, monitoring_outputs, request_stream,
                       scoring_outputs, start, validation_outputs)


def _requests(spark: SparkSession, data_root: str) -> DataFrame:
    """The request table as a stream, whether it is a folder of part files or a single file."""
    table = Catalog(spark, data_root).scan("score_requests")
    first = table.select("_metadata.file_name").first()
    if first and first[0] == "score_requests.parquet":
        # Spark streams folders only: take the one file from the folder around it.
        return request_stream(spark, data_root, table.schema, file_glob="score_requests.parquet")
    return request_stream(spark, f"{data_root}/score_requests.parquet", table.schema)


def request_validation_stream(spark: SparkSession, data_root: str) -> DataFrame:
    """Validate requests as they arrive; malformed ones also land in a quarantine sink."""
    catalog = Catalog(spark, data_root)
    outputs = validation_outputs(scoring.request_model_inputs(catalog.scan("application")))
    paths = StreamPaths(f"{work_root(spark, data_root)}/streams/request_validation")
    await_all(start(_requests(spark, data_root), outputs, paths))
    return current_rows(catalog.scan("score_requests"), paths, outputs)["validated"]


def _scored_stream(spark: SparkSession, data_root: str, name: str, outputs_of: Callable) -> DataFrame:
    """The first sink's rows of a stream that scores requests with the published model, loaded once per run."""
    model, inputs = training.load_published(spark, data_root)
    catalog = Catalog(spark, data_root)
    outputs = outputs_of(model, inputs, scoring.request_model_inputs(catalog.scan("application")))
    # Each published model has its own sink, so that a new one scores all requests again.
    key = ml.completion_key(spark, training.published_model_path(spark, data_root))
    paths = StreamPaths(f"{work_root(spark, data_root)}/streams/{name}-{key}")
    await_all(start(_requests(spark, data_root), outputs, paths))
    return current_rows(catalog.scan("score_requests"), paths, outputs)[next(iter(outputs))]


def request_scoring_stream(spark: SparkSession, data_root: str) -> DataFrame:
    """Score requests as they arrive with the published model."""
    return _scored_stream(spark, data_root, "request_scoring", scoring_outputs)


def request_monitoring_stream(spark: SparkSession, data_root: str) -> DataFrame:
    """Traffic, retries, failures and scores of the scoring service by the hour, as requests arrive.

    Late requests correct the hours that they belong to.
    """
    return hourly_report(_scored_stream(spark, data_root, "request_monitoring", monitoring_outputs))
