"""Stateless streaming validation and scoring of scoring requests.

Requests arrive as Parquet files in a landing folder. Each micro-batch is
decoded (and scored) row by row with no state, so arrival order and
lateness change nothing and nothing is deduplicated. Outputs go to
append-only Parquet file sinks whose commit log, together with the
checkpoint, gives exactly-once output across stops and restarts.

A stream reads each path once, so it misses a file that is replaced under the
same name. Every output row therefore names the version of the file that it comes
from. ``current_rows`` adds the versions that the stream missed and leaves out those
that are gone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans import scoring
from ..sources.catalog import is_missing_path

# A file's path, size and time of change: together, its version.
SOURCE = "source_file"


@dataclass(frozen=True)
class StreamPaths:
    """Sink and checkpoint folders of one streaming job."""

    root: str

    def sink(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{name}"


def request_stream(spark: SparkSession, landing: str, schema, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of request files from a landing folder."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_source(reader.parquet(landing))


def with_source(requests: DataFrame) -> DataFrame:
    """The requests, each with the version of its file."""
    version = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    return requests.select("*", version.alias(SOURCE))


def current_rows(table: DataFrame, paths: StreamPaths, outputs: dict[str, Callable[[DataFrame], DataFrame]]) -> dict[str, DataFrame]:
    """Each sink's rows for the files that ``table`` consists of now.

    ``outputs`` names the sinks and how each one's rows are made of requests; the
    first has a row for every request. Files that it doesn't hold in their present
    version are read in batch, into a folder named after these versions, so a
    repeated attempt replaces what an interrupted one has left.
    """
    spark, requests = table.sparkSession, with_source(table)
    files = requests.select(SOURCE).distinct()

    def held(name: str) -> DataFrame:
        rows = spark.read.parquet(paths.sink(name))
        try:
            return rows.unionByName(spark.read.parquet(f"{paths.sink(name)}-replaced/*"))
        except AnalysisException as err:
            if is_missing_path(err):
                return rows
            raise

    missed = [r[0] for r in files.join(held(next(iter(outputs))).select(SOURCE).distinct(), SOURCE, "left_anti").collect()]
    if missed:
        folder = hashlib.sha1(repr(sorted(map(tuple, missed))).encode()).hexdigest()[:16]
        # Only these files are opened: Spark prunes by their paths.
        again = with_source(table.where(F.col("_metadata.file_path").isin([m["file_path"] for m in missed])))
        for name in reversed(outputs):
            outputs[name](again).write.mode("overwrite").parquet(f"{paths.sink(name)}-replaced/{folder}")
    return {name: held(name).join(files, SOURCE, "left_semi").drop(SOURCE) for name in outputs}


def _start(df: DataFrame, paths: StreamPaths, name: str, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", paths.checkpoint(name)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(paths.sink(name))


def validation_outputs(inputs: list[str]) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Every request goes to ``validated``; those with an error also go to ``quarantine``."""
    validated = lambda requests: scoring.validation_rows(requests, inputs, (SOURCE,))
    return {"validated": validated, "quarantine": lambda requests: validated(requests).where(F.col("error").isNotNull())}


def scoring_outputs(model: PipelineModel, model_inputs: list[str],
                    request_inputs: list[str]) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Every request goes to ``scores``, scored with an already loaded model."""
    return {"scores": lambda requests: scoring.score_requests(requests, model, model_inputs, request_inputs, (SOURCE,))}


def monitoring_outputs(model: PipelineModel, model_inputs: list[str],
                       request_inputs: list[str]) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Every delivery goes to ``deliveries``, scored, with a digest that is the same for all deliveries of a request."""
    digest = F.sha2(F.to_json(F.struct("request_id", "payload")), 256).alias("request")

    def deliveries(requests: DataFrame) -> DataFrame:
        scored = scoring.score_requests(requests, model, model_inputs, request_inputs, ("payload", SOURCE))
        return scored.select(digest, "received_at", "error", "prediction", "probability_default", SOURCE)

    return {"deliveries": deliveries}


def hourly_report(deliveries: DataFrame) -> DataFrame:
    """Traffic, retries, failures and the level of the scores in each UTC hour with deliveries.

    A request belongs to the hour in which it first arrived and counts once; only
    ``deliveries`` counts it again. A delivery that turns out to be earlier moves
    its request to that hour.
    """
    hour = lambda received: F.timestamp_seconds(F.floor(F.unix_seconds(received) / 3600) * 3600).alias("hour")
    received = deliveries.groupBy(hour(F.col("received_at"))).agg(F.count(F.lit(1)).alias("deliveries"))
    # Deliveries of a request have the same result, so any of them will do.
    requests = deliveries.groupBy("request").agg(
        F.min("received_at").alias("received_at"), F.max("error").alias("error"), F.max("prediction").alias("prediction"),
        F.max("probability_default").alias("probability"))
    first = requests.groupBy(hour(F.col("received_at"))).agg(
        F.count(F.lit(1)).alias("requests"), F.count("error").alias("failed"), F.count_if(F.col("prediction") == 1).alias("flagged"),
        F.mean("probability").alias("mean_probability"))
    return received.join(first, "hour", "left").fillna(0, ["requests", "failed", "flagged"])


def start(requests: DataFrame, outputs: dict[str, Callable[[DataFrame], DataFrame]], paths: StreamPaths,
          available_now: bool = True) -> list[StreamingQuery]:
    """One streaming query for each output, into the sink of its name."""
    return [_start(rows(requests), paths, name, available_now) for name, rows in outputs.items()]


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
