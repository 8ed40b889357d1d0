"""Drift: do scoring requests still look like the applicants that the model learned from?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import finite_or_null
from ..operators.ranking import ROWS_PER_BUCKET, with_totals_before
from ..session import work_root
from ..sources.catalog import Catalog, read_stage, write_stage
from . import jobs, scoring
from .modeling import LABEL


def compare_distributions(new: DataFrame, old: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: rows and missing share of both tables, and the largest distance of their distributions.

    ``feature``, ``n_new``, ``n_old``, ``missing_ratio_new``, ``missing_ratio_old``
    and ``distance``, the largest difference between the shares of values up to any
    number. Both tables hold ``columns`` as doubles with NULL for missing. Shares
    of an empty table are NULL, and so is the distance if a side has no value.
    """
    spark = new.sparkSession
    sizes = [df.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(columns)]).first()
             for df in (new, old)]
    values = [df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("column"), F.col(f"`{c}`").alias("value")) for i, c in enumerate(columns)])),
                        F.lit(int(df is new)).alias("new"), F.lit(int(df is old)).alias("old")) for df in (new, old)]
    counts = (values[0].union(values[1]).where("value is not null").groupBy("column", "value")
              .agg(F.sum("new").alias("new"), F.sum("old").alias("old")))
    # Each value becomes one row, so their number is at most that of all values.
    upper = sum(size[f"c{i}"] for size in sizes for i in range(len(columns)))
    totals = spark.createDataFrame(
        [(i, c, *(s["rows"] for s in sizes), *(s[f"c{i}"] for s in sizes)) for i, c in enumerate(columns)],
        "column int, feature string, n_new bigint, n_old bigint, filled_new bigint, filled_old bigint")
    up_to = with_totals_before(counts, ["column"], "value", ["new", "old"], upper, ROWS_PER_BUCKET)
    share = lambda side: F.try_divide(F.col(f"{side}_before") + F.col(side), F.col(f"filled_{side}"))
    distances = up_to.join(F.broadcast(totals), "column").groupBy("column").agg(
        F.max(F.abs(share("new") - share("old"))).alias("distance"))
    missing = lambda side: F.try_divide(F.col(f"n_{side}") - F.col(f"filled_{side}"), F.col(f"n_{side}")).alias(f"missing_ratio_{side}")
    return totals.join(distances, "column", "left").select("feature", "n_new", "n_old", missing("new"), missing("old"), "distance")


def request_drift_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Feature values of valid scoring requests against those of labelled applicants.

    Deliveries of the same request count once.
    """
    catalog = Catalog(spark, data_root)
    inputs = scoring.request_model_inputs(catalog.scan("application"))
    requests = catalog.scan("score_requests").select("request_id", "payload").distinct()
    decoded = scoring.decode_requests(requests, inputs).where("error is null")
    sent = decoded.select(*scoring.request_input_columns(decoded, inputs))
    model, labels = jobs.raw_to_model_table(spark, data_root)
    known = model.join(labels.where(F.col(LABEL).isin(0, 1)), "SK_ID_CURR", "left_semi")
    known = known.select(*[finite_or_null(F.col(c).cast("double")).alias(c) for c in inputs])
    sent, known = sent.persist(), known.persist()
    try:
        report = compare_distributions(sent, known, inputs).withColumnsRenamed({
            "n_new": "n_requests", "n_old": "n_applicants", "missing_ratio_new": "missing_ratio_requests",
            "missing_ratio_old": "missing_ratio_applicants"})
        root = f"{work_root(spark, data_root)}/stages"
        write_stage(report, root, "request_drift")
        return read_stage(spark, root, "request_drift")
    finally:
        sent.unpersist()
        known.unpersist()
