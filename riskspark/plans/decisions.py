"""From scores to decisions: calibrated probabilities and the threshold that costs least.

Both are chosen on validation rows with the boosted model fitted on train rows;
test rows only show the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.calibration import apply_isotonic, fit_isotonic
from ..operators.evaluation import cheapest_threshold
from ..session import work_root
from ..sources.catalog import read_stage, write_json_report, write_stage
from . import training
from .modeling import KEY, LABEL

# Costs of flagging an applicant who repays and of missing one who doesn't: the model's class weights.
COST_0, COST_1 = 1, 5


def probability_calibration(spark: SparkSession, data_root: str) -> DataFrame:
    """Default probabilities corrected to the default rates observed on validation rows.

    Class weights inflate the model's own probabilities. The correction is saved
    beside the fitted models, under the id of the model that it belongs to.
    """
    scored, model_id = training.champion_scores(spark, data_root)
    scored = scored.persist()
    try:
        pools = fit_isotonic(scored.where("split = 'valid'"), LABEL, "probability_default")
        root = work_root(spark, data_root)
        write_stage(pools, f"{root}/models/calibration", model_id)
        saved = read_stage(spark, f"{root}/models/calibration", model_id)
        calibrated = apply_isotonic(scored, saved, "probability_default", "probability_calibrated")
        write_stage(calibrated.select(KEY, "split", F.col(LABEL).cast("tinyint").alias(LABEL), "probability_default",
                                      "probability_calibrated"), f"{root}/stages", "calibrated_probabilities")
    finally:
        scored.unpersist()
    return read_stage(spark, f"{root}/stages", "calibrated_probabilities")


def threshold_costs(scored: DataFrame, thresholds: dict[str, float]) -> DataFrame:
    """Errors and cost of each rule's threshold on each split, one aggregate for all."""
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(float(t)).alias("threshold")) for rule, t in thresholds.items()])
    flagged = F.col("probability_default") >= F.col("threshold")
    counts = scored.select("split", LABEL, "probability_default", F.inline(rules)).groupBy("rule", "split", "threshold").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(flagged & (F.col(LABEL) == 0)).alias("false_positives"),
        F.count_if(~flagged & (F.col(LABEL) == 1)).alias("false_negatives"))
    return counts.withColumn("cost", COST_0 * F.col("false_positives") + COST_1 * F.col("false_negatives"))


def decision_threshold_selection(spark: SparkSession, data_root: str) -> DataFrame:
    """The threshold that costs least on validation rows against 0.5, on validation and test rows."""
    scored, _ = training.champion_scores(spark, data_root)
    scored = scored.persist()
    try:
        best = cheapest_threshold(scored.where("split = 'valid'"), LABEL, "probability_default", COST_0, COST_1)
        report = threshold_costs(scored, {"default": 0.5, "lowest_cost": best})
        rows = report.select("rule", "split", "threshold", "n_rows", "false_positives", "false_negatives", "cost").collect()
    finally:
        scored.unpersist()
    result = spark.createDataFrame(rows, "rule string, split string, threshold double, n_rows bigint, false_positives bigint, "
                                         "false_negatives bigint, cost bigint")
    write_json_report(result, work_root(spark, data_root), "decision_threshold")
    return result
