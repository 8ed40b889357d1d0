import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskspark.operators.boosting import Boosting, bin_thresholds
from riskspark.plans import modeling as ml

INPUTS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up applicants: the label depends on a, on b being missing and on c."""
    key = F.col("id")
    draw = lambda k: F.pmod(F.xxhash64(F.lit(k), key), F.lit(1000))
    a, c = (draw(1) % 20).cast("double"), (draw(3) % 3).cast("double")
    b = F.when(draw(2) >= 300, (draw(4) % 15).cast("double"))
    chance = 50 + 25 * a + F.when(b.isNull(), 250).otherwise(4 * b) + 60 * c
    return spark.range(4000).select(key.alias("SK_ID_CURR"), (draw(5) < chance).cast("int").alias("TARGET"),
                                    a.alias("a"), b.alias("b"), c.alias("c")).persist()


def _probabilities(model, rows):
    scored = ml.boosted_scores(model, rows, ["SK_ID_CURR"]).orderBy("SK_ID_CURR")
    return np.array([r[0] for r in scored.select("probability_default").collect()])


def test_large_tables_get_the_trees_of_small_ones(rows, tmp_path, monkeypatch):
    settings = ml.BoostedSettings(max_iter=12)
    small = ml.train_boosted(rows, INPUTS, settings)
    # A low threshold takes the path of large tables.
    monkeypatch.setattr(ml, "ROWS_PER_PARTITION", 1000)
    monkeypatch.setattr(ml.GBTClassifier, "fit", lambda *a: pytest.fail("shuffles all bins of every partition"))
    large = ml.train_boosted(rows, INPUTS, settings)
    assert len(large.stages[-1].trees) == 12
    assert np.abs(_probabilities(large, rows) - _probabilities(small, rows)).max() < 1e-6
    large.write().overwrite().save(str(tmp_path / "m"))
    assert (_probabilities(PipelineModel.load(str(tmp_path / "m")), rows) == _probabilities(large, rows)).all()


def test_large_tables_stop_where_small_ones_do(rows, monkeypatch):
    settings = ml.BoostedSettings(max_iter=25, step_size=0.5, early_stop_above=1000, patience=3)
    small = ml.train_boosted(rows, INPUTS, settings)
    monkeypatch.setattr(ml, "ROWS_PER_PARTITION", 1000)
    large = ml.train_boosted(rows, INPUTS, settings)
    assert len(large.stages[-1].trees) == len(small.stages[-1].trees) < 25


def test_bins_keep_rare_values_and_follow_quantiles(spark):
    rows = spark.range(5000).select(F.when(F.col("id") == 7, 1.0).otherwise(F.col("id") % 2 * 5.0).alias("few"),
                                    F.col("id").cast("double").alias("many"), F.lit(None).cast("double").alias("none"))
    few, many, none = bin_thresholds(rows, [F.col(c) for c in rows.columns], 50)
    assert few.tolist() == [0.5, 3.0, 8.0] and len(none) == 0
    assert 45 <= len(many) <= 50 and np.diff(many[:-1]).max() < 250


def test_later_rounds_send_less_than_the_first(rows, monkeypatch):
    """Rows and weights of the root don't change, and no sum needs more than four bytes."""
    monkeypatch.setattr(ml, "ROWS_PER_PARTITION", 1000)
    table = ml.boosting_table(rows, INPUTS)
    sent = []

    class Watched:
        """The table's rows; notes the bytes that each pass collects."""

        def mapPartitions(self, run):
            found = table.rows.mapPartitions(run).collect()
            sent.append(sum(x.nbytes for sums, _ in found for x in sums))
            return table.rows.context.parallelize(found)

    fit = Boosting(Watched(), table.limits, 0.05, 1, 20)
    fit.add_tree()
    fit.add_tree()
    table.rows.unpersist()
    assert sent == [3 * sent[1], table.rows.getNumPartitions() * 4 * sum(len(x) + 1 for x in table.limits)]
