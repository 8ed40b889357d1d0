import math
import random
import statistics as pystats

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskspark.operators import preprocessing as pp


def test_median_and_scaling_fixture(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    med = pp.exact_medians(df, ["x"]).first()
    assert (med["n_values"], med["median"]) == (4, 2.5)
    mean, scale = pp.scaling_stats(df, {"x": 2.5})["x"]
    assert mean == pytest.approx(3.7) and scale == pytest.approx(10.36 ** 0.5)


def test_constant_column_scale_is_one_and_all_missing_median_is_null(spark):
    df = spark.createDataFrame([(4.0, None), (4.0, None)], "a double, b double")
    med = {r["column"]: r["median"] for r in pp.exact_medians(df, ["a", "b"]).collect()}
    assert med == {"a": 4.0, "b": None}
    assert pp.scaling_stats(df, {"a": 4.0})["a"] == (4.0, 1.0)


def test_exact_medians_match_numpy_with_narrow_brackets(spark):
    rng = random.Random(11)
    rows = [(float(rng.randint(0, 40)), rng.gauss(0, 1), float("inf") if i % 50 == 0 else float(i % 7))
            for i in range(3001)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(6)
    # A tiny sketch accuracy makes the brackets miss sometimes and exercises the fallback.
    for accuracy in (50, 100_000):
        got = {r["column"]: r["median"] for r in pp.exact_medians(df, ["a", "b", "c"], accuracy).collect()}
        for i, c in enumerate("abc"):
            vals = [r[i] for r in rows if np.isfinite(r[i])]
            assert got[c] == pytest.approx(pystats.median(vals), abs=0)


def test_approx_median_rank_bound(spark):
    vals = list(range(10_001))
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    r = pp.approx_medians(df, ["x"]).first()
    assert abs(r["approx_median"] - 5000) <= 10


def test_modes_and_vocabulary_fixture(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "s string")
    m = pp.category_modes(df, ["s"]).first()
    assert (m["mode"], m["count"]) == ("a", 2)
    vocab = [(r["category"], r["position"]) for r in pp.category_vocabulary(df, {"s": "a"}).collect()]
    assert sorted(vocab, key=lambda t: t[1]) == [("a", 0), ("b", 1)]
    spec = pp.fit_design(df, [], ["s"])
    apply = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "z")], "SK_ID_CURR long, s string")
    vecs = {r["SK_ID_CURR"]: r["features"].toArray().tolist() for r in spec.vectors(apply, ["SK_ID_CURR"]).collect()}
    assert vecs == {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [1.0, 0.0], 4: [0.0, 0.0]}
    long = {(r["SK_ID_CURR"], r["slot"]) for r in spec.long_form(apply).collect()}
    assert long == {(1, 0), (2, 1), (3, 0)}


def test_modes_compare_exactly(spark):
    # Made-up category spellings that differ only in case and spacing.
    df = spark.createDataFrame([("Cash loans",), ("cash loans",), ("Cash loans ",), ("cash loans",)], "s string")
    assert pp.category_modes(df, ["s"]).first()["mode"] == "cash loans"


def test_class_weights_fixture(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "TARGET int")
    w = pp.class_weights(df, "TARGET", "balanced")
    assert w[0] == pytest.approx(2 / 3) and w[1] == pytest.approx(2.0)
    assert pp.class_weights(df, "TARGET", "fixed") == {0: 1.0, 1: 5.0}


@pytest.mark.parametrize("max_ranked,accuracy", [(5, 100), (3, 4), (40, 10_000)])
def test_brackets_narrow_down_to_the_exact_median(spark, monkeypatch, max_ranked, accuracy):
    """Coarse sketches miss the middle and are widened; many ties fill a bracket of a single value."""
    monkeypatch.setattr(pp, "MAX_RANKED", max_ranked)
    draw = random.Random(9)
    columns = {"normal": [draw.gauss(0, 1) for _ in range(400)], "ties": [float(draw.choice([1, 1, 1, 2, 3])) for _ in range(400)],
               "halves": [0.0] * 200 + [1.0] * 200, "gaps": [draw.choice([None, draw.random(), float("inf")]) for _ in range(400)],
               "empty": [None] * 400}
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns)).repartition(4)
    found = {r["column"]: r["median"] for r in pp.exact_medians(df, list(columns), accuracy).collect()}
    finite = {c: [v for v in values if v is not None and math.isfinite(v)] for c, values in columns.items()}
    assert found == {c: pystats.median(v) if v else None for c, v in finite.items()}


def test_fifty_thousand_categories_need_no_expression_each(spark):
    rows = spark.range(100_000).select((F.col("id") % 7).cast("double").alias("x"), F.concat(F.lit("c"), F.col("id") % 50_000).alias("c"),
                                       F.when(F.col("id") > 9, "same").otherwise("").alias("d"), "id")
    spec = pp.fit_design(rows, ["x"], ["c", "d"])
    vectors = spec.vectors(rows.where("id in (3, 60000)").union(spark.createDataFrame([(1.0, "new", None, 5)], "x double, c string, d string, id long")), ["id"])
    found = {r["id"]: r["features"] for r in vectors.collect()}
    slots = {name: slot for slot, name in spec.slots()}
    assert len(slots) == 50_003 and len(vectors._jdf.queryExecution().optimizedPlan().toString()) < 20_000
    for i, category in ((3, "c=c3"), (60000, "c=c10000"), (5, None)):
        ones = {slots["d=" if i == 3 else "d=same"], *([slots[category]] if category else [])}
        assert set(found[i].indices) - {0} == ones and all(found[i][s] == 1.0 for s in ones)
