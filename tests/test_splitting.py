import pytest
from pyspark.sql import functions as F

from riskspark.operators import ranking
from riskspark.operators.splitting import split_sizes, stratified_split, union_splits


def test_split_sizes_reproduce_saved_sizes():
    sizes = split_sizes({0: 307_511 - 24_825, 1: 24_825})
    assert [sum(v[i] for v in sizes.values()) for i in range(3)] == [215_257, 46_127, 46_127]
    assert sizes[1] == (17_377, 3_724, 3_724)


def _labels(spark, n=2000):
    return spark.createDataFrame([(i, 1 if i % 13 == 0 else 0) for i in range(n)], "SK_ID_CURR long, TARGET int")


def test_split_exact_disjoint_and_partition_free(spark, monkeypatch):
    df = _labels(spark)
    a = {r[0]: r[1] for r in stratified_split(df.repartition(1)).select("SK_ID_CURR", "split").collect()}
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 37)
    b = {r[0]: r[1] for r in stratified_split(df.repartition(7)).select("SK_ID_CURR", "split").collect()}
    assert a == b and len(a) == 2000
    sizes = split_sizes({0: 2000 - 154, 1: 154})
    for k, name in enumerate(["train", "valid", "test"]):
        for label in (0, 1):
            got = sum(1 for i, s in a.items() if s == name and (1 if i % 13 == 0 else 0) == label)
            assert got == sizes[label][k]


def test_split_depends_on_seed(spark):
    df = _labels(spark, 500)
    a = stratified_split(df, seed=42).where(F.col("split") == "test").select("SK_ID_CURR").collect()
    b = stratified_split(df, seed=7).where(F.col("split") == "test").select("SK_ID_CURR").collect()
    assert len(a) == len(b) and set(a) != set(b)


@pytest.mark.parametrize("n", [1, 2, 3, 10])
def test_tiny_splits(spark, n):
    df = spark.createDataFrame([(i, i % 2) for i in range(n)], "SK_ID_CURR long, TARGET int")
    out = stratified_split(df).collect()
    assert len(out) == n


def test_union_of_splits_goes_by_name_and_keeps_repeats(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k long, v string")
    b = spark.createDataFrame([("x", 1), ("y", 2)], "v string, k long")
    assert sorted(tuple(r) for r in union_splits(a, b).collect()) == [(1, "x"), (1, "x"), (1, "x"), (2, "y")]
