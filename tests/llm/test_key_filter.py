from pyspark.sql import functions as F

from riskspark.llm import near_duplicates as nd
from riskspark.llm.key_filter import with_likely_keys, with_row_numbers


def _hashed(rows):
    return rows.select("id", F.xxhash64("id").alias("key"))


def test_all_rows_with_keys_stay_and_few_others(spark):
    rows = _hashed(spark.range(200_000)).union(_hashed(spark.range(10)))
    keys = _hashed(spark.range(0, 200_000, 100)).select("key")
    kept = [r.id for r in with_likely_keys(rows, keys, "key").select("id").collect()]
    assert set(range(0, 200_000, 100)) <= set(kept) and kept.count(0) == 2
    assert len(kept) < 2_100
    assert with_likely_keys(rows, keys.limit(0), "key").isEmpty()


def test_paths_of_lone_texts_are_not_sorted(spark, monkeypatch):
    """Of 500 made-up texts, two are alike."""
    words = [" ".join(f"w{i}x{k}" for k in range(50)) for i in range(499)]
    docs = spark.createDataFrame(list(enumerate([*words, words[7] + " more"])), "doc_id long, text string")
    written, store = {}, nd.stored
    monkeypatch.setattr(nd, "stored", lambda df, name: written.setdefault(name, store(df, name)))
    found = nd.near_duplicate_classes(docs).filter("links > 0").orderBy("doc_id").collect()
    assert [(r.doc_id, r.class_id) for r in found] == [(7, 7), (499, 7)]
    # Each partition names its first and last prefix; before, those of lone texts were among them.
    lone = written["neighbours"].filter("b is null").select(F.col("a").alias("prefix")).distinct()
    sketches = written["sketches"].filter("sketch is not null").select("node", "sketch")
    paths = nd._prefixed_paths(sketches, nd.least_prefix(0.8, 0.999))
    assert paths.join(lone, "prefix").groupBy("prefix").count().filter("count < 2").isEmpty()


def test_rows_are_kept_by_their_numbers(spark):
    rows = spark.range(0, 200_000, 1, 3).withColumn("row", F.monotonically_increasing_id())
    kept = with_row_numbers(rows, rows.filter("id % 7 = 0").select("row"), "row")
    assert sorted(r.id for r in kept.collect()) == list(range(0, 200_000, 7))
