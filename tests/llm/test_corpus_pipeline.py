import corpus_pipeline


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    # Made-up documents: repeated ids, none at all, and copies under each.
    story = "a story of {} that is told in more than five words".format
    rows = [(7, story("copies")), (7, story("copies")), (3, story("copies")), (None, story("copies")), (None, story("nobody")),
            (None, story("nobody")), (5, story("one")), (5, story("another")), (9, story("rest"))]
    rows = [(doc, text + f" {text[11:15] * 3}" * 9) for doc, text in rows]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({rows[i] for i in (2, 4, 6, 7, 8)}, key=str)


def test_texts_are_not_shuffled_to_keep_one_of_each(spark):
    docs = spark.range(40).selectExpr("id AS doc_id", "concat('a made-up text of number ', id % 30) AS text")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # As with tables too large to send to each task.
    try:
        kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.doc_id for r in kept.collect()) == list(range(30))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
