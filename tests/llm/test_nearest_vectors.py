import numpy as np

from riskspark.llm import nearest_vectors as nv


def test_hilbert_neighbours_touch():
    side = np.arange(8)
    cells = np.stack(np.meshgrid(side, side, side, indexing="ij"), axis=-1).reshape(-1, 3)
    keys = nv.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_search_is_as_small_as_the_recall_allows():
    far, near = np.full(100, 9), np.full(100, 1)
    mixed = np.where(np.arange(100) < 50, 0, 9)
    assert nv.cheapest_search(np.stack([near, near]), 10, 0.95) == (1, 1)
    # Each curve holds half of the neighbours: two short searches beat a long one.
    assert nv.cheapest_search(np.stack([mixed, 9 - mixed]), 10, 0.95) == (2, 0)
    assert nv.cheapest_search(np.stack([far, far]), 10, 0.95) == (1, 9)


def test_recall_and_order_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nv, "BUCKET_ROWS", 200)
    random = np.random.default_rng(8)
    centres = random.normal(size=(12, 16))
    vectors = (centres[random.integers(12, size=1500)] + random.normal(size=(1500, 16)) * 0.3).astype(np.float32)
    vectors[600:1100] = vectors[600]  # a vector that a third of the rows share
    # Made-up rows that take no part.
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] + [1.0] * 15)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nv.nearest_vectors(df, df.vec_id % 20 == 0).toPandas().sort_values(["query_id", "rank"])
    exact, hits = vectors.astype(float), 0
    for query in range(0, 1500, 20):
        own = found[found.query_id == query]
        scores = exact @ exact[query]
        assert own["rank"].tolist() == list(range(1, 21)) and query not in own.vec_id.tolist()
        assert np.allclose(own.score, scores[own.vec_id], atol=1e-12)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores.round(10)))[:20]
        hits += len(set(best) & set(own.vec_id))
    assert found.query_id.nunique() == 75 and hits / (75 * 20) > 0.9
    assert nv.nearest_vectors(df.limit(0), df.vec_id == 0).count() == 0
    few = df.filter("vec_id < 3")
    assert nv.nearest_vectors(few, few.vec_id == 0).count() == 2


def test_equal_scores_rank_by_id(spark, monkeypatch):
    """Sixty different vectors in several buckets are equally near to the query."""
    monkeypatch.setattr(nv, "BUCKET_ROWS", 10)
    rows = [(i, [1.0, float((i * 7) % 60), 0.0]) for i in range(1, 61)] + [(100, [1.0, 0.0, 5.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = nv.nearest_vectors(df, df.vec_id == 100, recall=1.0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(i, 1.0) for i in range(1, 21)]
