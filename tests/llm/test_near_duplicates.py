import random

import numpy as np

from riskspark.llm import near_duplicates as nd
from riskspark.llm.components import connected_components, local_roots


def _texts():
    """Made-up documents: random ones, and groups of copies with a few words changed."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    texts = []
    for size in [1] * 40 + [2] * 10 + [6] * 4 + [60]:
        base = [word() for _ in range(rng.choice([30, 120, 300]))]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2])):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return texts + [None, "", "  ", "two words", "Two words!", "one two three four five", "x " * 9000]


def _classes(texts, similarity=0.8):
    sets = []
    for text in texts:
        words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} or {tuple(words)})
    linked = np.array([[len(a & b) >= similarity * len(a | b) for b in sets] for a in sets])
    return local_roots(*np.nonzero(linked), len(sets)), linked.sum(axis=1) - 1


def test_classes_and_links_equal_brute_force(spark, monkeypatch):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    roots, links = _classes(texts)
    for block in (nd.BLOCK, 16):  # The small one compares the largest groups block by block.
        monkeypatch.setattr(nd, "BLOCK", block)
        found = nd.near_duplicate_classes(docs).toPandas().sort_values("doc_id")
        assert found.class_id.tolist() == roots.tolist()
        assert found.links.tolist() == links.tolist()


def test_texts_beyond_the_neighbours_are_found(spark, monkeypatch):
    """Many made-up texts share most of a passage; with one neighbour each, trees alone leave groups apart."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    passage, texts = [word() for _ in range(200)], []
    for _ in range(60):
        own = [word() for _ in range(rng.choice([20, 30, 45]))]
        texts += [" ".join(passage + own[:-1] + [word()]) for _ in range(rng.choice([1, 2, 5]))]
    roots, links = _classes(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(nd, "NEIGHBOURS", 1)
    monkeypatch.setattr(nd, "BLOCK_BYTES", 20_000)
    for side in (nd.SIDE, 10):
        monkeypatch.setattr(nd, "SIDE", side)
        found = nd.near_duplicate_classes(docs).toPandas().sort_values("doc_id")
        assert found.class_id.tolist() == roots.tolist() and found.links.tolist() == links.tolist()


def test_prefix_reaches_the_recall():
    assert nd.least_prefix(0.8, 0.999) == 4
    assert nd.least_prefix(0.8, 0.9) > 4 > nd.least_prefix(0.5, 0.9)


def test_compared_signatures_hardly_lose_a_pair():
    random = np.random.default_rng(6)
    for similarity in (0.8, 0.6):
        agree = random.binomial(nd.COMPARED, similarity, 1_000_000) / nd.COMPARED
        assert (agree < nd.least_agreement(similarity, 0.999)).mean() < 0.0001
    assert nd.least_agreement(0.8, 0.999) > 0.5


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(5, 5), (200, 201), (201, 200)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    expected = {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}
    assert found == expected


def test_empty_table(spark):
    assert nd.near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
