import math
import random
import re
from collections import Counter

from riskspark.llm import ranked_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, queries, best):
    """Every document scored for every query."""
    bags = [(i, Counter(terms(t))) for i, t in docs]
    count, length = sum(1 for _, bag in bags if bag), sum(sum(bag.values()) for _, bag in bags)
    holding = Counter(t for _, bag in bags for t in bag)
    found = []
    for query, text in queries:
        scores = []
        for i, bag in bags:
            m = 10 + 90 * sum(bag.values()) * count // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in set(terms(text)) if bag[t])
            if i is not None and score > 0:
                scores.append((-score, i))
        found += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(found)


def test_ranks_equal_brute_force(spark, monkeypatch):
    # Made-up words: frequent and rare ones, long documents, copies and queries without terms.
    monkeypatch.setattr(ranked_search, "BLOCK_QUESTIONS", 7)
    draw = random.Random(5)
    words = [f"{chr(97 + i % 26)}{i}" for i in range(300)] + ["É", "é", "Straße", "x" * 80, "UPPER", "upper"]
    text = lambda most: draw.choice([" ", "-", "\n"]).join(words[min(int(draw.expovariate(0.02)), len(words) - 1)] for _ in range(draw.randrange(most)))
    docs = [(i, text(40)) for i in range(300)] + [(1000 + i, text(3000)) for i in range(5)]
    docs += [(2000 - i, "copied a0 b1 É") for i in range(50)] + [(3000, None), (3001, ""), (3002, "--"), (None, docs[0][1]), docs[7]]
    queries = [(f"q{i}", text(30)) for i in range(16)] + [("same", "a0"), ("same", "É a0 A0 copied"), ("none", None), ("other", "zzz"), (None, "b1")]
    rows = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(4)
    found = ranked_search.rank_documents(rows, spark.createDataFrame(queries, "item_id string, text string"), 10)
    order = lambda row: (str(row[0]), *row[1:])
    result = sorted((tuple(r) for r in found.collect()), key=order)
    assert result == sorted(brute_force(docs, [q for q in queries if q[0]], 10) + brute_force(docs, [q for q in queries if not q[0]], 10), key=order)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "word")], "item_id int, text string")
    assert ranked_search.rank_documents(docs, queries).count() == 0
    assert ranked_search.rank_documents(docs, queries.limit(0)).count() == 0
