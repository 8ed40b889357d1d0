import random
import re
from collections import Counter

from riskspark.llm import phrases


def brute_force(rows, max_words, min_count):
    """Every phrase counted one by one, and its score at every cut."""
    counts, sizes = Counter(), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1))
    found = set()
    frequent = {p: a for p, a in counts.items() if a >= min_count and len(p) > 2}
    for (lang, *words), a in frequent.items():
        inside = lambda longer: any(longer[i:i + len(words)] == words for i in range(len(longer) - len(words) + 1))
        if any(o == lang and len(longer) > len(words) and b >= a and inside(longer) for (o, *longer), b in frequent.items()):
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, (left, right) = min((1000 * a * sizes[lang] // (l * r), k, (l, r)) for k, (l, r) in enumerate(cuts))
        found.add((lang, " ".join(words), a, left, right, sizes[lang], score))
    return found


def test_scores_equal_brute_force(spark):
    # Made-up words, two of them spelled like a language; passages repeat across texts, within one text and over chunk borders.
    draw = random.Random(3)
    words = ["en", "de", "New", "york", "É", "über", "x\x00y", "w" * 70, "w" * 69 + "v", "12345678", "123456789"]
    passage = " ".join(draw.choices(words, k=90))
    rows = []
    for i in range(120):
        text = "".join(draw.choice(words) + draw.choice([" ", "  ", "\t", ". ", ",", "\n", "\r", " "]) for _ in range(draw.randrange(60)))
        rows.append((text + passage * (i % 3), ["en", "de", None][i % 3]))
    rows += [(None, "en"), ("", None), (" .\n", "de"), ("only", "fr"), *rows[:5]]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, phrase string, count int")
    found = phrases.collocations(docs.repartition(5), max_words=4, min_count=9)
    result = [tuple(r) for r in found.collect()]
    expected = brute_force(rows, 4, 9)
    assert len(expected) > 50 and len(result) == len(expected) and set(result) == expected


def test_scores_are_exact_beyond_64_bits(spark):
    """Counts whose products need more than 64 bits."""
    n, a, left, right = 4_000_000_000_007, 3_999_999_999, 4_000_000_001, 4_000_000_003
    counts = spark.createDataFrame([("en", "p q", 2, a), ("en", "p", 1, left), ("en", "q", 1, right)],
                                   "lang string, phrase string, words int, count long")
    sizes = spark.createDataFrame([("en", n)], "lang string, total long")
    assert phrases.weakest_cuts(counts, counts, sizes).first().score == 1000 * a * n // (left * right)


def test_no_documents_no_phrases(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(docs).count() == 0
