import random
import re
from hashlib import sha256

from riskspark.llm import secret_scan

# All credentials here are made up for the test.
LIVE = "Zk3v9Qw7Lr2x8Tn4Bs6Y"
EXAMPLE = "Aa1Bb2Cc3Dd4Ee5Ff6Gg"
ACCESS = "AKIA" + "Q7" * 8


def digest(value):
    return sha256(value.encode()).hexdigest()


def base_spans(text):
    """The three plain patterns, one after the other."""
    rules = [("assign", r"""(?a:(?i:password|passwd|secret|token|api_?key))["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", 12),
             ("access", "(AKIA[A-Z0-9]+)", 18), ("hex", "([0-9a-f]+)", 16)]
    found = [(m.start(), i, m.end(), kind) for i, (kind, rule, least) in enumerate(rules)
             for m in re.finditer(rule, text) if len(m[1]) >= least]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_spans_equal_the_plain_patterns(spark):
    # Made-up texts of pieces that begin, end, break or almost make a credential.
    draw = random.Random(1)
    pieces = ["password", "PassWD", "api_key", "apikey", "token", "ſecret", "secret", "toKen", ":", "=", " ", "\t", "'", '"', "\n", "\U0001f642",
              "abc123", "0123456789abcdef", "DEADBEEF", "AKIA", "Q7" * 7, "x.y/z+_-=", LIVE, "é", "short", "fffff"]
    texts = ["".join(draw.choices(pieces, k=draw.randrange(1, 40))) for _ in range(600)] + [None, "", "a" * 100_000 + " token=" + "b" * 50_000]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, row int")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets if s.kind != "token"] for r in secret_scan.scan_secrets(docs).collect()}
    assert found == {i: base_spans(t or "") for i, t in enumerate(texts)}
    assert sum(map(len, found.values())) > 300


def test_owners_tell_credentials_from_examples(spark):
    rows = [(1, "a", f"é {LIVE} used"), (2, "a", f"again {LIVE}"), (3, "b", f"see {EXAMPLE}"), (4, "c", f"see {EXAMPLE}"),
            (5, "b", f"key {ACCESS}"), (6, None, f"key {ACCESS}"), (7, "d", "ordinary-words-with-hyphens"), (None, "d", None), (1, "a", f"é {LIVE} used")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = sorted(((r.doc_id, [tuple(s) for s in r.secrets]) for r in secret_scan.scan_secrets(docs).collect()), key=str)
    live = (2, 22, "token", digest(LIVE), 1, 2, True)
    access = (4, 24, "access", digest(ACCESS), 2, 2, False)
    assert found == sorted([(1, [live]), (1, [live]), (2, [(6, 26, *live[2:])]), (3, []), (4, []), (5, [access]), (6, [access]), (7, []), (None, [])], key=str)
    assert secret_scan.scan_secrets(docs.limit(0)).count() == 0
