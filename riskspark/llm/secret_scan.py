"""Credentials in texts, told from copied examples by who holds them.

Patterns find passwords that are assigned, access keys and hexadecimal keys. A
fourth kind, the bare token, is any other long mix of letters and digits, which
alone proves little: it may be a key, but also an example from a manual, a
checksum or a part number. So every value is looked up across the corpus. One
that several owners hold was copied from a public place; one that a single owner
holds in few repositories looks live. Only hashes of the values travel.
"""

from __future__ import annotations

import re
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from riskspark.llm.arrow_text import text_array
from riskspark.llm.storage import stored

# In the order in which spans that start together are listed. Group 1, where there is one, is the value.
PATTERNS = {
    "assign": re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.I | re.A),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
    "token": re.compile(r"[A-Za-z0-9_-]+"),
}
SHORTEST = {"assign": 12, "access": 18, "hex": 16, "token": 20}
KINDS = list(PATTERNS)
# A bare token has so many different characters, and so many digits and so many letters.
TOKEN_VARIETY, TOKEN_DIGITS, TOKEN_LETTERS = 10, 4, 4
# What every text with a find holds; it costs a fraction of the patterns themselves.
_HINT = r"(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{16}|[A-Za-z0-9_-]{20}"
# Runs that are long enough; a greedy run is never followed by one of its own characters.
_LONG = {"hex": re.compile(r"[0-9a-f]{16,}"), "token": re.compile(r"[A-Za-z0-9_-]{20,}")}

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("kind", T.StringType()),
                                  T.StructField("end", T.LongType()), T.StructField("value", T.StringType())]))


def _is_token(value: str) -> bool:
    digits = sum(c.isdigit() for c in value)
    return len(set(value)) >= TOKEN_VARIETY and digits >= TOKEN_DIGITS and sum(c.isalpha() for c in value) >= TOKEN_LETTERS


def find_spans(text: str) -> list[tuple[int, str, int, str]]:
    """``(start, kind, end, value)`` of all finds in code points, in order of start and kind.

    Matches of a kind don't overlap. Bare tokens that overlap another find are left out.
    """
    found = []
    for kind, pattern in PATTERNS.items():
        others = list(found)
        for match in _LONG.get(kind, pattern).finditer(text):
            value = match[pattern.groups]
            if len(value) < SHORTEST[kind]:
                continue
            if kind == "token" and (not _is_token(value) or any(s < match.end() and match.start() < e for s, _, e, _ in others)):
                continue
            found.append((match.start(), kind, match.end(), value))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[1])))


@F.arrow_udf(SPANS)
def _spans(texts: pa.Array) -> pa.Array:
    """The finds in each text, their values as hashes."""
    texts = text_array(texts)
    hinted = pc.match_substring_regex(texts, _HINT).to_pylist()
    found = [[(s, k, e, sha256(v.encode()).hexdigest()) for s, k, e, v in find_spans(texts[i].as_py())] if hint else []
             for i, hint in enumerate(hinted)]
    return pa.array(found, to_arrow_type(SPANS))


def ownership(finds: DataFrame) -> DataFrame:
    """How many ``owners`` hold each ``value``, in how many ``repositories``.

    Rows of ``finds`` are reduced before each shuffle, so a value that a third of
    all texts hold reaches a task as one row for each owner and repository.
    """
    held = finds.select("value", "owner", "repository").distinct()
    by_owner = held.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    return by_owner.groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))


def scan_secrets(docs: DataFrame, text_col: str = "text", owner_col: str = "source", repository_col: str = "doc_id",
                 max_owners: int = 1, max_repositories: int = 5, output_col: str = "secrets") -> DataFrame:
    """The credentials in each text: all columns of ``docs`` but the text, and an array of finds.

    ``output_col`` lists, in order of start, ``start`` and ``end`` (code points,
    end exclusive), ``kind``, ``value`` (SHA-256), ``owners``, ``repositories`` and
    ``live``. A value is live if at most ``max_owners`` owners hold it in at most
    ``max_repositories`` repositories. Bare tokens are listed only if they are
    live; finds of the other kinds always. Null and empty texts have none; rows
    without owner or repository count as one owner or repository. Repeated rows
    count once but are all returned. A column named like the output is replaced.
    """
    names = [c for c in docs.columns if c not in (text_col, output_col)]
    row, spans = "_".join(["row", *names]), "_".join(["spans", *names])
    # Written once, so that rows keep their numbers; the texts stay behind.
    scanned = stored(docs.select(*[F.col(f"`{c}`") for c in names], F.monotonically_increasing_id().alias(row),
                                 _spans(F.col(f"`{text_col}`").cast("string")).alias(spans)), "scanned-texts")
    finds = scanned.select(F.col(f"`{row}`").alias("row"), F.col(f"`{owner_col}`").cast("string").alias("owner"),
                           F.col(f"`{repository_col}`").cast("string").alias("repository"), F.inline(f"`{spans}`"))
    judged = finds.join(ownership(finds), "value").withColumn(
        "live", (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    listed = judged.filter("kind <> 'token' or live").groupBy("row").agg(F.sort_array(F.collect_list(
        F.struct("start", order.alias("order"), "end", "kind", "value", "owners", "repositories", "live"))).alias("listed"))
    fields = ("start", "end", "kind", "value", "owners", "repositories", "live")
    secrets = listed.select(F.col("row").alias(row), F.transform("listed", lambda s: F.struct(*[s[c].alias(c) for c in fields])).alias(output_col))
    return scanned.join(secrets, row, "left").select(
        *[F.col(f"`{c}`") for c in names], F.coalesce(F.col(f"`{output_col}`"), F.array()).alias(output_col))
