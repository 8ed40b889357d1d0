"""Chat turns as training text with a loss mask, and back.

A conversation becomes one text::

    <turn>user<turn:>Hello<turn/>Anyone there?</turn>
    <turn>assistant<turn:>Yes.</turn>

Neighbouring turns of one role share a block, with ``<turn/>`` between them.
Where a text itself holds ``<turn`` or ``</turn``, a backslash goes behind the
``<``; where it holds that with backslashes in it, one is added. Taking one
away gives the text back, whatever it was. Only Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, BODY, NEXT, CLOSE = "<turn>", "<turn:>", "<turn/>", "</turn>\n"
TURNS = "array<struct<role:string,text:string>>"


def escape(text: Column) -> Column:
    """The text without any of the template's marks in it."""
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*/?turn)", r"<$1")


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text",
                         learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss_spans``.

    Turns stand in the order of the turn column, null first; repeated turn
    numbers follow role and text. Null roles and texts count as empty.
    ``loss_spans`` has the start (from 0) and length, in characters, of each
    text to learn from: those of ``learn_role``. A null conversation id is a
    conversation of its own. Other columns are not read.
    """
    rows = turns.select(
        turns[conv_col].alias("conv"),
        F.struct(turns[turn_col].alias("turn"), F.coalesce(turns[role_col], F.lit("")).alias("role"),
                 F.coalesce(turns[text_col], F.lit("")).alias("text")).alias("item"))
    sorted_turns = rows.groupBy("conv").agg(F.sort_array(F.collect_list("item")).alias("items"))

    role_at = lambda i: F.get(F.col("items"), i)["role"]

    def piece(item: Column, i: Column) -> Column:
        starts = (i == 0) | (item["role"] != role_at(F.greatest(i - 1, F.lit(0))))
        ends = ~role_at(i + 1).eqNullSafe(item["role"])
        return F.struct(
            F.when(starts, F.concat(F.lit(OPEN), escape(item["role"]), F.lit(BODY))).otherwise(NEXT).alias("before"),
            escape(item["text"]).alias("text"),
            F.when(ends, F.lit(CLOSE)).otherwise("").alias("after"),
            (item["role"] == learn_role).alias("learn"))

    pieces = sorted_turns.select("conv", F.transform("items", piece).alias("pieces"))
    joined = lambda p: F.concat(p["before"], p["text"], p["after"])
    measured = pieces.select(
        "conv", F.array_join(F.transform("pieces", joined), "").alias("formatted"),
        F.transform("pieces", lambda p: F.struct(
            F.char_length(p["before"]).cast("long").alias("skip"), F.char_length(p["text"]).cast("long").alias("length"),
            F.char_length(p["after"]).cast("long").alias("rest"), p["learn"].alias("learn"))).alias("sizes"))
    # The running position is folded over sizes alone, so that no text is copied on the way.
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,length:long>>").alias("spans"))
    spans = F.aggregate("sizes", start, lambda acc, s: F.struct(
        (acc["at"] + s["skip"] + s["length"] + s["rest"]).alias("at"),
        F.when(s["learn"], F.concat(acc["spans"], F.array(F.struct(
            (acc["at"] + s["skip"]).alias("start"), s["length"].alias("length"))))).otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    return measured.select(F.col("conv").alias(conv_col), "formatted", spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted text was made of, as an array of role and text."""
    blocks = F.split(formatted, CLOSE)
    # What follows the last end mark is empty.
    blocks = F.slice(blocks, F.lit(1), F.size(blocks) - 1)

    def turns(block: Column) -> Column:
        role = F.substring_index(block, BODY, 1)
        body = F.substr(block, F.char_length(role) + len(BODY) + 1)
        role = unescape(F.substr(role, F.lit(len(OPEN) + 1)))
        return F.transform(F.split(body, NEXT), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns)).cast(TURNS)


def read_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(loss_spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"),
                                                               s["length"].cast("int"))))
