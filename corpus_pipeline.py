"""From raw documents to training sequences, one written table after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm import jobs, line_dedup, near_duplicates, packing, toxicity
from riskspark.llm.key_filter import with_row_numbers
from riskspark.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below one half."""
    labels = jobs.table(spark, sf_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.filter(~toxicity.held_out(labels.doc_id)))
    score = "_".join(["score", *docs.columns])
    return toxicity.toxicity_scores(docs, model, score_col=score).filter(F.col(score) < 0.5).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats; ``n_chars`` follows the text."""
    clean = line_dedup.drop_boilerplate(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest id.

    Rows count as documents of their own, also those that repeat an id or have
    none. A document without an id is kept only if no other of its class has one.
    """
    row = "_".join(["row", *docs.columns])
    # Written once, so that both reads below see the same numbers.
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    classes = near_duplicates.near_duplicate_classes(rows, id_col=row).select(row, "class_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row].alias(row)
    kept = rows.select("doc_id", row).join(classes, row).groupBy("class_id").agg(first).select(row)
    return with_row_numbers(rows, stored(kept, "kept"), row).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids, placed in sequences of 1024."""
    return packing.pack_documents(docs, jobs.tokenizer(jobs.BYTE_TOKENIZER))


STAGES = [("toxicity", drop_toxic), ("line dedup", drop_repeated_lines), ("near duplicates", keep_one_of_each),
          ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing each stage's result before the next reads it."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
