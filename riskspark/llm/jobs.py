"""Jobs over the text tables: each takes the session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskspark.llm import (
    bpe, line_dedup, near_duplicates, nearest_vectors, packing, page_text, phrases, ranked_search, secret_scan, toxicity,
)

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, data_root: str, name: str) -> DataFrame:
    """One of the text tables under the data root."""
    return spark.read.parquet(f"{data_root}/{name}.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_root: str) -> DataFrame:
    """Pieces of all documents packed into sequences of 1024 ids, with a checksum of each piece."""
    pieces = packing.pack_documents(table(spark, data_root, "documents"), tokenizer(BYTE_TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def encoding_digests(spark: SparkSession, data_root: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    encoded = bpe.encode_documents(table(spark, data_root, "documents"), tokenizer(WORD_TOKENIZER))
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def toxicity_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Toxicity of every document, from a model that never saw the held-out fifth of the labels."""
    docs, labels = table(spark, data_root, "documents"), table(spark, data_root, "labels")
    model = toxicity.fit_toxicity(docs, labels.filter(~toxicity.held_out(labels.doc_id)))
    scored = toxicity.toxicity_scores(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", toxicity.held_out(scored.doc_id).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_boilerplate(spark: SparkSession, data_root: str) -> DataFrame:
    """Every document without the lines that its source repeats, and how many lines went."""
    clean = line_dedup.drop_boilerplate(table(spark, data_root, "documents"))
    return clean.select("doc_id", "source", "text", F.char_length("text").cast("long").alias("n_chars"),
                        "lines_dropped")


def near_duplicate_groups(spark: SparkSession, data_root: str) -> DataFrame:
    """Class of near duplicates and number of similar documents of every document."""
    return near_duplicates.near_duplicate_classes(table(spark, data_root, "documents"))


def page_articles(spark: SparkSession, data_root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = page_text.extract_pages(table(spark, data_root, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def nearest_embeddings(spark: SparkSession, data_root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = table(spark, data_root, "embeddings")
    return nearest_vectors.nearest_vectors(vectors, vectors.vec_id % 20 == 0)


def phrase_collocations(spark: SparkSession, data_root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    found = phrases.collocations(table(spark, data_root, "documents"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return found.withColumn("rank", place).filter("rank <= 2000").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def benchmark_search(spark: SparkSession, data_root: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return ranked_search.rank_documents(table(spark, data_root, "documents"), table(spark, data_root, "benchmark"))


def _span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_root: str) -> DataFrame:
    """Credentials of each document: their number by kind, and where they are.

    ``live`` counts those that only one source holds.
    """
    scanned = secret_scan.scan_secrets(table(spark, data_root, "documents"))
    count = lambda test: F.size(F.filter("secrets", test)).cast("long")
    of_kind = lambda kind: count(lambda s: s["kind"] == kind).alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] != "token")
    return scanned.select("doc_id", *map(of_kind, ("assign", "access", "hex")), F.sha2(_span_list(base), 256).alias("base_sha256"),
                          _span_list(F.col("secrets")).alias("spans"), count(lambda s: s["live"]).alias("live"))
