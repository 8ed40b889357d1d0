"""Toxicity scores from a sparse linear model over hashed word n-grams and skip-grams.

FTRL-proximal learning gives every feature its own rate and sets the weights of
features that carry no evidence to exactly zero, so the model that all tasks
need is a few thousand numbers. A feature counts once per text, however often
or wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.llm.arrow_text import text_array, text_slices
from riskspark.llm.word_hashes import ngram_hashes, word_hashes

# Offsets of the words that form a feature: one word, a pair, and a pair that skips a word.
PATTERNS = ((0,), (0, 1), (0, 2))
# Inflected forms of a word share this many leading bytes, which are a feature of their own.
STEM_BYTES = 4
BIAS = 0
# Features take up to 40 times the memory of their text.
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Ftrl:
    """Settings of the learner. ``max_examples`` bounds the labelled rows it is fitted on."""

    bits: int = 20
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 1.0
    epochs: int = 4
    max_examples: int = 10_000


def text_features(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of all texts with repeats, and the text that each belongs to."""
    words, bounds, stems = word_hashes(texts, STEM_BYTES)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    slots, owners = [], []
    for seed, (source, offsets) in enumerate([(stems, (0,)), *((words, p) for p in PATTERNS)]):
        hashes = ngram_hashes(source, offsets)
        inside = owner[:len(hashes)] == owner[offsets[-1]:][:len(hashes)]
        slot = ((hashes + np.uint64(seed * 0x9E3779B9)) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - bits)
        slots.append(np.maximum(slot[inside], 1).astype(np.uint32))
        owners.append(owner[:len(hashes)][inside])
    return np.concatenate(slots), np.concatenate(owners)


def learn(examples: list[tuple[np.ndarray, int]], settings: Ftrl) -> tuple[np.ndarray, np.ndarray]:
    """Slots and weights of the features that keep a weight, the bias in slot 0."""
    z, n = np.zeros(1 << settings.bits), np.zeros(1 << settings.bits)

    def weights(at) -> np.ndarray:
        rate = (settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - settings.l1, 0) / rate

    order = np.random.default_rng(3)
    for _ in range(settings.epochs):
        for i in order.permutation(len(examples)):
            at, label = examples[i]
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            before = n[at]
            after = before + gradient * gradient
            z[at] += gradient - (np.sqrt(after) - np.sqrt(before)) / settings.alpha * w
            n[at] = after
    kept = np.flatnonzero(np.abs(z) > settings.l1)
    return kept.astype(np.uint32), weights(kept)


def fit_toxicity(docs: DataFrame, labels: DataFrame, settings: Ftrl = Ftrl(), id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> tuple[np.ndarray, np.ndarray]:
    """Learn from the texts that ``labels`` marks with 0 or 1; rows with another label are left out.

    At most ``settings.max_examples`` labelled rows are used, picked by a hash of
    their id. Features are computed where the texts lie; one task learns from
    them and only the non-zero weights reach the driver.
    """
    chosen = (labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("label"))
              .filter("label in (0, 1) and id is not null")
              .orderBy(F.xxhash64("id"), "id", "label").limit(settings.max_examples))
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    # The labelled rows are at most max_examples pairs of numbers.
    marked = texts.join(F.broadcast(chosen), "id").select("id", "label", "text")

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            slots, owners = text_features(text_array(part.column("text")), settings.bits)
            # Every text has the bias, whatever words it holds.
            slots = np.concatenate([slots, np.full(part.num_rows, BIAS, np.uint32)])
            owners = np.concatenate([owners, np.arange(part.num_rows)])
            pairs = np.unique(owners.astype(np.uint64) << np.uint64(32) | slots)
            bounds = np.searchsorted(pairs, np.arange(part.num_rows + 1).astype(np.uint64) << np.uint64(32))
            slots = pairs.astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [part.column("id").cast(pa.string()), part.column("label"),
                 pa.array([slots[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())],
                names=["id", "label", "slots"])

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))]
        rows.sort()  # The order in which rows arrive must not change the model.
        slots, weights = learn([(np.frombuffer(s, np.uint32), y) for _, y, s in rows], settings)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int64)), pa.array(weights)],
                                         names=["slot", "weight"])

    model = (marked.mapInArrow(features, "id string, label int, slots binary").repartition(1)
             .mapInArrow(train, "slot long, weight double").collect())
    return (np.asarray([r.slot for r in model], np.uint32), np.asarray([r.weight for r in model], float))


def toxicity_scores(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], settings: Ftrl = Ftrl(),
                    text_col: str = "text", score_col: str = "score") -> DataFrame:
    """All columns of ``docs`` with the probability that the whole text is toxic.

    A null or empty text gets the score of a text without evidence. A column
    that already has the score's name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    bits = settings.bits

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        slots, weights = shared.value
        table = np.zeros(1 << bits, np.float32)
        table[slots] = weights
        results = [np.zeros(0)]
        for part in text_slices([pa.RecordBatch.from_arrays([texts], names=["text"])], "text", SLICE_BYTES):
            found, owners = text_features(text_array(part.column("text")), bits)
            hit = np.flatnonzero(table[found])
            pairs = np.unique(owners[hit].astype(np.uint64) << np.uint64(32) | found[hit])
            total = np.bincount((pairs >> np.uint64(32)).astype(np.int64), minlength=part.num_rows,
                                weights=table[pairs.astype(np.uint32)])
            results.append(1 / (1 + np.exp(-np.clip(total + table[BIAS], -35, 35))))
        return pa.array(np.concatenate(results))

    return docs.withColumn(score_col, score(F.col(text_col)))


def held_out(doc_id: Column, parts: int = 5) -> Column:
    """True for the share of ids that no model learns from: those whose checksum divides by ``parts``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts == 0
