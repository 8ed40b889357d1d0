"""Ranked lexical search of many questions at once.

A document's term counts for a question by its weight and by how often the
document holds it. Each document's share of that, the impact of its terms, is
folded into a sketch: every term has a place in a short array, and a place keeps
the largest impact of its terms. Looked up for all questions in one matrix
product, the sketches give upper bounds of all scores. Documents are then scored
exactly in descending order of their bounds, until no bound reaches the lowest
score that is still among the best.

Questions are taken in blocks; each block reads the documents twice, once for
their statistics and once to rank them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.llm.arrow_text import flat_bytes, text_array, text_slices
from riskspark.llm.words import ASCII_LOWER, hash_words, word_bounds

# Letters and digits of ASCII, and every byte of other characters.
TERM_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
BLOCK_QUESTIONS = 1000
# Places of a sketch for each term that it holds, and the cells of a matrix of bounds.
PLACES_PER_TERM = 4
CELLS = 1 << 21
# Bounds are sums of 32-bit numbers; this covers what rounding may take from them.
ROUNDING = 1.001


def find_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts in ASCII lower case, and each text's first with their number last."""
    data, bounds = flat_bytes(text_array(texts))
    data = ASCII_LOWER[data]
    starts, ends, first = word_bounds(data, bounds, TERM_BYTE)
    return hash_words(data, starts, ends), first


@dataclass
class Questions:
    """A block of questions: question i has the terms ``terms[first[i]:first[i + 1]]``, places in ``vocabulary``."""

    ids: pa.Array
    vocabulary: np.ndarray
    terms: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array) -> Questions:
        hashes, first = find_terms(texts)
        vocabulary, places = np.unique(hashes, return_inverse=True)
        question = np.repeat(np.arange(len(texts)), np.diff(first))
        pairs = np.unique(question * max(1, len(vocabulary)) + places)
        question, terms = np.divmod(pairs, max(1, len(vocabulary)))
        return cls(ids, vocabulary, terms, np.searchsorted(question, np.arange(len(texts) + 1)))

    def occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All terms' number in each text; ``text * len(vocabulary) + term`` for each pair that occurs; how often it does."""
        hashes, first = find_terms(texts)
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[place] == hashes)
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        pairs, counts = np.unique(text[known] * len(self.vocabulary) + place[known], return_counts=True)
        return np.diff(first), pairs, counts


DOCUMENTS, LENGTH = -1, -2


def _statistics(questions: Questions) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents that hold each term, that hold any term, and the terms of all documents together."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, length, holding = 0, 0, np.zeros(len(questions.vocabulary), np.int64)
        for batch in text_slices(batches, "text"):
            lengths, pairs, _ = questions.occurrences(batch.column("text"))
            documents += np.count_nonzero(lengths)
            length += int(lengths.sum())
            holding += np.bincount(pairs % len(holding), minlength=len(holding))
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[DOCUMENTS, LENGTH, held]), pa.array(np.r_[documents, length, holding[held]])],
                                         ["term", "count"])
    return count


@dataclass
class Ranking:
    """Finds the best documents of each question among those that it is shown."""

    questions: Questions
    weights: np.ndarray
    documents: int
    length: int
    best: int

    def __post_init__(self) -> None:
        self.found = np.zeros((3, 0), np.int64)  # question, document, score
        self.least = np.ones(len(self.questions.ids), np.int64)
        self.question = np.repeat(np.arange(len(self.least)), np.diff(self.questions.first))

    def show(self, ids: np.ndarray, texts: pa.Array) -> None:
        """Take the documents into account, a block after the other."""
        size = len(self.questions.vocabulary)
        lengths, pairs, counts = self.questions.occurrences(texts)
        if not len(pairs):
            return
        text, term = np.divmod(pairs, size)
        damping = 10 + 90 * lengths * self.documents // self.length
        impacts = 1_000_000_000 * counts // (1000 * counts + 8 * damping[text])
        held = np.bincount(text, minlength=len(texts))
        widths = np.where(held > 0, 1 << np.ceil(np.log2(np.maximum(held, 1) * PLACES_PER_TERM)).astype(int), 0)
        for width in np.unique(widths[widths > 0]):
            place = (self.questions.vocabulary >> np.uint64(64 - int(width).bit_length() + 1)).astype(int)
            folded = np.zeros((width, len(self.least)), np.float32)
            np.add.at(folded, (place[self.questions.terms], self.question), self.weights[self.questions.terms])
            members = np.flatnonzero(widths == width)
            step = max(1, CELLS // max(width, len(self.least)))
            for some in (members[i:i + step] for i in range(0, len(members), step)):
                row = np.full(len(texts), -1)
                row[some] = np.arange(len(some))
                own = row[text] >= 0
                sketches = np.zeros((len(some), width), np.float32)
                np.maximum.at(sketches, (row[text[own]], place[term[own]]), impacts[own])
                self._descend(sketches @ folded * np.float32(ROUNDING), some, ids, pairs, impacts)

    def _descend(self, bounds: np.ndarray, texts: np.ndarray, ids: np.ndarray, pairs: np.ndarray, impacts: np.ndarray) -> None:
        """Score texts exactly, for each question those with the highest bounds first."""
        order = np.argsort(-bounds, axis=0)
        start, count = 0, self.best
        while start < len(texts):
            rows = order[start:start + count]
            rank, question = np.nonzero(np.take_along_axis(bounds, rows, 0) >= self.least)
            if not len(rank):
                return  # Bounds only fall from here on.
            text = texts[rows[rank, question]]
            self._keep(question, ids[text], self._scores(question, text, pairs, impacts))
            start, count = start + count, 4 * count

    def _scores(self, question: np.ndarray, text: np.ndarray, pairs: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        """Exact scores of texts for questions."""
        sizes = np.diff(self.questions.first)[question]
        begins = np.cumsum(sizes) - sizes
        terms = self.questions.terms[np.arange(sizes.sum()) + np.repeat(self.questions.first[question] - begins, sizes)]
        wanted = np.repeat(text, sizes) * len(self.questions.vocabulary) + terms
        at = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
        return np.add.reduceat(np.where(pairs[at] == wanted, impacts[at] * self.weights[terms], 0), begins)

    def _keep(self, question: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        found = np.concatenate([self.found, np.stack([question, ids, scores])], axis=1)
        found = found[:, found[2] > 0]
        found = found[:, np.lexsort((found[1], -found[2], found[0]))]
        rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.found = found[:, rank < self.best]
        last = found[:, rank == self.best - 1]
        self.least[last[0]] = last[2]


def _rank(questions: Questions, weights: np.ndarray, documents: int, length: int,
          best: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(questions, weights, documents, length, best)
        for batch in text_slices(batches, "text"):
            ranking.show(batch.column("id").to_numpy(), batch.column("text"))
        question, ids, scores = ranking.found
        yield pa.RecordBatch.from_arrays([questions.ids.take(pa.array(question)), pa.array(question), pa.array(ids), pa.array(scores)],
                                         ["query", "number", "id", "score"])
    return rank


def rank_documents(docs: DataFrame, queries: DataFrame, best: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``best`` documents of each query by the terms that they share.

    A term is a run of ASCII letters and digits and of any other characters beyond
    ASCII; only A-Z are lower-cased. In 64-bit integers, a term held by df of N
    documents weighs ``floor(1000 ln((2 N + 2) / (2 df + 1)))``, and tf occurrences
    in a document of n terms make that times ``10^9 tf div (1000 tf + 8 m)``, m being
    10 plus 90 times n over the mean length. Documents without terms don't count
    and score 0. Returns ``query_id_col``, ``rank`` from 1, ``id_col`` and ``score``,
    for scores above 0; equal scores are ranked by id. Ids of documents are integers,
    and a document without one counts in N but is not returned. Rows that repeat an
    id are documents of their own, also among the queries.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    asked = queries.select(F.col(f"`{query_id_col}`").alias("id"), F.col(f"`{query_text_col}`").alias("text"))
    kind, rows, found = asked.schema["id"].dataType.simpleString(), asked.toLocalIterator(), []
    while block := list(islice(rows, BLOCK_QUESTIONS)):
        table = docs.sparkSession.createDataFrame(block, asked.schema).toArrow().combine_chunks()
        questions = Questions.of(table["id"].chunk(0), table["text"].chunk(0))
        if not len(questions.vocabulary):
            continue
        counted = texts.select("text").mapInArrow(_statistics(questions), "term long, count long").groupBy("term").agg(F.sum("count"))
        counts = dict(map(tuple, counted.collect()))
        documents = counts.get(DOCUMENTS, 0)
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(t, 0) + 1)))
                            for t in range(len(questions.vocabulary))])
        ranked = texts.filter("id is not null").mapInArrow(
            _rank(questions, weights, documents, max(1, counts.get(LENGTH, 0)), best), f"query {kind}, number long, id long, score long")
        place = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "id"))
        found.append(ranked.withColumn("rank", place).filter(F.col("rank") <= best).select(
            F.col("query").alias(query_id_col), "rank", F.col("id").alias(id_col), "score"))
    if not found:
        return docs.sparkSession.createDataFrame([], f"`{query_id_col}` {kind}, rank int, `{id_col}` long, score long")
    return reduce(DataFrame.union, found)
