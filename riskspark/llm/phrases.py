"""Phrases whose words occur together far more often than by chance.

Texts are parsed into chunks that begin where the words themselves say so, so
texts that share a passage share its chunks. Each chunk is kept once, with the
number of times it occurs, and its phrases are counted with that number as
their weight. A chunk also holds the few words behind it, so that it has every
phrase that starts in it whole; each phrase is counted only where it starts.

Counting goes from single words to longer phrases. A phrase can be frequent only
if both phrases one word shorter in it are, so most long ones are never counted.
What is frequent travels to the tasks as a bit table of fixed size: it may let a
rare phrase through but never stops a frequent one. Phrases are counted by 64-bit
hashes; their words are read at the end, for frequent ones only, from the chunks
of one group in which each was seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.llm.arrow_text import flat_bytes, gather_runs, strings_between, text_array, text_slices
from riskspark.llm.storage import stored
from riskspark.llm.words import ASCII_LOWER, hash_words, scramble, totals, word_bounds

NO_LANGUAGE = "und"
SPACE, BREAK = 0x20, 0x0A
# One chunk in so many words, on average.
CHUNK_WORDS = 32
FILTER_BITS = 26
# Chunks form so many groups; a byte names one.
GROUPS = 256
# Counts that a task gathers before it passes them on.
GATHERED = 1 << 21

# Texts in lower case, with one break character for all marks that end a piece and one blank.
_PLAIN = ASCII_LOWER.copy()
_PLAIN[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
_PLAIN[0x09] = SPACE
_IN_WORD = ~np.isin(np.arange(256), [SPACE, BREAK])


def _chunks(max_words: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut each text into chunks: ``lang``, ``chunk`` and ``own``, the number of words before the overlap."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            data, bounds = flat_bytes(text_array(batch.column("text")))
            data = _PLAIN[data]
            starts, ends, first = word_bounds(data, bounds, _IN_WORD)
            if not len(starts):
                continue
            text = np.repeat(np.arange(batch.num_rows), np.diff(first))
            piece = np.cumsum(data == BREAK)[starts] + text
            # One blank between the words of a piece, one break between pieces.
            lengths = ends - starts
            plain = gather_runs(np.append(data, np.uint8(SPACE)), starts, lengths + 1)
            ends = np.cumsum(lengths + 1) - 1
            plain[ends] = np.where(np.append(piece[1:] != piece[:-1], True), BREAK, SPACE)
            starts = ends - lengths

            words = hash_words(plain, starts, ends)
            begins = np.ones(len(words), bool)
            begins[1:] = (scramble(words[:-1] ^ scramble(words[1:])) % np.uint64(CHUNK_WORDS) == 0) | (text[1:] != text[:-1])
            begin = np.flatnonzero(begins)
            end = np.append(begin[1:], len(words))
            last = np.minimum(end + max_words - 1, np.searchsorted(piece, piece[end - 1], "right")) - 1
            sizes = ends[last] - starts[begin]
            chunks = strings_between(gather_runs(plain, starts[begin], sizes), np.append(0, np.cumsum(sizes)))
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(text[begin])), chunks,
                                              pa.array((end - begin).astype(np.int32))], ["lang", "chunk", "own"])
    return cut


def _has(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set; its leading bits say which."""
    bits = FILTER_BITS
    place = hashes >> np.uint64(64 - bits)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _bit_table(hashes: DataFrame) -> np.ndarray:
    """The bit table that holds all ``hashes``: 8 MB, however many they are."""
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    words = hashes.groupBy(F.shiftrightunsigned(place, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"))
    found = words.toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def _phrases(batch: pa.RecordBatch, tables: list[np.ndarray], size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For phrases of 1 to ``size`` words: hashes, chunks, starts and ends.

    A phrase is left out if one a word shorter in it is missing from the tables.
    """
    data, bounds = flat_bytes(text_array(batch.column("chunk")))
    starts, ends, first = word_bounds(data, bounds, _IN_WORD)
    chunk = np.repeat(np.arange(batch.num_rows), np.diff(first))
    piece = np.cumsum(data == BREAK)[starts] + chunk
    own = np.arange(len(starts)) - first[chunk] < batch.column("own").to_numpy()[chunk]
    names = batch.column("lang").dictionary_encode()
    name, edges = flat_bytes(names.dictionary)
    # Scrambled once more, as a word may be spelled like a language.
    languages = scramble(hash_words(name, edges[:-1], edges[1:]))[names.indices.to_numpy()][chunk]
    words = hash_words(data, starts, ends)
    hashes = scramble(words ^ languages)
    possible = np.ones(len(words), bool)
    for n in range(1, size + 1):
        if n > 1:
            known = possible & _has(tables[n - 2], hashes)
            possible = known[:-1] & known[1:] & (piece[n - 1:] == piece[:len(piece) - n + 1])
            hashes = scramble(hashes[:-1] ^ (words[n - 1:] + np.uint64(n)))
        counted = np.flatnonzero(possible & own[:len(possible)])
        yield hashes[counted], chunk[counted], starts[counted], ends[counted + n - 1]
        if len(possible) < 2:
            return


def _count(tables: list[Broadcast]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``hash`` and ``count`` of the phrases one word longer than the last table's, and a `` that holds each."""
    def merged(counts: list[tuple]) -> tuple[np.ndarray, ...]:
        hashes, groups, times = (np.concatenate(column) for column in zip(*counts))
        hashes, at, times = totals(hashes, times)
        return hashes, groups[at], times

    def batch_of(hashes: np.ndarray, groups: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(groups), pa.array(times)], ["hash", "group", "count"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, size = [t.value for t in tables], len(tables) + 1
        counts: list[tuple] = []
        for batch in text_slices(batches, "chunk"):
            groups, times = batch.column("group").to_numpy(), batch.column("times").to_numpy()
            counts += [(hashes, groups[chunk], times[chunk]) for hashes, chunk, *_ in islice(_phrases(batch, known, size), size - 1, None)]
            if sum(len(c[0]) for c in counts) > GATHERED:
                counts = [merged(counts)]
                if len(counts[0][0]) > GATHERED // 2:
                    yield batch_of(*counts.pop())
        if counts:
            yield batch_of(*merged(counts))
    return count


def _spell(tables: list[Broadcast], chosen: Broadcast) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``hash``, ``lang``, ``phrase`` and ``words`` of frequent phrases, each read from its chosen group of chunks."""
    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [t.value for t in tables]
        for batch in text_slices(batches, "chunk"):
            data, _ = flat_bytes(text_array(batch.column("chunk")))
            groups = batch.column("group").to_numpy().astype(np.uint64) << np.uint64(56)
            for n, (hashes, chunk, starts, ends) in enumerate(_phrases(batch, known, len(known) + 1), 1):
                wanted = np.flatnonzero(_has(chosen.value, hashes ^ groups[chunk]))
                found, at = np.unique(hashes[wanted], return_index=True)
                at = wanted[at]
                sizes = ends[at] - starts[at]
                phrases = strings_between(gather_runs(data, starts[at], sizes), np.append(0, np.cumsum(sizes)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), batch.column("lang").take(pa.array(chunk[at])), phrases,
                     pa.array(np.full(len(at), n, np.int32))], ["hash", "lang", "phrase", "words"])
    return spell


def frequent_phrases(docs: DataFrame, max_words: int = 5, min_count: int = 100, text_col: str = "text",
                     lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``max_words`` words that occur ``min_count`` times or more, and each language's size.

    The first table has ``lang``, ``phrase``, ``words`` and ``count``, the second
    ``lang`` and ``total``, the number of all words.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                        F.col(f"`{text_col}`").alias("text"))
    chunks = texts.mapInArrow(_chunks(max_words), "lang string, chunk string, own int")
    chunks = chunks.groupBy("lang", "chunk", "own").agg(F.count(F.lit(1)).alias("times"))
    chunks = stored(chunks.withColumn("group", F.pmod(F.xxhash64("chunk"), F.lit(GROUPS)).cast("short")), "phrase-chunks")
    share = docs.sparkSession.sparkContext.broadcast
    counts, tables = [], []
    for _ in range(max_words):
        counted = chunks.mapInArrow(_count(tables), "hash long, group short, count long")
        counted = counted.groupBy("hash").agg(F.sum("count").alias("count"), F.min("group").alias("group"))
        counts.append(stored(counted.filter(F.col("count") >= min_count), "phrase-counts"))
        tables.append(share(_bit_table(counts[-1])))
    counts = reduce(DataFrame.union, counts)
    chosen = share(_bit_table(counts.select(F.expr("hash ^ shiftleft(cast(group as long), 56)").alias("hash"))))
    spelled = chunks.mapInArrow(_spell(tables[:-1], chosen), "hash long, lang string, phrase string, words int").distinct()
    frequent = spelled.join(counts, "hash").select("lang", "phrase", "words", "count")
    sizes = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("total"))
    return stored(frequent, "frequent-phrases"), stored(sizes, "language-sizes")


def collocations(docs: DataFrame, max_words: int = 5, min_count: int = 100, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """Phrases of two words or more whose parts attract each other, with a score.

    Cut after any word, a phrase that occurs ``a`` times has parts that occur ``l``
    and ``r`` times; it scores ``floor(1000 a n / (l r))`` at its weakest cut, ``n``
    being the number of words in its language. A phrase that occurs only inside one
    longer phrase is left out. Words are compared in ASCII lower case and no
    phrase reaches over a punctuation mark or line end. Null texts have no words;
    rows without a language form the language ``und``. Repeated rows count again.
    Returns ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    frequent, sizes = frequent_phrases(docs, max_words, min_count, text_col, lang_col)
    longer = frequent.filter("words > 1")
    # A phrase inside a longer one that occurs as often also lies in one a word longer that does.
    shorter = F.explode(F.array(_part(1, F.col("words") - 1), _part(2, F.col("words") - 1))).alias("phrase")
    covered = longer.filter("words > 2").select("lang", shorter, "count").distinct()
    return weakest_cuts(longer.join(covered, ["lang", "phrase", "count"], "left_anti"), frequent, sizes)


def _part(first: Column | int, length: Column) -> Column:
    """So many words of the phrase from the given one on, counted from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def weakest_cuts(candidates: DataFrame, frequent: DataFrame, sizes: DataFrame) -> DataFrame:
    """The candidates with the counts of their parts and the score at the cut where it is lowest.

    Of equal scores the first cut counts. Products are decimals of 38 digits.
    """
    cuts = candidates.select("lang", "phrase", "words", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"),
                       _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    count_of = lambda side, name: frequent.select("lang", F.col("phrase").alias(side), F.col("count").alias(name))
    cuts = cuts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"]).join(sizes, "lang")
    exact = lambda name: f"cast({name} as decimal(19, 0))"
    score = F.expr(f"(1000 * {exact('a')} * {exact('total')}) div ({exact('l')} * {exact('r')})")
    weakest = cuts.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
