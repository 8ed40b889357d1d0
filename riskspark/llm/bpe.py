"""Byte-pair encoding and decoding that encodes repeated text once.

A text is cut into content-defined chunks: a rolling hash over the preceding
bytes decides at which word starts to cut, so that a passage shared by several
documents falls into the same chunks wherever it stands. Each distinct chunk is
encoded once, from words that are themselves encoded once per Python worker.
Every join between two chunks is then checked by encoding the text around it
directly. Where that disagrees, the cut is removed and the merged chunk is
encoded again, until all joins agree.

Sharing stays within a worker: an encoded chunk costs less than sending it
through a shuffle, so no text leaves the task that reads it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from riskspark.llm.arrow_text import (flat_bytes, gather_runs, strings_between, text_array,
                                      text_slices, word_starts)

# The split of a byte-level tokenizer that names no pattern of its own.
BYTE_LEVEL_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                      r"""|\s+(?!\S)|\s+""")
# Words remembered by a worker: ranks find ids again faster than a tokenizer does.
MAX_CACHED_WORDS = {"ranks": 150_000, "tokenizer": 700_000}
CHUNK_BYTES = 1024
WINDOW = 32


class WordEncoder:
    """Encodes texts word by word and remembers each word's ids.

    Words are cut before the white-space character that precedes them, where
    tokenizers that split at white space always split. Texts that hold one of the
    tokenizer's special strings, and all texts of tokenizers that fail the test
    of that property, are encoded whole.
    """

    def __init__(self, tokenizer_path: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(tokenizer_path, encoding="utf-8") as file:
            spec = json.load(file)
        self.specials = [t["content"] for t in spec.get("added_tokens") or []]
        # Without a decoder, decoded tokens are put together with a space between them.
        self.glue = "" if spec.get("decoder") else " "
        self._ranks = self._rank_encoding(spec)
        probe = ["It's", " 12", " odd", "  \n", " words,", "\nwith", " ünïts"]
        whole = self.encode_whole(["".join(probe)])[0]
        self.by_word = whole == [i for ids in self.encode_whole(probe) for i in ids]
        self._forget()

    def _forget(self) -> None:
        self._entry: dict[str, int] = {}
        self._ids = np.zeros(1 << 16, np.uint32)
        self._start = np.zeros(1 << 14, np.int64)
        self._used = 0

    def _rank_encoding(self, spec: dict):
        """The same vocabulary as ranks, several times faster, for plain byte-level tokenizers."""
        model, before = spec["model"], spec.get("pre_tokenizer") or {}
        if (spec.get("normalizer") or before.get("type") != "ByteLevel"
                or before.get("add_prefix_space") or not before.get("use_regex", True)
                or model.get("type") != "BPE" or model.get("end_of_word_suffix")):
            return None
        import tiktoken

        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(printable)]
        byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
        vocab = {k: v for k, v in model["vocab"].items() if k not in self.specials}
        merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged) or not set("".join(vocab)) <= set(byte_of):
            return None
        return tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_PATTERN, special_tokens={},
                                 mergeable_ranks={bytes(map(byte_of.get, k)): v for k, v in vocab.items()})

    def encode_whole(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text as the tokenizer itself gives them."""
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and each text's first position in them with the end."""
        whole = pa.array(np.full(len(texts), not self.by_word))
        for special in self.specials:
            whole = pc.or_(whole, pc.match_substring(texts, special))
        whole = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        if not len(whole):
            return self._encode_words(texts)
        split = texts.to_pylist()
        direct = self.encode_whole([split[i] for i in whole])
        for i in whole:
            split[i] = ""
        ids, bounds = self._encode_words(pa.array(split, pa.string()))
        parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        for i, found in zip(whole, direct):
            parts[i] = np.asarray(found, np.uint32)
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)])

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = flat_bytes(texts)
        cuts = np.flatnonzero(word_starts(data, bounds))
        words = strings_between(data, cuts).dictionary_encode()
        entries = self._entries(words.dictionary.to_pylist())[words.indices.to_numpy()]
        lengths = self._start[entries + 1] - self._start[entries]
        ids = gather_runs(self._ids, self._start[entries], lengths)
        return ids, np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(cuts, bounds)]

    def _entries(self, words: list[str]) -> np.ndarray:
        if len(self._entry) > MAX_CACHED_WORDS["ranks" if self._ranks else "tokenizer"]:
            self._forget()
        new = [w for w in words if w not in self._entry]
        if new:
            found = list(map(self._ranks.encode_ordinary, new)) if self._ranks else self.encode_whole(new)
            first, lengths = len(self._entry), np.fromiter(map(len, found), np.int64, len(found))
            end = self._used + int(lengths.sum())
            while end > len(self._ids):
                self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
            while first + len(new) >= len(self._start):
                self._start = np.concatenate([self._start, np.zeros_like(self._start)])
            self._ids[self._used:end] = np.fromiter((i for ids in found for i in ids), np.uint32, end - self._used)
            self._start[first + 1:first + len(new) + 1] = self._used + np.cumsum(lengths)
            self._used = end
            self._entry.update(zip(new, range(first, first + len(new))))
        return np.fromiter(map(self._entry.__getitem__, words), np.int64, len(words))


@lru_cache(maxsize=4)
def word_encoder(tokenizer_path: str) -> WordEncoder:
    """One encoder per file and Python worker, with its cache."""
    return WordEncoder(tokenizer_path)


def rolling_cuts(data: np.ndarray, bounds: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
    """Positions where a text starts, or a word whose preceding bytes hash to a cut.

    The hash covers the last ``WINDOW`` bytes, whatever stands before them.
    """
    words = word_starts(data, bounds)
    table = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint64).astype(np.uint32)
    hashes, span = table[data], 1
    while span < WINDOW:
        hashes[span:] = hashes[span:] + (hashes[:-span] << np.uint32(span))
        span *= 2
    # About every sixth byte starts a word.
    keep = np.zeros(len(words), bool)
    keep[1:] = (hashes >> np.uint32(8)) % np.uint32(max(1, chunk_bytes // 6)) == 0
    keep[bounds] = True
    return np.flatnonzero(words & keep)


def encode_decode(encoder: WordEncoder, texts: pa.Array,
                  chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, str]]:
    """Ids and decoded text of each text, equal to encoding and decoding it whole."""
    data, bounds = flat_bytes(texts)
    cuts = rolling_cuts(data, bounds, chunk_bytes)
    glue = encoder.glue
    decode = lambda lists: encoder.tokenizer.decode_batch(lists, skip_special_tokens=False)
    while True:
        chunks = strings_between(data, cuts).dictionary_encode()
        ids, starts = encoder.encode(chunks.dictionary)
        index = chunks.indices.to_numpy()
        inner = np.flatnonzero(~np.isin(cuts[1:-1], bounds)) + 1
        bad = _disagreeing(encoder, decode, glue, data, cuts, inner)
        if not len(bad):
            break
        cuts = np.delete(cuts, bad)
    pieces = [ids[a:b] for a, b in zip(starts[:-1], starts[1:])]
    decoded = decode([p.tolist() for p in pieces])
    first = np.searchsorted(cuts, bounds)
    for a, b in zip(first[:-1], first[1:]):
        own = index[a:b]
        yield (np.concatenate([pieces[i] for i in own]) if len(own) else ids[:0],
               glue.join(decoded[i] for i in own if len(pieces[i])))


def _disagreeing(encoder: WordEncoder, decode, glue: str, data: np.ndarray, cuts: np.ndarray,
                 joins: np.ndarray) -> np.ndarray:
    """Those of the joins where encoding or decoding across the cut gives something else."""
    if not len(joins):
        return joins
    marks = np.flatnonzero(word_starts(data, np.asarray([0, len(data)])) | np.isin(np.arange(len(data) + 1), cuts))
    at = np.searchsorted(marks, cuts[joins])
    left, right = marks[at - 1], marks[at + 1]
    raw = data.tobytes()
    sides = [(raw[a:m].decode(), raw[m:b].decode()) for a, m, b in zip(left, cuts[joins], right)]
    across = encoder.encode_whole([a + b for a, b in sides])
    before = encoder.encode_whole([a for a, _ in sides])
    after = encoder.encode_whole([b for _, b in sides])
    texts = zip(decode(across), decode(before), decode(after))
    agree = [w == a + b and t == (glue.join([x, y]) if a and b else x + y)
             for w, a, b, (t, x, y) in zip(across, before, after, texts)]
    return joins[~np.asarray(agree)]


def tokenizer_file(path: str) -> str:
    """A path that a task can open: the file itself, or its copy sent with ``SparkContext.addFile``."""
    return path if os.path.exists(path) else SparkFiles.get(os.path.basename(path))


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Encode and decode each row's whole text.

    Returns the id column, ``ids`` (token ids as little-endian unsigned 32-bit
    integers) and ``decoded``. A null text counts as empty and gives no ids.
    Repeated rows each give a row. Other columns are not read.
    """
    narrow = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file(tokenizer_path))
        # More text at a time holds more repeats.
        for part in text_slices(batches, "text", 4 << 20):
            found = list(encode_decode(encoder, text_array(part.column("text"))))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([i.astype("<u4").tobytes() for i, _ in found], pa.binary()),
                 pa.array([t for _, t in found], pa.string())], names=["id", "ids", "decoded"])

    return narrow.mapInArrow(run, f"id {kind}, ids binary, decoded string").withColumnRenamed("id", id_col)
