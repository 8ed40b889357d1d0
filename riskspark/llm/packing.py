"""Harmonic packing of tokenized documents into training sequences.

A document's ids are cut at the sequence capacity C. What is left over is cut at
C/2, C/4 and C/8, lengths of which 2, 4 and 8 fill a sequence exactly; the rest
falls into the class k with C/(k+1) < length <= C/k. Each class fills its
sequences with k pieces, so no piece ever has to look for a place and tasks
pack on their own, without a shuffle. The few pieces of sequences still open
when a task ends are joined and cut again, the last of them at powers of two,
which need no padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from riskspark.llm.arrow_text import text_array, text_slices
from riskspark.llm.bpe import tokenizer_file, word_encoder

Piece = tuple[object, int, np.ndarray, int]  # document, start in it, ids, the document's length
COLUMNS = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]


def cut_tail(length: int, capacity: int) -> list[int]:
    """Lengths of the pieces of what is left of a document: halves first, then the rest."""
    sizes = []
    for size in (capacity // 2, capacity // 4, capacity // 8):
        if length >= size > 0:
            sizes.append(size)
            length -= size
    return sizes + [length] * (length > 0)


def pack_pieces(documents: Iterable[tuple[object, np.ndarray]], capacity: int) -> Iterator[list[Piece]]:
    """Sequences, as lists of pieces, of at most ``capacity`` ids."""
    still_open: dict[int, list[Piece]] = defaultdict(list)
    for doc, ids in documents:
        full = len(ids) // capacity
        start = 0
        for size in [capacity] * full + cut_tail(len(ids) - full * capacity, capacity):
            count = capacity // size
            bin_ = still_open[count]
            # A copy, so that an open sequence doesn't keep the whole batch.
            bin_.append((doc, start, ids[start:start + size].copy(), len(ids)))
            start += size
            if len(bin_) == count:
                yield still_open.pop(count)
    yield from _close([p for k in sorted(still_open) for p in still_open[k]], capacity)


def _close(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    left = sum(len(p[2]) for p in pieces)
    room, sequence = 0, []
    for doc, start, ids, total in pieces:
        while len(ids):
            if not room:
                room = min(capacity, 1 << (left.bit_length() - 1))
            take = ids[:room]
            sequence.append((doc, start, take, total))
            start, ids = start + len(take), ids[room:]
            room, left = room - len(take), left - len(take)
            if not room:
                yield sequence
                sequence = []


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` token ids.

    ``end_id`` closes each document. Returns one row per piece: the id column,
    ``start`` and ``length`` in the document, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    A null or empty text is packed as the end id alone; repeated rows are
    packed each. Sequence ids hold the task's number and are not consecutive.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    narrow = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file(tokenizer_path))
        sequence_id = TaskContext.get().partitionId() << 36
        id_type = [None]

        def documents() -> Iterator[tuple[object, np.ndarray]]:
            end = np.asarray([end_id], np.uint32)
            for part in text_slices(batches, "text"):
                id_type[0] = part.column("id").type
                ids, bounds = encoder.encode(text_array(part.column("text")))
                for doc, a, b in zip(part.column("id").to_pylist(), bounds[:-1], bounds[1:]):
                    yield doc, np.concatenate([ids[a:b], end])

        rows: list[tuple] = []
        for sequence in pack_pieces(documents(), capacity):
            offset = 0
            for doc, start, ids, total in sequence:
                rows.append((doc, start, len(ids), ids.astype("<u4").tobytes(), total, sequence_id, offset))
                offset += len(ids)
            sequence_id += 1
            if len(rows) >= 5000:
                yield _batch(rows, id_type[0])
                rows = []
        if rows:
            yield _batch(rows, id_type[0])

    schema = (f"id {kind}, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long")
    return narrow.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=COLUMNS)
