"""Text columns of Arrow batches as flat byte arrays, for vectorised work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

# ASCII white space, and the first bytes of the UTF-8 characters that Unicode counts as white space.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
WIDE_SPACE_LEAD = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def text_array(column: pa.Array) -> pa.Array:
    """The column as strings with null read as the empty text."""
    return pc.fill_null(column.cast(pa.string()), "")


def text_slices(batches: Iterable[pa.RecordBatch], column: str,
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``max_bytes`` of text, or a single longer row.

    Temporary arrays are several times the text they describe; this bounds them
    whatever number of rows Spark puts into a batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = flat_bytes(text_array(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the start of each text with the end of the last."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds.astype(np.int64) - bounds[0]


def strings_between(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The strings between neighbouring cut positions, without copying them."""
    return pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)),
                                       pa.py_buffer(np.ascontiguousarray(data)))


def word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mark where a text or the white-space character before a word starts.

    The last white-space character of a run goes with the word behind it. A run
    that ends in non-ASCII white space is left uncut.
    """
    mark = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        after = data[1:]
        mark[:-2] = SPACE[data[:-1]] & ~SPACE[after] & ~WIDE_SPACE_LEAD[after]
    mark[bounds] = True
    return mark


def gather_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``values[s:s + n]`` for each start and length."""
    total = int(lengths.sum())
    if not total:
        return values[:0]
    ends = np.cumsum(lengths)
    return values[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]
