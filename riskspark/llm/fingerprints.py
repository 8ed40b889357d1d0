"""Fingerprints of texts that stay alike under insertions, deletions and replacements.

All texts are read by the same random walk: a character is repeated until a coin,
shared by all texts and drawn for its kind and the position reached in the
output, lets the walk go on. After an edit two walks soon fall into step again,
so a small edit distance becomes a small Hamming distance between the outputs.
A fingerprint samples the output at 128 positions spread over its length, the
same ones for texts of like length, and keeps a byte for the characters found
at each. Similar documents are found by bands of samples and confirmed on all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from riskspark.llm.arrow_text import text_array, text_slices
from riskspark.llm.storage import stored
from riskspark.llm.word_hashes import mix

SAMPLES = 128
READ = 4  # characters behind each sampled position
KINDS, PERIOD = 64, 4096
FEW_LANES = 48
BLOCK = 1500  # fingerprints of a band compared in one task, with as many others
_random = np.random.default_rng(11)


def _stays() -> np.ndarray:
    """For a kind of character and a position: how often the walk puts the character out."""
    coins = _random.random((KINDS, PERIOD)) < 0.5
    coins[:, -1] = True  # so that the search below ends; the table repeats after its period
    stays = np.ones((KINDS, PERIOD), np.int64)
    for at in range(PERIOD - 2, -1, -1):
        stays[:, at] = np.where(coins[:, at], 1, stays[:, at + 1] + 1)
    return stays.ravel()


def _sample_positions() -> np.ndarray:
    """For each sample the positions it moves to as texts grow.

    A sample is the position of least priority so far. The next one to beat
    position p lies beyond x with probability p / x, which keeps every sample
    uniform over a text of any length.
    """
    positions = np.zeros((SAMPLES, 48))
    for k in range(1, positions.shape[1]):
        positions[:, k] = np.ceil((positions[:, k - 1] + 1) / _random.random(SAMPLES))
    return np.minimum(positions, 2.0 ** 60).astype(np.int64)


STAYS, POSITIONS = _stays(), _sample_positions()


def walk(kinds: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Output position at which each character first appears, and each text's output length.

    Texts advance side by side, a character each; the few longest are finished alone.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, ends = bounds[:-1][order], lengths[order]
    first = np.zeros(len(kinds), np.int64)
    reached = np.zeros(len(order), np.int64)
    rows = kinds.astype(np.int64) * PERIOD
    step = 0
    active = int(np.count_nonzero(ends > 0))
    while active > FEW_LANES:
        at = starts[:active] + step
        now = reached[:active]
        first[at] = now
        now += STAYS[rows[at] + (now & (PERIOD - 1))]
        step += 1
        while active and ends[active - 1] <= step:
            active -= 1
    stays = STAYS.tolist() if active else []
    for lane in range(active):
        begin, end, now, seen = int(starts[lane]) + step, int(starts[lane] + ends[lane]), int(reached[lane]), []
        for row in rows[begin:end].tolist():
            seen.append(now)
            now += stays[row + (now & (PERIOD - 1))]
        first[begin:end] = seen
        reached[lane] = now
    total = np.empty_like(reached)
    total[order] = reached
    return first, total


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of ``SAMPLES`` bytes per text; that of an empty text is zero."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    bounds = np.cumsum([0, *map(len, texts)])
    kinds = mix(points.astype(np.uint64) + np.uint64(99)) >> np.uint64(58)
    first, total = walk(kinds, bounds)
    found = np.zeros((len(texts), SAMPLES), np.uint8)
    slot = np.arange(SAMPLES, dtype=np.uint64)
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        if a == b:
            continue
        latest = (POSITIONS < total[i]).sum(axis=1) - 1
        at = np.searchsorted(first[a:b], POSITIONS[np.arange(SAMPLES), latest], "right") - 1 + a
        value = slot
        for offset in range(READ):
            inside = at + offset < b
            value = value * np.uint64(0x100000001B3) + np.where(inside, points[np.minimum(at + offset, b - 1)] + 1, 0).astype(np.uint64)
        found[i] = mix(value) >> np.uint64(40)
    return found


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Share of samples that agree, from 0 to 1, less what chance would give."""
    return np.maximum(0, ((left == right).mean(axis=-1) * 256 - 1) / 255)


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and the ``fingerprint`` (bytes) of each row's whole text; null counts as empty."""
    narrow = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            rows = fingerprints(text_array(part.column("text")).to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([r.tobytes() for r in rows], pa.binary())],
                                             names=["id", "fingerprint"])

    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(run, f"id {kind}, fingerprint binary").withColumnRenamed("id", id_col)


def _linked_prints(kind: pa.DataType, least: float):
    """Links between like fingerprints inside each (band, block, block), enough to connect all that are alike."""

    def judge(ids: list, prints: list[bytes]) -> Iterator[tuple]:
        rows = np.frombuffer(b"".join(prints), np.uint8).reshape(-1, SAMPLES)
        agree = np.zeros((len(rows), len(rows)), np.uint8)
        for sample in np.ascontiguousarray(rows.T):
            agree += sample[:, None] == sample
        # The likeness for each possible number of samples that agree.
        scale = np.maximum(0, (np.arange(SAMPLES + 1) / SAMPLES * 256 - 1) / 255)
        linked = (scale >= least)[agree]
        unseen = np.ones(len(rows), bool)
        for first in range(len(rows)):
            waiting = [first] if unseen[first] else []
            unseen[first] = False
            while waiting:
                at = waiting.pop()
                found = np.flatnonzero(linked[at] & unseen)
                unseen[found] = False
                waiting += found.tolist()
                yield from ((max(ids[at], ids[i]), min(ids[at], ids[i]), float(scale[agree[at, i]])) for i in found)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        done = []
        for _, group in groupby(rows, key=lambda row: row[:3]):
            done += judge(*zip(*(row[3:] for row in group)))
            if len(done) > 5000:
                yield _links_batch(done, kind)
                done = []
        if done:
            yield _links_batch(done, kind)

    return run


def _links_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (kind, kind, pa.float64()))],
                                      names=["a", "b", "likeness"])


def similar_documents(prints: DataFrame, least: float = 0.8, bands: int = 32, id_col: str = "doc_id") -> DataFrame:
    """Documents linked to an earlier one with a like fingerprint: ``a``, ``b`` (the earlier) and ``likeness``.

    Documents with the same fingerprint are linked to the smallest id among
    them, which stands for all. Each band samples four bytes of the fingerprint,
    and all different fingerprints that agree on a band are compared with each
    other, large bands block by block. Of the like pairs found there, as many
    are returned as it takes to connect them all: chains of links form the
    groups, and the links don't grow with the square of a group.
    """
    rows = prints.select(prints[id_col].alias("id"), prints["fingerprint"].alias("print")).filter("id is not null")
    different = stored(rows.groupBy("print").agg(F.min("id").alias("id")), "fingerprints")
    copies = (rows.join(different.withColumnRenamed("id", "b"), "print").filter("id <> b")
              .select(F.col("id").alias("a"), "b", F.lit(1.0).alias("likeness")))
    places = np.random.default_rng(13).permuted(np.tile(np.arange(SAMPLES), (bands, 1)), axis=1)[:, :4] + 1
    sampled = F.array(*(F.concat(F.lit(f"{n}:".encode()), *(F.substring("print", int(p), 1) for p in band))
                        for n, band in enumerate(places)))
    keyed = different.select("id", "print", F.explode(sampled).alias("band"))
    sizes = keyed.groupBy("band").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = (keyed.join(sizes, "band").withColumn("blocks", blocks)
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = placed.select("band", "block", "id", "print", other).select(
        "band", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "id", "print")
    key, kind = ["band", "i", "j"], rows.schema["id"].dataType
    links = (pairs.repartition(*key).sortWithinPartitions(*key, "id")
             .mapInArrow(_linked_prints(to_arrow_type(kind), least), f"a {kind.simpleString()}, b {kind.simpleString()}, likeness double"))
    return copies.union(links.filter("a <> b")).distinct()
