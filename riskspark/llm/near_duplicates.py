"""Near-duplicate texts: all pairs whose five-word shingles overlap by 80 % or more.

Texts with the same shingles become one node. MinHash signatures of the nodes
are cut into paths, one for each tree of an LSH forest, and every tree is the
sorted order of its paths. Neighbours in that order share the longest prefixes;
prefixes are shortened from there until a pair of the wanted similarity meets in
some tree with the target probability. Pairs whose signatures agree are joined
into candidate groups. Only near neighbours are compared while a tree is read;
where more texts than that share a prefix, those still apart from the largest
group among them are then compared with all of the others. Inside candidate
groups every pair is compared exactly. Large groups are compared block by block,
so that no task holds a whole one, and only counts and one edge per node leave a
task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.arrow_text import text_array, text_slices
from riskspark.llm.components import connected_components, local_roots
from riskspark.llm.key_filter import with_likely_keys
from riskspark.llm.storage import stored
from riskspark.llm.word_hashes import mix, ngram_hashes, word_hashes

TREES, DEPTH = 16, 8
NEIGHBOURS = 32
BLOCK = 1500
BLOCK_BYTES = 16 << 20  # of shingles: a few very long texts fill a block, too
SIDE = 2048  # signatures on each side of a comparison between texts of one prefix
COMPARED = TREES * DEPTH // 2  # MinHashes, every second one, that neighbours are compared by
_SCALE = np.random.default_rng(5).integers(0, 1 << 32, (2, TREES * DEPTH), dtype=np.uint64).astype(np.uint32)


def shingle_sets(texts: pa.Array, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and where each text starts.

    A text shorter than a shingle has one made of all its words.
    """
    hashes, bounds = word_hashes(texts)
    grams = ngram_hashes(hashes, tuple(range(words)))
    count = np.diff(bounds)
    owner = np.repeat(np.arange(len(texts)), np.maximum(count - words + 1, 0))
    first = np.repeat(bounds[:-1], np.maximum(count - words + 1, 0))
    lengths = np.maximum(count - words + 1, 0)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    grams = grams[first + place] if len(owner) else grams[:0]
    short = np.flatnonzero((count > 0) & (count < words))
    whole = [ngram_hashes(hashes[bounds[i]:bounds[i + 1]], tuple(range(count[i])))[0] for i in short]
    owner = np.concatenate([owner, short])
    grams = np.concatenate([grams, np.asarray(whole, np.uint64)])
    pairs = np.unique(owner.astype(np.uint64) << np.uint64(32) | grams >> np.uint64(32))
    starts = np.searchsorted(pairs, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))
    return pairs.astype(np.uint32), starts


def signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """16 bits of each MinHash of every set; sets must not be empty."""
    found = np.empty((len(starts) - 1, TREES * DEPTH), np.uint16)
    for k, (a, b) in enumerate(_SCALE.T):
        least = np.minimum.reduceat(shingles * (a | np.uint32(1)) + b, starts[:-1])
        found[:, k] = mix(least.astype(np.uint64)) >> np.uint64(40)
    return found


def least_prefix(similarity: float, recall: float) -> int:
    """The longest prefix that a pair of this similarity shares in some tree with probability ``recall``."""
    fits = [d for d in range(1, DEPTH + 1) if 1 - (1 - similarity ** d) ** TREES >= recall]
    return max(fits, default=1)


def least_agreement(similarity: float, recall: float) -> float:
    """Share of the compared MinHashes in which pairs of this similarity agree.

    Fewer agree in at most a hundredth of the pairs that ``recall`` allows to miss.
    """
    below = 0.0
    for agree in range(COMPARED + 1):
        below += math.comb(COMPARED, agree) * similarity ** agree * (1 - similarity) ** (COMPARED - agree)
        if below > (1 - recall) / 100:
            return agree / COMPARED
    return 1.0


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        shingles, starts = shingle_sets(text_array(part.column("text")))
        sizes = np.diff(starts)
        full = np.flatnonzero(sizes)
        nodes = np.zeros(part.num_rows, np.uint64)
        sketch: list[bytes | None] = [None] * part.num_rows
        if len(full):
            begin = np.append(starts[:-1][full], starts[-1])
            nodes[full] = mix(np.add.reduceat(mix(shingles.astype(np.uint64) + np.uint64(1 << 40)), begin[:-1]))
            for i, signature in zip(full, signatures(shingles, begin)):
                sketch[i] = signature.tobytes()
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array(nodes.view(np.int64)), pa.array(sketch, pa.binary()),
             pa.array([shingles[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])], pa.binary())],
            names=["id", "node", "sketch", "shingles"])


def _prefix_keys(tree: np.ndarray, high: np.ndarray, low: np.ndarray, prefix: int) -> np.ndarray:
    """One number for each tree and prefix of a path."""
    top = high >> np.int64(max(0, 4 - prefix) * 16)
    deep = low >> np.int64((DEPTH - prefix) * 16) if prefix > 4 else np.zeros_like(low)
    return mix(mix(mix(top.astype(np.uint64)) + deep.astype(np.uint64)) + tree.astype(np.uint64)).view(np.int64)


def _tree_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint16).reshape(-1, TREES, DEPTH)
        node = batch.column("node").to_numpy()
        short = np.ascontiguousarray(sketch.reshape(len(node), -1)[:, ::2].astype(np.uint8))
        short = pa.array([s.tobytes() for s in short], pa.binary())
        for tree in range(TREES):
            path = [sketch[:, tree, i:i + 4].astype(np.int64) for i in (0, 4)]
            high, low = (p[:, 0] << 48 | p[:, 1] << 32 | p[:, 2] << 16 | p[:, 3] for p in path)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(node), tree, np.int32)), pa.array(high), pa.array(low), pa.array(node), short],
                names=["tree", "high", "low", "node", "short"])


def _neighbour_edges(prefix: int, agreement: float):
    """Edges between nodes close to each other in a tree's order, reduced to one per node and batch.

    Rows with a null ``b`` name the prefixes (by their keys) that this leaves
    unfinished: those that more nodes share or that may go on in another partition.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            if not batch.num_rows:
                continue
            tree, high, low, node = (batch.column(c).to_numpy() for c in ("tree", "high", "low", "node"))
            short = np.frombuffer(b"".join(batch.column("short").to_pylist()), np.uint8).reshape(len(node), -1)
            rows = [_prefix_keys(tree, high, low, prefix), node, short]
            unfinished = [] if tail else [rows[0][:1]]
            if tail:
                rows = [np.concatenate([a, b]) for a, b in zip(tail, rows)]
            key, node, short = rows
            left, right = [], []
            for gap in range(1, NEIGHBOURS + 1):
                same = np.flatnonzero(key[gap:] == key[:-gap])
                if not len(same):
                    break
                near = same[(short[same] == short[same + gap]).mean(axis=1) >= agreement]
                left.append(near)
                right.append(near + gap)
            else:
                unfinished.append(np.unique(key[same]))
            tail = [r[-NEIGHBOURS:] for r in rows]
            yield _open_prefixes(np.concatenate([*unfinished, key[:0]]))
            if left:
                yield _local_edges(np.concatenate(left), np.concatenate(right), node)
        if tail:
            yield _open_prefixes(tail[0][-1:])

    return run


def _open_prefixes(keys: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.nulls(len(keys), pa.int64())], names=["a", "b"])


def _local_edges(a: np.ndarray, b: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
    """One edge for each node that is linked to an earlier one."""
    roots = local_roots(a, b, len(node))
    own = np.flatnonzero(roots != np.arange(len(node)))
    return pa.RecordBatch.from_arrays([pa.array(node[own]), pa.array(node[roots[own]])], names=["a", "b"])


def _prefixed_paths(sketches: DataFrame, prefix: int) -> DataFrame:
    """Each node's path in every tree, with the key of its prefix."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in _tree_paths(batches):
            keys = _prefix_keys(*(path.column(c).to_numpy() for c in ("tree", "high", "low")), prefix)
            yield path.append_column("prefix", pa.array(keys))

    return sketches.mapInArrow(run, "tree int, high long, low long, node long, short binary, prefix long")


def _edges_to_apart(agreement: float):
    """Edges between the ``apart`` rows of each (prefix, i, j) and its others, one per node."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, group in groupby(rows, key=lambda row: row[:3]):
            apart, node, short = zip(*(row[3:] for row in group))
            apart, node = np.asarray(apart), np.asarray(node)
            short = np.frombuffer(b"".join(short), np.uint8).reshape(len(node), -1)
            one, other = np.flatnonzero(apart), np.flatnonzero(~apart)
            agree = np.zeros((len(one), len(other)), np.uint8)
            for a, b in zip(np.ascontiguousarray(short[one].T), np.ascontiguousarray(short[other].T)):
                agree += a[:, None] == b
            a, b = np.nonzero(agree >= agreement * COMPARED)
            # A node that stands on both sides is one.
            _, same = np.unique(node, return_inverse=True)
            yield _local_edges(same[one[a]], same[other[b]], np.unique(node))

    return run


def _edges_across(sketches: DataFrame, open_prefixes: DataFrame, groups: DataFrame, prefix: int, agreement: float) -> DataFrame:
    """Edges that join the candidate ``groups`` of nodes with an open prefix in common.

    Nodes of the prefix's largest group needn't be compared with each other. All
    others are compared with every node, in blocks on both sides.
    """
    paths = _prefixed_paths(sketches, prefix).select("prefix", "node", "short")
    members = (with_likely_keys(paths, open_prefixes, "prefix")
               .join(open_prefixes, "prefix", "left_semi").join(groups, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    members = stored(members, "prefix-members")
    sizes = (members.groupBy("prefix", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("prefix")
             .agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("all"),
                  (F.sum("n") - F.max("n")).alias("apart")).filter("apart > 0"))
    blocks = lambda n: F.ceil(F.col(n) / SIDE).cast("int")
    placed = members.join(sizes, "prefix").withColumns({"is": blocks("apart"), "js": blocks("all")})
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    apart = placed.filter("component <> largest").select("prefix", own("is").alias("i"), every("js").alias("j"), F.lit(True).alias("apart"), "node", "short")
    others = placed.select("prefix", every("is").alias("i"), own("js").alias("j"), F.lit(False).alias("apart"), "node", "short")
    key = ["prefix", "i", "j"]
    return (apart.union(others).repartition(*key).sortWithinPartitions(*key)
            .mapInArrow(_edges_to_apart(agreement), "a long, b long"))


def exact_links(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Matrix of the pairs of sets whose Jaccard similarity reaches the threshold."""
    sizes = np.asarray([len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.flatnonzero(count > 1)
    position = np.full(len(values), -1)
    position[shared] = np.arange(len(shared))
    column = position[column]
    row, column = row[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, len(shared), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        slab = np.zeros((len(sets), min(4096, len(shared) - start)), np.float32)
        slab[row[a:b], column[a:b] - start] = 1
        common += slab @ slab.T
    # Counts below 2**24 are exact in these matrices.
    linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    np.fill_diagonal(linked, False)
    return linked


def _verify(similarity: float):
    """Exact links inside each (group, block, block), as counts and one edge per node."""

    def judge(key: tuple, rows: list[tuple]) -> list[tuple]:
        blocks = np.asarray([r[0] for r in rows])
        node = np.asarray([r[1] for r in rows])
        copies = np.asarray([r[2] for r in rows])
        linked = exact_links([np.frombuffer(r[3], np.uint32) for r in rows], similarity)
        a, b = np.nonzero(np.triu(linked))
        roots = local_roots(a, b, len(node))
        if key[1] != key[2]:  # Pairs within a block are counted where it meets itself.
            linked &= blocks[:, None] != blocks[None, :]
        links = linked @ copies
        return [(int(n), int(node[r]), int(k)) for n, r, k in zip(node, roots, links)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows, done = None, [], []
        for batch in batches:
            for group, i, j, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if key != (group, i, j):
                    if rows:
                        done += judge(key, rows)
                    key, rows = (group, i, j), []
                rows.append(row)
            if len(done) > 5000:
                yield _edges_batch(done)
                done = []
        if rows:
            done += judge(key, rows)
        if done:
            yield _edges_batch(done)

    return run


def _edges_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["a", "b", "links"])


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row per document: its id, ``class_id``, ``links`` and ``copies``.

    Documents connected by similar pairs share the class, named by its smallest
    id. ``links`` counts the other documents that are similar to this one,
    ``copies`` those with the same shingles, itself included. Words are compared
    in lower case and without punctuation. Texts without words (null and empty
    ones too) are copies of each other. Repeated rows count as documents.
    """
    spark = docs.sparkSession
    narrow = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    sketches = stored(narrow.mapInArrow(_sketches, "id long, node long, sketch binary, shingles binary"), "sketches")
    nodes = sketches.groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("least_id"),
                                         F.max(F.length("shingles")).alias("bytes"))

    distinct = stored(sketches.filter("sketch is not null").select("node", "sketch").dropDuplicates(["node"]), "distinct")
    prefix, agreement = least_prefix(similarity, recall), least_agreement(similarity, recall)
    # Most prefixes belong to one node, which has no neighbours there.
    prefixes = _prefixed_paths(distinct, prefix).groupBy("prefix").agg(F.count(F.lit(1)).alias("n"))
    paths = with_likely_keys(_prefixed_paths(distinct, prefix), prefixes.filter("n > 1"), "prefix").drop("prefix")
    ordered = paths.repartitionByRange("tree", "high", "low", "node").sortWithinPartitions("tree", "high", "low", "node")
    near = stored(ordered.mapInArrow(_neighbour_edges(prefix, agreement), "a long, b long"), "neighbours")
    candidates = connected_components(near.filter("b is not null"))
    open_prefixes = near.filter("b is null").select(F.col("a").alias("prefix")).distinct()
    across = stored(_edges_across(distinct, open_prefixes, candidates, prefix, agreement), "edges-across")
    if not across.isEmpty():
        candidates = connected_components(across.union(candidates.select("node", "component")))

    # One row per text before the join, so that its copies don't meet in one task.
    sets = with_likely_keys(sketches.select("node", "shingles"), candidates, "node").dropDuplicates(["node"])
    members = candidates.join(nodes, "node")
    sizes = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK), F.ceil(F.sum("bytes") / BLOCK_BYTES)).cast("int").alias("blocks"))
    placed = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    sets = sets.join(placed, "node")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = sets.select("component", "block", "node", "copies", "shingles", other).select(
        "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        "block", "node", "copies", "shingles")
    key = ["component", "i", "j"]
    checked = stored(pairs.repartition(*key).sortWithinPartitions(*key, "node")
                     .mapInArrow(_verify(similarity), "a long, b long, links long"), "links")

    classes = connected_components(checked.filter("a <> b").select("a", "b"))
    links = checked.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = nodes.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("least_id").alias("class_id"))
    result = named.join(names, "component").join(links, "node", "left").select(
        "node", "class_id", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return sketches.select("id", "node").join(result, "node").select(
        F.col("id").alias(id_col), "class_id", "links", "copies")
