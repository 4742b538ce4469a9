"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a small codebook.

Codebooks are learned by Lloyd's rounds over trees.  The parts of a block of
vectors stand in a tree of boxes, and so do the entries.  Both trees are walked
down together: the distances between two boxes show which entries can't be the
nearest to any part of a node.  A node left with one entry goes to it as a whole,
by the sum it keeps of its parts; only leaves with several entries left are
compared part by part.  All numbers are integers, so the order in which tasks add
up changes nothing.
"""

from __future__ import annotations

import pickle
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.sources.publish import materialize

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096

#: Larger integers count as this, so that squared distances fit in 64 bits.
LARGEST = 2**27
BLOCK_ROWS = 4096
LEAF_ROWS = 16


class BoxTree:
    """Points, ordered so that each level's nodes are runs of equal length, with the nodes' boxes and sums by level.

    Each node is cut in half along its longest side.
    """

    def __init__(self, points: np.ndarray, leaf_rows: int):
        n = len(points)
        self.depth = max(n // leaf_rows, 1).bit_length() - 1
        self.order, self.low, self.high, self.sums = np.arange(n), [], [], []
        for level in range(self.depth + 1):
            edges, ordered = self.edges(level), points[self.order]
            low, high = np.minimum.reduceat(ordered, edges[:-1]), np.maximum.reduceat(ordered, edges[:-1])
            self.low.append(low)
            self.high.append(high)
            self.sums.append(np.add.reduceat(ordered, edges[:-1]))
            if level < self.depth:
                node = np.repeat(np.arange(len(low)), np.diff(edges))
                along = ordered[np.arange(n), np.argmax(high - low, axis=1)[node]]
                self.order = self.order[np.lexsort((along, node))]
        self.points = points[self.order]

    def edges(self, level: int) -> np.ndarray:
        """Where the nodes of a level begin, and the end of the last."""
        return (np.arange(2**level + 1) * len(self.order)) >> level


def nearest(tree: BoxTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point in the tree's order, and each entry's sum and number of points.  Of equally near ones the first."""
    other = BoxTree(entries, 1)
    a = b = np.zeros(1, np.int64)
    found = np.full(len(tree.points), -1)
    sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
    alone = np.diff(other.edges(other.depth)) == 1
    for level in range(1, max(tree.depth, other.depth) + 1):
        if level <= tree.depth:
            a, b = np.concatenate([2 * a, 2 * a + 1]), np.tile(b, 2)
        if level <= other.depth:
            a, b = np.tile(a, 2), np.concatenate([2 * b, 2 * b + 1])
        i, j = min(level, tree.depth), min(level, other.depth)
        past, short = tree.low[i][a] - other.high[j][b], other.low[j][b] - tree.high[i][a]
        least = (np.maximum(np.maximum(past, short), 0) ** 2).sum(axis=1)
        most = (np.minimum(past, short) ** 2).sum(axis=1)
        reach = np.full(2**i, np.iinfo(np.int64).max)
        np.minimum.at(reach, a, most)
        near = least <= reach[a]
        a, b = a[near], b[near]
        if j == other.depth:
            sole = (np.bincount(a, minlength=2**i)[a] == 1) & alone[b]
            edges, entry = tree.edges(i), other.order[other.edges(j)[b[sole]]]
            np.add.at(sums, entry, tree.sums[i][a[sole]])
            np.add.at(counts, entry, np.diff(edges)[a[sole]])
            for node, e in zip(a[sole].tolist(), entry.tolist()):
                found[edges[node] : edges[node + 1]] = e
            a, b = a[~sole], b[~sole]
    # Leaves that several entries may be nearest to.
    maybe = np.zeros((2**tree.depth, len(entries)), bool)
    edges = other.edges(other.depth)
    for node in range(2**other.depth):
        maybe[np.ix_(a[b == node], other.order[edges[node] : edges[node + 1]])] = True
    leaf = np.repeat(np.arange(2**tree.depth), np.diff(tree.edges(tree.depth)))
    left = np.flatnonzero(found < 0)
    best = np.full(len(found), np.iinfo(np.int64).max)
    for e in range(len(entries)):
        at = left[maybe[leaf[left], e]]
        distance = ((tree.points[at] - entries[e]) ** 2).sum(axis=1)
        closer = distance < best[at]
        best[at[closer]], found[at[closer]] = distance[closer], e
    np.add.at(sums, found[left], tree.points[left])
    return found, sums, counts + np.bincount(found[left], minlength=len(entries))


def _cut(vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    """Consecutive parts of integer vectors, equally long where the length allows."""
    edges = [i * vectors.shape[1] // parts for i in range(parts + 1)]
    return [vectors[:, a:b] for a, b in zip(edges, edges[1:])]


def _integers(vectors) -> np.ndarray:
    return np.clip(np.floor(np.asarray(vectors, np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def plant_trees(vectors: DataFrame, length: int, parts: int) -> DataFrame:
    """``ids, labels, trees``: blocks of vectors (``vec_id, label, embedding``) with a tree for each part position."""

    def plant(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                found = _integers(block.column(2).flatten().to_numpy()).reshape(-1, length)
                trees = pickle.dumps([BoxTree(part, LEAF_ROWS) for part in _cut(found, parts)])
                columns = [pa.array([block.column(i).to_pylist()], kind) for i, kind in ((0, pa.list_(pa.int64())), (1, pa.list_(pa.string())))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([trees], pa.binary())], ["ids", "labels", "trees"])

    return vectors.mapInArrow(plant, "ids array<long>, labels array<string>, trees binary")


def improve(blocks: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """One round: every entry becomes the mean, rounded down, of the parts nearest to it; entries without any stay."""

    def add_up(batches):
        sums, counts = [np.zeros_like(c) for c in codebooks], [np.zeros(len(c), np.int64) for c in codebooks]
        for batch in batches:
            for trees in batch.column(0):
                for i, tree in enumerate(pickle.loads(trees.as_py())):
                    _, more, n = nearest(tree, codebooks[i])
                    sums[i] += more
                    counts[i] += n
        for i, (total, n) in enumerate(zip(sums, counts)):
            entry, place = (x.ravel() for x in np.indices(total.shape))
            columns = [np.full(total.size, i), entry, place, total.ravel(), n[entry]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "entry", "place", "total", "n"])

    partial = blocks.select("trees").mapInArrow(add_up, "part long, entry long, place long, total long, n long")
    better = [c.copy() for c in codebooks]
    # One row for each number in the codebooks.
    for part, entry, place, total, n in partial.groupBy("part", "entry", "place").agg(F.sum("total"), F.sum("n")).collect():
        if n:
            better[part][entry, place] = total // n
    return better


def encode(blocks: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """``vec_id, label, code, error``: the nearest entries of each vector's parts, and their squared distances added up."""

    def work(batches):
        for batch in batches:
            for ids, labels, trees in zip(*batch.columns):
                codes, errors = np.empty((len(ids), len(codebooks)), np.uint8), np.zeros(len(ids), np.int64)
                for i, tree in enumerate(pickle.loads(trees.as_py())):
                    found = nearest(tree, codebooks[i])[0]
                    codes[tree.order, i] = found
                    errors[tree.order] += ((tree.points - codebooks[i][found]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([ids.values, labels.values, pa.array([c.tobytes().hex() for c in codes]), pa.array(errors)], ["vec_id", "label", "code", "error"])

    return blocks.mapInArrow(work, "vec_id long, label string, code string, error long")


def codebook_digest(codebooks: list[np.ndarray]) -> str:
    return sha256(",".join(str(x) for c in codebooks for x in c.ravel().tolist()).encode()).hexdigest()


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of ``vectors`` (``vec_id, embedding, label``), as ``encode`` gives them, and the codebooks of the parts.

    Codebooks start from the vectors with the smallest vec_ids, and are shorter
    if there are fewer vectors than entries.  Vectors that are null, empty or
    hold a null or non-finite component are left out, and so are those of
    another length than the first.  Equal vectors get equal codes; repeated rows
    count as often as they stand there.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must be from 1 to 256")
    usable = F.expr("size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>")).where(usable)
    by_id = [F.asc_nulls_last("vec_id"), "embedding"]
    length = (rows.orderBy(*by_id).select(F.size("embedding")).first() or [0])[0]
    rows = rows.where(F.size("embedding") == length)
    first = [r[0] for r in rows.orderBy(*by_id).limit(entries).select("embedding").collect()]
    codebooks = _cut(_integers(first).reshape(len(first), length), parts)
    blocks = materialize(plant_trees(rows, length, parts), "vector-trees")
    for _ in range(rounds if first else 0):
        codebooks = improve(blocks, codebooks)
    return encode(blocks, codebooks), codebooks


def compression_report(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` for each vector that ``compress`` keeps.

    ``label_error`` adds up the errors of all vectors with the same label, those
    without one together.
    """
    codes, codebooks = compress(vectors, parts, entries, rounds)
    codes = materialize(codes, "vector-codes")
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    joined = codes.join(totals, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))
