"""Exact deduplication: radix tries find the owner of every distinct text.

Each scan task first folds its own copies in a trie, so a text goes over the
network once per task however many copies there are.  Texts then meet by length
and content hash, and tries compare them byte by byte and settle who owns them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes a trie holds before its largest subtree is written out.
TRIE_BYTES = 48_000_000

#: Stands for a missing doc_id, before all others.
NO_ID = -(2**63)


class _Node:
    __slots__ = ("label", "children", "owner", "copies")

    def __init__(self, label: bytes):
        self.label, self.children, self.owner, self.copies = label, {}, None, 0


def _common(a: bytes, b: bytes, at: int) -> int:
    """How many bytes ``a`` shares with ``b[at:]``."""
    if b.startswith(a, at):
        return len(a)
    low, high = 0, min(len(a), len(b) - at)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if b.startswith(a[:middle], at) else (low, middle - 1)
    return low


class RadixTrie:
    """Byte strings with their smallest or largest identifier and number of copies at the terminal nodes."""

    def __init__(self, keep: str = "smallest"):
        self.best = {"smallest": min, "largest": max}[keep]
        self.root, self.held = _Node(b""), 0

    def insert(self, text: bytes, owner: int, copies: int = 1) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = _Node(text[at:])
                self.held += len(text) - at
                node = child
                break
            shared = _common(child.label, text, at)
            if shared < len(child.label):
                upper = _Node(child.label[:shared])
                child.label = child.label[shared:]
                upper.children[child.label[0]] = child
                node.children[text[at]] = child = upper
            node, at = child, at + shared
        node.owner = owner if node.copies == 0 else self.best(node.owner, owner)
        node.copies += copies

    def spill(self) -> Iterator[tuple[bytes, int, int]]:
        """Take out the subtree below the root that holds the most, as (text, owner, copies)."""
        below = {first: _stored(node) for first, node in self.root.children.items()}
        first = max(below, key=below.get)
        node = self.root.children.pop(first)
        self.held = sum(n for other, n in below.items() if other != first)
        return _walk(node, b"")

    def drain(self) -> Iterator[tuple[bytes, int, int]]:
        root, self.root, self.held = self.root, _Node(b""), 0
        return _walk(root, b"")


def _stored(top: _Node) -> int:
    """Bytes that a subtree holds; what its texts share counts once."""
    waiting, size = [top], 0
    while waiting:
        node = waiting.pop()
        size += len(node.label)
        waiting += node.children.values()
    return size


def _walk(top: _Node, prefix: bytes) -> Iterator[tuple[bytes, int, int]]:
    waiting = [(top, prefix)]
    while waiting:
        node, prefix = waiting.pop()
        text = prefix + node.label
        if node.copies:
            yield text, node.owner, node.copies
        waiting += [(child, text) for child in node.children.values()]


def text_owners(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per distinct text: ``text_sha256, keep_id, group_size``.  A null text counts as empty."""

    def fold(batches):
        trie = RadixTrie(keep)
        for batch in batches:
            for owner, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                trie.insert(text.as_py(), owner)
                if trie.held > TRIE_BYTES:
                    yield from _partial(trie.spill())
        yield from _partial(trie.drain())

    def settle(batches):
        trie, last = RadixTrie(keep), None
        for batch in batches:
            owners, texts, copies, lengths, hashes = batch.columns
            for owner, text, n, key in zip(owners.to_pylist(), texts, copies.to_pylist(), zip(lengths.to_pylist(), hashes.to_pylist())):
                # Rows come ordered by key: once it changes, all copies of the texts held are in.
                if key != last and trie.held > TRIE_BYTES:
                    yield from _settled(trie.drain())
                trie.insert(text.as_py(), owner, n)
                last = key
        yield from _settled(trie.drain())

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("owner"), content(docs).cast("binary").alias("content"))
    partial = rows.mapInArrow(fold, "owner long, content binary, copies long")
    keyed = partial.withColumn("length", F.octet_length("content")).withColumn("content_hash", F.xxhash64("content"))
    placed = keyed.repartition("length", "content_hash").sortWithinPartitions("length", "content_hash")
    return placed.mapInArrow(settle, "text_sha256 string, keep_id long, group_size long")


def _partial(found) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for row in found:
        rows.append(row)
        size += len(row[0])
        if size > 8_000_000:
            yield _as_batch(rows)
            rows, size = [], 0
    if rows:
        yield _as_batch(rows)


def _as_batch(rows) -> pa.RecordBatch:
    texts, owners, copies = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(owners, pa.int64()), pa.array(texts, pa.binary()), pa.array(copies, pa.int64())], ["owner", "content", "copies"])


def _settled(found) -> Iterator[pa.RecordBatch]:
    rows = [(sha256(text).hexdigest(), owner, copies) for text, owner, copies in found]
    if rows:
        digests, owners, copies = zip(*rows)
        yield pa.RecordBatch.from_arrays([pa.array(digests), pa.array(owners, pa.int64()), pa.array(copies, pa.int64())], ["text_sha256", "keep_id", "group_size"])


def content(docs: DataFrame):
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def exact_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the smallest (or ``keep="largest"``) doc_id is
    kept.  A null text counts as empty; a row without doc_id comes before all
    others; rows that repeat both text and doc_id share their fate.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(content(docs), 256).alias("text_sha256"))
    found = rows.join(text_owners(docs, keep), "text_sha256")
    keep_id = F.nullif("keep_id", F.lit(NO_ID))
    return found.select("doc_id", keep_id.alias("keep_id"), "group_size", F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The rows of ``docs``, with all their columns, that own their text; a row repeated with its doc_id stays once."""
    marked = docs.select(F.struct("*").alias("row"), F.sha2(content(docs), 256).alias("text_sha256"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("owner"))
    owners = text_owners(docs, keep).withColumnRenamed("keep_id", "owner")
    first = owners.join(marked, ["text_sha256", "owner"]).select("text_sha256", "owner", "group_size", "row")
    single, repeated = first.where("group_size = 1"), first.where("group_size > 1")
    return single.select("row.*").unionByName(repeated.groupBy("text_sha256", "owner").agg(F.first("row").alias("row")).select("row.*"))
