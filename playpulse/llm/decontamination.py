"""Finding benchmark items inside documents by MinHash containment.

The share of an item's MinHash values that a document holds estimates how much
of the item the document contains, however long the document is.  Items are
partitioned by size: a document is compared only with partitions whose items it
is long enough to contain.  Whatever shares a value is verified by counting the
item's shingles that the document really holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.llm.rows import keep_rows

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: MinHash values per item.  A contained item is missed with probability 0.2 ** 16 at most.
SKETCH_VALUES = 16
#: Characters of benchmark text that a pass over the documents looks for; a larger benchmark takes more passes.
BLOCK_CHARS = 2_000_000

_WORD = re.compile(r"[^\W_]+")
#: Signs outside ASCII that part words, such as curly quotes, dashes and Chinese stops.
_WIDE_SIGN = re.compile(r"[^\w\x00-\x7f]")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_INSIDE = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
#: Weights of the characters of a word by position; they repeat in very long words.
_WEIGHT = np.random.default_rng(8).integers(1, 2**63, 1024, dtype=np.uint64) | np.uint64(1)


def words_of(text: str) -> list[str]:
    """Lower-cased words without punctuation."""
    return _WORD.findall(text.lower())


def shingles(text: str, size: int = SHINGLE_WORDS) -> set[tuple[str, ...]]:
    """Distinct runs of ``size`` words."""
    words = words_of(text)
    return set(zip(*(words[i:] for i in range(size))))


def word_hashes(text: str) -> np.ndarray:
    """Hashes of a text's words, which are those of ``words_of``."""
    text = text.lower()
    if not text.isascii():
        # Bytes outside ASCII count as letters below.
        text = _WIDE_SIGN.sub(" ", text)
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    inside = np.concatenate([[False], _INSIDE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    position = np.arange(len(data)) - np.repeat(np.append(starts, len(data)), np.diff(np.concatenate([[0], starts[1:], [len(data)], [len(data)]])))
    weighted = _VALUE[data] * _WEIGHT[position & 1023]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighted)])
    words = sums[stops] - sums[starts]
    return (words ^ (words >> np.uint64(31))) * _MIX


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``size`` words, given the hashes of the words."""
    n = len(words) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    found = words[:n].copy()
    for i in range(1, size):
        found = (found ^ (found >> np.uint64(29))) * _MIX + words[i : i + n]
    return found ^ (found >> np.uint64(32))


class ItemIndex:
    """MinHash sketches of benchmark items, partitioned by powers of two of their number of shingles.

    An item of fewer than ``SHINGLE_WORDS`` words has one shingle, all its words
    in a row, and stands in partitions for shingles of that size.  Items of fewer
    than ``min_words`` words are left out.
    """

    def __init__(self, items: list[tuple[int, str]], min_words: int = 1):
        self.items: list[tuple[int, set[tuple[str, ...]]]] = []
        seeds = np.random.default_rng(9).integers(1, 2**63, SKETCH_VALUES, dtype=np.uint64) | np.uint64(1)
        values: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for item, text in items:
            words = len(words_of(text or ""))
            if words < max(min_words, 1):
                continue
            size = min(words, SHINGLE_WORDS)
            found = shingles(text, size)
            hashes = np.unique(shingle_hashes(word_hashes(text), size))
            mixed = hashes[None, :] * seeds[:, None]
            least = np.argmin(mixed ^ (mixed >> np.uint64(32)), axis=1)
            values.setdefault((size, len(found).bit_length()), []).extend((int(h), len(self.items)) for h in np.unique(hashes[least]))
            self.items.append((item, found))
        #: For each size of shingles, partitions from the fewest shingles on.
        self.partitions: dict[int, list[tuple]] = {}
        for (size, bits), sketch in sorted(values.items()):
            sketch.sort()
            keys = np.array([v for v, _ in sketch], np.uint64)
            maybe = np.zeros(1 << 20, bool)
            maybe[(keys & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
            self.partitions.setdefault(size, []).append((1 << (bits - 1), keys, np.array([i for _, i in sketch]), maybe))

    def search(self, text: str, min_containment: float) -> list[tuple[int, float]]:
        """Items of which ``text`` holds at least ``min_containment``, with that share."""
        words, shares = word_hashes(text), []
        for size, partitions in self.partitions.items():
            candidates = self._candidates(shingle_hashes(words, size), partitions, min_containment)
            if candidates:
                own = shingles(text, size)
                shares += [(i, len(self.items[i][1] & own) / len(self.items[i][1])) for i in candidates]
        return [(self.items[i][0], share) for i, share in sorted(shares) if share >= min_containment]

    @staticmethod
    def _candidates(hashes: np.ndarray, partitions: list[tuple], min_containment: float) -> set[int]:
        """Places of the items that share a sketch value with a text's ``hashes``."""
        low = (hashes & np.uint64((1 << 20) - 1)).astype(np.int64)
        candidates: set[int] = set()
        for fewest, keys, owners, maybe in partitions:
            if len(hashes) < min_containment * fewest:
                break
            hits = hashes[maybe[low]]
            if len(hits):
                left, right = np.searchsorted(keys, hits, "left"), np.searchsorted(keys, hits, "right")
                for a, b in set(zip(left.tolist(), right.tolist())):
                    candidates.update(owners[a:b].tolist())
        return candidates


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``doc_id, item_id, containment`` for each document and benchmark item it contains.

    Containment is the share of the item's distinct five-word shingles that
    stand in the document.  An item of fewer words is contained where all its
    words stand in a row.  Items without a word are never found; null texts
    count as empty.  Repeated rows give repeated
    results.
    """
    return reduce(DataFrame.union, [_search(docs, index, min_containment) for index in _indexes(benchmark)])


def _indexes(benchmark: DataFrame, min_words: int = 1) -> Iterator[ItemIndex]:
    """Indexes of the benchmark's items, each over a fixed amount of text."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    for block in range(blocks):
        queries = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield ItemIndex([tuple(q) for q in queries], min_words)


def _search(docs: DataFrame, index: ItemIndex, min_containment: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches):
        index = shared.value
        for batch in batches:
            hits = [(doc, item, share) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)) for item, share in index.search(text.as_py() or "", min_containment)]
            if hits:
                doc, item, share = zip(*hits)
                yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(item, pa.int64()), pa.array(share, pa.float64())], ["doc_id", "item_id", "containment"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, "doc_id long, item_id long, containment double")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT, min_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs``, with all their columns, that contain no benchmark item.

    Items of fewer than ``min_words`` words, such as one-word answers, remove
    nothing, because clean texts hold them too; ``benchmark_overlaps`` reports them.
    Each row is judged by its own text, also where rows share a doc_id or have none.
    """
    for index in _indexes(benchmark, min_words):
        docs = _without(docs, index, min_containment)
    return docs


def _without(docs: DataFrame, index: ItemIndex, min_containment: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def judge():
        index = shared.value
        return lambda texts: ([not index.search(text, min_containment) for text in texts], {})

    return keep_rows(docs, judge)
