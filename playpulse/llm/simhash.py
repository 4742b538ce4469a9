"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits also differ little in how many bits each
segment holds: the Manhattan distance of the segment counts never exceeds the
number of differing bits.  Fingerprints are placed on a grid of these counts,
compared with those in the same cells by the counts first, and verified bit by
bit.  With ``d`` differing bits spread over ``2 d`` blocks of segments, at
least ``d`` blocks hold equal counts, so a cell is a choice of ``d`` blocks and
their counts, and no pair within the distance is missed.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.llm.components import components
from playpulse.llm.exact_dedup import NO_ID
from playpulse.sources.publish import materialize

SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4

#: The lower bit of each two-bit segment.
_LOWER = 0x5555555555555555


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """64 bits, each set where more than half of the shingles' XXH64 values have it; 0 for a text without words.

    Only A-Z are lower-cased, words end at ASCII white space, and a text of
    fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < words_per_shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 60_000):
        bits = np.unpackbits(hashes[at : at + 60_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``id, key, fingerprint`` for each row; a missing doc_id becomes the smallest long, and ``key`` tells texts apart."""

    def work(batches):
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words_per_shingle) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found.view(np.int64))], ["id", "key", "fingerprint"])

    return docs.select(*row_key(docs), F.col("text").cast("string")).mapInArrow(work, "id long, key long, fingerprint long")


def row_key(docs: DataFrame) -> list[Column]:
    """What rows are told apart by: doc_id and a hash of the text."""
    return [F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(docs["text"].cast("string")).alias("key")]


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def segment_counts(fingerprint: Column) -> Column:
    """The bit count of each two-bit segment, written in unary (00, 01, 11): differing bits then add up to the Manhattan distance."""
    upper, lower = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(F.lit(_LOWER)), fingerprint.bitwiseAND(F.lit(_LOWER))
    return upper.bitwiseOR(lower).bitwiseOR(F.shiftleft(upper.bitwiseAND(lower), 1))


def cell_masks(max_bits: int) -> list[int]:
    """The bits of each choice of ``max_bits`` out of ``2 * max_bits`` blocks of whole segments."""
    edges = [2 * round(32 * i / (2 * max_bits)) for i in range(2 * max_bits + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(blocks, max_bits)]


def cell_links(prints: np.ndarray, ids: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Links that join what is within ``max_bits`` in one cell, at most one for each fingerprint.

    A fingerprint is compared only with those that no link has reached yet, so
    a cell full of near copies takes few comparisons.
    """
    upper, lower = (prints >> np.uint64(1)) & np.uint64(_LOWER), prints & np.uint64(_LOWER)
    counts = upper | lower | ((upper & lower) << np.uint64(1))
    left, links = np.arange(len(prints)), []
    while left.size > 1:
        reached, left = [left[0]], left[1:]
        while reached and left.size:
            at = reached.pop()
            near = np.flatnonzero(np.bitwise_count(counts[left] ^ counts[at]) <= max_bits)
            near = near[np.bitwise_count(prints[left[near]] ^ prints[at]) <= max_bits]
            if near.size:
                links.append(np.stack([np.full(near.size, ids[at]), ids[left[near]]]))
                reached.extend(left[near])
                left = np.delete(left, near)
    return links


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` between the ids of distinct fingerprints (``id, fingerprint``) that keep every near pair connected."""
    counts = segment_counts(F.col("fingerprint"))
    masks = [F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(m))) for i, m in enumerate(cell_masks(max_bits))]
    cells = distinct.select(F.explode(F.array(*masks)).alias("cell"), "fingerprint", "id")

    def work(batches):
        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            held = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
            # The last cell may go on in the next batch.
            whole = np.searchsorted(held[0], held[0][-1]) if len(held[0]) else 0
            yield from compare(*(h[:whole] for h in held))
            held = [h[whole:] for h in held]
        yield from compare(*held)

    def compare(cell, prints, ids):
        prints = prints.view(np.uint64)
        starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]])) if len(cell) else np.empty(0, np.int64)
        sizes = np.diff(np.append(starts, len(cell)))
        pairs = starts[sizes == 2]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
        links = [np.stack([ids[pairs], ids[pairs + 1]])]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            links += cell_links(prints[start : start + size], ids[start : start + size], max_bits)
        a, b = np.concatenate(links, axis=1)
        if len(a):
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return cells.repartition("cell").sortWithinPartitions("cell", "id").mapInArrow(work, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    a component is named by the smallest doc_id that links reach.  A null text
    counts as empty; empty texts have fingerprint 0 and are linked like others.
    Rows with one doc_id are one document, and so are rows without any.
    """
    if not 1 <= max_bits <= 16:
        raise ValueError("max_bits must be from 1 to 16")
    prints = materialize(fingerprints(docs, words_per_shingle), "fingerprints")
    # Rows with one doc_id but other texts tie their fingerprints together.
    repeated = prints.groupBy("id").agg(F.min("fingerprint").alias("x"), F.max("fingerprint").alias("y")).where("x <> y").select("id")
    owners = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    shared = prints.join(repeated, "id").join(owners, "fingerprint").select(F.col("id").alias("a"), F.col("first").alias("b"))
    links = materialize(near_links(owners.withColumnRenamed("first", "id"), max_bits).union(shared), "near-links")
    found = components(links).withColumnRenamed("node", "first")
    named = owners.join(found, "first", "left").select("fingerprint", F.coalesce("component", "first").alias("component"))
    return prints.join(named, "fingerprint").select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.nullif("component", F.lit(NO_ID)).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs``, with all their columns, without near copies of a row that stays.

    Of each component the row with the smallest doc_id stays.  Rows are grouped
    by their text alone, also where they share a doc_id or have none; only rows
    equal in both doc_id and text stay or go together.
    """
    prints = materialize(fingerprints(docs, words_per_shingle), "fingerprints")
    owners = prints.groupBy("fingerprint").agg(F.min(F.struct("id", "key")).alias("row"))
    owners = materialize(owners.withColumn("node", F.col("fingerprint")), "distinct-fingerprints")
    links = materialize(near_links(owners.select("fingerprint", F.col("node").alias("id")), max_bits), "near-links")
    named = owners.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    kept = named.groupBy("component").agg(F.min("row").alias("row")).select("row.*")
    dropped = materialize(prints.join(kept, ["id", "key"], "left_anti").select(F.struct("id", "key").alias("row")).distinct(), "near-copies")
    packed = docs.select(F.struct(*row_key(docs)).alias("row"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("whole"))
    return packed.join(dropped, "row", "left_anti").select("whole.*")
