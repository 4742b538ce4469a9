"""Removing passages that already stand earlier in the corpus, by equal windows of bytes.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts
earlier: in a document with a smaller doc_id, or earlier in the same one.  In a
suffix order with equal suffixes ordered by position, such a string follows one
that starts earlier and shares its first ``LENGTH`` bytes: its longest previous
factor is at least that long.

Suffixes of a whole corpus can't be ordered in one place, so windows of
``LENGTH`` bytes meet only where they may be equal.  The smallest hash among a
window's short strings depends on its bytes alone; neighbouring windows mostly share it
and stay together as one stretch of text.  Beside that string, its anchor, a
window holds ``2 * HALF`` bytes, so at least half of them on one side.  Stretches
are cut in two by that side and meet by the anchor with its ``HALF`` neighbours,
which few stretches share unless a long passage is repeated.  Those that are
equal as a whole are settled by their digests, and only where different ones
meet are their windows compared, each dealt out by a hash of all its bytes.  Each scan task settles its own text first, by ordering such windows, so
of a passage that stands everywhere one window per task and place in it goes on,
whatever text follows it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.llm.exact_dedup import NO_ID
from playpulse.sources.publish import materialize

LENGTH = 100
#: Bytes of the strings whose smallest hash places a window.
GRAM = 24
HALF = (LENGTH - GRAM) // 2
#: Windows of a text that are hashed at once; a power of two.
SEGMENT = 2**17
_POSITIONS = np.arange(2 * SEGMENT, dtype=np.uint64)
#: Bytes that are settled or ordered at once.
BLOCK_BYTES = 24_000_000
ORDER_BYTES = 2_000_000

#: Rows with a place are stretches; the others are runs of bytes to remove, and ``windows`` is their length.
STRETCHES = "key long, digest long, doc long, start int, windows int, open boolean"


def stretches(text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Key, first window, number of windows and anchor of each stretch of a text given as bytes.

    The windows of a stretch share the first of their smallest hashes, so no two
    of them are equal.
    """
    parts = [_stretches(text[at : at + SEGMENT + LENGTH - 1], at) for at in range(0, len(text) - LENGTH + 1, SEGMENT)]
    return tuple(map(np.concatenate, zip(*parts))) if parts else (np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3)


def _stretches(text: np.ndarray, offset: int) -> tuple[np.ndarray, ...]:
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    n = len(text) - GRAM + 1
    hashes = words[:n] * np.uint64(0x9E3779B97F4A7C15)
    for at in (8, 16):
        hashes ^= hashes >> np.uint64(29)
        hashes += words[at : at + n]
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    # The position in the lowest bits makes the first of equal hashes the smallest.
    position = np.uint64(2 * SEGMENT - 1)
    least = (hashes & ~position) | _POSITIONS[:n]
    width, need = 1, LENGTH - GRAM + 1
    while width < need:
        step = min(width, need - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    anchors = (least[starts] & position).astype(np.int64)
    return hashes[anchors], starts + offset, np.diff(np.append(starts, len(least))), anchors + offset


def repeats_earlier(text: np.ndarray, windows: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For windows at rising positions of ``text``, whether their longest previous factor has ``LENGTH`` bytes or more.

    ``places`` numbers where each window stands in the corpus; windows of one
    place, which repeated rows bring, are not earlier than one another.
    """
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    ranks = np.ndarray(len(text), ">u8", padded, strides=(1,)).astype(np.uint64)
    bits, covered = np.uint64(len(text).bit_length()), 8
    # Ranks by the first bytes join to ranks by more: as many as fit in a number.
    most = 64 // int(bits)
    while True:
        _, ranks = np.unique(ranks, return_inverse=True)
        if covered == LENGTH:
            break
        ranks = ranks.astype(np.uint64)
        joined, at = ranks.copy(), 0
        for _ in range(most - 1):
            step = min(covered, LENGTH - covered - at)
            if step <= 0:
                break
            at += step
            joined <<= bits
            joined[:-at] |= ranks[at:]
        ranks, covered = joined, covered + at
    found = ranks[windows]
    order = np.argsort(found, kind="stable")
    found, places = found[order], places[order]
    first = np.concatenate([[True], found[1:] != found[:-1]])
    earliest = places[np.maximum.accumulate(np.where(first, np.arange(len(found)), 0))]
    repeated = np.empty(len(found), bool)
    repeated[order] = places != earliest
    return repeated


def order_windows(texts: list[bytes], windows: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``repeats_earlier`` for all windows of stretches in corpus order, joined in one array."""
    ends = np.cumsum([0, *map(len, texts)])
    within = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    begin = np.repeat(starts, windows) + within
    docs = np.repeat(np.cumsum(np.concatenate([[0], docs[1:] != docs[:-1]])), windows)
    places = docs * np.int64(2**33) + begin
    return repeats_earlier(np.frombuffer(b"".join(texts), np.uint8), np.repeat(ends[:-1], windows) + within, places)


def _runs(flags: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of equal flags within each stretch: number of the stretch, first window in it, windows, flag."""
    begin = np.cumsum(windows) - windows
    edge = np.concatenate([[True], flags[1:] != flags[:-1]])
    edge[begin] = True
    edge = np.flatnonzero(edge)
    stretch = np.searchsorted(begin, edge, side="right") - 1
    return stretch, edge - begin[stretch], np.diff(np.append(edge, len(flags))), flags[edge]


def settle_block(ids: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """What can be decided within a block.

    Gives the runs of bytes to remove (rows doc, start, stop) and the stretches
    left to compare with other blocks (rows key, digest, doc, start, windows), cut as ``halves`` does.
    """
    order = np.argsort(ids, kind="stable")
    ids, texts = ids[order], [texts[i] for i in order]
    found = [stretches(np.frombuffer(t, np.uint8)) for t in texts]
    keys, starts, windows, anchors = (np.concatenate([f[i] for f in found]) for i in range(4))
    owner = np.repeat(np.arange(len(texts)), [len(f[0]) for f in found])
    if not len(keys):
        return np.empty((3, 0), np.int64), np.empty((5, 0), np.int64)

    def digest(owner, starts, windows):
        stops = (starts + windows + LENGTH - 1).tolist()
        return np.fromiter((xxhash.xxh64_intdigest(texts[d][a:b]) for d, a, b in zip(owner.tolist(), starts.tolist(), stops)), np.uint64, len(owner))

    digests = digest(owner, starts, windows)
    # Stretches of one key, those of equal text together, the earliest first.
    by_text = np.lexsort((digests, keys))
    same_key = np.concatenate([[False], keys[by_text][1:] == keys[by_text][:-1]])
    same_text = same_key & np.concatenate([[False], digests[by_text][1:] == digests[by_text][:-1]])
    first = by_text[np.maximum.accumulate(np.where(~same_text, np.arange(len(keys)), 0))]
    copy = np.zeros(len(keys), bool)
    copy[by_text] = (ids[owner[by_text]] != ids[owner[first]]) | (starts[by_text] != starts[first])
    removed = [np.stack([owner[copy], starts[copy], (starts + windows)[copy]])]
    # Keys with several texts left: their windows are ordered.
    left = by_text[~copy[by_text]]
    groups = np.flatnonzero(np.concatenate([[True], keys[left][1:] != keys[left][:-1]]))
    sizes = np.diff(np.append(groups, len(left)))
    alone, todo = left[np.repeat(sizes == 1, sizes)], left[np.repeat(sizes > 1, sizes)]
    stay = [np.stack([owner, starts, windows, anchors])[:, alone]]
    ends = np.flatnonzero(np.append(keys[todo][1:] != keys[todo][:-1], True)) + 1 if len(todo) else []
    size, at = np.cumsum(windows[todo] + LENGTH - 1), 0
    while at < len(todo):
        stop = ends[min(np.searchsorted(ends, np.searchsorted(size, ORDER_BYTES + (size[at - 1] if at else 0)), side="left"), len(ends) - 1)]
        stop = stop if stop > at else ends[np.searchsorted(ends, at, side="right")]
        part, at = np.sort(todo[at:stop]), stop
        cuts = [texts[d][a:b] for d, a, b in zip(owner[part].tolist(), starts[part].tolist(), (starts + windows)[part] + LENGTH - 1)]
        again = order_windows(cuts, windows[part], ids[owner[part]], starts[part])
        stretch, begin, n, gone = _runs(again, windows[part])
        doc, begin = owner[part][stretch], starts[part][stretch] + begin
        removed.append(np.stack([doc, begin, begin + n])[:, gone])
        stay.append(np.stack([doc, begin, n, anchors[part][stretch]])[:, ~gone])
    doc, core, place, start, n = halves(*np.concatenate(stay, axis=1))
    around = np.fromiter((xxhash.xxh64_intdigest(texts[d][a : a + HALF + GRAM], side) for d, a, side in zip(doc.tolist(), core.tolist(), place.tolist())), np.uint64, len(doc))
    removed = _joined(np.concatenate(removed, axis=1))
    removed[0] = ids[removed[0]]
    return removed, np.stack([around.view(np.int64), digest(doc, start, n).view(np.int64), ids[doc], start, n])


def halves(doc: np.ndarray, start: np.ndarray, windows: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches cut by whether their windows hold ``HALF`` bytes before the anchor (side 0) or not (side 1).

    Gives document, start of the bytes that all such windows with this anchor
    hold, side, first window and number of windows.
    """
    before = np.clip(anchor - HALF + 1 - start, 0, windows)
    one, two = before > 0, before < windows
    parts = [
        (doc[one], (anchor - HALF)[one], np.zeros(one.sum(), np.int64), start[one], before[one]),
        (doc[two], anchor[two], np.ones(two.sum(), np.int64), (start + before)[two], (windows - before)[two]),
    ]
    return tuple(map(np.concatenate, zip(*parts)))


def _joined(runs: np.ndarray) -> np.ndarray:
    """Runs of windows (doc, start, stop) as runs of bytes, those that touch made one."""
    doc, start, stop = runs[:, np.lexsort((runs[1], runs[0]))]
    reach = np.maximum.accumulate((doc << 33) + stop + LENGTH - 1)
    new = np.concatenate([[True], (doc[1:] << 33) + start[1:] > reach[:-1]])[: len(doc)]
    last = np.append(np.flatnonzero(new)[1:], len(doc)) - 1 if len(doc) else np.empty(0, np.int64)
    return np.stack([doc[new], start[new], reach[last] & (2**33 - 1)])


def _batch(columns, names) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def settle_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of stretches in the order of their columns, copies of an earlier one as runs to remove, and those that meet different ones.

    A stretch that meets no other is dropped.  Only the first of the last equal
    stretches is held, however many have one key.
    """
    last, told = np.empty((5, 0), np.int64), False
    for batch in batches:
        still_open = batch.column(5).to_numpy(zero_copy_only=False)
        columns = np.stack([c.to_numpy().astype(np.int64) for c in batch.columns[:5]])
        yield _rows(columns[:, ~still_open], False)
        rows = np.concatenate([last, columns[:, still_open]], axis=1)
        if not rows.shape[1]:
            continue
        key, text = rows[0], rows[[0, 1, 4]]
        new = np.concatenate([[True], (text[:, 1:] != text[:, :-1]).any(axis=0)])
        heads = np.flatnonzero(new)
        first = heads[np.cumsum(new) - 1]
        copies = rows[:, (rows[2:4] != rows[2:4, first]).any(axis=0)]
        copies[4] += LENGTH - 1
        yield _rows(copies, False)
        beside = key[heads][1:] == key[heads][:-1]
        differs = np.concatenate([[told], beside]) | np.append(beside, False)
        send = differs.copy()
        send[0] &= not (last.shape[1] and told)
        yield _rows(rows[:, heads[send]], True)
        last, told = rows[:, heads[-1:]], bool(differs[-1])


def _rows(columns: np.ndarray, still_open: bool) -> pa.RecordBatch:
    kinds = [np.int64, np.int64, np.int64, np.int32, np.int32]
    return _batch([*(c.astype(k) for c, k in zip(columns, kinds)), np.full(columns.shape[1], still_open)], ["key", "digest", "doc", "start", "windows", "open"])


def packed(docs: DataFrame) -> DataFrame:
    """``doc, content`` with each text compressed, since it is sent on whole."""

    def pack(batches):
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            yield _batch([batch.column(0), pa.array([compress(t.as_py()) for t in batch.column(1)], pa.binary())], ["doc", "content"])

    return docs.mapInArrow(pack, "doc long, content binary")


def _unpacked(column: pa.Array) -> Iterator[bytes]:
    return map(zstandard.ZstdDecompressor().decompress, column.to_pylist())


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of bytes to remove (``doc, start, stop``) of ``docs`` (``doc, content``); runs may overlap."""

    def within_tasks(batches):
        def settle(ids, texts):
            (doc, start, stop), stay = settle_block(np.array(ids, np.int64), texts)
            yield _rows(np.stack([doc * 31 + start, doc, doc, start, stop - start]), False)
            for at in range(0, stay.shape[1], 200_000):
                yield _rows(stay[:, at : at + 200_000], True)

        ids, texts, held = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc)
                texts.append(text.as_py())
                held += len(texts[-1])
                if held > BLOCK_BYTES:
                    yield from settle(ids, texts)
                    ids, texts, held = [], [], 0
        if texts:
            yield from settle(ids, texts)

    placed = docs.mapInArrow(within_tasks, STRETCHES).repartition("key").sortWithinPartitions("key", "digest", "windows", "doc", "start")
    found = materialize(placed.mapInArrow(settle_keys, STRETCHES), "shared-stretches")
    runs = found.where("NOT open").select("doc", "start", (F.col("start") + F.col("windows")).alias("stop"))
    # A document has no more stretches than bytes.
    mixed = found.where("open").groupBy("doc").agg(F.collect_list(F.struct("start", "windows")).alias("stretches"))
    return runs.union(repeated_windows(mixed.join(packed(docs), "doc").select("doc", "content", "stretches")))


def marked_windows(stretches: DataFrame) -> DataFrame:
    """``mark, doc, start`` for each window of the ``stretches`` of ``doc, content``; equal windows have equal marks."""

    def mark(batches):
        for batch in batches:
            for doc, text, stretches in zip(batch.column(0).to_pylist(), _unpacked(batch.column(1)), batch.column(2).to_pylist()):
                starts = [i for s in stretches for i in range(s["start"], min(s["start"] + s["windows"], len(text) - LENGTH + 1))]
                marks = np.fromiter((xxhash.xxh64_intdigest(text[i : i + LENGTH]) for i in starts), np.uint64, len(starts))
                yield _batch([marks.view(np.int64), np.full(len(starts), doc), np.array(starts, np.int32)], ["mark", "doc", "start"])

    return stretches.mapInArrow(mark, "mark long, doc long, start int")


def repeated_windows(stretches: DataFrame) -> DataFrame:
    """Runs (``doc, start, stop``) of the windows that also stand earlier in one of the stretches."""
    place = F.struct("doc", "start")
    first = F.min(place).over(Window.partitionBy("mark"))
    later = marked_windows(stretches).withColumn("first", first).where(place != F.col("first"))
    return later.select("doc", "start", (F.col("start") + LENGTH).alias("stop"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each document: ``doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256``.

    ``kept`` holds the remaining UTF-8 bytes; a cut may fall inside a
    character.  A null text counts as empty, and a row without doc_id comes
    before all others.  Rows that share a doc_id count as one document and don't
    repeat each other; if their texts differ, each loses what any of them loses.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("content"))
    runs = repeated_runs(rows).groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("runs"))

    def cut(batches):
        for batch in batches:
            out = []
            for doc, text, runs in zip(batch.column(0).to_pylist(), _unpacked(batch.column(1)), batch.column(2)):
                kept, at, spans = [], 0, 0
                for start, stop in sorted((r["start"], r["stop"]) for r in runs.as_py() or []):
                    if start >= len(text):
                        break
                    if start > at or not spans:
                        kept.append(text[at:start])
                        spans += 1
                    at = max(at, min(stop, len(text)))
                kept = b"".join([*kept, text[at:]])
                out.append((None if doc == NO_ID else doc, len(text), len(text) - len(kept), spans, kept, sha256(kept).hexdigest()))
            if out:
                doc, size, removed, spans, kept, digest = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary()), pa.array(digest)],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
                )

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    return packed(rows).join(runs, "doc", "left").mapInArrow(cut, schema)
