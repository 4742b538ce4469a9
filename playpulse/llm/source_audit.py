"""How much the wording of a language's sources differs, and by which terms.

Terms are counted by sorting pointers to where they start in the text buffers
of Arrow batches: by their first eight bytes, and wherever those are equal by
the next eight, until all that is equal stands in one run.  The sort is stable,
so the documents of a run are in order too, and one walk over the runs gives
how often a term occurs and in how many documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playpulse.sources.publish import materialize

MIN_DOCUMENTS = 10
TOP_TERMS = 10
#: Parts into which a group's terms share one whole.
SCALE = 1_000_000_000

#: Bytes of text whose terms are sorted at once; a longer document is sorted alone.
SHARD_BYTES = 8_000_000

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_LOWERED = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
#: A-Z, a-z and every byte of a character outside ASCII.
_IN_TERM = _UPPER | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)


def term_pointers(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where terms start and how long they are; no term crosses an offset, where a document begins."""
    inside = _IN_TERM[text]
    before, after = np.zeros(len(text), bool), np.zeros(len(text), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(text))]
    before[edges], after[edges - 1] = False, False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1 - starts


def sort_pointers(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the terms by their bytes, and where in that order a new term begins."""
    eights = np.ndarray(len(text), ">u8", np.concatenate([text, np.zeros(8, np.uint8)]), strides=(1,))

    def key(which: np.ndarray, depth: int) -> np.ndarray:
        left = np.clip(lengths[which] - depth, 0, 8)
        found = eights[np.minimum(starts[which] + depth, len(text) - 1)].astype(np.uint64)
        # No term holds a zero byte, so zeros mark its end.
        cut = (8 * (8 - np.maximum(left, 1))).astype(np.uint64)
        return np.where(left > 0, found >> cut << cut, np.uint64(0))

    every = np.arange(len(starts))
    keys = key(every, 0)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(starts)]
    depth = 8
    while True:
        run = np.cumsum(new) - 1
        longer = np.zeros(len(starts), bool)
        longer[run[lengths[order] > depth]] = True
        at = np.flatnonzero(longer[run])
        if not len(at):
            return order, new
        keys, runs = key(order[at], depth), run[at]
        by = np.lexsort((keys, runs))
        order[at], keys = order[at][by], keys[by]
        new[at[1:]] |= keys[1:] != keys[:-1]
        depth += 8


def count_shard(text: np.ndarray, offsets: np.ndarray, groups: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of documents, and for each term and group: number of the term, group, occurrences, documents."""
    text = _LOWERED[text]
    starts, lengths = term_pointers(text, offsets)
    if not len(starts):
        return [], *[np.empty(0, np.int64)] * 4
    order, new = sort_pointers(text, starts, lengths)
    docs = np.searchsorted(offsets, starts, side="right") - 1
    docs, run = docs[order], np.cumsum(new) - 1
    first = new.copy()
    first[1:] |= docs[1:] != docs[:-1]
    width = int(groups.max()) + 1
    pairs, at, n = np.unique(run * width + groups[docs], return_inverse=True, return_counts=True)
    raw, heads = text.tobytes(), order[new]
    terms = [raw[a:b] for a, b in zip(starts[heads].tolist(), (starts + lengths)[heads].tolist())]
    return terms, pairs // width, pairs % width, n, np.bincount(at[first], minlength=len(pairs))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, documents`` over all rows; each (lang, source) also has a row with the empty term and zeros."""

    def count(batches):
        for batch in batches:
            texts = batch.column(2).cast(pa.large_string())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            group = {}
            codes = np.array([group.setdefault(pair, len(group)) for pair in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())], np.int64)
            names = [pa.array(column, pa.string()) for column in zip(*group)]
            zeros = np.zeros(len(group), np.int64)
            if group:
                yield _rows(*names, pa.array([""] * len(group)), zeros, zeros)
            data, at = texts.buffers()[2], 0
            while at < len(texts):
                stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SHARD_BYTES, side="right")) - 1)
                size = int(offsets[stop] - offsets[at])
                if size:
                    text = np.frombuffer(data, np.uint8, size, int(offsets[at]))
                    terms, term, own, n, documents = count_shard(text, offsets[at:stop] - offsets[at], codes[at:stop])
                    if terms:
                        yield _rows(*(name.take(pa.array(own)) for name in names), pa.array(terms, pa.binary()).cast(pa.string()).take(pa.array(term)), n, documents)
                at = stop

    def text(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)

    partial = docs.select(text("lang"), text("source"), text("text")).mapInArrow(count, "lang string, source string, term string, n long, documents long")
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _rows(lang, source, term, n, documents) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([lang, source, term, pa.array(n, pa.int64()), pa.array(documents, pa.int64())], ["lang", "source", "term", "n", "documents"])


def _share(n: str, total: str) -> str:
    """A term's part of ``SCALE``, two occurrences being added to each of the ``v`` terms; exact beyond 64 bits."""
    return f"1 + CAST({SCALE} AS DECIMAL(10, 0)) * ({n} + 2) div ({total} + 2 * v)"


def _apart(p: str, q: str) -> str:
    return f"({p} - {q}) * ({p} - {q}) div ({p} + {q})"


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: how far each source of a language is from the others, and its own terms.

    Part ``pair`` has every other source of the language, the one that differs
    most first.  Part ``term`` has up to ``top`` terms that the source uses more
    than the language does.  Only terms in at least ``min_documents`` rows of the
    language count; each share is smoothed by two occurrences.  A null text, lang
    or source counts as empty; a source without such terms still has its pairs.
    Repeated rows count as further documents, and other columns are not read.
    """
    counts = materialize(term_counts(docs), "term-counts")
    by_source = F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("found")
    # A term has one entry for each source at most.
    kept = counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("lang_n"), by_source)
    kept = materialize(kept.where(F.col("documents") >= min_documents), "kept-terms")

    totals = kept.select("lang", F.explode("found").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    whole = kept.groupBy("lang").agg(F.count("*").alias("v"), F.sum("lang_n").alias("lang_total"))
    groups = counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(whole, "lang", "left")
    groups = materialize(groups.fillna(0, ["total", "v", "lang_total"]), "source-totals")
    languages = groups.groupBy("lang", "v").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"))

    shares = F.expr(f"transform(sources, s -> {_share('coalesce(found[s.source], 0L)', 's.total')})").alias("shares")
    first = kept.join(languages, "lang").select("lang", shares).select("lang", "shares", F.posexplode("shares").alias("i", "p"))
    both = first.select("lang", "i", "p", F.posexplode(F.expr("slice(shares, i + 2, size(shares))")).alias("j", "q"))
    apart = both.groupBy("lang", "i", (F.col("i") + F.col("j") + 1).alias("j")).agg(F.sum(F.expr(_apart("p", "q"))).alias("value"))
    one = languages.select("lang", "sources", F.posexplode("sources").alias("a", "own"))
    pairs = one.select("lang", "a", F.col("own.source").alias("source"), F.posexplode("sources").alias("b", "other")).where("a <> b")
    pairs = pairs.select("lang", "source", F.col("other.source").alias("item"), F.least("a", "b").alias("i"), F.greatest("a", "b").alias("j"))
    pairs = pairs.join(apart, ["lang", "i", "j"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    used = kept.select("lang", F.col("term").alias("item"), "lang_n", F.explode("found").alias("source", "n")).join(groups, ["lang", "source"])
    used = used.select("lang", "source", F.lit("term").alias("part"), "item", F.expr(_share("n", "total")).alias("p"), F.expr(_share("lang_n", "lang_total")).alias("q"))
    terms = used.where("p > q").select("lang", "source", "part", "item", F.expr(_apart("p", "q")).alias("value"))

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", place).union(terms.withColumn("rank", place).where(F.col("rank") <= top))
