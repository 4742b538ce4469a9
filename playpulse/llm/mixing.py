"""Mixing the sources of a corpus to target weights by Pareto order sampling.

A source's target divided by its size is how many copies of each of its
documents the mix should hold.  The whole copies are certain.  The fraction left
is the chance of one more, and differs from source to source: documents are
ranked by random odds divided by the odds of that chance, and the first ones are
taken until the source's target is reached.  The ranks come from a hash of the
document, so a rerun gives the same mix.

No source is sorted as a whole.  Its ranks are cut into ranges of about
``RANGE_ROWS`` documents, the words of each range are summed, and only the range
in which the target is reached is looked at document by document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.sources.publish import materialize

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_COPIES = 2
RANGE_ROWS = 1000

WORD = "[^\\x20\\x09-\\x0D]+"


def measure(docs: DataFrame) -> DataFrame:
    """``row, source, size, ticket``: each row of ``docs`` whole, its words and its random number above 0 and below 1."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Rows are told apart by id and text; rows equal in both share a ticket.
    ticket = (F.pmod(F.xxhash64(F.lit("mix"), "doc_id", "text"), F.lit(2**52)) + 0.5) / 2**52
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col("source").cast("string").alias("source"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        ticket.alias("ticket"),
    )


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, max_copies: int = MAX_COPIES) -> DataFrame:
    """``source, source_size, documents, target``: words that the mix should hold of each source.

    ``sizes`` has one row for each source.  The weights are dealt out to the
    sources in the order of their names, null last, again and again.  A target
    above ``max_copies`` times its source's size stops there, and the others
    share the excess by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    weighed = sizes.select("*", weight.alias("weight"), (F.col("source_size") * max_copies).alias("most"))
    # Sources fill up in this order.  With those before it full, each source gives
    # a level of words for each unit of weight; the highest is where all balance.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    full = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    every = Window.partitionBy()
    levels = weighed.withColumn("level", (F.sum("source_size").over(every) * share - full) / left)
    target = F.least(F.col("most").cast("double"), F.max("level").over(every) * F.col("weight"))
    return levels.select("source", "source_size", "documents", target.alias("target"))


def plan(measured: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, max_copies: int = MAX_COPIES) -> DataFrame:
    """One row for each source: its target, its certain copies, and which tickets win one more.

    Tickets of ranges before ``last`` win, and of those in range ``last`` the
    ones in ``winners``.
    """
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = source_targets(sizes, weights, share, max_copies).withColumns({"certain": F.floor(copies), "chance": copies - F.floor(copies)})
    targets = targets.withColumn("ranges", F.ceil(F.col("documents") / RANGE_ROWS))
    targets = materialize(targets.withColumn("wanted", F.col("target") - F.col("certain") * F.col("source_size")), "source-targets")

    placed = _placed(measured, targets.where("chance > 0"))
    ranges = placed.groupBy("source", "range", "wanted").agg(F.sum("size").alias("words"))
    before = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = ranges.withColumn("before", before).where("before <= wanted AND wanted < before + words")
    last = materialize(last.select(F.col("source").alias("name"), F.col("range").alias("last"), (F.col("wanted") - F.col("before")).alias("left")), "last-ranges")

    # In the last range each document is taken that still fits.
    rank = F.expr("(ticket / (1 - ticket)) / (chance / (1 - chance))")
    near = placed.join(last, F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("last")))
    near = near.groupBy("name", "last", "left", rank.alias("rank"), "ticket").agg(F.sum("size").alias("size"))
    near = near.groupBy("name", "last", "left").agg(F.sort_array(F.collect_list(F.struct("rank", "ticket", "size"))).alias("near"))
    winners = F.expr(
        "aggregate(near, named_struct('left', left, 'won', CAST(array() AS array<double>)), (so_far, x) -> "
        "if(x.size <= so_far.left, named_struct('left', so_far.left - x.size, 'won', concat(so_far.won, array(x.ticket))), so_far)).won"
    )
    chosen = near.select("name", "last", winners.alias("winners"))
    return materialize(targets.join(chosen, F.col("source").eqNullSafe(F.col("name")), "left").drop("name", "wanted"), "mix-plan")


def _placed(measured: DataFrame, targets: DataFrame) -> DataFrame:
    """Documents with their source's row of ``targets`` and their range; in a source, tickets are in the order of ranks."""
    targets = targets.withColumnRenamed("source", "of_source")
    joined = measured.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    return joined.withColumn("range", F.floor(F.col("ticket") * F.col("ranges")))


def copies(measured: DataFrame, planned: DataFrame) -> DataFrame:
    """``measured`` with its source's plan and ``copies``, how often the mix holds the document."""
    wins = F.expr("range < last OR range = last AND array_contains(winners, ticket)")
    return _placed(measured, planned).withColumn("copies", F.col("certain") + F.coalesce(wins, F.lit(False)).cast("long"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, max_copies: int = MAX_COPIES) -> DataFrame:
    """The mixed corpus: rows of ``docs``, with all their columns, each as often as the mix holds it.

    Together they hold about ``share`` times the words of ``docs``.  A null text
    has no words; a null source is a source like any other.  Rows equal in
    doc_id and text are taken equally often.
    """
    measured = measure(docs)
    planned = plan(materialize(measured.select("source", "size", "ticket"), "document-sizes"), weights, share, max_copies)
    return copies(measured, planned).select("row", F.explode(F.expr("array_repeat(0, CAST(copies AS INT))"))).select("row.*")


def mix_report(docs: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, max_copies: int = MAX_COPIES) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for each row: its words, its source's and their target, and the words that the mix takes of it."""
    measured = materialize(measure(docs).select(F.col("row.doc_id").alias("doc_id"), "source", "size", "ticket"), "document-sizes")
    found = copies(measured, plan(measured, weights, share, max_copies))
    return found.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
