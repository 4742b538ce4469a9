"""Point-in-interval joins, interval overlap pairs and interval merging.

Events carry no session id, so they are attributed to sessions by an
equality on the player plus a time range.  A plain equi-join on the player
would send one very active player's events and sessions to a single task and
compare them all pairwise.  Here the hour joins the equality key: an event has
exactly one hour, so no pair is produced twice, and a hot player is spread over
as many tasks as it has active hours.

An interval stands in each hour of its first and last day.  Only one with whole
days in between is looked up for more, and of those days it takes only those on which its key has a point, and each of those
points lies inside it.  So an interval without an end in sight costs no more
than its matches do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.times import time_bucket
from playpulse.operators.among_tasks import among_tasks
from playpulse.operators.salting import SALTS

DAY_SECONDS = 86_400
HOUR_SECONDS = 3_600

_IB = "_interval_bucket"
_PB = "_point_bucket"
_IK = "_interval_key"
_FIRST = "_first_day"
_LAST = "_last_day"
_DAY = "_day"


def _inner_days(intervals: DataFrame, point_days: DataFrame) -> DataFrame:
    """One row per interval and day strictly between its first and last on which its key has a point."""
    days = point_days.distinct().toDF("_day_key", _DAY)
    inside = (F.col(_DAY) > F.col(_FIRST)) & (F.col(_DAY) < F.col(_LAST))
    return intervals.join(among_tasks(days), (F.col(_IK) == F.col("_day_key")) & inside).drop("_day_key")


def interval_join(
    intervals: DataFrame, points: DataFrame, key: str, start: str, end: str, at: str, how: str = "inner", attributes: DataFrame | None = None
) -> DataFrame:
    """Pairs (interval, point) with equal non-NULL ``key`` and ``start <= at <= end``.

    ``how='inner'`` keeps only pairs; ``how='left'`` also keeps points with no
    containing interval, with NULL interval columns.  Both ends are inclusive,
    so a point on the instant where two intervals touch pairs with both.  The
    two inputs must share no column name other than ``key``; the result has
    ``key`` once, taken from the points.

    ``attributes`` has one row per ``key`` at most, whose other columns are
    added to each result row, NULL where there is none.  They are brought to the
    hours in which their key has points, so the points aren't shuffled again.

    Streamed points can't be read ahead for their days.  They look for long
    intervals separately, spread over salts, and with ``how='left'`` each of
    the two searches that finds nothing gives a row with NULL interval columns.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    iv = (
        intervals.where(F.col(key).isNotNull() & (F.col(start) <= F.col(end)))
        .withColumnRenamed(key, _IK)
        .withColumns({_FIRST: time_bucket(start, DAY_SECONDS), _LAST: time_bucket(end, DAY_SECONDS)})
    )
    first_hour, last_hour = time_bucket(start, HOUR_SECONDS), time_bucket(end, HOUR_SECONDS)
    first_day = F.sequence(first_hour, F.least(last_hour, F.col(_FIRST) * 24 + 23))
    last_day = F.when(F.col(_LAST) > F.col(_FIRST), F.sequence(F.col(_LAST) * 24, last_hour)).otherwise(F.array().cast("array<bigint>"))
    edges = iv.withColumn(_IB, F.explode(F.concat(first_day, last_day)))
    if points.isStreaming:
        if attributes is not None:
            raise ValueError("streamed points take no attributes")
        return _stream_join(iv, edges, points, key, start, end, at, how)
    # Points without a time are in no interval, but take attributes; they are spread over a few hours.
    hour = F.coalesce(time_bucket(at, HOUR_SECONDS), F.pmod(F.xxhash64(*points.columns), F.lit(SALTS))) if attributes is not None else time_bucket(at, HOUR_SECONDS)
    placed = points.withColumn(_PB, hour)
    hours = placed.where(F.col(key).isNotNull()).select(F.col(key).alias("_hour_key"), F.col(_PB).alias("_hour"))
    if attributes is not None:
        hours = hours.distinct()
    days = hours.select("_hour_key", F.floor(F.col("_hour") / 24).alias(_DAY))
    inner = _inner_days(iv.where(F.col(_LAST) > F.col(_FIRST) + 1), days).withColumn(_IB, F.explode(F.sequence(F.col(_DAY) * 24, F.col(_DAY) * 24 + 23)))
    reach = edges.unionByName(inner.drop(_DAY)).drop(_FIRST, _LAST)
    cond = (F.col(key) == F.col(_IK)) & (F.col(_PB) == F.col(_IB)) & F.col(at).between(F.col(start), F.col(end))
    found = placed.join(among_tasks(reach), cond, how).drop(_IK, _IB)
    if attributes is not None:
        by_hour = hours.join(among_tasks(attributes.withColumnRenamed(key, _IK)), F.col("_hour_key") == F.col(_IK)).drop(_IK)
        found = found.join(by_hour, (F.col(key) == F.col("_hour_key")) & (F.col(_PB) == F.col("_hour")), "left").drop("_hour_key", "_hour")
    return found.drop(_PB)


def _stream_join(
    iv: DataFrame, edges: DataFrame, points: DataFrame, key: str, start: str, end: str, at: str, how: str
) -> DataFrame:
    """``interval_join`` for streamed points: one search by hour, one among intervals with days in between."""
    by_hour = F.struct(F.lit(-1).alias("salt"), time_bucket(at, HOUR_SECONDS).alias("bucket"))
    by_salt = F.struct(F.pmod(F.xxhash64(*points.columns), F.lit(SALTS)).cast("int").alias("salt"), F.lit(0).cast("bigint").alias("bucket"))
    searches = points.withColumn("_search", F.explode(F.array(by_hour, by_salt))).withColumn(_DAY, time_bucket(at, DAY_SECONDS))
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    long = iv.where(F.col(_LAST) > F.col(_FIRST) + 1).withColumn(_IB, F.lit(0).cast("bigint")).withColumn("_salt", salts)
    reach = edges.withColumn("_salt", F.lit(-1)).unionByName(long)
    cond = (
        (F.col(key) == F.col(_IK))
        & (F.col("_search.salt") == F.col("_salt"))
        & (F.col("_search.bucket") == F.col(_IB))
        & F.col(at).between(F.col(start), F.col(end))
        & ((F.col("_salt") < 0) | ((F.col(_DAY) > F.col(_FIRST)) & (F.col(_DAY) < F.col(_LAST))))
    )
    return searches.join(among_tasks(reach), cond, how).drop(_IK, _IB, _FIRST, _LAST, _DAY, "_salt", "_search")


# ---------------------------------------------------------------------------
# Overlap pairs on raw, text-ordered bounds
# ---------------------------------------------------------------------------

# Leading characters that hold a text bound's day and its hour.  Cutting texts
# to a common length keeps their order, whatever they contain.
_DAY_CHARS = 10
_HOUR_CHARS = 13


def overlap_pairs(intervals: DataFrame, key: str, id_col: str, start: str, end: str) -> DataFrame:
    """Pairs of rows with equal non-NULL key, ``id1 < id2``, ``s1 < e2`` and ``e1 > s2``.

    Bounds are compared as given (text compares character by character), any
    NULL fails, and every matching pair of row copies is reported once.
    Output: key, id_1, id_2, s1_start, s1_end, s2_start, s2_end.

    The ranges [min, max] of two matching rows intersect, so the larger of the
    two lower bounds lies in the other row's range.  Each row is looked up by
    the hour of its lower bound among the rows whose range reaches that hour.
    """
    low, high = F.least(start, end), F.greatest(start, end)
    rows = intervals.where(F.col(key).isNotNull() & F.col(id_col).isNotNull() & F.col(start).isNotNull() & F.col(end).isNotNull()).select(
        F.col(key).alias(_IK), F.col(id_col).alias("id"), F.col(start).alias("s"), F.col(end).alias("e"),
        low.alias("low"), high.alias("high"),
        F.substring(low, 1, _DAY_CHARS).alias(_FIRST), F.substring(high, 1, _DAY_CHARS).alias(_LAST),
        F.substring(low, 1, _HOUR_CHARS).alias("_from"), F.substring(high, 1, _HOUR_CHARS).alias("_to"),
    )
    edges = rows.withColumn(_IB, F.explode(F.array_distinct(F.array("_from", "_to"))))
    # Hours in between count only where the key has a lower bound in them.
    wide = rows.where("_from <> _to")
    days = wide.withColumn(_DAY, F.explode(F.array_distinct(F.array(_FIRST, _LAST)))).unionByName(
        _inner_days(wide.where(F.col(_FIRST) < F.col(_LAST)), rows.select(_IK, _FIRST))
    )
    hours = rows.select(_IK, F.col(_FIRST).alias(_DAY), F.col("_from").alias(_IB)).distinct()
    between = days.join(among_tasks(hours), [_IK, _DAY]).where((F.col(_IB) > F.col("_from")) & (F.col(_IB) < F.col("_to")))
    x, y = edges.unionByName(between.drop(_DAY)).alias("x"), among_tasks(rows).alias("y")

    def matches(a: str, b: str) -> Column:
        return (F.col(f"{a}.id") < F.col(f"{b}.id")) & (F.col(f"{a}.s") < F.col(f"{b}.e")) & (F.col(f"{a}.e") > F.col(f"{b}.s"))

    # Of two equal lower bounds, the one with the larger id is looked up.
    later = (F.col("y.low") > F.col("x.low")) | ((F.col("y.low") == F.col("x.low")) & (F.col("y.id") > F.col("x.id")))
    pairs = x.join(
        y, (F.col(f"x.{_IK}") == F.col(f"y.{_IK}")) & (F.col(f"x.{_IB}") == F.col("y._from")) & later & (matches("x", "y") | matches("y", "x"))
    )
    names = {"id": (f"{id_col}_1", f"{id_col}_2"), "s": ("s1_start", "s2_start"), "e": ("s1_end", "s2_end")}
    x_first = F.col("x.id") < F.col("y.id")
    out = {}
    for column, (one, two) in names.items():
        out[one] = F.when(x_first, F.col(f"x.{column}")).otherwise(F.col(f"y.{column}"))
        out[two] = F.when(x_first, F.col(f"y.{column}")).otherwise(F.col(f"x.{column}"))
    order = [f"{id_col}_1", f"{id_col}_2", "s1_start", "s1_end", "s2_start", "s2_end"]
    return pairs.select(F.col(f"x.{_IK}").alias(key), *[out[name].alias(name) for name in order])


# ---------------------------------------------------------------------------
# Merging overlapping or touching intervals into spans
# ---------------------------------------------------------------------------


def merge_intervals(
    intervals: DataFrame,
    key: str,
    start: str,
    end: str,
    id_col: str,
    bucket_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """Maximal spans of each key's intervals whose closed ranges chain by overlap or touch.

    Output: key, span_no (1, 2, ... in time order per key), span_start,
    span_end, last_start (of its intervals), rows (intervals in the span) and
    distinct_ids.  A new span begins where an interval starts after the
    latest end seen so far.  That running maximum is a prefix scan; it is
    computed in two levels so a key with very many intervals is not sorted in
    one task: inside each (key, start bucket) with a window, and across a
    key's buckets over the far smaller per-bucket summaries.  The span number
    is the same two-level scan over the span-start flags.
    """
    valid = intervals.where(
        F.col(key).isNotNull() & F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end))
    ).select(F.col(key).alias("k"), F.col(start).alias("s"), F.col(end).alias("e"), F.col(id_col).alias("id"))
    valid = valid.withColumn("b", time_bucket("s", bucket_seconds))

    local = Window.partitionBy("k", "b").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    with_local = valid.withColumn("prev_local_end", F.max("e").over(local))

    across = Window.partitionBy("k").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    bucket_max = (
        valid.groupBy("k", "b").agg(F.max("e").alias("bucket_end")).withColumn("prev_bucket_end", F.max("bucket_end").over(across))
    )
    flagged = with_local.join(bucket_max.select("k", "b", "prev_bucket_end"), ["k", "b"], "inner")
    prev_end = F.greatest("prev_local_end", "prev_bucket_end")
    flagged = flagged.withColumn("starts_span", F.when(prev_end.isNull() | (F.col("s") > prev_end), 1).otherwise(0))

    # Rows sharing a start always share a span and at most one of them is
    # flagged, so summing over the whole peer group (a RANGE frame) numbers
    # them alike whatever order the sort gives ties.
    running = Window.partitionBy("k", "b").orderBy("s").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = flagged.withColumn("local_spans", F.sum("starts_span").over(running))
    bucket_spans = (
        flagged.groupBy("k", "b")
        .agg(F.sum("starts_span").alias("bucket_spans"))
        .withColumn("prev_spans", F.coalesce(F.sum("bucket_spans").over(across), F.lit(0)))
    )
    numbered = numbered.join(bucket_spans.select("k", "b", "prev_spans"), ["k", "b"], "inner").withColumn(
        "span_no", F.col("prev_spans") + F.col("local_spans")
    )
    return numbered.groupBy("k", "span_no").agg(
        F.min("s").alias("span_start"),
        F.max("e").alias("span_end"),
        F.max("s").alias("last_start"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
    ).select(F.col("k").alias(key), "span_no", "span_start", "span_end", "last_start", "rows", "distinct_ids")
