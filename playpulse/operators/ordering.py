"""Places of rows in a global order, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playpulse.sources.publish import materialize

# Spark numbers the rows of a partition from its index shifted by so many bits.
_PARTITION_BITS = 33


def numbered(df: DataFrame, order: list[Column], position: str = "position") -> DataFrame:
    """``df`` with each row's place under ``order`` in a first column, counted from 1 without gaps.

    The sort deals rows out in ranges.  Each row gets its place within its range,
    and the ranges before it are added by their counts.  The sorted rows are
    written once, so places don't change when a task is repeated; rows that
    ``order`` leaves equal stand in any order.
    """
    placed = materialize(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "ordered").withColumn(
        "_range", F.shiftright("_at", _PARTITION_BITS)
    )
    # One row for each range.
    sizes = placed.groupBy(F.col("_range").alias("_own")).agg(F.count("*").alias("_n"))
    earlier = Window.orderBy("_own").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_own", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_at") - F.shiftleft("_range", _PARTITION_BITS) + 1
    return placed.join(before, F.col("_range") == F.col("_own")).select(place.alias(position), *df.columns)
