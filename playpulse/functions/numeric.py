"""Null-safe ratios, rounding and zero-filling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_fill(c: str | Column) -> Column:
    """An unmatched aggregate (NULL) becomes 0."""
    return F.coalesce(_col(c), F.lit(0))


def round_two_places(c: str | Column) -> Column:
    """Round half away from zero to two decimals."""
    return F.round(_col(c), 2)


def safe_percent(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator × 100 as a double, two places; NULL on a zero or NULL divisor."""
    # Multiplying first keeps exact ties exact: 23 of 160 is 14.375, which rounds to 14.38.
    return F.round(F.try_divide(_col(numerator).cast("double") * F.lit(100.0), _col(denominator).cast("double")), 2)


def guarded_rate(count: str | Column, minutes: str | Column) -> Column:
    """count / minutes to two places when minutes is positive, else 0.0."""
    m = _col(minutes)
    return F.when(m > 0, F.round(_col(count).cast("double") / m.cast("double"), 2)).otherwise(F.lit(0.0))

