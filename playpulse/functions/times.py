"""Time parsing and calendar arithmetic on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO 8601 date-time: date, a space or T, hh:mm:ss, an optional fraction of
# up to six digits and an optional Z or +hh:mm / -hh:mm suffix.
# The pattern ends in \z, the very end of the text: Java's $ also matches before a final newline.
ISO_DATETIME_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\\z"
# The zone suffix that is dropped, keeping the wall-clock time.
ZONE_SUFFIX_PATTERN = "(Z|[+-][0-9]{2}:[0-9]{2})$"

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60_000_000


def parse_timestamp_sql(column: str) -> str:
    """Lenient parse of an ISO date-time string to TIMESTAMP_NTZ; NULL when it is not one.

    The text must match the ISO shape and name a real calendar date and time;
    a zone suffix is removed, not applied.
    """
    pattern = ISO_DATETIME_PATTERN.replace("\\", "\\\\")
    return (
        f"CASE WHEN {column} RLIKE '{pattern}' "
        f"THEN try_cast(regexp_replace({column}, '{ZONE_SUFFIX_PATTERN}', '') AS TIMESTAMP_NTZ) END"
    )


def parse_timestamp(column: str) -> Column:
    return F.expr(parse_timestamp_sql(column))


def epoch_micros_sql(ts: str) -> str:
    """Microseconds since 1970-01-01 of a zone-less timestamp, independent of the session zone."""
    return f"timestampdiff(MICROSECOND, {EPOCH_NTZ}, {ts})"


def floor_units_sql(ts: str, unit_micros: int) -> str:
    """Whole units since 1970 (floor division, so times before 1970 work too)."""
    micros = epoch_micros_sql(ts)
    return f"(({micros} - pmod({micros}, {unit_micros})) div {unit_micros})"


def minutes_between_sql(start: str, end: str) -> str:
    """Minute boundaries crossed from ``start`` to ``end``; negative when ``end`` comes first."""
    return f"({floor_units_sql(end, MICROS_PER_MINUTE)} - {floor_units_sql(start, MICROS_PER_MINUTE)})"


def seconds_between_sql(start: str, end: str) -> str:
    """Second boundaries crossed from ``start`` to ``end``."""
    return f"({floor_units_sql(end, MICROS_PER_SECOND)} - {floor_units_sql(start, MICROS_PER_SECOND)})"


def minutes_between(start: str, end: str) -> Column:
    return F.expr(minutes_between_sql(start, end))


def seconds_between(start: str, end: str) -> Column:
    return F.expr(seconds_between_sql(start, end))


def calendar_date(ts: str | Column) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return col.cast("date")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``, as bigint."""
    return F.datediff(calendar_date(end), calendar_date(start)).cast("bigint")


def days_since(ts: str | Column, as_of: str | None = None) -> Column:
    """Calendar days from ``ts`` to ``as_of`` (a timestamp literal), or to now when omitted."""
    anchor = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else F.localtimestamp()
    return days_between(ts, anchor)


def time_bucket(ts: str, bucket_seconds: int) -> Column:
    """Index of the fixed-width time bucket holding ``ts`` (bigint, NULL for NULL)."""
    return F.expr(floor_units_sql(ts, bucket_seconds * MICROS_PER_SECOND))
