"""Reports as files for analysts, in reading order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.config import run_concurrently
from playpulse.operators.ordering import numbered
from playpulse.sources.publish import publish_csv

# Reading order: the newest date first, then the slices by name.
REPORT_ORDER = {
    "daily_active_players": ["session_date", "platform", "country_code", "difficulty_selected"],
    "funnel_sessions": ["session_date", "platform", "country_code", "difficulty_selected"],
    "retention": ["cohort_date", "days_since_cohort", "country_code", "difficulty_selected"],
}

SLICE_COLUMNS = {"platform": "string", "country_code": "string", "difficulty_selected": "string", "days_since_cohort": "bigint"}


def reading_order(report: str) -> list[Column]:
    """Sort columns of a report; NULL counts as the largest value, so it leads the dates and ends the rest."""
    day, *rest = REPORT_ORDER[report]
    return [F.desc_nulls_first(day), *map(F.asc_nulls_last, rest)]


def place_list(report: str, placed: DataFrame) -> DataFrame:
    """``relation, position`` and the slice of each row of a numbered report; columns that it lacks are NULL."""
    slices = [(F.col(c) if c in placed.columns else F.lit(None).cast(kind)).alias(c) for c, kind in SLICE_COLUMNS.items()]
    return placed.select(F.lit(report).alias("relation"), "position", F.col(REPORT_ORDER[report][0]).alias("report_date"), *slices)


def export_reports(reports: dict[str, DataFrame], layer: str = "exports", root: str | None = None) -> DataFrame:
    """Write each report as CSV in reading order and list every row's place.

    Each export replaces the one before it whole; the catalog tables in
    ``layer`` name the folders of the newest files.
    """

    def export(name: str, report: DataFrame) -> DataFrame:
        placed = numbered(report, reading_order(name))
        publish_csv(placed, f"{layer}.{name}", "position", root)
        return place_list(name, placed)

    lists = run_concurrently({name: (lambda name=name, report=report: export(name, report)) for name, report in reports.items()})
    return reduce(DataFrame.union, lists.values())
