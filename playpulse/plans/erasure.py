"""Erasing players from every stored table.

Tables are replaced by what is left of them.  The files of earlier versions stay
on storage until its retention policy deletes them; only then is an erasure
complete, so that policy must not keep superseded versions longer than the law
allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.sources.landed import classify_lines, parse_event_lines
from playpulse.sources.publish import materialize, replace_rows
from playpulse.sources.schemas import RAW_KEYS

# Signs that may part the fields of a landed line, well-formed or not.
FIELD_BREAKS = '[,;"\\r]'
LINE_KEY = RAW_KEYS["raw_event_files"]


def lines_of_players(event_files: DataFrame, ids: DataFrame) -> DataFrame:
    """Keys of the landed lines that name one of ``ids``: as their player, or anywhere between field breaks."""
    pieces = event_files.select(*LINE_KEY, F.explode(F.array_distinct(F.split("line", FIELD_BREAKS))).alias("player_id"))
    read = parse_event_lines(classify_lines(event_files)).select(*LINE_KEY, "player_id")
    return pieces.union(read).join(ids, "player_id", "left_semi").select(*LINE_KEY).distinct()


def stored_tables(spark: SparkSession, layers: list[str]) -> dict[str, list[str]]:
    """Tables of the given namespaces, views left out, with their columns."""
    there = {d.name for d in spark.catalog.listDatabases()}
    tables = [f"{layer}.{t.name}" for layer in layers if layer in there for t in spark.catalog.listTables(layer) if t.tableType != "VIEW"]
    return {name: spark.table(name).columns for name in tables}


def erase_players(spark: SparkSession, ids: DataFrame, layers: list[str], raw_layer: str = "raw") -> DataFrame:
    """Remove all rows of the players ``ids`` (``player_id``) from the tables of ``layers``.

    Rows go by their ``player_id``, and landed lines by what they contain.
    Tables without such rows are left as they are, so a second run with the same
    players writes nothing.  Returns ``relation, removed_rows, remaining_rows``
    for the raw tables.
    """
    ids = materialize(ids.select("player_id").where("player_id IS NOT NULL").distinct(), "players-to-erase")
    lines = materialize(lines_of_players(spark.table(f"{raw_layer}.raw_event_files"), ids), "lines-to-erase")
    counts = []
    for name, columns in stored_tables(spark, layers).items():
        key, found = (["player_id"], ids) if "player_id" in columns else (LINE_KEY, lines)
        if not set(key) <= set(columns):
            continue
        rows = spark.table(name)
        total, removed = rows.count(), rows.join(found, key, "left_semi").count()
        if removed:
            replace_rows(rows.join(found, key, "left_anti").select(*columns), name)
        if name.startswith(f"{raw_layer}."):
            counts.append((name.removeprefix(f"{raw_layer}."), removed, total - removed))
    return spark.createDataFrame(counts, "relation string, removed_rows bigint, remaining_rows bigint")
