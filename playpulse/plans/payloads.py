"""Event payload inspection: invalid payloads, key coverage and typed flattening."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.numeric import safe_percent
from playpulse.functions.payload import CHAPTER_KEYS, PAYLOAD_FIELDS, is_json_object, json_object_keys_strict, payload_read_schema


def invalid_payloads(raw_events: DataFrame) -> DataFrame:
    """Raw event rows whose payload is present but is not one valid JSON object."""
    present = raw_events.where(F.col("properties").isNotNull())
    return present.where(json_object_keys_strict("properties").isNull()).select("event_id", "event_name", "properties")


def payload_key_coverage(events: DataFrame) -> DataFrame:
    """Per event name and top-level payload key: rows with the key, rows of the name and the share.

    Each payload is read once: beside its keys it brings a row without a key,
    which stands for the event itself.
    """
    keys = json_object_keys_strict("properties")
    read = events.select("event_name", keys.alias("_keys")).where(F.col("_keys").isNotNull())
    marked = read.select("event_name", F.explode(F.concat(F.array(F.lit(None).cast("string")), F.array_distinct("_keys"))).alias("payload_key"))
    counts = marked.groupBy("event_name", "payload_key").agg(F.count(F.lit(1)).alias("rows_with_key"))
    # One row for each name and key.
    own = F.max(F.when(F.col("payload_key").isNull(), F.col("rows_with_key"))).over(Window.partitionBy("event_name"))
    return (
        counts.withColumn("rows_of_name", own)
        .where(F.col("payload_key").isNotNull())
        .select("event_name", "payload_key", "rows_with_key", "rows_of_name", safe_percent("rows_with_key", "rows_of_name").alias("share_pct"))
    )


def _owners() -> dict[str, list[str]]:
    owners: dict[str, list[str]] = {}
    for event_name, specs in PAYLOAD_FIELDS.items():
        for field, _ in specs:
            owners.setdefault(field, []).append(event_name)
    return owners


def payload_typed_events(events: DataFrame, event_name: str | None = None) -> DataFrame:
    """Each staged event with its payload read into typed columns.

    A field is filled only for the event names that document it, so a stray
    key in another event's payload does not leak into its columns;
    ``chapter_id`` also accepts the renamed key ``chapterId``.  With
    ``event_name`` set, only that event's rows and columns are returned.
    """
    parsed = events.withColumn("_p", F.from_json("properties", payload_read_schema()))
    owners = _owners()
    name = F.col("event_name")
    wanted = PAYLOAD_FIELDS[event_name] if event_name else [(f, None) for f in owners]
    typed = [F.when(name.isin(owners[f]), F.col(f"_p.{f}")).alias(f) for f, _ in wanted]
    chapter = F.coalesce(*[F.col(f"_p.{k}") for k in CHAPTER_KEYS])
    chapter_owners = [n for n in PAYLOAD_FIELDS if n != "game_started"]
    out = parsed.select(
        "event_id",
        "player_id",
        "event_at",
        "event_name",
        F.coalesce(is_json_object("properties"), F.lit(False)).alias("payload_parsed"),
        F.when(name.isin(chapter_owners), chapter).alias("chapter_id"),
        *typed,
    )
    if event_name:
        out = out.where(name == event_name)
    return out


def version_crash_rate(events: DataFrame) -> DataFrame:
    """Per event date and client version: game closes, closes whose reason is ``crash``, and the share.

    The reason is read from the close event's payload; a payload that is not
    JSON or has no reason counts as a close without a crash.
    """
    closes = events.where(F.col("event_name") == "game_closed").withColumn(
        "_reason", F.from_json("properties", "reason string").getField("reason")
    ).withColumn("_valid", F.coalesce(is_json_object("properties"), F.lit(False)))
    grouped = closes.groupBy(F.col("event_at").cast("date").alias("event_date"), "game_version").agg(
        F.count(F.lit(1)).alias("closes"), F.count_if((F.col("_reason") == "crash") & F.col("_valid")).alias("crashes")
    )
    return grouped.select(
        "event_date",
        "game_version",
        F.col("closes").cast("bigint"),
        F.col("crashes").cast("bigint"),
        safe_percent("crashes", "closes").alias("crash_rate_pct"),
    )
