"""A release of the telemetry that tells nothing about single players."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.sources.publish import materialize, publish_table

PROFILE = ["country_code", "difficulty_selected"]
#: Profiles of fewer players are withheld.
MIN_PLAYERS = 5
SHARED_LAYER = "shared"
ID_COLUMNS = ["player_id", "session_id", "event_id"]
WITHHELD_COLUMNS = ["first_seen_at", "language_code"]


def pseudonym(identifier: str, secret: str) -> Column:
    """A name that can't be traced back or worked out without the secret; NULL stays NULL."""
    inner = F.sha2(F.concat(F.lit(secret), F.col(identifier)), 256)
    return F.sha2(F.concat(F.lit(secret), inner), 256)


def players_to_share(players: DataFrame) -> DataFrame:
    """``player_id`` and profile of players with a single profile that enough others have."""
    profiles = players.where("player_id IS NOT NULL").select("player_id", *PROFILE).distinct()
    single = profiles.groupBy("player_id").agg(F.count("*").alias("n"), *[F.first(c).alias(c) for c in PROFILE]).where("n = 1").drop("n")
    common = single.groupBy(*PROFILE).agg(F.count("*").alias("n")).where(F.col("n") >= MIN_PLAYERS).select(*[F.col(c).alias(f"_{c}") for c in PROFILE])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PROFILE]
    return single.join(common, same, "left_semi")


def share_telemetry(players: DataFrame, sessions: DataFrame, events: DataFrame, secret: str, layer: str = SHARED_LAYER, root: str | None = None) -> DataFrame:
    """Publish staged players, sessions and events under pseudonyms; returns what was released of each profile.

    The same ``secret`` gives the same pseudonyms, so a new one for each release
    keeps releases from being joined.  It is written nowhere.
    """
    shared = materialize(players_to_share(players), "players-to-share")
    tables = {}
    for name, rows in {"players": players, "sessions": sessions, "game_events": events}.items():
        kept = rows.join(shared.select("player_id"), "player_id", "left_semi").drop(*WITHHELD_COLUMNS)
        hidden = {c: pseudonym(c, secret) for c in ID_COLUMNS if c in rows.columns}
        publish_table(kept.select(*[hidden[c].alias(c) if c in hidden else c for c in rows.columns if c in kept.columns]), f"{layer}.{name}", root)
        tables[name] = players.sparkSession.table(f"{layer}.{name}")

    profiles = tables["players"].select("player_id", *PROFILE).distinct()
    for name, column in (("sessions", "session_rows"), ("game_events", "event_rows")):
        profiles = profiles.join(tables[name].groupBy("player_id").agg(F.count("*").alias(column)), "player_id", "left")
    return profiles.groupBy(*PROFILE).agg(
        F.count("*").alias("players"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("session_rows", "event_rows")]
    )
