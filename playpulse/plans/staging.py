"""Staging: typed, case-normalised copies of the raw tables.

Staging keeps every raw row: it neither trims, filters nor deduplicates, and
an unreadable time becomes NULL.  Each relation is one projection written as
SQL expressions, so the same definition backs a DataFrame and a persistent
catalog view that reads the raw table at query time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from playpulse.functions.times import minutes_between_sql, parse_timestamp_sql

STG_PLAYERS_EXPRS = [
    "player_id",
    f"{parse_timestamp_sql('first_seen_at')} AS first_seen_at",
    "upper(country) AS country_code",
    "lower(language) AS language_code",
    "lower(difficulty_selected) AS difficulty_selected",
]

# Sessions are parsed in two steps so each bound is read once and the
# duration is computed from the parsed bounds.
STG_SESSIONS_PARSE_EXPRS = [
    "session_id",
    "player_id",
    f"{parse_timestamp_sql('session_start')} AS session_start_at",
    f"{parse_timestamp_sql('session_end')} AS session_end_at",
    "lower(platform) AS platform",
]
STG_SESSIONS_EXPRS = [
    "session_id",
    "player_id",
    "session_start_at",
    "session_end_at",
    "platform",
    "CAST({} AS BIGINT) AS session_duration_minutes".format(minutes_between_sql("session_start_at", "session_end_at")),
]

STG_GAME_EVENTS_EXPRS = [
    "event_id",
    "player_id",
    "game_version",
    "properties",
    f"{parse_timestamp_sql('event_time')} AS event_at",
    "lower(event_name) AS event_name",
    "lower(platform) AS platform",
]

STAGING_EXPRS = {
    "stg_players": ("raw_players", STG_PLAYERS_EXPRS),
    "stg_sessions": ("raw_sessions", STG_SESSIONS_EXPRS),
    "stg_game_events": ("raw_game_events", STG_GAME_EVENTS_EXPRS),
}


def stg_players(raw_players: DataFrame) -> DataFrame:
    """Parse first-seen time; upper-case country; lower-case language and difficulty."""
    return raw_players.selectExpr(*STG_PLAYERS_EXPRS)


def stg_sessions(raw_sessions: DataFrame) -> DataFrame:
    """Parse both ends; lower-case platform; add the duration in minute boundaries crossed."""
    return raw_sessions.selectExpr(*STG_SESSIONS_PARSE_EXPRS).selectExpr(*STG_SESSIONS_EXPRS)


def stg_game_events(raw_events: DataFrame) -> DataFrame:
    """Parse event time; lower-case name and platform; carry version and payload text."""
    return raw_events.selectExpr(*STG_GAME_EVENTS_EXPRS)


def staging_view_sql(name: str, source: str) -> str:
    """``CREATE OR REPLACE VIEW`` text for one staging relation over a catalog table."""
    _, exprs = STAGING_EXPRS[name]
    if name == "stg_sessions":
        inner = f"SELECT {', '.join(STG_SESSIONS_PARSE_EXPRS)} FROM {source}"
        return f"SELECT {', '.join(exprs)} FROM ({inner}) AS parsed"
    return f"SELECT {', '.join(exprs)} FROM {source}"


class Staging:
    """The three staging relations over one set of raw tables, built lazily."""

    def __init__(self, raw_players: DataFrame, raw_sessions: DataFrame, raw_events: DataFrame):
        self.players = stg_players(raw_players)
        self.sessions = stg_sessions(raw_sessions)
        self.events = stg_game_events(raw_events)

    @classmethod
    def from_raw(cls, raw) -> "Staging":
        return cls(raw.players, raw.sessions, raw.events)
