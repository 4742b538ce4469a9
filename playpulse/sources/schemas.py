"""Fixed schemas of the raw telemetry tables.

Raw data arrives untyped: every column, times included, is text.  Reading with
an explicit schema means no inference pass over the data and a stable plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_PLAYERS_COLUMNS = ["player_id", "first_seen_at", "country", "language", "difficulty_selected"]
RAW_SESSIONS_COLUMNS = ["session_id", "player_id", "session_start", "session_end", "platform"]
RAW_GAME_EVENTS_COLUMNS = ["event_id", "event_time", "player_id", "event_name", "platform", "game_version", "properties"]


def _all_strings(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


RAW_PLAYERS_SCHEMA = _all_strings(RAW_PLAYERS_COLUMNS)
RAW_SESSIONS_SCHEMA = _all_strings(RAW_SESSIONS_COLUMNS)
RAW_GAME_EVENTS_SCHEMA = _all_strings(RAW_GAME_EVENTS_COLUMNS)
RAW_EVENT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_number", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

RAW_SCHEMAS = {
    "raw_players": RAW_PLAYERS_SCHEMA,
    "raw_sessions": RAW_SESSIONS_SCHEMA,
    "raw_game_events": RAW_GAME_EVENTS_SCHEMA,
    "raw_event_files": RAW_EVENT_FILES_SCHEMA,
}

# Keys of each raw table, used by the uniqueness and profile checks.
RAW_KEYS = {
    "raw_players": ["player_id"],
    "raw_sessions": ["session_id"],
    "raw_game_events": ["event_id"],
    "raw_event_files": ["file_name", "line_number"],
}

# Accepted category values, as the telemetry is documented.
EVENT_NAMES = [
    "game_started",
    "chapter_started",
    "checkpoint_reached",
    "enemy_killed",
    "player_died",
    "item_crafted",
    "chapter_completed",
    "game_closed",
]
PLATFORMS = ["ps5", "pc"]
DIFFICULTIES = ["easy", "normal", "hard", "grounded"]
COUNTRIES = ["US", "PL", "DE", "FR", "ES", "BY"]
LANGUAGES = ["en", "pl", "de", "fr", "es", "be"]
