"""A small hand-worked set of players, sessions and events.

The values are made up for the tests.  Expected results were worked out by
hand from the rules each job follows.
"""

from playpulse.sources.schemas import RAW_GAME_EVENTS_SCHEMA, RAW_PLAYERS_SCHEMA, RAW_SESSIONS_SCHEMA

AS_OF = "2024-01-10 00:00:00"

PLAYERS = [
    ("p1", "2024-01-01 08:00:00", "us", "EN", "normal"),
    ("p2", "2024-01-01 09:00:00", "US", "en", "normal"),
    ("p3", "2024-01-01 10:00:00", "US", "en", "normal"),
    ("p4", "2024-01-02 23:59:00", "pl", "PL", "hard"),
]

SESSIONS = [
    ("s1", "p1", "2024-01-01 10:00:00", "2024-01-01 10:30:00", "pc"),
    ("s2", "p1", "2024-01-01 10:30:00", "2024-01-01 10:40:00", "pc"),
    ("s3", "p2", "2024-01-01 23:59:59", "2024-01-02 00:00:01", "ps5"),
    ("s4", "p1", "2024-01-02 12:00:10", "2024-01-02 12:00:50", "pc"),
    ("s5", "p2", "2024-01-02 13:00:00", "2024-01-02 13:20:00", "pc"),
    ("s6", "p3", "2024-01-02 14:00:00", "2024-01-02 14:05:00", "pc"),
    ("s7", "p3", "2024-01-04 09:00:00", "2024-01-04 09:07:00", "ps5"),
]

EVENTS = [
    ("e1", "2024-01-01 10:00:00", "p1", "game_started", "pc", "1.0.0", '{"load_time_ms":900}'),
    ("e2", "2024-01-01 10:10:00", "p1", "enemy_killed", "pc", "1.0.0", '{"chapter_id":1,"headshot":true}'),
    ("e3", "2024-01-01 10:30:00", "p1", "chapter_completed", "pc", "1.0.0", "{}"),
    ("e4", "2024-01-01 10:35:00", "p1", "player_died", "pc", "1.0.0", "{}"),
    ("e5", "2024-01-02 00:00:00", "p2", "game_closed", "ps5", "1.0.0", "{}"),
    ("e6", "2024-01-02 12:00:20", "p1", "checkpoint_reached", "pc", "1.0.0", "{}"),
    ("e7", "2024-01-03 08:00:00", "p2", "item_crafted", "pc", "1.0.0", None),
    ("e8", "2024-01-04 09:01:30", "p3", "chapter_started", "ps5", "1.0.0", "{}"),
]


def raw_frames(spark, players=PLAYERS, sessions=SESSIONS, events=EVENTS):
    return (
        spark.createDataFrame(players, RAW_PLAYERS_SCHEMA),
        spark.createDataFrame(sessions, RAW_SESSIONS_SCHEMA),
        spark.createDataFrame(events, RAW_GAME_EVENTS_SCHEMA),
    )


def write_tables(spark, folder, players=PLAYERS, sessions=SESSIONS, events=EVENTS):
    """Store the raw tables as parquet files named like the raw telemetry tables."""
    p, s, e = raw_frames(spark, players, sessions, events)
    p.coalesce(1).write.parquet(f"{folder}/raw_players.parquet")
    s.coalesce(1).write.parquet(f"{folder}/raw_sessions.parquet")
    e.coalesce(1).write.parquet(f"{folder}/raw_game_events.parquet")
    return folder
