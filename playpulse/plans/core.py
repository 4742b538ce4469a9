"""Core marts: the player dimension and the session and event facts.

Events are attributed to sessions with the bucketed point-in-interval join of
``playpulse.operators.intervals``.  The session fact counts an event in every
session that contains it; the event fact keeps only the earliest-starting
containing session.  Aggregates are computed before they are joined back, so
each join moves one row per key rather than one per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.functions.numeric import guarded_rate, zero_fill
from playpulse.functions.times import calendar_date, days_since, seconds_between
from playpulse.operators.among_tasks import among_tasks
from playpulse.operators.intervals import interval_join
from playpulse.operators.ranking import keep_first_match
from playpulse.operators.salting import salted_join

DEFAULT_AS_OF = "2024-04-01 00:00:00"

SESSION_COLUMNS = ["session_id", "player_id", "session_start_at", "session_end_at", "platform", "session_duration_minutes"]
PLAYER_ATTRIBUTES = ["country_code", "language_code", "difficulty_selected"]


def event_session_pairs(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Every (staged session row, staged event row) of one player with the event inside the session.

    Both ends are inclusive; NULL keys or times never match and a session
    ending before it starts contains nothing.  Repeated rows repeat the pair.
    """
    s = sessions.select("session_id", "player_id", "session_start_at", "session_end_at")
    e = events.select("event_id", "player_id", "event_name", "event_at")
    pairs = interval_join(s, e, "player_id", "session_start_at", "session_end_at", "event_at", "inner")
    return pairs.select("session_id", "player_id", "event_id", "event_name", "event_at", "session_start_at", "session_end_at")


def agg_player_sessions(sessions: DataFrame) -> DataFrame:
    """Per player id: session rows, playtime, mean duration, first and last start, distinct start dates."""
    return sessions.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("session_rows"),
        F.sum("session_duration_minutes").alias("total_playtime_minutes"),
        F.avg("session_duration_minutes").cast("double").alias("avg_session_duration_minutes"),
        F.min("session_start_at").alias("first_session_at"),
        F.max("session_start_at").alias("last_session_at"),
        F.count_distinct(calendar_date("session_start_at")).alias("active_days"),
    )


def player_session_summary(sessions: DataFrame) -> DataFrame:
    return agg_player_sessions(sessions).select(
        "player_id",
        "session_rows",
        "total_playtime_minutes",
        "avg_session_duration_minutes",
        "first_session_at",
        "last_session_at",
        "active_days",
    )


def dim_players(players: DataFrame, sessions: DataFrame, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Each staged player row with lifetime session totals, activity span and recency at ``as_of``."""
    agg = agg_player_sessions(sessions)
    joined = players.join(among_tasks(agg), "player_id", "left")
    return joined.select(
        "player_id",
        "first_seen_at",
        "country_code",
        "language_code",
        "difficulty_selected",
        "avg_session_duration_minutes",
        "first_session_at",
        "last_session_at",
        zero_fill("session_rows").cast("bigint").alias("total_sessions"),
        zero_fill("total_playtime_minutes").cast("bigint").alias("total_playtime_minutes"),
        zero_fill("active_days").cast("bigint").alias("active_days"),
        days_since("first_seen_at", as_of).alias("days_since_first_seen"),
        days_since("last_session_at", as_of).alias("days_since_last_session"),
    )


def session_event_summary(pairs: DataFrame) -> DataFrame:
    """Per session id with at least one contained event: counts, distinct names and first/last time."""
    name = F.col("event_name")
    return pairs.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        # Names per session are few, so a set per group replaces a distinct
        # count (which would add an aggregation level and a shuffle).
        F.size(F.collect_set(name)).cast("bigint").alias("unique_event_types"),
        F.count_if(name == "player_died").alias("deaths_count"),
        F.count_if(name == "enemy_killed").alias("enemies_killed"),
        F.count_if(name == "chapter_completed").alias("chapters_completed"),
        F.min("event_at").alias("first_event_at"),
        F.max("event_at").alias("last_event_at"),
    )


def player_attributes(players: DataFrame) -> DataFrame:
    return players.select("player_id", *PLAYER_ATTRIBUTES)


def fct_sessions_from_summary(sessions: DataFrame, players: DataFrame, summary: DataFrame) -> DataFrame:
    """Assemble the session fact from staged sessions, players and a per-session event summary.
    """
    s = sessions.select(*SESSION_COLUMNS)
    enriched = salted_join(s, player_attributes(players), "player_id", ["session_id", "session_start_at"])
    joined = enriched.join(among_tasks(summary), "session_id", "left")
    total = zero_fill("total_events").cast("bigint")
    return joined.select(
        *SESSION_COLUMNS,
        *PLAYER_ATTRIBUTES,
        F.col("unique_event_types").cast("bigint").alias("unique_event_types"),
        "first_event_at",
        "last_event_at",
        total.alias("total_events"),
        zero_fill("deaths_count").cast("bigint").alias("deaths_count"),
        zero_fill("enemies_killed").cast("bigint").alias("enemies_killed"),
        zero_fill("chapters_completed").cast("bigint").alias("chapters_completed"),
        guarded_rate(total, "session_duration_minutes").alias("events_per_minute"),
    )


def fct_sessions(sessions: DataFrame, players: DataFrame, events: DataFrame) -> DataFrame:
    """Each staged session row, per matching player row, with counts of the events it contains."""
    summary = session_event_summary(event_session_pairs(sessions, events))
    return fct_sessions_from_summary(sessions, players, summary)


FCT_GAME_EVENTS_COLUMNS = [
    "event_id",
    "event_at",
    "player_id",
    "session_id",
    "event_name",
    "platform",
    "game_version",
    "properties",
    "country_code",
    "language_code",
    "difficulty_selected",
    "session_start_at",
    "session_end_at",
    "seconds_since_session_start",
]

# Order of a containing session: earliest start first, no session last, then
# a total order over the candidate's own columns so the result is deterministic
# (the session end last, for repeated session ids with equal starts).
EVENT_CANDIDATE_ORDER = [
    "session_start_at",
    "session_id",
    "event_at",
    "player_id",
    "event_name",
    "platform",
    "game_version",
    "properties",
    "session_end_at",
]


def best_player_rows(players: DataFrame) -> DataFrame:
    """One attribute row per player id: the smallest (country, language, difficulty), NULLs last."""
    ordered = F.struct(
        *[x for c in PLAYER_ATTRIBUTES for x in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c))]
    )
    return (
        players.where(F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(F.min(ordered).alias("_best"))
        .select("player_id", *[F.col(f"_best.{c}").alias(c) for c in PLAYER_ATTRIBUTES])
    )


def fct_game_events(events: DataFrame, sessions: DataFrame, players: DataFrame) -> DataFrame:
    """One row per event id with its earliest-starting containing session and player attributes.

    Candidates are event rows left-joined to their containing sessions.  The
    player attributes only break ties after every event and session column,
    so each candidate takes the best attribute row of its player; this ranks
    one row per (event, session) instead of one per (event, session, player
    profile).  The attributes come with the sessions, so that the events with
    their payloads are shuffled twice only: by player and by event id.
    """
    candidates = event_candidates(events, sessions, best_player_rows(players))
    best = keep_first_match(candidates, "event_id", [F.col(c).asc_nulls_last() for c in EVENT_CANDIDATE_ORDER])
    return _event_fact_columns(best)


def event_candidates(events: DataFrame, sessions: DataFrame, attributes: DataFrame | None = None) -> DataFrame:
    """Each staged event row with every session of its player that contains it, or alone, and its player's ``attributes``."""
    s = sessions.select("session_id", "player_id", "session_start_at", "session_end_at")
    e = events.select("event_id", "event_at", "player_id", "event_name", "platform", "game_version", "properties")
    return interval_join(s, e, "player_id", "session_start_at", "session_end_at", "event_at", "left", attributes)


def finish_event_fact(best: DataFrame, players: DataFrame) -> DataFrame:
    """Add player attributes and the offset into the session to the chosen candidates.
    """
    return _event_fact_columns(salted_join(best, best_player_rows(players), "player_id", ["event_id", "event_at"]))


def _event_fact_columns(attributed: DataFrame) -> DataFrame:
    return attributed.select(
        *FCT_GAME_EVENTS_COLUMNS[:-1],
        F.when(F.col("session_start_at").isNotNull(), seconds_between("session_start_at", "event_at"))
        .cast("bigint")
        .alias("seconds_since_session_start"),
    )


def unattributed_events(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Staged event rows contained in no session of their player, with the reason.

    A left interval join returns each unmatched event row exactly once with no
    session, so repeated rows stay separate without any row identifier.
    """
    s = sessions.select("player_id", "session_start_at", "session_end_at").withColumn("_in_session", F.lit(True))
    e = events.select("event_id", "player_id", "event_at", "event_name")
    candidates = interval_join(s, e, "player_id", "session_start_at", "session_end_at", "event_at", "left")
    unmatched = candidates.where(F.col("_in_session").isNull()).drop("_in_session", "session_start_at", "session_end_at")
    known = sessions.where(F.col("player_id").isNotNull()).select("player_id").distinct().withColumn("_has_sessions", F.lit(True))
    with_known = unmatched.join(known, "player_id", "left")
    reason = (
        F.when(F.col("event_at").isNull(), "missing_time")
        .when(F.col("player_id").isNull(), "missing_player")
        .when(F.col("_has_sessions").isNull(), "player_without_sessions")
        .otherwise("outside_sessions")
    )
    return with_known.select("event_id", "player_id", "event_at", "event_name", reason.alias("reason"))


def sessions_without_events(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Staged session rows that contain no event of their player, columns unchanged.

    Containment depends only on (player, start, end), so the distinct bounds
    are matched once and the session rows are anti-joined against those that
    contain an event; rows with a NULL bound never match and always remain.
    """
    bounds = ["player_id", "session_start_at", "session_end_at"]
    distinct_bounds = sessions.select(*bounds).distinct()
    points = events.select("player_id", "event_at").distinct()
    hit = interval_join(distinct_bounds, points, "player_id", "session_start_at", "session_end_at", "event_at", "inner")
    hit = hit.select(*bounds).distinct()
    return sessions.select(*SESSION_COLUMNS).join(hit, bounds, "left_anti").select(*SESSION_COLUMNS)


def multi_session_events(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Staged event rows contained in two or more distinct sessions, with the earliest one.

    Containment depends only on (player, time), so distinct points are
    matched and summarised first and then joined back to every event row.
    """
    s = sessions.where(F.col("session_id").isNotNull()).select("session_id", "player_id", "session_start_at", "session_end_at")
    points = events.select("player_id", "event_at").distinct()
    pairs = interval_join(s, points, "player_id", "session_start_at", "session_end_at", "event_at", "inner")
    per_point = (
        pairs.groupBy("player_id", "event_at")
        .agg(
            F.count_distinct("session_id").alias("session_count"),
            F.min(F.struct(F.col("session_start_at"), F.col("session_id"))).alias("_first"),
        )
        .where(F.col("session_count") >= 2)
    )
    rows = events.select("event_id", "player_id", "event_at").join(per_point, ["player_id", "event_at"], "inner")
    return rows.select(
        "event_id", "player_id", "event_at", "session_count", F.col("_first.session_id").alias("earliest_session_id")
    )
