"""The declared data-quality checks of every layer and the combined report.

Raw checks run on the values as they arrive, before any case folding, so a
platform ``PC`` fails at the source and passes in staging.  Each layer's
suite is a list of ``Check`` declarations evaluated by ``run_checks``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from playpulse.operators.checks import (
    Check,
    accepted_range,
    accepted_values,
    collect_checks,
    not_null,
    relationships,
    run_checks,
    single_result,
    unique,
)
from playpulse.operators.intervals import overlap_pairs
from playpulse.sources.schemas import COUNTRIES, DIFFICULTIES, EVENT_NAMES, LANGUAGES, PLATFORMS

SOURCE_CHECKS: list[Check] = [
    unique("raw_players", "player_id"),
    *not_null("raw_players", "player_id", "first_seen_at"),
    accepted_values("raw_players", "difficulty_selected", DIFFICULTIES),
    unique("raw_sessions", "session_id"),
    *not_null("raw_sessions", "session_id", "player_id", "session_start", "session_end"),
    accepted_values("raw_sessions", "platform", PLATFORMS),
    relationships("raw_sessions", "player_id", "raw_players", "player_id"),
    unique("raw_game_events", "event_id"),
    *not_null("raw_game_events", "event_id", "event_time", "player_id", "event_name"),
    accepted_values("raw_game_events", "event_name", EVENT_NAMES),
    accepted_values("raw_game_events", "platform", PLATFORMS),
    relationships("raw_game_events", "player_id", "raw_players", "player_id"),
]

STAGING_CHECKS: list[Check] = [
    unique("stg_players", "player_id"),
    *not_null("stg_players", "player_id", "first_seen_at", "country_code", "language_code", "difficulty_selected"),
    accepted_values("stg_players", "country_code", COUNTRIES),
    accepted_values("stg_players", "language_code", LANGUAGES),
    accepted_values("stg_players", "difficulty_selected", DIFFICULTIES),
    unique("stg_sessions", "session_id"),
    *not_null(
        "stg_sessions", "session_id", "player_id", "session_start_at", "session_end_at", "platform", "session_duration_minutes"
    ),
    accepted_values("stg_sessions", "platform", PLATFORMS),
    relationships("stg_sessions", "player_id", "stg_players", "player_id"),
    accepted_range("stg_sessions", "session_duration_minutes", 0),
    unique("stg_game_events", "event_id"),
    *not_null("stg_game_events", "event_id", "event_at", "player_id", "event_name"),
    accepted_values("stg_game_events", "event_name", EVENT_NAMES),
    accepted_values("stg_game_events", "platform", PLATFORMS),
    relationships("stg_game_events", "player_id", "stg_players", "player_id"),
]


def _at_least_zero(relation: str, *columns: str) -> list[Check]:
    return [accepted_range(relation, c, 0) for c in columns]


def _percent(relation: str, *columns: str) -> list[Check]:
    return [accepted_range(relation, c, 0, 100) for c in columns]


MART_CHECKS: list[Check] = [
    unique("dim_players", "player_id"),
    *not_null("dim_players", "player_id", "first_seen_at", "country_code", "language_code", "difficulty_selected"),
    *_at_least_zero(
        "dim_players",
        "avg_session_duration_minutes",
        "total_sessions",
        "total_playtime_minutes",
        "active_days",
        "days_since_first_seen",
        "days_since_last_session",
    ),
    unique("fct_sessions", "session_id"),
    *not_null(
        "fct_sessions", "session_id", "player_id", "session_start_at", "session_end_at", "platform", "session_duration_minutes"
    ),
    relationships("fct_sessions", "player_id", "dim_players", "player_id"),
    *_at_least_zero(
        "fct_sessions",
        "session_duration_minutes",
        "total_events",
        "deaths_count",
        "enemies_killed",
        "chapters_completed",
        "events_per_minute",
    ),
    unique("fct_game_events", "event_id"),
    *not_null("fct_game_events", "event_id", "event_at", "player_id", "event_name"),
    relationships("fct_game_events", "session_id", "fct_sessions", "session_id"),
    *_at_least_zero("fct_game_events", "seconds_since_session_start"),
    *not_null(
        "daily_active_players",
        "session_date",
        "platform",
        "country_code",
        "difficulty_selected",
        "active_players",
        "total_sessions",
        "total_playtime_minutes",
    ),
    *_at_least_zero(
        "daily_active_players",
        "active_players",
        "total_sessions",
        "total_playtime_minutes",
        "avg_sessions_per_player",
        "avg_playtime_minutes_per_player",
    ),
    *not_null("funnel_sessions", "platform", "country_code", "difficulty_selected", "session_date", "total_sessions"),
    *_percent(
        "funnel_sessions",
        "game_started_rate_pct",
        "chapter_started_rate_pct",
        "checkpoint_reached_rate_pct",
        "chapter_completed_rate_pct",
    ),
    *_at_least_zero(
        "funnel_sessions",
        "total_sessions",
        "sessions_with_game_started",
        "sessions_with_chapter_started",
        "sessions_with_checkpoint_reached",
        "sessions_with_chapter_completed",
        "sessions_with_game_closed",
        "avg_chapters_started",
        "avg_checkpoints_reached",
        "avg_chapters_completed",
        "avg_session_duration_minutes",
    ),
    *not_null(
        "retention",
        "cohort_date",
        "country_code",
        "difficulty_selected",
        "days_since_cohort",
        "active_players",
        "cohort_size",
        "retention_rate_pct",
    ),
    *_percent("retention", "retention_rate_pct"),
    *_at_least_zero("retention", "days_since_cohort", "active_players", "cohort_size"),
]

OVERLAP_CHECK_KIND = "sessions_no_overlap"


def overlapping_sessions(raw_sessions: DataFrame) -> DataFrame:
    """Pairs of raw sessions of one player whose raw time strings strictly overlap."""
    return overlap_pairs(raw_sessions, "player_id", "session_id", "session_start", "session_end")


def source_checks(raw: dict[str, DataFrame]) -> DataFrame:
    return run_checks(SOURCE_CHECKS, raw)


def staging_checks(staging: dict[str, DataFrame]) -> DataFrame:
    return run_checks(STAGING_CHECKS, staging)


def mart_checks(marts: dict[str, DataFrame]) -> DataFrame:
    return run_checks(MART_CHECKS, marts)


def overlap_check(pairs: DataFrame) -> DataFrame:
    return single_result("raw_sessions", OVERLAP_CHECK_KIND, None, pairs)


def quality_report(raw: dict[str, DataFrame], staging: dict[str, DataFrame], marts: dict[str, DataFrame], pairs: DataFrame) -> DataFrame:
    """All checks of every layer plus the overlap check, one row each; no check stops another."""
    return (
        source_checks(raw)
        .unionByName(staging_checks(staging))
        .unionByName(mart_checks(marts))
        .unionByName(overlap_check(pairs))
    )


def collect_quality_report(
    raw: dict[str, DataFrame], staging: dict[str, DataFrame], marts: dict[str, DataFrame], pairs: DataFrame
) -> DataFrame:
    """``quality_report`` evaluated eagerly, the relations' checks running as concurrent jobs."""
    relations = {**raw, **staging, **marts}
    checks = collect_checks(SOURCE_CHECKS + STAGING_CHECKS + MART_CHECKS, relations, parallelism=8)
    return checks.unionByName(overlap_check(pairs))


def checks_on(checks: list[Check], relations: set[str]) -> list[Check]:
    """The checks that read only the given relations."""
    return [c for c in checks if c.reads <= relations]
