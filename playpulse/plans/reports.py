"""Reports: daily active players, the session funnel and cohort retention.

Each report aggregates in two levels, first per player (or per session) and
then per slice, so the slice aggregation reads small pre-aggregated rows and
the partial (map-side) aggregation absorbs hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.numeric import round_two_places, safe_percent
from playpulse.functions.times import calendar_date
from playpulse.operators.among_tasks import among_tasks
from playpulse.operators.intervals import interval_join
from playpulse.operators.salting import salted_join
from playpulse.plans.core import SESSION_COLUMNS

FUNNEL_STEPS = ["game_started", "chapter_started", "checkpoint_reached", "chapter_completed", "game_closed"]
# Steps whose occurrences are counted per session, with the column names they get.
STEP_COUNTS = {
    "game_started": "game_started_count",
    "chapter_started": "chapters_started_count",
    "checkpoint_reached": "checkpoints_reached_count",
    "chapter_completed": "chapters_completed_count",
}
# Steps that get a rate in the funnel (all but the last).
RATED_STEPS = FUNNEL_STEPS[:4]


def player_day_activity(sessions: DataFrame) -> DataFrame:
    """Per player, start date and platform: distinct sessions and total playtime."""
    return sessions.groupBy("player_id", calendar_date("session_start_at").alias("session_date"), "platform").agg(
        F.count_distinct("session_id").alias("sessions_count"),
        F.sum("session_duration_minutes").cast("bigint").alias("total_playtime_minutes"),
    )


def slice_attributes(players: DataFrame) -> DataFrame:
    return players.select("player_id", "country_code", "difficulty_selected")


def daily_active_players(sessions: DataFrame, players: DataFrame) -> DataFrame:
    """Active players, sessions and playtime per start date, platform, country and difficulty."""
    return daily_active_players_from_player_days(player_day_activity(sessions), players)


def daily_active_players_from_player_days(player_days: DataFrame, players: DataFrame) -> DataFrame:
    """Roll per-player day activity up per slice."""
    per_player = player_days.join(among_tasks(slice_attributes(players)), "player_id", "left")
    return per_player.groupBy("session_date", "platform", "country_code", "difficulty_selected").agg(
        F.count_distinct("player_id").alias("active_players"),
        F.sum("sessions_count").cast("bigint").alias("total_sessions"),
        F.sum("total_playtime_minutes").cast("bigint").alias("total_playtime_minutes"),
        round_two_places(F.avg("sessions_count")).alias("avg_sessions_per_player"),
        round_two_places(F.avg("total_playtime_minutes")).alias("avg_playtime_minutes_per_player"),
    )


def session_step_flags(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Per distinct staged session (all six columns): step flags and step counts.

    Sessions without events must still appear, so instead of an outer join
    each session row contributes zeros and each contained event contributes
    its indicators to one union that is aggregated once by the six columns.
    """
    s = sessions.select(*SESSION_COLUMNS)
    e = events.select(F.col("player_id").alias("player_id"), "event_name", "event_at")
    pairs = interval_join(s, e, "player_id", "session_start_at", "session_end_at", "event_at", "inner")
    name = F.col("event_name")
    step_hits = [F.when(name == step, 1).otherwise(0).alias(f"_is_{step}") for step in FUNNEL_STEPS]
    from_pairs = pairs.select(*SESSION_COLUMNS, *step_hits)
    from_sessions = s.select(*SESSION_COLUMNS, *[F.lit(0).alias(f"_is_{step}") for step in FUNNEL_STEPS])
    contributions = from_sessions.unionByName(from_pairs)
    flags = [F.max(f"_is_{step}").cast("int").alias(f"has_{step}") for step in FUNNEL_STEPS]
    counts = [F.sum(f"_is_{step}").cast("bigint").alias(column) for step, column in STEP_COUNTS.items()]
    return contributions.groupBy(*SESSION_COLUMNS).agg(*flags, *counts)


def funnel_sessions_from_flags(flags: DataFrame, players: DataFrame) -> DataFrame:
    """Roll session step flags up per platform, country, difficulty and start date.
    """
    joined = salted_join(flags, slice_attributes(players), "player_id", ["session_id", "session_start_at"])
    total = F.count_distinct("session_id")
    grouped = joined.groupBy(
        "platform", "country_code", "difficulty_selected", calendar_date("session_start_at").alias("session_date")
    ).agg(
        total.alias("total_sessions"),
        *[F.sum(f"has_{step}").cast("bigint").alias(f"sessions_with_{step}") for step in FUNNEL_STEPS],
        round_two_places(F.avg("chapters_started_count")).alias("avg_chapters_started"),
        round_two_places(F.avg("checkpoints_reached_count")).alias("avg_checkpoints_reached"),
        round_two_places(F.avg("chapters_completed_count")).alias("avg_chapters_completed"),
        round_two_places(F.avg("session_duration_minutes")).alias("avg_session_duration_minutes"),
    )
    return grouped.select(
        "platform",
        "country_code",
        "difficulty_selected",
        "session_date",
        "total_sessions",
        *[f"sessions_with_{step}" for step in FUNNEL_STEPS],
        *[safe_percent(f"sessions_with_{step}", "total_sessions").alias(f"{step}_rate_pct") for step in RATED_STEPS],
        "avg_chapters_started",
        "avg_checkpoints_reached",
        "avg_chapters_completed",
        "avg_session_duration_minutes",
    )


def funnel_sessions(sessions: DataFrame, events: DataFrame, players: DataFrame) -> DataFrame:
    """Share of sessions reaching each funnel step, per start date, platform, country and difficulty."""
    flags = session_step_flags(sessions, events)
    return funnel_sessions_from_flags(flags, players)


COHORT_SLICE = ["cohort_date", "country_code", "difficulty_selected"]


def player_active_dates(players: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each player's distinct active dates on or after the cohort date, with cohort attributes.

    Sessions are reduced to distinct (player, date) before the join, so a
    player with very many sessions contributes one row per active day.
    """
    days = (
        sessions.where(F.col("player_id").isNotNull())
        .select("player_id", calendar_date("session_start_at").alias("session_date"))
        .where(F.col("session_date").isNotNull())
        .distinct()
    )
    cohorts = players.where(F.col("player_id").isNotNull()).select(
        "player_id", calendar_date("first_seen_at").alias("cohort_date"), "country_code", "difficulty_selected"
    ).where(F.col("cohort_date").isNotNull())
    joined = cohorts.join(among_tasks(days), "player_id", "inner").where(F.col("session_date") >= F.col("cohort_date"))
    return joined.select(
        "player_id",
        "cohort_date",
        "country_code",
        "difficulty_selected",
        "session_date",
        F.datediff("session_date", "cohort_date").cast("bigint").alias("days_since_cohort"),
    ).distinct()


def cohort_day_activity(active_dates: DataFrame) -> DataFrame:
    """Active players per cohort slice and day offset, with the earliest-day size and rate, unfiltered.

    Rows of ``active_dates`` are distinct per (player, slice, date), so a plain
    count equals the distinct player count.  The earliest-day size is taken
    with a window over each slice's small grid of offsets.
    """
    grid = active_dates.groupBy(*COHORT_SLICE, "days_since_cohort").agg(F.count(F.lit(1)).alias("active_players"))
    whole = (
        Window.partitionBy(*COHORT_SLICE)
        .orderBy(F.col("days_since_cohort").asc())
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    sized = grid.withColumn("cohort_size", F.first("active_players").over(whole))
    return sized.select(
        *COHORT_SLICE,
        "days_since_cohort",
        F.col("active_players").cast("bigint").alias("active_players"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        safe_percent("active_players", "cohort_size").alias("retention_rate_pct"),
    )


def retention(players: DataFrame, sessions: DataFrame) -> DataFrame:
    """Cohort retention against the cohort's earliest active day; rows with a rounded rate below 100."""
    grid = cohort_day_activity(player_active_dates(players, sessions))
    return grid.where(F.col("retention_rate_pct") < 100)


def retention_by_membership(players: DataFrame, sessions: DataFrame) -> DataFrame:
    """Cohort retention against cohort membership, day 0 and every active offset kept."""
    members = (
        players.where(F.col("first_seen_at").isNotNull())
        .groupBy(calendar_date("first_seen_at").alias("cohort_date"), "country_code", "difficulty_selected")
        .agg(F.count_distinct("player_id").alias("cohort_size"))
    )
    active = player_active_dates(players, sessions).groupBy(*COHORT_SLICE, "days_since_cohort").agg(
        F.count(F.lit(1)).alias("active_players")
    )
    cond = [active[c].eqNullSafe(members[c]) for c in COHORT_SLICE]
    joined = active.join(members, cond, "inner")
    return joined.select(
        *[active[c] for c in COHORT_SLICE],
        "days_since_cohort",
        F.col("active_players").cast("bigint").alias("active_players"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        safe_percent("active_players", "cohort_size").alias("retention_rate_pct"),
    )

