"""Activity over time and play: rolling audiences, unreported sessions, chapter balance and lost telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.numeric import safe_percent
from playpulse.functions.payload import CHAPTER_KEYS, digits_as_long, json_number_texts
from playpulse.functions.times import calendar_date
from playpulse.operators.intervals import interval_join, merge_intervals
from playpulse.plans import core
from playpulse.sources.publish import materialize

ROLLING_DAYS = {"daily_players": 1, "weekly_players": 7, "monthly_players": 30}


def rolling_active_players(sessions: DataFrame) -> DataFrame:
    """Distinct players of each date and of the 7 and 30 days ending with it.

    A player counts from an active day on until the window has passed since the
    last one.  So each run of active days close to one another enters a window
    once and leaves it once, and the players of a date are the entries so far
    without the exits; no row is copied to each date that it counts for.
    """
    started = sessions.where("player_id IS NOT NULL AND session_start_at IS NOT NULL")
    days = started.select("player_id", calendar_date("session_start_at").alias("day")).distinct()
    by_day = Window.partitionBy("player_id").orderBy("day")
    near = days.withColumns({"since": F.datediff("day", F.lag("day").over(by_day)), "until": F.datediff(F.lead("day").over(by_day), "day")})

    def change(date, name: str, by: int):
        return F.struct(date.alias("activity_date"), *[F.lit(by if name == n else 0).alias(n) for n in ROLLING_DAYS])

    changes = []
    for name, length in ROLLING_DAYS.items():
        changes.append(F.when(F.col("since").isNull() | (F.col("since") >= length), change(F.col("day"), name, 1)))
        changes.append(F.when(F.col("until").isNull() | (F.col("until") >= length), change(F.date_add("day", length), name, -1)))
    moves = near.select(F.explode(F.array_compact(F.array(*changes))).alias("move")).select("move.*")
    # One row for each date from here on.
    by_date = moves.groupBy("activity_date").agg(*[F.sum(n).alias(n) for n in ROLLING_DAYS])
    so_far = Window.orderBy("activity_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = by_date.select("activity_date", *[F.sum(n).over(so_far).alias(n) for n in ROLLING_DAYS]).where("daily_players > 0")
    return counts.withColumn("stickiness_pct", safe_percent("daily_players", "monthly_players"))


# Two events further apart belong to different sessions.
IDLE_MINUTES = 30


def inferred_sessions(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Play sessions that no client reported, from events outside all reported sessions of their player.

    Each event reaches ``IDLE_MINUTES`` ahead, or up to the player's next
    reported session if that starts sooner.  Reaches that meet form one inferred
    session, which therefore never crosses a reported one.
    """
    outside = core.unattributed_events(events, sessions).where("player_id IS NOT NULL AND event_at IS NOT NULL")
    outside = materialize(outside.select("event_id", "player_id", "event_at"), "outside-events")
    ahead = F.expr(f"event_at + INTERVAL {IDLE_MINUTES} MINUTES")
    starts = sessions.where("session_start_at <= session_end_at").select("player_id", "session_start_at").distinct()
    reach = outside.select("player_id", "event_at", ahead.alias("reach")).distinct()
    next_start = interval_join(reach, starts, "player_id", "event_at", "reach", "session_start_at").groupBy("player_id", "event_at")
    next_start = next_start.agg(F.min("session_start_at").alias("next_start"))
    cut = F.least(ahead, F.expr("next_start - INTERVAL '0.000001' SECOND"))
    reaching = outside.join(next_start, ["player_id", "event_at"], "left").withColumn("reach", cut)
    spans = merge_intervals(reaching, "player_id", "event_at", "reach", "event_id")
    known = sessions.select("player_id").distinct().withColumn("known", F.lit(True))
    return spans.join(known, "player_id", "left").select(
        "player_id",
        F.col("span_start").alias("session_start_at"),
        F.col("last_start").alias("session_end_at"),
        F.col("rows").alias("event_rows"),
        F.col("distinct_ids").alias("distinct_events"),
        F.coalesce("known", F.lit(False)).alias("has_reported_sessions"),
    )


def exact_median(df: DataFrame, groups: list[str], value: str, name: str) -> DataFrame:
    """The median of non-NULL values in each group, the mean of the middle two if their number is even.

    Values are counted first, so a group is read as its distinct values.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count("*").alias("n"))
    group = Window.partitionBy(*groups)
    placed = counted.withColumns({"upto": F.sum("n").over(group.orderBy(value)), "total": F.sum("n").over(group)})
    # The middle places are (total + 1) div 2 and total div 2 + 1, which are the same for an odd total.
    middle = placed.where("upto - n < total div 2 + 1 AND upto >= (total + 1) div 2")
    return middle.groupBy(*groups).agg(((F.min(value) + F.max(value)) / 2).alias(name))


def chapter_balance(event_fact: DataFrame) -> DataFrame:
    """Per chapter and difficulty: players who start, complete and die, deaths, and the median time to complete."""
    numbers = json_number_texts("properties", [*CHAPTER_KEYS, "completion_time_seconds"])
    read = event_fact.select("player_id", "event_name", "difficulty_selected", numbers.alias("n"))
    seconds = F.when((F.col("event_name") == "chapter_completed") & (F.col("n")[2] != ""), F.col("n")[2].cast("double"))
    chapter = digits_as_long(F.coalesce(F.col("n")[0], F.col("n")[1]))
    slices = ["chapter_id", "difficulty_selected"]
    played = read.select(chapter.alias("chapter_id"), "difficulty_selected", "player_id", "event_name", seconds.alias("seconds"))
    played = materialize(played.where("chapter_id IS NOT NULL"), "chapter-events")

    steps = {"started": "chapter_started", "completed": "chapter_completed", "died": "player_died"}
    per_player = played.groupBy(*slices, "player_id").agg(*[F.count_if(F.col("event_name") == event).alias(s) for s, event in steps.items()])
    known = F.col("player_id").isNotNull()
    counts = per_player.groupBy(*slices).agg(
        *[F.count_if(known & (F.col(s) > 0)).alias(f"players_{s}") for s in steps],
        F.count_if(known & (F.col("started") > 0) & (F.col("completed") > 0)).alias("both"),
        F.sum("died").alias("deaths"),
    )
    median = exact_median(played, slices, "seconds", "median_completion_seconds").withColumnsRenamed({c: f"_{c}" for c in slices})
    joined = counts.join(median, (F.col("chapter_id") == F.col("_chapter_id")) & F.col("difficulty_selected").eqNullSafe(F.col("_difficulty_selected")), "left")
    return joined.select(
        *slices, *[f"players_{s}" for s in steps], safe_percent("both", "players_started").alias("completion_rate_pct"), "deaths", "median_completion_seconds"
    )


# Totals that a client reports on closing, and the events they count.
REPORTED_TOTALS = {"total_deaths": "player_died", "total_enemies_killed": "enemy_killed", "chapters_completed": "chapter_completed"}


def telemetry_loss(event_fact: DataFrame) -> DataFrame:
    """Per date, client version and event name: what closing reports count, what arrived, and what is missing.

    Missing events are added up session by session, so a surplus in one hides
    no loss in another.
    """
    inside = event_fact.where("session_id IS NOT NULL")
    closings = inside.where("event_name = 'game_closed'").select("session_id", "event_at", "event_id", "game_version", json_number_texts("properties", list(REPORTED_TOTALS)).alias("totals"))
    last = F.max_by(F.struct("event_at", "game_version", "totals"), F.struct("event_at", F.col("event_id").isNotNull(), "event_id"))
    reports = closings.where("totals IS NOT NULL").groupBy("session_id").agg(last.alias("report"))
    arrived = inside.groupBy("session_id").agg(*[F.count_if(F.col("event_name") == name).alias(name) for name in REPORTED_TOTALS.values()])
    values = [
        F.struct(F.lit(name).alias("event_name"), digits_as_long(F.col("report.totals")[i]).alias("reported"), F.col(name).alias("received"))
        for i, name in enumerate(REPORTED_TOTALS.values())
    ]
    rows = reports.join(arrived, "session_id").select(
        calendar_date("report.event_at").alias("report_date"), "report.game_version", F.explode(F.array(*values)).alias("v")
    )
    return rows.where("v.reported IS NOT NULL").groupBy("report_date", "game_version", "v.event_name").agg(
        F.count("*").alias("sessions"),
        F.sum("v.reported").alias("reported"),
        F.sum("v.received").alias("received"),
        F.sum(F.greatest(F.col("v.reported") - F.col("v.received"), F.lit(0))).alias("missing"),
    )
