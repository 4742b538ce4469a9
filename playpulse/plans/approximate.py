"""Approximate reports for large data: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog sketches, which merge across partitions
without moving the distinct values and are exact for small slices; quantiles
use Greenwald-Khanna sketches; heavy hitters use frequent-items sketches.  Each reads its input once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.times import calendar_date
from playpulse.plans.reports import COHORT_SLICE, player_active_dates, slice_attributes

# The distinct-count sketches have 2 ** DISTINCT_LOG_SIZE registers: a relative standard error under 1%.
DISTINCT_LOG_SIZE = 14
# Items that the frequent-items sketch tracks; its error is a small multiple of the rows divided by them.
TRACKED_ITEMS = 10_000
# Rank accuracy of the quantile sketches (relative rank error 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def approx_daily_active_players(sessions: DataFrame, players: DataFrame, log_size: int = DISTINCT_LOG_SIZE) -> DataFrame:
    """Estimated distinct active players per start date, platform, country and difficulty."""
    player_days = sessions.select("player_id", calendar_date("session_start_at").alias("session_date"), "platform").distinct()
    joined = player_days.join(slice_attributes(players), "player_id", "left")
    return joined.groupBy("session_date", "platform", "country_code", "difficulty_selected").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("player_id", log_size)).cast("double").alias("active_players_estimate")
    )


def approx_session_duration_quantiles(sessions: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per start date and platform."""
    q = F.percentile_approx("session_duration_minutes", [0.5, 0.9, 0.99], accuracy)
    grouped = (
        sessions.where(F.col("session_duration_minutes").isNotNull())
        .groupBy(calendar_date("session_start_at").alias("session_date"), "platform")
        .agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
    )
    return grouped.select(
        "session_date",
        "platform",
        F.col("sessions").cast("bigint"),
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def approx_cohort_activity(players: DataFrame, sessions: DataFrame, log_size: int = DISTINCT_LOG_SIZE) -> DataFrame:
    """Estimated active players per cohort slice and day offset, with the earliest-day estimate."""
    grid = player_active_dates(players, sessions).groupBy(*COHORT_SLICE, "days_since_cohort").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("player_id", log_size)).cast("double").alias("active_players_estimate")
    )
    whole = (
        Window.partitionBy(*COHORT_SLICE)
        .orderBy(F.col("days_since_cohort").asc())
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return grid.withColumn("cohort_size_estimate", F.first("active_players_estimate").over(whole))


def approx_top_players(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Player ids holding at least ``min_share`` of the events, found in one pass."""
    known = events.where(F.col("player_id").isNotNull())
    # The bar is a little lower than the share, so that an underestimate misses nobody.
    bar = 0.95 * min_share
    top = F.expr(f"approx_top_k(player_id, {int(1 / bar) + 5}, {TRACKED_ITEMS})")
    found = known.agg(F.count("*").alias("total"), top.alias("top")).select("total", F.explode("top").alias("hit"))
    return found.where(F.col("hit.count") >= bar * F.col("total")).select(F.col("hit.item").alias("player_id"), F.col("hit.count").cast("bigint").alias("estimated_events"))
