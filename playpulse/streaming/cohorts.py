"""Cohort retention kept current as raw sessions stream in, late sessions included.

The stream keeps one state entry per distinct (player, active day).  Each
micro-batch upserts its new player-days into a day-partitioned table, finds
the cohort slices of the players it touched, and rebuilds the full activity
grid of just those slices from the stored player-days; retention is the
grid's rows with a rate below 100.  A slice's grid only gains rows as
activity arrives, so replacing a slice's rows is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playpulse.plans import reports
from playpulse.plans.incremental import PART
from playpulse.plans.staging import stg_sessions
from playpulse.sources.publish import publish_partitioned, upsert_by_key
from playpulse.streaming.common import settle, starts_empty

COHORT_SLICE = reports.COHORT_SLICE
DAY_SCHEMA = "player_id string, session_date date, part_date string"


def player_day_stream(raw_sessions_stream: DataFrame) -> DataFrame:
    """Distinct (player, start date) of the streamed sessions, as a stateful aggregation."""
    staged = stg_sessions(raw_sessions_stream).select("player_id", F.col("session_start_at").cast("date").alias("session_date"))
    return staged.where(F.col("player_id").isNotNull() & F.col("session_date").isNotNull()).groupBy("player_id", "session_date").agg(
        F.count(F.lit(1)).alias("_rows")
    )


def cohorts(players: DataFrame) -> DataFrame:
    return players.where(F.col("player_id").isNotNull()).select(
        "player_id", F.col("first_seen_at").cast("date").alias("cohort_date"), "country_code", "difficulty_selected"
    ).where(F.col("cohort_date").isNotNull())


def grid_for(members: DataFrame, player_days: DataFrame) -> DataFrame:
    """The cohort activity grid of the given cohort members over the stored player-days."""
    joined = members.join(player_days, "player_id", "inner").where(F.col("session_date") >= F.col("cohort_date"))
    active = joined.select(
        "player_id",
        *COHORT_SLICE,
        "session_date",
        F.datediff("session_date", "cohort_date").cast("bigint").alias("days_since_cohort"),
    ).distinct()
    return reports.cohort_day_activity(active)


def _cohort_part(df: DataFrame) -> DataFrame:
    return df.withColumn(PART, F.coalesce(F.col("cohort_date").cast("string"), F.lit("none")))


def start_retention_stream(
    spark: SparkSession,
    raw_sessions_stream: DataFrame,
    players: DataFrame,
    player_day_table: str,
    grid_table: str,
    checkpoint: str,
    reset: bool = True,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the cohort activity grid current; ``retention_from_grid`` reads retention from it."""
    members_all = cohorts(players)
    if starts_empty(spark, checkpoint, reset, [player_day_table, grid_table]):
        publish_partitioned(spark.createDataFrame([], DAY_SCHEMA), player_day_table, PART)
        empty = grid_for(members_all, spark.table(player_day_table).drop(PART))
        publish_partitioned(_cohort_part(empty), grid_table, PART)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = settle(batch)
        days = batch.select("player_id", "session_date").withColumn(PART, F.col("session_date").cast("string"))
        upsert_by_key(days, player_day_table, ["player_id", "session_date"], PART, keys_move=False)
        touched_players = batch.select("player_id").distinct()
        slices = members_all.join(touched_players, "player_id", "left_semi").select(*COHORT_SLICE).distinct()
        cond = [members_all[c].eqNullSafe(slices[c]) for c in COHORT_SLICE]
        members = members_all.join(slices, cond, "left_semi")
        grid = grid_for(members, spark.table(player_day_table).drop(PART))
        upsert_by_key(_cohort_part(grid), grid_table, COHORT_SLICE, PART, keys_move=False)

    writer = (
        player_day_stream(raw_sessions_stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .queryName("retention")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def retention_from_grid(grid: DataFrame) -> DataFrame:
    """Retention rows of a stored grid: those with a rounded rate below 100."""
    return grid.where(F.col("retention_rate_pct") < 100).drop(PART)
