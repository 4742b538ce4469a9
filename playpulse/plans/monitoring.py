"""Server load and outages: players online at the same time, and days with unusual event volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.times import calendar_date, epoch_micros_sql, time_bucket
from playpulse.operators.intervals import HOUR_SECONDS, merge_intervals
from playpulse.sources.publish import materialize
from playpulse.sources.schemas import EVENT_NAMES, PLATFORMS

_HOUR = HOUR_SECONDS * 1_000_000
_DAY = 24 * _HOUR


def concurrent_players(sessions: DataFrame) -> DataFrame:
    """Most and mean players online at the same time per date and platform, and when the peak came first.

    A player's sessions on a platform are merged into spans, so nobody counts
    twice.  Spans are cut at full hours, where those still online are counted
    anew; an hour is thus followed on its own, however long a day's list is.
    """
    known = sessions.where("player_id IS NOT NULL").withColumn("who", F.struct("player_id", "platform"))
    spans = merge_intervals(known, "who", "session_start_at", "session_end_at", "session_id")
    spans = spans.select("who.platform", "span_start", "span_end").withColumns({"first": time_bucket("span_start", HOUR_SECONDS), "last": time_bucket("span_end", HOUR_SECONDS)})
    hours = spans.select("platform", F.explode(F.sequence("first", "last")).alias("hour"), F.expr(epoch_micros_sql("span_start")).alias("s"), F.expr(epoch_micros_sql("span_end")).alias("e"))
    begin, end = F.greatest("s", F.col("hour") * _HOUR), F.least("e", (F.col("hour") + 1) * _HOUR)
    # A span's last instant still counts.
    moves = F.array(F.struct(begin.alias("at"), F.lit(1).alias("by"), (end - begin).alias("online")), F.struct((F.col("e") + 1).alias("at"), F.lit(-1).alias("by"), F.lit(0).cast("long").alias("online")))
    changes = hours.select("platform", "hour", F.explode(moves).alias("m")).where("m.at < (hour + 1) * " + str(_HOUR)).groupBy("platform", "hour", "m.at")
    changes = changes.agg(F.sum("m.by").alias("by"), F.sum("m.online").alias("online"))
    so_far = Window.partitionBy("platform", "hour").orderBy("at")
    counted = changes.withColumn("players", F.sum("by").over(so_far))
    days = counted.groupBy(F.floor(F.col("hour") / 24).alias("day"), "platform").agg(F.max(F.struct("players", (-F.col("at")).alias("before"))).alias("peak"), F.sum("online").alias("online"))
    return days.select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("activity_date"),
        "platform",
        F.col("peak.players").alias("peak_players"),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, CAST(-peak.before AS DECIMAL(18, 0)) / 1000000)").alias("peak_at"),
        (F.col("online") / _DAY).alias("avg_players"),
    )


# Calendar dates before a date that tell what to expect on it.
EXPECT_FROM_DAYS = 14


def volume_alarms(event_fact: DataFrame) -> DataFrame:
    """Dates on which a platform sends less than half or more than twice the usual number of events of a kind.

    The usual number is the median of the two weeks before.  Dates without any
    event count as zero, so a platform that falls silent is found.
    """
    daily = event_fact.where("event_at IS NOT NULL").groupBy(calendar_date("event_at").alias("event_date"), "event_name", "platform").agg(F.count("*").alias("events"))
    daily = materialize(daily, "daily-events")
    # One row for each series and calendar date.
    series = [F.explode(F.array(*map(F.lit, values))).alias(name) for name, values in (("event_name", EVENT_NAMES), ("platform", PLATFORMS))]
    dates = daily.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last")).where("first IS NOT NULL")
    grid = dates.select("first", F.explode(F.sequence("first", "last")).alias("event_date")).select("*", series[0]).select("*", series[1])
    filled = grid.join(daily, ["event_date", "event_name", "platform"], "left").fillna(0, ["events"])
    before = Window.partitionBy("event_name", "platform").orderBy("event_date").rowsBetween(-EXPECT_FROM_DAYS, -1)
    usual = F.sort_array(F.collect_list("events").over(before))
    middle = EXPECT_FROM_DAYS // 2
    judged = filled.withColumn("usual", usual).where(F.datediff("event_date", "first") >= EXPECT_FROM_DAYS)
    judged = judged.withColumn("expected_events", (F.col("usual")[middle - 1] + F.col("usual")[middle]) / 2)
    unusual = (F.col("events") * 2 < F.col("expected_events")) | (F.col("events") > F.col("expected_events") * 2)
    return judged.where(unusual).select("event_date", "event_name", "platform", "events", "expected_events")
