"""Forecasting which players stop playing.

The forecast is learned from earlier cutoffs whose outcome was already known:
players who were active before such a cutoff, and whether they played after it.
Nothing that happens after the real cutoff enters it.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.sources.publish import materialize

DEFAULT_CUTOFF = "2024-02-15 00:00:00"
WINDOW_DAYS = 14
#: Earlier cutoffs to learn from, one week apart; the last one's outcome ends at the real cutoff.
EARLIER_CUTOFFS = 4

TRAITS = ["idle_days", "log_idle_hours", "log_days_since_first", "log_sessions", "recent_days"]


def activity_before(sessions: DataFrame, cutoffs: list[datetime]) -> DataFrame:
    """``cutoff, player_id, churned`` and traits of each player active in the window before a cutoff.

    ``churned`` tells that no session starts in the window after it.  Repeated
    session rows count once.
    """
    started = sessions.where("player_id IS NOT NULL AND session_start_at IS NOT NULL").select("player_id", "session_id", "session_start_at").distinct()
    every = F.explode(F.array(*[F.lit(str(c)).cast("timestamp_ntz") for c in cutoffs]))
    hours = F.expr("timestampdiff(MICROSECOND, session_start_at, cutoff) / 3.6e9")
    window = 24 * WINDOW_DAYS
    ahead = started.withColumn("cutoff", every).withColumn("hours", hours).where(F.col("hours") > -window)
    before, recent = F.col("hours") > 0, (F.col("hours") > 0) & (F.col("hours") <= window)
    players = ahead.groupBy("cutoff", "player_id").agg(
        F.min(F.when(before, F.col("hours"))).alias("idle"),
        F.max("hours").alias("known"),
        F.count_if(before).alias("sessions"),
        F.size(F.collect_set(F.when(recent, F.ceil(F.col("hours") / 24)))).alias("recent_days"),
        (F.count_if(~before) == 0).alias("churned"),
    )
    return players.where(F.col("idle") <= window).select(
        "cutoff",
        "player_id",
        "churned",
        (F.col("idle") / 24).alias("idle_days"),
        F.log1p("idle").alias("log_idle_hours"),
        F.log1p(F.col("known") / 24).alias("log_days_since_first"),
        F.log1p("sessions").alias("log_sessions"),
        F.col("recent_days").cast("double").alias("recent_days"),
    )


def churn_forecast(sessions: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """``player_id, churn_probability, churned`` for each player with a session in the two weeks before ``cutoff``.

    Where earlier players all stayed or all left, everyone gets the same
    probability, one player of either kind being added to those seen.
    """
    now = datetime.fromisoformat(cutoff)
    earlier = [now - timedelta(days=WINDOW_DAYS + 7 * i) for i in range(EARLIER_CUTOFFS)]
    rows = materialize(activity_before(sessions, [now, *earlier]), "player-activity")
    rows = VectorAssembler(inputCols=TRAITS, outputCol="traits").transform(rows.withColumn("label", F.col("churned").cast("double")))
    at_cutoff = F.col("cutoff") == F.lit(cutoff).cast("timestamp_ntz")
    seen, listed = rows.where(~at_cutoff), rows.where(at_cutoff)
    total, left = seen.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if 0 < left < total:
        model = LogisticRegression(featuresCol="traits", regParam=0.001).fit(seen)
        listed = model.transform(listed).withColumn("churn_probability", vector_to_array("probability")[1])
    else:
        listed = listed.withColumn("churn_probability", F.lit((left + 1) / (total + 2)))
    return listed.select("player_id", "churn_probability", "churned")
