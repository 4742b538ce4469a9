"""The churn forecast beats a constant one and knows nothing of what comes after the cutoff."""

from conftest import data_root
from pyspark.sql import functions as F

from playpulse import jobs
from playpulse.plans.churn import DEFAULT_CUTOFF, churn_forecast


def test_forecast_is_better_than_the_share_that_left(spark):
    rows = jobs.churn_forecast(spark, str(data_root() / "sf0.1")).collect()
    left = sum(r.churned for r in rows)
    assert left >= 20 and len(rows) - left >= 20 and all(0 <= r.churn_probability <= 1 for r in rows)
    share = left / len(rows)
    error = sum((r.churn_probability - r.churned) ** 2 for r in rows) / len(rows)
    assert error <= 0.9 * share * (1 - share)


def test_later_sessions_move_no_forecast(spark, sf001):
    sessions = jobs.stg_sessions(spark, sf001)
    before = sessions.where(F.col("session_start_at") < F.lit(DEFAULT_CUTOFF).cast("timestamp_ntz"))
    one, other = ({r.player_id: r for r in churn_forecast(s).collect()} for s in (sessions, before))
    active = before.where(F.col("session_start_at") >= F.lit("2024-02-01").cast("timestamp_ntz")).where("player_id IS NOT NULL")
    assert set(one) == set(other) == {r[0] for r in active.select("player_id").distinct().collect()}
    assert all(abs(one[p].churn_probability - other[p].churn_probability) < 0.01 for p in one)
    assert all(r.churned for r in other.values()) and not all(r.churned for r in one.values())


def test_players_are_listed_when_there_is_nothing_to_learn_from(spark):
    times = {"a": "2024-02-14 23:59:59", "b": "2024-02-15 00:00:00", "c": "2024-02-01 00:00:00", "d": "2024-01-31 23:59:59"}
    rows = spark.createDataFrame([(p, p, t) for p, t in times.items()] + [("x", "c", "2024-02-28 23:59:59"), ("y", "a", "2024-02-29 00:00:00")], "session_id string, player_id string, t string")
    found = churn_forecast(rows.withColumn("session_start_at", F.col("t").cast("timestamp_ntz"))).collect()
    assert {(r.player_id, r.churned) for r in found} == {("a", True), ("c", False)}
    assert all(0 < r.churn_probability < 1 for r in found)
