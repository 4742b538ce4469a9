"""Approximate reports stay within their stated bounds of the exact ones."""

import math

from pyspark.sql import functions as F

from playpulse import jobs
from playpulse.plans import approximate


def test_distinct_estimates_within_five_percent(spark, sf001):
    exact = {tuple(r[:4]): r.active_players for r in jobs.daily_active_players(spark, sf001).collect()}
    est = {tuple(r[:4]): r.active_players_estimate for r in jobs.approx_daily_active_players(spark, sf001).collect()}
    assert exact.keys() == est.keys()
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())
    grid = {tuple(r[:4]): (r.active_players, r.cohort_size) for r in jobs.cohort_day_activity(spark, sf001).collect()}
    approx = {tuple(r[:4]): (r.active_players_estimate, r.cohort_size_estimate) for r in jobs.approx_cohort_activity(spark, sf001).collect()}
    assert grid.keys() == approx.keys()
    assert all(abs(approx[k][0] - a) <= 0.05 * a and abs(approx[k][1] - c) <= 0.05 * c for k, (a, c) in grid.items())


def test_quantiles_are_present_values_near_the_exact_rank(spark, sf001):
    sessions = jobs.stg_sessions(spark, sf001).where(F.col("session_duration_minutes").isNotNull())
    groups = {}
    for r in sessions.select(F.col("session_start_at").cast("date").alias("d"), "platform", "session_duration_minutes").collect():
        groups.setdefault((r.d, r.platform), []).append(r.session_duration_minutes)
    for r in jobs.approx_session_duration_quantiles(spark, sf001).collect():
        values = sorted(groups[(r.session_date, r.platform)])
        assert r.sessions == len(values)
        slack = max(1, 0.01 * len(values))
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_heavy_hitters_bounds(spark):
    # Made-up skewed ids: one id holds a third of the rows, a few hold about 1%.
    rows = [("hot",)] * 3000 + [(f"warm{i}",) for i in range(5) for _ in range(95)] + [(f"cold{i}",) for i in range(5525)]
    df = spark.createDataFrame(rows, "player_id string").repartition(7)
    n = len(rows)
    counts = {}
    for (k,) in rows:
        counts[k] = counts.get(k, 0) + 1
    got = {r.player_id: r.estimated_events for r in approximate.approx_top_players(df).collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    assert all(abs(got[k] - counts[k]) <= 0.001 * n for k in got)
