"""Plan shape of the marts: no cartesian products, nested-loop joins or Python UDFs."""

import pytest

from playpulse import jobs

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]
MARTS = ["dim_players", "fct_sessions", "fct_game_events", "daily_active_players", "funnel_sessions", "retention", "overlapping_sessions"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MARTS)
def test_no_quadratic_or_python_operators(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    plan = physical_plan(df)
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plan contains {op}"


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = physical_plan(jobs.daily_active_players(spark, sf001))
    assert "ReadSchema: struct<player_id:string,country:string,difficulty_selected:string>" in plan
    assert "game_version" not in plan


def test_event_fact_rank_is_limited_before_the_shuffle(spark, sf001):
    plan = physical_plan(jobs.fct_game_events(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_a_repeated_report_grain_is_found(spark):
    from playpulse.plans.diagnostics import REPORT_GRAINS, report_grain_duplicates

    rows = [("2024-01-01", "pc", "PL", "easy")] * 3 + [("2024-01-01", "pc", None, "easy")] * 2 + [("2024-01-02", "pc", "PL", "easy")]
    found = report_grain_duplicates({name: spark.createDataFrame(rows, grain) for name, grain in REPORT_GRAINS.items()}).collect()
    assert sorted((r.relation, r.occurrences) for r in found) == sorted((name, n) for name in REPORT_GRAINS for n in (2, 3))
    assert "2024-01-01|pc|PL|easy" in {r.grain for r in found}


def test_only_intervals_with_whole_days_in_between_are_looked_up_by_day(spark, sf001, monkeypatch):
    from playpulse.operators import intervals

    looked_up, search = [], intervals._inner_days
    monkeypatch.setattr(intervals, "_inner_days", lambda rows, days: looked_up.append(rows.count()) or search(rows, days))
    jobs.session_step_flags(spark, sf001)
    assert looked_up[0] < 0.05 * jobs.stg_sessions(spark, sf001).count()
