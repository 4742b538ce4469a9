"""The marts on the hand-worked example, value by value."""

import pytest
from worked_example import AS_OF, raw_frames

from playpulse.plans import core, quality, reports
from playpulse.plans.staging import Staging


@pytest.fixture(scope="module")
def staged(spark):
    return Staging(*raw_frames(spark))


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_dim_players(staged):
    rows = by_key(core.dim_players(staged.players, staged.sessions, AS_OF), "player_id")
    expected = {
        "p1": (3, 40, 40 / 3, 2, 9, 8),
        "p2": (2, 21, 10.5, 2, 9, 8),
        "p3": (2, 12, 6.0, 2, 9, 6),
        "p4": (0, 0, None, 0, 8, None),
    }
    for pid, (n, play, mean, days, since_first, since_last) in expected.items():
        r = rows[pid]
        assert (r.total_sessions, r.total_playtime_minutes, r.active_days) == (n, play, days)
        assert (r.days_since_first_seen, r.days_since_last_session) == (since_first, since_last)
        assert r.avg_session_duration_minutes == pytest.approx(mean) if mean is not None else r.avg_session_duration_minutes is None
    assert rows["p1"].country_code == "US" and rows["p1"].language_code == "en"


def test_fct_sessions_counts_boundary_events_in_both_sessions(staged):
    rows = by_key(core.fct_sessions(staged.sessions, staged.players, staged.events), "session_id")
    expected = {
        "s1": (30, 3, 3, 0, 1, 1, 0.1),
        "s2": (10, 2, 2, 1, 0, 1, 0.2),
        "s3": (1, 1, 1, 0, 0, 0, 1.0),
        "s4": (0, 1, 1, 0, 0, 0, 0.0),
        "s5": (20, 0, None, 0, 0, 0, 0.0),
        "s6": (5, 0, None, 0, 0, 0, 0.0),
        "s7": (7, 1, 1, 0, 0, 0, 0.14),
    }
    for sid, values in expected.items():
        r = rows[sid]
        got = (
            r.session_duration_minutes,
            r.total_events,
            r.unique_event_types,
            r.deaths_count,
            r.enemies_killed,
            r.chapters_completed,
            r.events_per_minute,
        )
        assert got == values, sid


def test_fct_game_events_keeps_earliest_session(staged):
    rows = by_key(core.fct_game_events(staged.events, staged.sessions, staged.players), "event_id")
    expected = {
        "e1": ("s1", 0),
        "e2": ("s1", 600),
        "e3": ("s1", 1800),
        "e4": ("s2", 300),
        "e5": ("s3", 1),
        "e6": ("s4", 10),
        "e7": (None, None),
        "e8": ("s7", 90),
    }
    assert {k: (r.session_id, r.seconds_since_session_start) for k, r in rows.items()} == expected


def test_daily_active_players(staged):
    got = {
        (str(r.session_date), r.platform): (
            r.active_players,
            r.total_sessions,
            r.total_playtime_minutes,
            r.avg_sessions_per_player,
            r.avg_playtime_minutes_per_player,
        )
        for r in reports.daily_active_players(staged.sessions, staged.players).collect()
    }
    assert got == {
        ("2024-01-04", "ps5"): (1, 1, 7, 1.0, 7.0),
        ("2024-01-02", "pc"): (3, 3, 25, 1.0, 8.33),
        ("2024-01-01", "pc"): (1, 2, 40, 2.0, 40.0),
        ("2024-01-01", "ps5"): (1, 1, 1, 1.0, 1.0),
    }


def test_funnel_sessions(staged):
    got = {}
    for r in reports.funnel_sessions(staged.sessions, staged.events, staged.players).collect():
        got[(str(r.session_date), r.platform)] = (
            r.total_sessions,
            (r.sessions_with_game_started, r.sessions_with_chapter_started, r.sessions_with_checkpoint_reached,
             r.sessions_with_chapter_completed, r.sessions_with_game_closed),
            (r.game_started_rate_pct, r.chapter_started_rate_pct, r.checkpoint_reached_rate_pct, r.chapter_completed_rate_pct),
            (r.avg_chapters_started, r.avg_checkpoints_reached, r.avg_chapters_completed),
            r.avg_session_duration_minutes,
        )
    assert got == {
        ("2024-01-04", "ps5"): (1, (0, 1, 0, 0, 0), (0.0, 100.0, 0.0, 0.0), (1.0, 0.0, 0.0), 7.0),
        ("2024-01-02", "pc"): (3, (0, 0, 1, 0, 0), (0.0, 0.0, 33.33, 0.0), (0.0, 0.33, 0.0), 8.33),
        ("2024-01-01", "pc"): (2, (1, 0, 0, 2, 0), (50.0, 0.0, 0.0, 100.0), (0.0, 0.0, 1.0), 20.0),
        ("2024-01-01", "ps5"): (1, (0, 0, 0, 0, 1), (0.0, 0.0, 0.0, 0.0), (0.0, 0.0, 0.0), 1.0),
    }


def test_retention_single_row(staged):
    rows = [tuple(r) for r in reports.retention(staged.players, staged.sessions).collect()]
    assert [(str(r[0]),) + r[1:] for r in rows] == [("2024-01-01", "US", "normal", 3, 1, 2, 50.0)]


def test_all_checks_pass_on_the_example(spark, staged):
    p, s, e = raw_frames(spark)
    raw = {"raw_players": p, "raw_sessions": s, "raw_game_events": e}
    stg = {"stg_players": staged.players, "stg_sessions": staged.sessions, "stg_game_events": staged.events}
    marts = {
        "dim_players": core.dim_players(staged.players, staged.sessions, AS_OF),
        "fct_sessions": core.fct_sessions(staged.sessions, staged.players, staged.events),
        "fct_game_events": core.fct_game_events(staged.events, staged.sessions, staged.players),
        "daily_active_players": reports.daily_active_players(staged.sessions, staged.players),
        "funnel_sessions": reports.funnel_sessions(staged.sessions, staged.events, staged.players),
        "retention": reports.retention(staged.players, staged.sessions),
    }
    report = quality.quality_report(raw, stg, marts, quality.overlapping_sessions(s)).collect()
    assert len(report) == 122
    assert [tuple(r) for r in report if r.status != "pass"] == []


def test_version_crash_rate(spark):
    from playpulse.plans import payloads

    # Made-up close events: two crashes, one quit, one payload cut off.
    events = [
        ("c1", "2024-01-01 10:00:00", "p1", "game_closed", "pc", "1.0.0", '{"reason":"crash"}'),
        ("c2", "2024-01-01 11:00:00", "p1", "game_closed", "pc", "1.0.0", '{"reason":"quit_to_menu"}'),
        ("c3", "2024-01-01 12:00:00", "p2", "game_closed", "pc", "1.0.0", '{"reason":"crash","total_deaths":2}'),
        ("c4", "2024-01-01 13:00:00", "p2", "game_closed", "pc", "1.0.0", '{"reason":"cra'),
        ("c5", "2024-01-01 13:00:00", "p2", "game_closed", "pc", "1.1.0", '{"reason":"crash"}'),
        ("x1", "2024-01-01 13:00:00", "p2", "player_died", "pc", "1.0.0", '{"reason":"crash"}'),
    ]
    st = Staging(*raw_frames(spark, events=events))
    got = {(str(r.event_date), r.game_version): (r.closes, r.crashes, r.crash_rate_pct) for r in payloads.version_crash_rate(st.events).collect()}
    assert got == {("2024-01-01", "1.0.0"): (4, 2, 50.0), ("2024-01-01", "1.1.0"): (1, 1, 100.0)}


def test_marts_reconcile_on_clean_data(staged):
    from playpulse.plans import diagnostics

    marts = {
        "dim_players": core.dim_players(staged.players, staged.sessions, AS_OF),
        "fct_sessions": core.fct_sessions(staged.sessions, staged.players, staged.events),
        "fct_game_events": core.fct_game_events(staged.events, staged.sessions, staged.players),
        "daily_active_players": reports.daily_active_players(staged.sessions, staged.players),
        "funnel_sessions": reports.funnel_sessions(staged.sessions, staged.events, staged.players),
    }
    rows = {r.measure: (r.actual, r.expected, r.matches) for r in diagnostics.mart_reconciliation(marts, staged.events).collect()}
    assert rows == {
        "dim_players_sessions": (7, 7, True),
        "daily_active_players_sessions": (7, 7, True),
        "funnel_sessions_sessions": (7, 7, True),
        "fct_game_events_rows": (8, 8, True),
    }


def test_csv_scan_round_trip(spark, scratch_dir):
    from compare import multiset

    from playpulse.sources.tables import RawTables

    folder = f"{scratch_dir}/csv_tables"
    for name, df in zip(["raw_players", "raw_sessions", "raw_game_events"], raw_frames(spark)):
        df.coalesce(1).write.option("header", "true").option("quote", '"').option("escape", '"').csv(f"{folder}/{name}.csv")
    csv = RawTables(spark, folder, fmt="csv")
    p, s, e = raw_frames(spark)
    assert multiset(csv.players.collect()) == multiset(p.collect())
    assert multiset(csv.sessions.collect()) == multiset(s.collect())
    assert multiset(csv.events.collect()) == multiset(e.collect())
