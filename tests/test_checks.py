"""Every kind of check can fail, each on the layer it belongs to."""

from worked_example import EVENTS, PLAYERS, SESSIONS, raw_frames

from playpulse.plans import quality
from playpulse.plans.staging import Staging


def _report(spark, players=PLAYERS, sessions=SESSIONS, events=EVENTS):
    p, s, e = raw_frames(spark, players, sessions, events)
    st = Staging(p, s, e)
    raw = {"raw_players": p, "raw_sessions": s, "raw_game_events": e}
    stg = {"stg_players": st.players, "stg_sessions": st.sessions, "stg_game_events": st.events}
    report = quality.source_checks(raw).unionByName(quality.staging_checks(stg))
    report = report.unionByName(quality.overlap_check(quality.overlapping_sessions(s)))
    return {(r.relation, r.check_kind, r.column_name): r.failures for r in report.collect() if r.failures}


def test_clean_example_passes(spark):
    assert _report(spark) == {}


def test_repeated_event_fails_uniqueness_in_raw_and_staging(spark):
    failures = _report(spark, events=EVENTS + [EVENTS[0]])
    assert failures == {("raw_game_events", "unique", "event_id"): 1, ("stg_game_events", "unique", "event_id"): 1}


def test_unreadable_time_fails_not_null_in_staging_only(spark):
    events = [EVENTS[0][:1] + ("not-a-date",) + EVENTS[0][2:]] + EVENTS[1:]
    assert _report(spark, events=events) == {("stg_game_events", "not_null", "event_at"): 1}


def test_upper_case_name_fails_at_the_source_only(spark):
    events = [EVENTS[0][:3] + ("GAME_STARTED",) + EVENTS[0][4:]] + EVENTS[1:]
    assert _report(spark, events=events) == {("raw_game_events", "accepted_values", "event_name"): 1}


def test_unknown_player_fails_relationships(spark):
    events = [EVENTS[0][:2] + ("ghost",) + EVENTS[0][3:]] + EVENTS[1:]
    assert _report(spark, events=events) == {
        ("raw_game_events", "relationships", "player_id"): 1,
        ("stg_game_events", "relationships", "player_id"): 1,
    }


def test_swapped_session_fails_duration_range(spark):
    s = SESSIONS[0]
    sessions = [(s[0], s[1], s[3], s[2], s[4])] + SESSIONS[1:]
    assert _report(spark, sessions=sessions) == {("stg_sessions", "accepted_range", "session_duration_minutes"): 1}


def test_overlapping_copy_fails_overlap(spark):
    s = SESSIONS[0]
    copy = (s[0] + "x", s[1], "2024-01-01 10:01:00", "2024-01-01 10:29:00", s[4])
    assert _report(spark, sessions=SESSIONS + [copy]) == {("raw_sessions", "sessions_no_overlap", None): 1}
