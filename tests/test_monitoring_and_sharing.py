"""Players online, volume alarms, releases and previews against brute force."""

import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from playpulse import jobs
from playpulse.plans import sharing
from playpulse.plans.monitoring import concurrent_players
from playpulse.sources.schemas import EVENT_NAMES, PLATFORMS

DAY, TICK = timedelta(days=1), timedelta(microseconds=1)


def _online(sessions):
    """``(date, platform): (peak, earliest peak, mean)`` by trying every instant at which somebody comes."""
    spans = defaultdict(list)
    for r in sorted((r for r in sessions if r[0] is not None and r[2] and r[3] and r[2] <= r[3]), key=lambda r: r[2]):
        own = spans[r[0], r[1] or ""]
        if own and r[2] <= own[-1][1]:
            own[-1][1] = max(own[-1][1], r[3])
        else:
            own.append([r[2], r[3]])
    days = defaultdict(list)
    for (_, platform), own in spans.items():
        for s, e in own:
            day = datetime(s.year, s.month, s.day)
            while day <= e:
                days[day.date(), platform].append((max(s, day), e, min(e, day + DAY)))
                day += DAY
    out = {}
    for slice_, parts in days.items():
        peak, at = max((sum(s <= t <= e for s, e, _ in parts), -t.timestamp(), t) for t, _, _ in parts)[::2]
        out[slice_] = (peak, at, round(sum((stop - s).total_seconds() for s, _, stop in parts) / 86400, 9))
    return out


def _found(df):
    return {(r.activity_date, r.platform or ""): (r.peak_players, r.peak_at, round(r.avg_players, 9)) for r in df.collect()}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_players_online_equal_brute_force(spark, tables):
    if not (data_root() / tables).exists():
        pytest.skip("no odd-row tables beside the scale folders")
    sessions = jobs.stg_sessions(spark, str(data_root() / tables)).select("player_id", "platform", "session_start_at", "session_end_at", "session_id")
    assert _found(concurrent_players(sessions)) == _online(sessions.collect())


def test_a_session_that_ends_at_midnight_counts_on_the_next_day(spark):
    noon, midnight = datetime(2024, 1, 1, 12), datetime(2024, 1, 2)
    rows = [("a", "pc", noon, midnight), ("b", "pc", midnight, midnight), ("a", "pc", midnight, midnight), ("c", None, noon, noon)]
    df = spark.createDataFrame(rows, "player_id string, platform string, s timestamp, e timestamp")
    df = df.select("player_id", "platform", F.col("s").cast("timestamp_ntz").alias("session_start_at"), F.col("e").cast("timestamp_ntz").alias("session_end_at"), F.lit("x").alias("session_id"))
    assert _found(concurrent_players(df)) == {(noon.date(), "pc"): (1, noon, 0.5), (midnight.date(), "pc"): (2, midnight, 0.0), (noon.date(), ""): (1, noon, 0.0)}


def test_volume_alarms_equal_brute_force(spark, sf001):
    counts = Counter((r.event_at.date(), r.event_name, r.platform) for r in jobs.fct_game_events(spark, sf001).select("event_at", "event_name", "platform").collect() if r.event_at)
    first, last = min(d for d, *_ in counts), max(d for d, *_ in counts)
    expected = set()
    for name in EVENT_NAMES:
        for platform in PLATFORMS:
            day = first + 14 * DAY
            while day <= last:
                usual = statistics.median(counts[day - i * DAY, name, platform] for i in range(1, 15))
                n = counts[day, name, platform]
                if n < usual / 2 or n > usual * 2:
                    expected.add((day, name, platform, n, usual))
                day += DAY
    found = [tuple(r) for r in jobs.volume_alarms(spark, sf001).collect()]
    assert found and len(found) == len(expected) and set(found) == expected


def test_a_release_hides_players_and_rare_profiles(spark, sf001):
    released = jobs.share_telemetry(spark, sf001).collect()
    st = jobs._staging(spark, sf001)
    profiles = defaultdict(set)
    for r in st.players.collect():
        if r.player_id is not None:
            profiles[r.player_id].add((r.country_code, r.difficulty_selected))
    common = Counter(next(iter(p)) for p in profiles.values() if len(p) == 1)
    kept = {i: next(iter(p)) for i, p in profiles.items() if len(p) == 1 and common[next(iter(p))] >= sharing.MIN_PLAYERS}
    sessions, events = (Counter(kept.get(r.player_id) for r in df.select("player_id").collect() if r.player_id in kept) for df in (st.sessions, st.events))
    assert {tuple(r) for r in released} == {(*p, n, sessions[p], events[p]) for p, n in common.items() if n >= sharing.MIN_PLAYERS}
    tables = {name: spark.table(f"shared.{name}") for name in ("players", "sessions", "game_events")}
    assert tables["players"].columns == ["player_id", "country_code", "difficulty_selected"]
    shown = {r[0] for df in tables.values() for r in df.select("player_id").distinct().collect()}
    assert len(shown) == len(kept) and not shown & set(profiles)
