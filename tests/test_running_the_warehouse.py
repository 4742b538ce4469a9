"""Quarantine, nightly runs, exports and erasure over the stored tables."""

import csv
import json
import statistics
from collections import Counter
from pathlib import Path

import pytest
from compare import multiset
from pyspark.sql import functions as F

from playpulse import jobs
from playpulse.operators.ordering import numbered
from playpulse.plans import activity, erasure, exports, quality, warehouse
from playpulse.plans.staging import Staging, stg_players


def _failures(raw):
    st = Staging(raw["raw_players"], raw["raw_sessions"], raw["raw_game_events"])
    staged = {"stg_players": st.players, "stg_sessions": st.sessions, "stg_game_events": st.events}
    report = quality.source_checks(raw).unionByName(quality.staging_checks(staged))
    return [tuple(r) for r in report.where("status = 'fail'").collect()] + quality.overlapping_sessions(raw["raw_sessions"]).collect()


def test_places_have_no_gaps(spark):
    rows = [(i % 7 if i % 5 else None, i) for i in range(1000)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(7)
    found = numbered(df, [F.desc_nulls_first("a"), F.asc("b")]).orderBy("position").collect()
    assert [r.position for r in found] == list(range(1, 1001))
    assert [(r.a, r.b) for r in found] == sorted(rows, key=lambda r: (r[0] is not None, -(r[0] or 0), r[1]))


def test_exports_stand_in_reading_order(spark, sf001):
    places = jobs.export_reports(spark, sf001).collect()
    for name, order in exports.REPORT_ORDER.items():
        report = getattr(jobs, name)(spark, sf001)
        expected = report.orderBy(*exports.reading_order(name)).collect()
        listed = sorted((r for r in places if r.relation == name), key=lambda r: r.position)
        assert [r.position for r in listed] == list(range(1, len(expected) + 1))
        assert [(r.report_date, r.country_code, r.difficulty_selected) for r in listed] == [(r[order[0]], r.country_code, r.difficulty_selected) for r in expected]
        files = sorted(Path(f.removeprefix("file://")) for f in spark.table(f"exports.{name}").inputFiles())
        written = []
        for file in files:
            header, *lines = csv.reader(file.open(newline=""))
            assert header == report.columns
            written += lines
        assert [row[header.index(order[0])] for row in written] == [str(r[order[0]] or "") for r in expected]
        assert multiset(spark.table(f"exports.{name}").collect()) == multiset(expected)


def test_a_stopped_nightly_run_ends_in_the_same_tables(spark, sf001, monkeypatch):
    def tables():
        return {m: multiset(spark.table(f"marts.{m}").collect()) for m in warehouse.MARTS}

    first = jobs.nightly_refresh(spark, sf001).collect()
    assert {r.status for r in first} == {"built"} and len(first) == 9
    assert {r.relation: r.row_count for r in first if r.layer == "marts"} == {m: spark.table(f"marts.{m}").count() for m in warehouse.MARTS}
    before = tables()
    landed = spark.table(jobs.LANDED_TABLE).select("event_id")
    assert landed.join(spark.table("marts.fct_game_events"), "event_id", "left_semi").count() > 0

    with monkeypatch.context() as m:
        m.setattr(warehouse, "build_checked", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.nightly_refresh(spark, sf001)
    with monkeypatch.context() as m:
        m.setattr(jobs, "merge_landed_events", lambda *a: pytest.fail("a finished step was repeated"))
        assert jobs.nightly_refresh(spark, sf001).collect() == first
    assert tables() == before
    jobs.refresh_marts(spark, sf001)
    assert tables() == before
    jobs.refresh_staging(spark, sf001)


def test_erased_players_are_nowhere(spark, sf001):
    jobs.nightly_refresh(spark, sf001)
    counts = {r.relation: (r.removed_rows, r.remaining_rows) for r in jobs.erase_players(spark, sf001).collect()}
    raw = jobs.RawTables(spark, sf001)
    ids = {r[0] for r in stg_players(raw.players).where("country_code = 'DE'").select("player_id").collect()} - {None, ""}
    for name, df in {"raw_players": raw.players, "raw_sessions": raw.sessions, "raw_game_events": raw.events}.items():
        gone = df.where(F.col("player_id").isin(ids)).count()
        assert counts[name] == (gone, df.count() - gone) and gone > 0
    lines = [r.line for r in raw.event_files.collect()]
    named = sum(any(piece in ids for piece in line.replace(";", ",").replace('"', ",").replace("\r", ",").split(",")) for line in lines)
    assert counts["raw_event_files"] == (named, len(lines) - named) and named > 0
    layers = [*jobs.PLAYER_LAYERS, "marts"]
    for name, columns in erasure.stored_tables(spark, layers).items():
        for column in {"player_id", "line"} & set(columns):
            held = spark.table(name).where(" OR ".join(f"{column} LIKE '%{i}%'" for i in sorted(ids)))
            assert held.count() == 0, name
    st = Staging(*[spark.table(f"raw.{n}") for n in warehouse.RAW_RELATIONS])
    staged = {"stg_players": st.players, "stg_sessions": st.sessions, "stg_game_events": st.events}
    assert multiset(spark.table("marts.fct_sessions").collect()) == multiset(warehouse.build_mart("fct_sessions", staged).collect())
    again = erasure.erase_players(spark, spark.createDataFrame([(i,) for i in ids], "player_id string"), jobs.PLAYER_LAYERS)
    assert {r.removed_rows for r in again.collect()} == {0}
    jobs.register_raw_tables(spark, sf001, names=list(jobs.RAW_SCHEMAS), restore=True)


def _number(payload, *keys):
    """The first present key's value if it is a JSON number, as written."""
    try:
        found = json.loads(payload or "", parse_int=lambda t: ("number", t), parse_float=lambda t: ("number", t), parse_constant=lambda t: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return None
    value = next((found[k] for k in keys if k in found), None) if isinstance(found, dict) else None
    return value[1] if isinstance(value, tuple) else None


def test_chapter_balance_equals_brute_force(spark, sf001):
    fact = jobs.fct_game_events(spark, sf001).collect()
    groups = {}
    for r in fact:
        chapter = _number(r.properties, "chapter_id", "chapterId")
        if chapter and chapter.isdigit():
            groups.setdefault((int(chapter), r.difficulty_selected), []).append(r)
    expected = Counter()
    for slice_, rows in groups.items():
        started, completed, died = ({r.player_id for r in rows if r.event_name == n} - {None} for n in ("chapter_started", "chapter_completed", "player_died"))
        times = [float(t) for r in rows if r.event_name == "chapter_completed" and (t := _number(r.properties, "completion_time_seconds"))]
        rate = round(len(started & completed) * 100 / len(started) + 1e-9, 2) if started else None
        expected[(*slice_, len(started), len(completed), len(died), rate, sum(r.event_name == "player_died" for r in rows), statistics.median(times) if times else None)] += 1
    assert multiset(activity.chapter_balance(jobs.fct_game_events(spark, sf001)).collect()) == multiset(expected.elements())


def test_median_of_odd_even_and_repeated_values(spark):
    rows = [("a", 1.0), ("a", 5.0), ("a", 2.0), ("b", 1.0), ("b", 2.0), ("b", 2.0), ("b", 9.0), ("c", 1.0), ("c", 4.0), (None, 3.0), ("d", None)]
    found = activity.exact_median(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", "m").collect()
    assert {tuple(r) for r in found} == {("a", 2.0), ("b", 2.0), ("c", 2.5), (None, 3.0)}


def test_a_surplus_hides_no_loss(spark):
    def event(i, session, name, payload=None, version="1.0", at="2024-01-01 10:00:00"):
        return (i, at, session, name, version, payload)

    rows = [
        event("1", "s", "game_closed", '{"total_deaths": 3, "total_enemies_killed": 1.0, "chapters_completed": "2"}'),
        event("0", "s", "game_closed", '{"total_deaths": 9}'),
        event("2", "s", "game_closed", '{"total_deaths": 7', at="2024-01-02 10:00:00"),
        event("3", "s", "player_died"),
        event("4", "t", "game_closed", '{"total_deaths": 0, "chapters_completed": 1}'),
        event("5", "t", "player_died"), event("6", "t", "player_died"), event("7", "u", "player_died"),
        event("8", None, "game_closed", '{"total_deaths": 5}'),
    ]
    fact = spark.createDataFrame(rows, "event_id string, at string, session_id string, event_name string, game_version string, properties string")
    found = activity.telemetry_loss(fact.withColumn("event_at", F.col("at").cast("timestamp_ntz"))).collect()
    assert {tuple(r)[2:] for r in found} == {("player_died", 2, 3, 3, 2), ("chapter_completed", 1, 1, 0, 1)}
