"""Incremental updates equal full rebuilds; published tables survive reruns."""

from pathlib import Path

import pytest
from compare import multiset
from pyspark.sql import functions as F

from playpulse import jobs
from playpulse.plans import core, reports, warehouse
from playpulse.plans.staging import stg_game_events
from playpulse.sources.publish import publish_partitioned, register_raw_tables, upsert_by_key


def _same(a, b):
    return multiset(a.collect()) == multiset(b.select(*a.columns).collect())


def test_incremental_updates_match_full_recompute(spark, sf001):
    raw, landed, merged = jobs._merge_inputs(spark, sf001)
    st = jobs._staging(spark, sf001)
    events = stg_game_events(merged)
    assert _same(jobs.incremental_fct_game_events(spark, sf001), core.fct_game_events(events, st.sessions, st.players))
    assert _same(jobs.incremental_fct_sessions(spark, sf001), core.fct_sessions(st.sessions, st.players, events))
    assert _same(jobs.incremental_funnel_sessions(spark, sf001), reports.funnel_sessions(st.sessions, events, st.players))


def test_an_update_reads_only_the_days_of_its_keys(spark, scratch_dir):
    rows = spark.createDataFrame([("a", 1, "d1"), ("b", 2, "d1"), ("c", 3, "d2")], "id string, n long, day string")
    publish_partitioned(rows, "live.test_untouched_days", "day")
    # A file that can't be read, made up for the test, stands in the day without an update.
    unreadable = Path(scratch_dir) / "unreadable"
    unreadable.mkdir()
    (unreadable / "part-0.parquet").write_text("no table")
    spark.sql(f"ALTER TABLE live.test_untouched_days PARTITION (day = 'd2') SET LOCATION '{unreadable}'")
    upsert_by_key(rows.where("id = 'a'").withColumn("n", F.lit(5).cast("long")), "live.test_untouched_days", ["id"], "day", keys_move=False)
    assert multiset(spark.table("live.test_untouched_days").where("day = 'd1'").collect()) == {("a", 5, "d1"): 1, ("b", 2, "d1"): 1}


def test_run_warehouse_twice_gives_the_same_tables(spark, sf001):
    first = {r.relation: r.row_count for r in jobs.run_warehouse(spark, sf001).collect()}
    snapshot = {m: multiset(spark.table(f"marts.{m}").collect()) for m in warehouse.MARTS}
    second = {r.relation: r.row_count for r in jobs.run_warehouse(spark, sf001).collect()}
    assert first == second
    assert all(multiset(spark.table(f"marts.{m}").collect()) == snapshot[m] for m in warehouse.MARTS)
    st = jobs._staging(spark, sf001)
    assert first["fct_sessions"] == core.fct_sessions(st.sessions, st.players, st.events).count()
    assert first["stg_game_events"] == st.events.count()


def test_refresh_warehouse_skips_downstream_of_failed_checks(spark, sf001):
    rows = {r.relation: (r.status, r.row_count) for r in jobs.refresh_warehouse(spark, sf001).collect()}
    report = spark.table("audit.quality_report").collect()
    failed = {r.relation for r in report if r.status == "fail"}
    for rel, (status, count) in rows.items():
        blocked = bool(warehouse.upstream(rel) & failed)
        assert status == ("skipped" if blocked else "built"), rel
        assert (count is None) == blocked


def test_merge_rerun_is_stable(spark, sf001):
    first = multiset(jobs.merge_landed_events(spark, sf001).collect())
    second = multiset(jobs.merge_landed_events(spark, sf001).collect())
    assert first == second


def test_refreshes_read_the_merged_events(spark, sf001):
    merged = multiset(jobs.merge_landed_events(spark, sf001).collect())
    jobs.refresh_marts(spark, sf001)
    assert multiset(spark.table("raw.raw_game_events").collect()) == merged
    landed = spark.table(jobs.LANDED_TABLE).where("event_id IS NOT NULL").select("event_id").distinct()
    assert landed.count() > 0
    assert landed.join(spark.table("marts.fct_game_events"), "event_id", "left_anti").count() == 0


def test_marts_are_not_rebuilt_while_a_staging_view_is_missing(spark, sf001):
    jobs.refresh_marts(spark, sf001)
    before = spark.table("marts.dim_players").inputFiles()
    spark.sql("DROP VIEW staging.stg_sessions")
    try:
        with pytest.raises(RuntimeError, match="stg_sessions does not exist"):
            jobs.refresh_marts(spark, sf001)
        assert spark.table("marts.dim_players").inputFiles() == before
    finally:
        jobs.refresh_staging(spark, sf001)


def test_refresh_warehouse_builds_everything_on_clean_tables(spark, scratch_dir):
    from worked_example import write_tables

    folder = write_tables(spark, f"{scratch_dir}/clean_tables")
    rows = {r.relation: (r.layer, r.status, r.row_count) for r in jobs.refresh_warehouse(spark, folder).collect()}
    assert rows == {
        "stg_players": ("staging", "built", 4),
        "stg_sessions": ("staging", "built", 7),
        "stg_game_events": ("staging", "built", 8),
        "dim_players": ("marts", "built", 4),
        "fct_sessions": ("marts", "built", 7),
        "fct_game_events": ("marts", "built", 8),
        "daily_active_players": ("marts", "built", 4),
        "funnel_sessions": ("marts", "built", 4),
        "retention": ("marts", "built", 1),
    }
    report = spark.table("audit.quality_report").collect()
    assert len(report) == 122 and all(r.status == "pass" for r in report)
    assert spark.table("staging.stg_players").count() == 4
    assert spark.table("audit.sessions_no_overlap").count() == 0


def test_staging_views_hold_the_same_rows_as_the_staging_frames(spark, sf001):
    # Events that an earlier merge added stay in the raw tables until these are restored.
    register_raw_tables(spark, sf001, restore=True)
    jobs.refresh_staging(spark, sf001)
    for name, frame in [
        ("stg_players", jobs.stg_players(spark, sf001)),
        ("stg_sessions", jobs.stg_sessions(spark, sf001)),
        ("stg_game_events", jobs.stg_game_events(spark, sf001)),
    ]:
        view = spark.table(f"staging.{name}")
        assert view.columns == frame.columns
        assert multiset(view.collect()) == multiset(frame.collect()), name


def test_merged_events_are_written_in_the_columns_asked_for(spark, sf001):
    _, _, whole = jobs._merge_inputs(spark, sf001)
    _, _, marks = jobs._merge_inputs(spark, sf001, jobs.EVENT_MARKS)
    assert marks.columns == whole.columns
    assert marks.where("properties IS NOT NULL").count() == 0
    assert marks.select(*jobs.EVENT_MARKS).exceptAll(whole.select(*jobs.EVENT_MARKS)).count() == 0
    assert marks.count() == whole.count()
    written = {f.name for path in marks.inputFiles()[:1] for f in spark.read.parquet(path).schema}
    assert written == set(jobs.EVENT_MARKS)
