"""Runnable jobs: each takes a session and the folder of raw tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  They read the raw
tables with fixed schemas from ``tables_dir``, build the staging relations and
hand them to the plan functions; nothing is computed until an action runs.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.operators.checks import collect_checks
from playpulse.plans import (
    activity,
    approximate,
    churn,
    core,
    diagnostics,
    erasure,
    exports,
    incremental,
    landing,
    monitoring,
    payloads,
    preview,
    quality,
    quarantine,
    reports,
    segments,
    sharing,
    warehouse,
)
from playpulse.plans.core import DEFAULT_AS_OF
from playpulse.plans.staging import Staging
from playpulse.plans.steps import files_digest, run_steps
from playpulse.sources.publish import materialize as materialize_frame
from playpulse.sources.publish import publish_table, register_raw_tables, store_failures
from playpulse.sources.schemas import RAW_SCHEMAS
from playpulse.sources.tables import RawTables, table_path
from playpulse.streaming import checks as stream_checks
from playpulse.streaming import cohorts as stream_cohorts
from playpulse.streaming import facts as stream_facts
from playpulse.streaming import landed as stream_landed
from playpulse.streaming.common import catch_up


def _staging(spark: SparkSession, tables_dir: str) -> Staging:
    return Staging.from_raw(RawTables(spark, tables_dir))


# -- staging -----------------------------------------------------------------


def stg_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staging(spark, tables_dir).players


def stg_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staging(spark, tables_dir).sessions


def stg_game_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staging(spark, tables_dir).events


# -- core marts ----------------------------------------------------------------


def dim_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _staging(spark, tables_dir)
    return core.dim_players(st.players, st.sessions, DEFAULT_AS_OF)


def fct_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _staging(spark, tables_dir)
    return core.fct_sessions(st.sessions, st.players, st.events)


def fct_game_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _staging(spark, tables_dir)
    return core.fct_game_events(st.events, st.sessions, st.players)


def event_session_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _staging(spark, tables_dir)
    return core.event_session_pairs(st.sessions, st.events)


def player_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return core.player_session_summary(_staging(spark, tables_dir).sessions)


def session_event_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _staging(spark, tables_dir)
    return core.session_event_summary(core.event_session_pairs(st.sessions, st.events))


def unattributed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _staging(spark, tables_dir)
    return core.unattributed_events(st.events, st.sessions)


def sessions_without_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _staging(spark, tables_dir)
    return core.sessions_without_events(st.sessions, st.events)


def multi_session_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _staging(spark, tables_dir)
    return core.multi_session_events(st.sessions, st.events)


# -- reports -------------------------------------------------------------------


def daily_active_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _staging(spark, tables_dir)
    return reports.daily_active_players(st.sessions, st.players)


def player_day_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.player_day_activity(_staging(spark, tables_dir).sessions)


def session_step_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _staging(spark, tables_dir)
    return reports.session_step_flags(st.sessions, st.events)


def funnel_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _staging(spark, tables_dir)
    return reports.funnel_sessions(st.sessions, st.events, st.players)


def player_active_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _staging(spark, tables_dir)
    return reports.player_active_dates(st.players, st.sessions)


def cohort_day_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _staging(spark, tables_dir)
    return reports.cohort_day_activity(reports.player_active_dates(st.players, st.sessions))


def retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _staging(spark, tables_dir)
    return reports.retention(st.players, st.sessions)


def retention_by_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _staging(spark, tables_dir)
    return reports.retention_by_membership(st.players, st.sessions)


# -- shared inputs ---------------------------------------------------------------


def _raw(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    raw = RawTables(spark, tables_dir)
    return {"raw_players": raw.players, "raw_sessions": raw.sessions, "raw_game_events": raw.events}


def _staged(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    st = _staging(spark, tables_dir)
    return {"stg_players": st.players, "stg_sessions": st.sessions, "stg_game_events": st.events}


def _marts(spark: SparkSession, tables_dir: str, materialize: bool = False) -> dict[str, DataFrame]:
    """The six marts over one set of raw tables.

    With ``materialize`` each mart is written once to the cluster's checkpoint
    folder (all six side by side), so jobs that read a mart several times do
    not recompute it.
    """
    from playpulse.config import run_concurrently
    from playpulse.plans.warehouse import MARTS, build_mart

    staging = _staged(spark, tables_dir)
    marts = {name: build_mart(name, staging, DEFAULT_AS_OF) for name in MARTS}
    if materialize:
        marts = run_concurrently({name: (lambda df=df, name=name: materialize_frame(df, name)) for name, df in marts.items()})
    return marts


# -- quality checks ------------------------------------------------------------------


def source_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.source_checks(_raw(spark, tables_dir))


def staging_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.staging_checks(_staged(spark, tables_dir))


def mart_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collect_checks(quality.MART_CHECKS, _marts(spark, tables_dir, materialize=True))


def overlapping_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping raw session pairs, stored as the failures table ``audit.sessions_no_overlap``."""
    pairs = quality.overlapping_sessions(_raw(spark, tables_dir)["raw_sessions"])
    location = store_failures(pairs, f"audit.{quality.OVERLAP_CHECK_KIND}")
    return spark.read.parquet(location)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 122 checks; the overlap pairs are stored as a failures table.

    Storing the pairs and writing the six marts are independent, so they run
    side by side before the checks, which run one concurrent job per relation.
    """
    from playpulse.config import run_concurrently

    ready = run_concurrently(
        {"pairs": lambda: overlapping_sessions(spark, tables_dir), "marts": lambda: _marts(spark, tables_dir, materialize=True)}
    )
    return quality.collect_quality_report(_raw(spark, tables_dir), _staged(spark, tables_dir), ready["marts"], ready["pairs"])


# -- warehouse refreshes ---------------------------------------------------------------


def refresh_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.refresh_warehouse(spark, tables_dir, DEFAULT_AS_OF)


def run_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.run_warehouse(spark, tables_dir, DEFAULT_AS_OF)


def refresh_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    register_raw_tables(spark, tables_dir)
    return warehouse.refresh_staging(spark)


def refresh_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the marts from the staging views, over the raw tables as they are now.

    In a catalog without any staging view they are published first; where only
    some exist the rebuild fails and changes nothing.
    """
    if not any(spark.catalog.tableExists(f"staging.{name}") for name in warehouse.STAGING_RELATIONS):
        refresh_staging(spark, tables_dir)
    warehouse.staging_from_catalog(spark)
    register_raw_tables(spark, tables_dir)
    return warehouse.refresh_marts(spark, as_of=DEFAULT_AS_OF)


# -- diagnostics -------------------------------------------------------------------------


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, st = _raw(spark, tables_dir), _staged(spark, tables_dir)
    return diagnostics.duplicate_keys(
        {
            "raw_players": (raw["raw_players"], "player_id"),
            "stg_players": (st["stg_players"], "player_id"),
            "raw_sessions": (raw["raw_sessions"], "session_id"),
            "stg_sessions": (st["stg_sessions"], "session_id"),
            "raw_game_events": (raw["raw_game_events"], "event_id"),
            "stg_game_events": (st["stg_game_events"], "event_id"),
        }
    )


def orphan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, st = _raw(spark, tables_dir), _staged(spark, tables_dir)
    return diagnostics.orphan_rows(
        {
            "raw_sessions": (raw["raw_sessions"], "session_id", raw["raw_players"]),
            "raw_game_events": (raw["raw_game_events"], "event_id", raw["raw_players"]),
            "stg_sessions": (st["stg_sessions"], "session_id", st["stg_players"]),
            "stg_game_events": (st["stg_game_events"], "event_id", st["stg_players"]),
        }
    )


def unaccepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.unaccepted_values(diagnostics.category_columns(_raw(spark, tables_dir), _staged(spark, tables_dir)))


def unparseable_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.unparseable_times(_raw(spark, tables_dir))


def report_grain_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _staging(spark, tables_dir)
    return diagnostics.report_grain_duplicates(
        {
            "daily_active_players": reports.daily_active_players(st.sessions, st.players),
            "funnel_sessions": reports.funnel_sessions(st.sessions, st.events, st.players),
            "retention": reports.retention(st.players, st.sessions),
        }
    )


def raw_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    raw["raw_event_files"] = RawTables(spark, tables_dir).event_files
    return diagnostics.raw_table_profile(raw)


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.column_null_profile(_raw(spark, tables_dir))


def conflicting_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.conflicting_duplicates(_raw(spark, tables_dir))


def player_platform_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.player_platform_days(_staging(spark, tables_dir).sessions)


def sessions_before_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _staging(spark, tables_dir)
    return diagnostics.sessions_before_first_seen(st.sessions, st.players)


def heaviest_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _staging(spark, tables_dir)
    return diagnostics.heaviest_players(st.events, st.sessions, st.players)


def daily_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.daily_event_counts(_staging(spark, tables_dir).events)


def daily_version_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.daily_version_activity(_staging(spark, tables_dir).events)


def play_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.play_spans(_staging(spark, tables_dir).sessions)


def mart_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.mart_reconciliation(_marts(spark, tables_dir, materialize=True), _staging(spark, tables_dir).events)


# -- payloads ------------------------------------------------------------------------------


def invalid_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.invalid_payloads(RawTables(spark, tables_dir).events)


def payload_key_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.payload_key_coverage(_staging(spark, tables_dir).events)


def payload_typed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.payload_typed_events(_staging(spark, tables_dir).events)


# -- landed files ---------------------------------------------------------------------------

LANDED_TABLE = "landing.landed_game_events"
QUARANTINE_TABLE = "landing.event_file_quarantine"


def ingest_event_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines read into raw event rows (stored as ``landing.landed_game_events``).

    Rejected lines are stored as ``landing.event_file_quarantine``.  Each run
    rereads every line once and replaces both tables, so reading a file
    again adds nothing.
    """
    files = RawTables(spark, tables_dir).event_files
    publish_table(landing.event_file_quarantine(files), QUARANTINE_TABLE)
    publish_table(landing.ingest_event_files(files), LANDED_TABLE)
    return spark.table(LANDED_TABLE)


def event_file_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = RawTables(spark, tables_dir).event_files
    publish_table(landing.event_file_quarantine(files), QUARANTINE_TABLE)
    return spark.table(QUARANTINE_TABLE)


def landed_event_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.landed_event_lateness(landing.ingest_event_files(RawTables(spark, tables_dir).event_files))


def merge_landed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert landed events into the catalog's raw event table and return the merged table.

    The raw tables of ``tables_dir`` are restored first, so each run merges
    the same files into the same starting table and ends in the same result.
    """
    register_raw_tables(spark, tables_dir, restore=True)
    landed = ingest_event_files(spark, tables_dir)
    merged = landing.merge_landed_events(spark.table("raw.raw_game_events"), landed)
    publish_table(merged, "raw.raw_game_events")
    return spark.table("raw.raw_game_events")


# -- approximate reports ------------------------------------------------------------------------


def approx_daily_active_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _staging(spark, tables_dir)
    return approximate.approx_daily_active_players(st.sessions, st.players)


def approx_session_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_session_duration_quantiles(_staging(spark, tables_dir).sessions)


def approx_cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _staging(spark, tables_dir)
    return approximate.approx_cohort_activity(st.players, st.sessions)


def approx_top_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_top_players(_staging(spark, tables_dir).events)


# -- incremental facts after a landed-file merge -------------------------------------------------

LIVE = "live"


# What the session fact and the funnel read of an event.
EVENT_MARKS = ["event_id", "event_time", "player_id", "event_name"]


def _merge_inputs(spark: SparkSession, tables_dir: str, columns: list[str] | None = None):
    """Raw tables, the landed rows and the merged raw events, the last two written once and reused.

    With ``columns`` the other columns of the merged events are NULL and take no room.
    """
    raw = RawTables(spark, tables_dir)
    landed = materialize_frame(landing.ingest_event_files(raw.event_files), "landed")
    merged = landing.merge_landed_events(raw.events, landed)
    kept = columns or merged.columns
    written = materialize_frame(merged.select(*kept), "merged")
    return raw, landed, written.select(*[F.col(c) if c in kept else F.lit(None).cast("string").alias(c) for c in merged.columns])


def _stored_columns(spark: SparkSession, name: str) -> DataFrame:
    table = spark.table(name)
    return table.select(*[c for c in table.columns if c != incremental.PART])


def incremental_fct_game_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the event fact over the raw events, then update it in place after the landed merge."""
    raw = RawTables(spark, tables_dir)
    landed = materialize_frame(landing.ingest_event_files(raw.event_files), "landed")
    merged = landing.merged_changes(raw.events, landed)
    st = _staging(spark, tables_dir)
    name = f"{LIVE}.fct_game_events"
    incremental.store_event_fact(core.fct_game_events(st.events, st.sessions, st.players), name)
    incremental.update_event_fact(name, merged, landing.changed_event_ids(landed), st.sessions, st.players)
    return _stored_columns(spark, name)


def incremental_fct_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the session fact over the raw events, then update the sessions the landed merge touches."""
    raw, landed, merged = _merge_inputs(spark, tables_dir, EVENT_MARKS)
    st = _staging(spark, tables_dir)
    name = f"{LIVE}.fct_sessions"
    incremental.store_session_fact(core.fct_sessions(st.sessions, st.players, st.events), name)
    incremental.update_session_fact(name, raw.events, merged, landing.changed_event_ids(landed), st.sessions, st.players)
    return _stored_columns(spark, name)


def incremental_funnel_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the funnel over the raw events, then recompute the slices the landed merge touches."""
    raw, landed, merged = _merge_inputs(spark, tables_dir, EVENT_MARKS)
    st = _staging(spark, tables_dir)
    name = f"{LIVE}.funnel_sessions"
    incremental.store_funnel(reports.funnel_sessions(st.sessions, st.events, st.players), name)
    incremental.update_funnel(name, raw.events, merged, landing.changed_event_ids(landed), st.sessions, st.players)
    return _stored_columns(spark, name)


# -- streams ---------------------------------------------------------------------------------------
#
# Each job runs its stream until everything present has been processed, and
# returns the stored table.  The next run goes on from there.


def stream_game_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _staging(spark, tables_dir)
    table = f"{LIVE}.stream_fct_game_events"
    catch_up(
        spark, "game_events", tables_dir, "raw_game_events", ["raw_players", "raw_sessions"], [table],
        lambda raw, checkpoint, reset: stream_facts.start_event_fact_stream(spark, raw, st.sessions, st.players, table, checkpoint, reset),
    )
    return _stored_columns(spark, table)


def stream_session_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _staging(spark, tables_dir)
    table = f"{LIVE}.stream_fct_sessions"
    catch_up(
        spark, "session_facts", tables_dir, "raw_game_events", ["raw_players", "raw_sessions"], [table],
        lambda raw, checkpoint, reset: stream_facts.start_session_fact_stream(spark, raw, st.sessions, st.players, table, checkpoint, reset),
    )
    return _stored_columns(spark, table)


def stream_funnel_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _staging(spark, tables_dir)
    flags, funnel = f"{LIVE}.stream_session_step_flags", f"{LIVE}.stream_funnel_sessions"
    catch_up(
        spark, "funnel", tables_dir, "raw_game_events", ["raw_players", "raw_sessions"], [flags, funnel],
        lambda raw, checkpoint, reset: stream_facts.start_funnel_stream(spark, raw, st.sessions, st.players, flags, funnel, checkpoint, reset),
    )
    return _stored_columns(spark, funnel)


def stream_daily_active_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _staging(spark, tables_dir)
    days, report = f"{LIVE}.stream_session_days", f"{LIVE}.stream_daily_active_players"
    catch_up(
        spark, "daily_active_players", tables_dir, "raw_sessions", ["raw_players"], [days, report],
        lambda raw, checkpoint, reset: stream_facts.start_daily_active_players_stream(spark, raw, st.players, days, report, checkpoint, reset),
    )
    return _stored_columns(spark, report)


def stream_event_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = f"{LIVE}.stream_event_check_counts"
    catch_up(
        spark, "event_checks", tables_dir, "raw_game_events", ["raw_players"], [log],
        lambda raw, checkpoint, reset: stream_checks.start_event_checks_stream(spark, raw, RawTables(spark, tables_dir).players, log, checkpoint, reset),
    )
    return stream_checks.event_check_report(spark.table(log))


def stream_event_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    accepted, rejected = f"{LIVE}.stream_landed_game_events", f"{LIVE}.stream_event_file_quarantine"
    catch_up(
        spark, "event_files", tables_dir, "raw_event_files", [], [accepted, rejected],
        lambda raw, checkpoint, reset: stream_landed.start_event_files_stream(spark, raw, accepted, rejected, checkpoint, reset),
    )
    return stream_landed.accepted_rows(spark, accepted)


# -- further activity reports -------------------------------------------------------------------------


def version_crash_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.version_crash_rate(_staging(spark, tables_dir).events)


def daily_attribution_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _staging(spark, tables_dir)
    return diagnostics.daily_attribution_coverage(st.events, st.sessions)


def stream_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort retention kept current from the raw session table read as a stream."""
    days, grid = f"{LIVE}.stream_retention_player_days", f"{LIVE}.stream_cohort_day_activity"
    catch_up(
        spark, "retention", tables_dir, "raw_sessions", ["raw_players"], [days, grid],
        lambda raw, checkpoint, reset: stream_cohorts.start_retention_stream(spark, raw, _staging(spark, tables_dir).players, days, grid, checkpoint, reset),
    )
    return stream_cohorts.retention_from_grid(spark.table(grid))


def session_gap_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.session_gap_distribution(_staging(spark, tables_dir).sessions)


def rolling_active_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.rolling_active_players(_staging(spark, tables_dir).sessions)


def inferred_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _staging(spark, tables_dir)
    return activity.inferred_sessions(st.events, st.sessions)


def chapter_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.chapter_balance(fct_game_events(spark, tables_dir))


def telemetry_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.telemetry_loss(materialize_frame(fct_game_events(spark, tables_dir), "event-fact"))


# -- running and sharing the warehouse ------------------------------------------------------------------


def export_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three reports as CSV files in reading order and list each row's place."""
    found = {"daily_active_players": daily_active_players, "funnel_sessions": funnel_sessions, "retention": retention}
    return exports.export_reports({name: report(spark, tables_dir) for name, report in found.items()})


def quarantine_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divide the raw tables into trusted and quarantined rows and list the latter with their reason."""
    return quarantine.quarantine_raw_rows(_raw(spark, tables_dir))


def nightly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From landed files to checked marts: merge new events, set bad rows aside, build everything from the rest.

    A run that stopped goes on after its last finished step, as long as the
    input files are the same.  The staging views then read the trusted tables,
    so later refreshes of the marts do too.
    """
    names = list(RAW_SCHEMAS)

    def set_aside() -> None:
        quarantine.quarantine_raw_rows({name: spark.table(f"raw.{name}") for name in quarantine.STAGED_AS})

    steps = {
        "merge landed events": lambda: merge_landed_events(spark, tables_dir),
        "set bad rows aside": set_aside,
        "build and check": lambda: warehouse.build_checked(spark, quarantine.TRUSTED_LAYER, DEFAULT_AS_OF),
    }
    files = files_digest(spark, [table_path(tables_dir, name) for name in names])
    return run_steps(spark, "audit.nightly_progress", f"{tables_dir} {files}", steps)


#: Namespaces whose tables may hold rows of single players.
PLAYER_LAYERS = ["raw", "landing", quarantine.TRUSTED_LAYER, quarantine.QUARANTINE_LAYER, "audit", LIVE]


def erase_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase the players of one country, who stand for those who asked for it, and rebuild the marts from the rest.

    The raw tables of ``tables_dir`` are restored first, so each run erases from
    the same tables; ``erasure.erase_players`` works on tables as they are.
    """
    register_raw_tables(spark, tables_dir, names=list(RAW_SCHEMAS), restore=True)
    players = Staging.from_raw(RawTables(spark, tables_dir)).players
    counts = erasure.erase_players(spark, players.where("country_code = 'DE' AND player_id <> ''"), PLAYER_LAYERS)
    warehouse.refresh_staging(spark)
    warehouse.refresh_marts(spark, as_of=DEFAULT_AS_OF)
    return counts


def churn_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely recently active players are to stop playing."""
    return churn.churn_forecast(_staging(spark, tables_dir).sessions)


def concurrent_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.concurrent_players(_staging(spark, tables_dir).sessions)


def volume_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.volume_alarms(fct_game_events(spark, tables_dir))


def share_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a release without traces of single players, under a new secret each time."""
    st = _staging(spark, tables_dir)
    return sharing.share_telemetry(st.players, st.sessions, st.events, secrets.token_hex(32))


def preview_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What ``nightly_refresh`` would change in marts built from the raw tables; no table, view or mart is touched."""
    _, _, merged = _merge_inputs(spark, tables_dir)
    raw = {**_raw(spark, tables_dir), "raw_game_events": merged}
    judged = quarantine.judge_rows(raw)
    trusted = Staging(*[quarantine.trusted_rows(judged[name], name) for name in quarantine.STAGED_AS])
    after = {"stg_players": trusted.players, "stg_sessions": trusted.sessions, "stg_game_events": trusted.events}
    before = _staged(spark, tables_dir)
    return preview.preview_marts(*({name: warehouse.build_mart(name, staged) for name in preview.MART_KEYS} for staged in (before, after)))


def player_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.player_segments(fct_game_events(spark, tables_dir))
