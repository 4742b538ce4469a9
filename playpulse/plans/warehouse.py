"""Refreshing the warehouse: staging views, mart tables and the checks between them.

The layers are fixed and small, so the build order is a plain sequence:
raw checks, staging views, staging checks, marts, mart checks.  Marts read
only staging relations, never each other, so each one is rebuilt whole and
independently.  With checks on, a relation is skipped when a check failed on
anything upstream of it, and a skipped relation keeps its previous contents.
Only check counts and row counts come back to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playpulse.config import DEFAULT_CONCURRENT_JOBS, run_concurrently
from playpulse.operators.checks import REPORT_COLUMNS
from playpulse.plans import core, quality, reports
from playpulse.plans.core import DEFAULT_AS_OF
from playpulse.plans.staging import STAGING_EXPRS, staging_view_sql
from playpulse.sources.publish import publish_table, publish_view, register_raw_tables, store_failures

RAW_RELATIONS = ["raw_players", "raw_sessions", "raw_game_events"]
STAGING_RELATIONS = ["stg_players", "stg_sessions", "stg_game_events"]
MARTS = ["dim_players", "fct_sessions", "fct_game_events", "daily_active_players", "funnel_sessions", "retention"]

# Direct inputs of each model.
READS = {
    "stg_players": ["raw_players"],
    "stg_sessions": ["raw_sessions"],
    "stg_game_events": ["raw_game_events"],
    "dim_players": ["stg_players", "stg_sessions"],
    "daily_active_players": ["stg_players", "stg_sessions"],
    "retention": ["stg_players", "stg_sessions"],
    "fct_sessions": ["stg_players", "stg_sessions", "stg_game_events"],
    "fct_game_events": ["stg_players", "stg_sessions", "stg_game_events"],
    "funnel_sessions": ["stg_players", "stg_sessions", "stg_game_events"],
}

SUMMARY_SCHEMA = "relation string, layer string, status string, row_count bigint"
REPORT_SCHEMA = "relation string, check_kind string, column_name string, failures bigint, status string"


def upstream(model: str) -> set[str]:
    """Every relation a model reads, directly or through others, down to the raw tables."""
    seen: set[str] = set()
    stack = list(READS.get(model, []))
    while stack:
        r = stack.pop()
        if r not in seen:
            seen.add(r)
            stack.extend(READS.get(r, []))
    return seen


def build_mart(name: str, staging: dict[str, DataFrame], as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    p, s, e = staging.get("stg_players"), staging.get("stg_sessions"), staging.get("stg_game_events")
    if name == "dim_players":
        return core.dim_players(p, s, as_of)
    if name == "fct_sessions":
        return core.fct_sessions(s, p, e)
    if name == "fct_game_events":
        return core.fct_game_events(e, s, p)
    if name == "daily_active_players":
        return reports.daily_active_players(s, p)
    if name == "funnel_sessions":
        return reports.funnel_sessions(s, e, p)
    if name == "retention":
        return reports.retention(p, s)
    raise ValueError(f"unknown mart {name}")


def _summary(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def publish_staging_views(spark: SparkSession, raw_namespace: str = "raw", layer: str = "staging", names=None) -> list[str]:
    published = []
    for name in names or STAGING_RELATIONS:
        source, _ = STAGING_EXPRS[name]
        publish_view(spark, f"{layer}.{name}", staging_view_sql(name, f"{raw_namespace}.{source}"))
        published.append(name)
    return published


def staging_from_catalog(spark: SparkSession, layer: str = "staging", names=None) -> dict[str, DataFrame]:
    relations = {}
    for name in names or STAGING_RELATIONS:
        qualified = f"{layer}.{name}"
        if not spark.catalog.tableExists(qualified):
            raise RuntimeError(f"staging relation {qualified} does not exist; refresh staging first")
        relations[name] = spark.table(qualified)
    return relations


def refresh_staging(spark: SparkSession, raw_namespace: str = "raw", layer: str = "staging") -> DataFrame:
    """Redefine the three staging views over the raw catalog tables; no data moves."""
    publish_staging_views(spark, raw_namespace, layer)
    rows = [(n, "staging", "built", spark.table(f"{layer}.{n}").count()) for n in STAGING_RELATIONS]
    return _summary(spark, rows)


def _publish_marts(
    spark: SparkSession, names: list[str], staging: dict[str, DataFrame], marts_layer: str, as_of, root, parallelism: int
) -> dict[str, int]:
    """Build and publish independent marts side by side; returns the rows of each published table."""

    def build(name: str):
        def task() -> int:
            publish_table(build_mart(name, staging, as_of), f"{marts_layer}.{name}", root)
            return spark.table(f"{marts_layer}.{name}").count()

        return task

    return run_concurrently({name: build(name) for name in names}, parallelism)


def refresh_marts(
    spark: SparkSession,
    staging_layer: str = "staging",
    marts_layer: str = "marts",
    as_of: str | None = DEFAULT_AS_OF,
    root: str | None = None,
    parallelism: int = DEFAULT_CONCURRENT_JOBS,
) -> DataFrame:
    """Rebuild the six mart tables whole from the existing staging views.

    No mart reads another, so they are built concurrently.
    """
    staging = staging_from_catalog(spark, staging_layer)
    counts = _publish_marts(spark, MARTS, staging, marts_layer, as_of, root, parallelism)
    return _summary(spark, [(name, "marts", "built", counts[name]) for name in MARTS])


def run_warehouse(
    spark: SparkSession, tables_dir: str, as_of: str | None = DEFAULT_AS_OF, raw_namespace: str = "raw", root: str | None = None
) -> DataFrame:
    """Full rebuild without checks: raw tables registered, staging views published, six marts replaced."""
    register_raw_tables(spark, tables_dir, raw_namespace)
    staged = refresh_staging(spark, raw_namespace)
    marts = refresh_marts(spark, as_of=as_of, root=root)
    return staged.unionByName(marts)


def _collect_report(report: DataFrame) -> list[tuple]:
    return [tuple(r[c] for c in REPORT_COLUMNS) for r in report.collect()]


def refresh_warehouse(
    spark: SparkSession, tables_dir: str, as_of: str | None = DEFAULT_AS_OF, raw_namespace: str = "raw", root: str | None = None
) -> DataFrame:
    """Full build with checks over the raw tables of a folder, as ``build_checked`` does it."""
    register_raw_tables(spark, tables_dir, raw_namespace)
    return build_checked(spark, raw_namespace, as_of, root=root)


def build_checked(
    spark: SparkSession,
    raw_namespace: str,
    as_of: str | None = DEFAULT_AS_OF,
    staging_layer: str = "staging",
    marts_layer: str = "marts",
    audit_layer: str = "audit",
    root: str | None = None,
) -> DataFrame:
    """Build staging views and marts over the raw tables of a namespace; a failed check skips everything downstream of it.

    Writes the stored overlap pairs and the report of every check that ran
    to ``audit_layer``.  Returns one row per model with its status and rows.
    """
    raw = {n: spark.table(f"{raw_namespace}.{n}") for n in RAW_RELATIONS}

    report_rows = _collect_report(quality.source_checks(raw))
    pairs_location = store_failures(
        quality.overlapping_sessions(raw["raw_sessions"]), f"{audit_layer}.{quality.OVERLAP_CHECK_KIND}", root
    )
    overlaps = spark.read.parquet(pairs_location).count()
    report_rows.append(("raw_sessions", quality.OVERLAP_CHECK_KIND, None, overlaps, "pass" if overlaps == 0 else "fail"))
    failed = {r[0] for r in report_rows if r[4] == "fail"}

    summary = []
    built_staging = []
    for name in STAGING_RELATIONS:
        if upstream(name) & failed:
            summary.append((name, "staging", "skipped", None))
            continue
        publish_staging_views(spark, raw_namespace, staging_layer, [name])
        built_staging.append(name)
        summary.append((name, "staging", "built", spark.table(f"{staging_layer}.{name}").count()))

    staging = {n: spark.table(f"{staging_layer}.{n}") for n in built_staging}
    staging_suite = quality.checks_on(quality.STAGING_CHECKS, set(built_staging))
    if staging_suite:
        staged_rows = _collect_report(quality.run_checks(staging_suite, staging))
        report_rows.extend(staged_rows)
        failed |= {r[0] for r in staged_rows if r[4] == "fail"}

    built_marts = [n for n in MARTS if not (upstream(n) & failed) and set(READS[n]) <= set(built_staging)]
    counts = _publish_marts(spark, built_marts, staging, marts_layer, as_of, root, DEFAULT_CONCURRENT_JOBS)
    for name in MARTS:
        summary.append((name, "marts", "built", counts[name]) if name in built_marts else (name, "marts", "skipped", None))

    marts = {n: spark.table(f"{marts_layer}.{n}") for n in built_marts}
    mart_suite = quality.checks_on(quality.MART_CHECKS, set(built_marts))
    if mart_suite:
        report_rows.extend(_collect_report(quality.run_checks(mart_suite, marts)))

    publish_table(spark.createDataFrame(report_rows, REPORT_SCHEMA), f"{audit_layer}.quality_report", root)
    return _summary(spark, summary)
