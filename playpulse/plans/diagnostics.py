"""Diagnostics of raw, staged and reported data: repeats, orphans, odd values and skew.

These are the detail behind the pass/fail checks: which keys repeat, which
rows point at no player, which category values or time strings are off, and
which accounts dominate the event stream.  All are grouped aggregations or
anti-joins; none brings rows to the Spark driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.functions.numeric import safe_percent
from playpulse.functions.times import calendar_date, parse_timestamp
from playpulse.operators.intervals import merge_intervals
from playpulse.sources.schemas import (
    COUNTRIES,
    DIFFICULTIES,
    EVENT_NAMES,
    LANGUAGES,
    PLATFORMS,
    RAW_GAME_EVENTS_COLUMNS,
    RAW_KEYS,
    RAW_PLAYERS_COLUMNS,
    RAW_SESSIONS_COLUMNS,
)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(relations: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Every non-NULL key value seen in two or more rows: relation, key_value, occurrences.

    ``relations`` maps a relation name to (DataFrame, key column).
    """
    parts = [
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= 2)
        .select(F.lit(name).alias("relation"), "key_value", "occurrences")
        for name, (df, key) in relations.items()
    ]
    return _union(parts)


def orphan_rows(children: dict[str, tuple[DataFrame, str, DataFrame]]) -> DataFrame:
    """Child rows whose non-NULL player id has no parent row: relation, row_id, player_id.

    ``children`` maps a relation name to (child DataFrame, its id column, parent DataFrame).
    """
    parts = []
    for name, (child, id_col, parent) in children.items():
        keys = parent.where(F.col("player_id").isNotNull()).select(F.col("player_id").alias("_pk")).distinct()
        orphans = child.where(F.col("player_id").isNotNull()).join(keys, F.col("player_id") == F.col("_pk"), "left_anti")
        parts.append(orphans.select(F.lit(name).alias("relation"), F.col(id_col).alias("row_id"), "player_id"))
    return _union(parts)


def unaccepted_values(columns: list[tuple[str, DataFrame, str, list[str]]]) -> DataFrame:
    """Each non-NULL category value outside its list: relation, column_name, value, rows."""
    parts = []
    for relation, df, column, accepted in columns:
        c = F.col(column)
        parts.append(
            df.where(c.isNotNull() & ~c.isin(accepted))
            .groupBy(c.alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(relation).alias("relation"), F.lit(column).alias("column_name"), "value", "rows")
        )
    return _union(parts)


def category_columns(raw: dict[str, DataFrame], staging: dict[str, DataFrame]) -> list[tuple[str, DataFrame, str, list[str]]]:
    """The category columns of the raw and staged tables with their accepted values."""
    return [
        ("raw_players", raw["raw_players"], "difficulty_selected", DIFFICULTIES),
        ("stg_players", staging["stg_players"], "country_code", COUNTRIES),
        ("stg_players", staging["stg_players"], "language_code", LANGUAGES),
        ("stg_players", staging["stg_players"], "difficulty_selected", DIFFICULTIES),
        ("raw_sessions", raw["raw_sessions"], "platform", PLATFORMS),
        ("stg_sessions", staging["stg_sessions"], "platform", PLATFORMS),
        ("raw_game_events", raw["raw_game_events"], "event_name", EVENT_NAMES),
        ("raw_game_events", raw["raw_game_events"], "platform", PLATFORMS),
        ("stg_game_events", staging["stg_game_events"], "event_name", EVENT_NAMES),
        ("stg_game_events", staging["stg_game_events"], "platform", PLATFORMS),
    ]


TIME_COLUMNS = [
    ("raw_players", "first_seen_at", "player_id"),
    ("raw_sessions", "session_start", "session_id"),
    ("raw_sessions", "session_end", "session_id"),
    ("raw_game_events", "event_time", "event_id"),
]


def unparseable_times(raw: dict[str, DataFrame]) -> DataFrame:
    """Raw rows whose time text is present but unreadable: relation, column_name, row_id, raw_value."""
    parts = []
    for relation, column, id_col in TIME_COLUMNS:
        df = raw[relation]
        bad = df.where(F.col(column).isNotNull() & parse_timestamp(column).isNull())
        parts.append(
            bad.select(
                F.lit(relation).alias("relation"),
                F.lit(column).alias("column_name"),
                F.col(id_col).alias("row_id"),
                F.col(column).alias("raw_value"),
            )
        )
    return _union(parts)


def _grain_text(columns: list[str]) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in columns])


REPORT_GRAINS = {
    "daily_active_players": ["session_date", "platform", "country_code", "difficulty_selected"],
    "funnel_sessions": ["session_date", "platform", "country_code", "difficulty_selected"],
    "retention": ["cohort_date", "country_code", "difficulty_selected", "days_since_cohort"],
}


def report_grain_duplicates(reports: dict[str, DataFrame]) -> DataFrame:
    """Report rows whose grain repeats: relation, grain (values joined by '|'), occurrences."""
    parts = []
    for name, grain in REPORT_GRAINS.items():
        df = reports[name]
        parts.append(
            df.groupBy(*grain)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") >= 2)
            .select(F.lit(name).alias("relation"), _grain_text(grain).alias("grain"), "occurrences")
        )
    return _union(parts)


def raw_table_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows, distinct and NULL keys, and rows sharing a key, per raw table.

    The keyed counts come from one aggregation per key with partial
    aggregation, then one small roll-up; distinct rows from one more.
    """
    parts = []
    for name, df in raw.items():
        key = RAW_KEYS[name]
        key_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
        per_key = (
            df.withColumn("_null_key", key_null)
            .groupBy("_null_key", *key)
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        key_stats = per_key.agg(
            F.sum("_n").alias("total_rows"),
            F.count_if(~F.col("_null_key")).alias("distinct_keys"),
            F.coalesce(F.sum(F.when(F.col("_null_key"), F.col("_n"))), F.lit(0)).alias("null_keys"),
            F.coalesce(F.sum(F.when(~F.col("_null_key") & (F.col("_n") >= 2), F.col("_n"))), F.lit(0)).alias("rows_sharing_key"),
        )
        distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        stats = key_stats.withColumn("_j", F.lit(0)).join(distinct_rows.withColumn("_j", F.lit(0)), "_j")
        parts.append(
            stats.select(
                F.lit(name).alias("relation"),
                F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
                F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
                F.col("null_keys").cast("bigint").alias("null_keys"),
                F.col("rows_sharing_key").cast("bigint").alias("rows_sharing_key"),
            )
        )
    return _union(parts)


RAW_COLUMNS = {
    "raw_players": RAW_PLAYERS_COLUMNS,
    "raw_sessions": RAW_SESSIONS_COLUMNS,
    "raw_game_events": RAW_GAME_EVENTS_COLUMNS,
}


def column_null_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """NULL, empty and blank counts for every column; one aggregation pass per table."""
    parts = []
    for name, columns in RAW_COLUMNS.items():
        df = raw[name]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(columns):
            col = F.col(c)
            aggs += [
                F.count_if(col.isNull()).alias(f"_null{i}"),
                F.count_if(col == "").alias(f"_empty{i}"),
                F.count_if(col.isNotNull() & col.rlike("^\\s*$")).alias(f"_blank{i}"),
            ]
        one = df.agg(*aggs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"_null{i}").alias("null_rows"),
                    F.col(f"_empty{i}").alias("empty_rows"),
                    F.col(f"_blank{i}").alias("blank_rows"),
                )
                for i, c in enumerate(columns)
            ]
        )
        exploded = one.select(F.col("_rows"), F.explode(rows).alias("r"))
        parts.append(
            exploded.select(
                F.lit(name).alias("relation"),
                F.col("r.column_name").alias("column_name"),
                F.col("_rows").cast("bigint").alias("rows"),
                F.col("r.null_rows").cast("bigint").alias("null_rows"),
                F.col("r.empty_rows").cast("bigint").alias("empty_rows"),
                F.col("r.blank_rows").cast("bigint").alias("blank_rows"),
                safe_percent("r.null_rows", "_rows").alias("null_pct"),
            )
        )
    return _union(parts)


def conflicting_duplicates(raw: dict[str, DataFrame]) -> DataFrame:
    """Keys carried by two or more distinct rows, with the columns that differ.

    Rows are first reduced to distinct whole rows with their repeat counts,
    so exact repeats of a hot key collapse before the per-key aggregation.
    """
    parts = []
    for name, columns in RAW_COLUMNS.items():
        key = RAW_KEYS[name][0]
        df = raw[name].where(F.col(key).isNotNull())
        versions = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
        others = [c for c in columns if c != key]
        per_key = versions.groupBy(key).agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("_copies").alias("rows"),
            *[F.min(c).alias(f"_lo_{c}") for c in others],
            *[F.max(c).alias(f"_hi_{c}") for c in others],
            *[F.max(F.col(c).isNull().cast("int")).alias(f"_n_{c}") for c in others],
            *[F.min(F.col(c).isNull().cast("int")).alias(f"_m_{c}") for c in others],
        )
        conflicting = per_key.where(F.col("versions") >= 2)
        differs = [
            F.when((F.col(f"_lo_{c}") != F.col(f"_hi_{c}")) | (F.col(f"_n_{c}") != F.col(f"_m_{c}")), F.lit(c))
            for c in others
        ]
        parts.append(
            conflicting.select(
                F.lit(name).alias("relation"),
                F.col(key).alias("key_value"),
                F.col("versions").cast("bigint").alias("versions"),
                F.col("rows").cast("bigint").alias("rows"),
                F.filter(F.array(*differs), lambda x: x.isNotNull()).alias("differing_columns"),
            )
        )
    return _union(parts)


def player_platform_days(sessions: DataFrame) -> DataFrame:
    """Players who started sessions on two or more platforms on one day."""
    valid = sessions.where(F.col("player_id").isNotNull() & F.col("session_start_at").isNotNull() & F.col("platform").isNotNull())
    per_day = valid.groupBy("player_id", calendar_date("session_start_at").alias("session_date")).agg(
        F.count_distinct("platform").alias("platforms"), F.count(F.lit(1)).alias("sessions")
    )
    return per_day.where(F.col("platforms") >= 2).select(
        "player_id", "session_date", F.col("platforms").cast("bigint"), F.col("sessions").cast("bigint")
    )


def sessions_before_first_seen(sessions: DataFrame, players: DataFrame) -> DataFrame:
    """Session rows starting before their player's recorded first-seen time."""
    s = sessions.where(F.col("player_id").isNotNull() & F.col("session_start_at").isNotNull()).select(
        "session_id", "player_id", "session_start_at"
    )
    p = players.where(F.col("player_id").isNotNull() & F.col("first_seen_at").isNotNull()).select("player_id", "first_seen_at")
    joined = s.join(p, "player_id", "inner").where(F.col("session_start_at") < F.col("first_seen_at"))
    return joined.select(
        "session_id",
        "player_id",
        "session_start_at",
        "first_seen_at",
        F.datediff(calendar_date("first_seen_at"), calendar_date("session_start_at")).cast("bigint").alias("days_before"),
    )


def heaviest_players(events: DataFrame, sessions: DataFrame, players: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` player ids with the most staged event rows, with session counts and share.

    The top-k is a per-partition limit followed by one small merge; only the
    chosen ids are then looked up in sessions and players.
    """
    counts = events.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(F.count(F.lit(1)).alias("events"))
    leaders = counts.orderBy(F.col("events").desc(), F.col("player_id").asc()).limit(top)
    total = events.agg(F.count(F.lit(1)).alias("_total")).withColumn("_j", F.lit(0))
    ids = leaders.select("player_id")
    session_counts = (
        sessions.join(F.broadcast(ids), "player_id", "left_semi").groupBy("player_id").agg(F.count(F.lit(1)).alias("sessions"))
    )
    known = players.join(F.broadcast(ids), "player_id", "left_semi").select("player_id").distinct().withColumn("known_player", F.lit(True))
    ranked = (
        leaders.withColumn("_j", F.lit(0))
        .join(F.broadcast(total), "_j")
        .withColumn("rank", F.row_number().over(_rank_window()))
        .join(session_counts, "player_id", "left")
        .join(known, "player_id", "left")
    )
    return ranked.select(
        "player_id",
        F.col("rank").cast("bigint").alias("rank"),
        F.col("events").cast("bigint").alias("events"),
        F.coalesce(F.col("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce(F.col("known_player"), F.lit(False)).alias("known_player"),
        (F.col("events").cast("double") / F.col("_total").cast("double") * F.lit(100.0)).alias("share_pct"),
    )


def _rank_window():
    from pyspark.sql import Window

    # The window runs over at most ``top`` rows that a limit has already gathered.
    return Window.partitionBy("_j").orderBy(F.col("events").desc(), F.col("player_id").asc())


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Events, distinct events and distinct players per event date, name and platform."""
    return events.groupBy(calendar_date("event_at").alias("event_date"), "event_name", "platform").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.count_distinct("player_id").alias("players"),
    )


def daily_version_activity(events: DataFrame) -> DataFrame:
    """Active players and events per event date and client version."""
    return events.groupBy(calendar_date("event_at").alias("event_date"), "game_version").agg(
        F.count_distinct("player_id").alias("active_players"), F.count(F.lit(1)).alias("events")
    )


def play_spans(sessions: DataFrame) -> DataFrame:
    """Each player's overlapping or touching sessions merged into continuous spans."""
    merged = merge_intervals(sessions, "player_id", "session_start_at", "session_end_at", "session_id")
    return merged.select(
        "player_id",
        "span_start",
        "span_end",
        F.col("rows").cast("bigint").alias("session_rows"),
        F.col("distinct_ids").cast("bigint").alias("distinct_sessions"),
    )


def mart_reconciliation(marts: dict[str, DataFrame], stg_game_events: DataFrame) -> DataFrame:
    """Session and event totals of the marts set against the session fact and staging."""
    sessions_expected = marts["fct_sessions"].agg(F.count(F.lit(1)).alias("expected"))
    events_expected = stg_game_events.agg(F.count(F.lit(1)).alias("expected"))
    measures = [
        ("dim_players_sessions", marts["dim_players"].agg(F.sum("total_sessions").alias("actual")), sessions_expected),
        (
            "daily_active_players_sessions",
            marts["daily_active_players"].agg(F.sum("total_sessions").alias("actual")),
            sessions_expected,
        ),
        ("funnel_sessions_sessions", marts["funnel_sessions"].agg(F.sum("total_sessions").alias("actual")), sessions_expected),
        ("fct_game_events_rows", marts["fct_game_events"].agg(F.count(F.lit(1)).alias("actual")), events_expected),
    ]
    parts = []
    for name, actual, expected in measures:
        row = actual.withColumn("_j", F.lit(0)).join(expected.withColumn("_j", F.lit(0)), "_j")
        parts.append(
            row.select(
                F.lit(name).alias("measure"),
                F.coalesce(F.col("actual"), F.lit(0)).cast("bigint").alias("actual"),
                F.col("expected").cast("bigint").alias("expected"),
                (F.coalesce(F.col("actual"), F.lit(0)) == F.col("expected")).alias("matches"),
            )
        )
    return _union(parts)


def daily_attribution_coverage(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per event date: staged event rows, rows inside some session of their player, and the share.

    Containment depends only on (player, time), so distinct points are
    matched once and joined back to the rows.
    """
    from playpulse.operators.intervals import interval_join

    points = events.select("player_id", "event_at").distinct()
    bounds = sessions.select("player_id", "session_start_at", "session_end_at").distinct()
    inside = (
        interval_join(bounds, points, "player_id", "session_start_at", "session_end_at", "event_at", "inner")
        .select("player_id", "event_at")
        .distinct()
        .withColumn("_inside", F.lit(True))
    )
    rows = events.select("player_id", "event_at").join(inside, ["player_id", "event_at"], "left")
    grouped = rows.groupBy(calendar_date("event_at").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("_inside").isNotNull()).alias("attributed_events")
    )
    return grouped.select(
        "event_date",
        F.col("events").cast("bigint"),
        F.col("attributed_events").cast("bigint"),
        safe_percent("attributed_events", "events").alias("attributed_pct"),
    )


# Idle-gap classes between consecutive play spans: (label, upper bound in seconds, exclusive).
GAP_CLASSES = [
    ("under 1 minute", 60),
    ("1 to 5 minutes", 300),
    ("5 to 30 minutes", 1_800),
    ("30 minutes to 2 hours", 7_200),
    ("2 to 12 hours", 43_200),
    ("12 to 24 hours", 86_400),
    ("1 to 7 days", 604_800),
    ("7 days or more", None),
]


def session_gap_distribution(sessions: DataFrame) -> DataFrame:
    """How long players stay away between consecutive play spans, as a histogram.

    Spans are numbered consecutively per player, so each span meets the next
    one through an equi-join on (player, number + 1); no window orders a
    whole player's spans in one task.  Output: gap_class, class_order, gaps,
    players (distinct), share_pct of all gaps.
    """
    spans = merge_intervals(sessions, "player_id", "session_start_at", "session_end_at", "session_id")
    this = spans.select("player_id", "span_no", F.col("span_end").alias("_end"))
    after = spans.select("player_id", (F.col("span_no") - 1).alias("span_no"), F.col("span_start").alias("_next"))
    gaps = this.join(after, ["player_id", "span_no"], "inner").withColumn(
        "gap_seconds", F.expr("timestampdiff(SECOND, _end, _next)")
    )
    label, order = F.lit(GAP_CLASSES[-1][0]), F.lit(len(GAP_CLASSES))
    for i, (name, upper) in reversed(list(enumerate(GAP_CLASSES[:-1], start=1))):
        label = F.when(F.col("gap_seconds") < upper, F.lit(name)).otherwise(label)
        order = F.when(F.col("gap_seconds") < upper, F.lit(i)).otherwise(order)
    grouped = gaps.groupBy(label.alias("gap_class"), order.alias("class_order")).agg(
        F.count(F.lit(1)).alias("gaps"), F.count_distinct("player_id").alias("players")
    )
    total = gaps.agg(F.count(F.lit(1)).alias("_all")).withColumn("_j", F.lit(0))
    # The total is a single row, so broadcasting it is bounded.
    with_total = grouped.withColumn("_j", F.lit(0)).join(F.broadcast(total), "_j")
    return with_total.select(
        "gap_class",
        F.col("class_order").cast("int"),
        F.col("gaps").cast("bigint"),
        F.col("players").cast("bigint"),
        safe_percent("gaps", "_all").alias("share_pct"),
    )
