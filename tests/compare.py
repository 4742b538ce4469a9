"""Compare a Spark DataFrame with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime

import duckdb

RAW_TABLES = ["raw_players", "raw_sessions", "raw_game_events", "raw_event_files"]


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, sql: str, tables_dir: str) -> tuple[bool, str]:
    """True when both sides hold the same rows (as a multiset) under the same column names."""
    cols, expected = duckdb_rows(sql, tables_dir)
    actual = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != cols:
        return False, f"columns differ: spark={spark_df.columns} duckdb={cols}"
    a, e = multiset(actual), multiset(expected)
    if a == e:
        return True, f"{len(actual)} rows match"
    only_a = list((a - e).items())[:5]
    only_e = list((e - a).items())[:5]
    return False, f"spark={len(actual)} duckdb={len(expected)}; only spark: {only_a}; only duckdb: {only_e}"
