"""Payload inspection against a plain Python reading of every event row."""

import json
from collections import Counter

from pyspark.sql import functions as F

from playpulse import jobs


def _keys(text):
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=lambda name: (_ for _ in ()).throw(ValueError(name)))
    except ValueError:
        return None
    return list(value) if isinstance(value, dict) else None


def test_invalid_payloads_match_python_reading(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_game_events.parquet").select("event_id", "event_name", "properties").collect()
    want = Counter((r.event_id, r.event_name, r.properties) for r in raw if r.properties is not None and _keys(r.properties) is None)
    got = Counter(tuple(r) for r in jobs.invalid_payloads(spark, sf001).collect())
    assert got == want and sum(want.values()) > 0


def test_payload_key_coverage_matches_python_reading(spark, sf001):
    rows = jobs.stg_game_events(spark, sf001).select("event_name", "properties").collect()
    per_name, per_key = Counter(), Counter()
    for r in rows:
        keys = _keys(r.properties)
        if keys is None:
            continue
        per_name[r.event_name] += 1
        for k in set(keys):
            per_key[(r.event_name, k)] += 1
    got = {(r.event_name, r.payload_key): (r.rows_with_key, r.rows_of_name, r.share_pct) for r in jobs.payload_key_coverage(spark, sf001).collect()}
    assert got.keys() == per_key.keys()
    for (name, key), n in per_key.items():
        assert got[(name, key)][:2] == (n, per_name[name])
        assert abs(got[(name, key)][2] - n / per_name[name] * 100) <= 0.005 + 1e-9


def test_typed_payload_fields_follow_their_event_names(spark, sf001):
    typed = jobs.payload_typed_events(spark, sf001)
    kills = typed.where(F.col("event_name") == "enemy_killed")
    assert kills.where(F.col("weapon_name").isNotNull()).count() > 0
    assert typed.where((F.col("event_name") != "enemy_killed") & F.col("weapon_name").isNotNull()).count() == 0
    assert typed.count() == jobs.stg_game_events(spark, sf001).count()


def test_cut_off_payloads_are_not_parsed_and_report_no_crash(spark):
    from playpulse.plans.payloads import payload_typed_events, version_crash_rate

    # Payloads made up for the test, most of them deliberately broken.
    payloads = ['{"reason":"crash"}', '{"reason":"crash"} x', '{"reason":"cra', "junk", None]
    rows = [(str(i), "p", "game_closed", "1.0", p) for i, p in enumerate(payloads)]
    events = spark.createDataFrame(rows, "event_id string, player_id string, event_name string, game_version string, properties string")
    events = events.selectExpr("*", "timestamp_ntz'2024-01-01 10:00:00' AS event_at")
    assert {r.event_id: r.payload_parsed for r in payload_typed_events(events).collect()} == {"0": True, "1": False, "2": False, "3": False, "4": False}
    assert [(r.closes, r.crashes, r.crash_rate_pct) for r in version_crash_rate(events).collect()] == [(5, 1, 20.0)]
