"""One player holding a third of all events is attributed correctly and spread over buckets."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from playpulse.operators.checks import orphan_count
from playpulse.operators.intervals import interval_join, overlap_pairs
from playpulse.operators.salting import salted_join
from playpulse.plans import core, reports
from playpulse.plans.staging import Staging
from playpulse.sources.publish import MOST_KEYS_SENT, changed_keys
from playpulse.sources.schemas import RAW_GAME_EVENTS_SCHEMA, RAW_PLAYERS_SCHEMA, RAW_SESSIONS_SCHEMA


def test_hot_player_events_are_spread_and_exact(spark):
    # Made-up data: player "hot" has many short sessions and a third of the events.
    base = datetime(2024, 1, 1)
    fmt = "%Y-%m-%d %H:%M:%S"
    players = [("hot", "2024-01-01 00:00:00", "US", "en", "normal")] + [(f"p{i}", "2024-01-01 00:00:00", "PL", "pl", "easy") for i in range(20)]
    sessions, events = [], []
    for day in range(30):
        for k in range(8):
            start = base + timedelta(days=day, hours=3 * k)
            sessions.append((f"h{day}-{k}", "hot", start.strftime(fmt), (start + timedelta(minutes=90)).strftime(fmt), "pc"))
            for m in range(0, 100, 2):
                events.append((f"he{day}-{k}-{m}", (start + timedelta(minutes=m)).strftime(fmt), "hot", "enemy_killed", "pc", "1", "{}"))
    for i in range(20):
        for day in range(30):
            start = base + timedelta(days=day, hours=i % 20)
            sessions.append((f"s{i}-{day}", f"p{i}", start.strftime(fmt), (start + timedelta(minutes=50)).strftime(fmt), "ps5"))
            for m in range(0, 60, 3):
                events.append((f"e{i}-{day}-{m}", (start + timedelta(minutes=m)).strftime(fmt), f"p{i}", "player_died", "ps5", "1", "{}"))
    st = Staging(
        spark.createDataFrame(players, RAW_PLAYERS_SCHEMA),
        spark.createDataFrame(sessions, RAW_SESSIONS_SCHEMA),
        spark.createDataFrame(events, RAW_GAME_EVENTS_SCHEMA),
    )
    hot_share = sum(1 for e in events if e[2] == "hot") / len(events)
    assert hot_share > 0.3
    pairs = core.event_session_pairs(st.sessions, st.events)
    by_player = {}
    for sid, pid, start, end, _ in sessions:
        by_player.setdefault(pid, []).append((start, end))
    expected = sum(1 for e in events for start, end in by_player[e[2]] if start <= e[1] <= end)
    assert pairs.count() == expected
    # The hot player's matches come from many distinct (player, day) join keys.
    buckets = (
        interval_join(
            st.sessions.select("session_id", "player_id", "session_start_at", "session_end_at"),
            st.events.select("event_id", "player_id", "event_at").withColumn("_day", F.col("event_at").cast("date")),
            "player_id", "session_start_at", "session_end_at", "event_at",
        )
        .where(F.col("player_id") == "hot")
        .select("_day")
        .distinct()
        .count()
    )
    assert buckets == 30
    fact = core.fct_sessions(st.sessions, st.players, st.events).where(F.col("player_id") == "hot")
    assert {r.total_events for r in fact.collect()} == {46}


def test_salted_join_equals_plain_join(spark):
    from compare import multiset

    from playpulse.operators.salting import salted_join

    # Made-up rows: key "hot" holds most fact rows and has two dimension rows.
    fact = spark.createDataFrame([("hot", i) for i in range(500)] + [("k1", 1), ("k2", 2), (None, 3)], "player_id string, n long")
    dim = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("k1", "c")], "player_id string, attr string")
    plain = fact.join(dim, "player_id", "left")
    salted = salted_join(fact, dim, "player_id", ["n"], "left", salts=8)
    assert multiset(salted.collect()) == multiset(plain.select(*salted.columns).collect())


def test_a_player_with_few_sessions_and_many_events_is_spread(spark):
    from playpulse.operators.salting import SALTS, salted_join

    # Made-up rows: one id has a third of the rows, missing ids another third.
    fact = spark.range(3000).selectExpr("CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE concat('p', id) END AS player_id", "id AS n")
    joined = salted_join(fact.repartition(4), spark.createDataFrame([("hot", 1)], "player_id string, a int").hint("merge"), "player_id", ["n"])
    rows = joined.select("player_id", "a", F.pmod(F.xxhash64("n"), F.lit(SALTS)).alias("salt")).groupBy("player_id", "a", "salt").count().where("player_id = 'hot' OR player_id IS NULL").collect()
    assert len(rows) == 2 * SALTS and max(r["count"] for r in rows) < 150


def test_one_endless_session_does_not_gather_a_player_in_one_task(spark):
    # Made-up rows: player "hot" has one session without an end in sight and a third of all events.
    sessions = spark.createDataFrame(
        [("s", "hot", datetime(2024, 1, 1), datetime(9999, 12, 31))], "session_id string, player_id string, s timestamp_ntz, e timestamp_ntz"
    )
    events = spark.range(9000).selectExpr(
        "id AS event_id",
        "CASE WHEN id % 3 = 0 THEN 'hot' ELSE concat('p', id) END AS player_id",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' + make_dt_interval(0, 0, CAST(id AS int)) AS at",
    )
    pairs = interval_join(sessions.hint("merge"), events.hint("merge"), "player_id", "s", "e", "at")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        parts = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(parts) == 3000
    assert len(parts) > 4 and max(parts) < 1500


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_dimension_repeated_for_its_salts_is_not_broadcast(spark):
    fact = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, n int")
    dim = spark.createDataFrame([("a", "x")], "k string, v string")
    joined = salted_join(fact, dim, "k", ["n"])
    assert "Broadcast" not in _plan(joined)
    assert sorted(joined.collect(), key=lambda r: r["n"]) == [("a", 1, "x"), ("b", 2, None), (None, 3, None)]


def test_event_payloads_are_shuffled_twice_and_every_event_takes_its_players_attributes(spark):
    players = spark.createDataFrame([("p", None, "US", "EN", "hard"), ("p", None, "DE", "DE", "easy")], RAW_PLAYERS_SCHEMA)
    sessions = spark.createDataFrame([("s", "p", "2024-01-01 10:00:00", "2024-01-04 10:00:00", "pc")], RAW_SESSIONS_SCHEMA)
    # Made-up events: inside a session, outside of all, without a time, of an unknown and of no player.
    times = {"in": ("2024-01-03 01:00:00", "p"), "out": ("2024-01-09 01:00:00", "p"), "timeless": (None, "p"), "unknown": ("2024-01-03 01:00:00", "q"), "nobody": (None, None)}
    events = spark.createDataFrame([(i, at, p, "enemy_killed", "pc", "1", "{}") for i, (at, p) in times.items()], RAW_GAME_EVENTS_SCHEMA)
    st = Staging(players, sessions, events)
    fact = core.fct_game_events(st.events, st.sessions, st.players)
    found = {r["event_id"]: (r["session_id"], r["country_code"], r["difficulty_selected"]) for r in fact.collect()}
    own = ("DE", "easy")
    assert found == {"in": ("s", *own), "out": (None, *own), "timeless": (None, *own), "unknown": (None, None, None), "nobody": (None, None, None)}

    # The plan as it stands before anything ran, with all its shuffles.
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in plain}
    try:
        for k, v in plain.items():
            spark.conf.set(k, v)
        nodes, shuffles = [core.fct_game_events(st.events, st.sessions, st.players)._jdf.queryExecution().executedPlan()], 0
        while nodes:
            node = nodes.pop()
            shuffles += node.nodeName() == "Exchange" and "properties#" in node.output().mkString(",")
            nodes += [node.children().apply(i) for i in range(node.children().size())]
        assert shuffles == 2
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_players_and_sessions_of_marts_are_not_broadcast(spark):
    players = spark.createDataFrame([("p", "2024-01-01 00:00:00", "US", "EN", "hard")], RAW_PLAYERS_SCHEMA)
    sessions = spark.createDataFrame([("s", "p", "2024-01-01 10:00:00", "2024-01-01 11:00:00", "pc")], RAW_SESSIONS_SCHEMA)
    st = Staging(players, sessions, spark.createDataFrame([], RAW_GAME_EVENTS_SCHEMA))
    assert "Broadcast" not in _plan(core.dim_players(st.players, st.sessions))
    assert "Broadcast" not in _plan(reports.daily_active_players(st.sessions, st.players))
    assert "Broadcast" not in _plan(reports.retention(st.players, st.sessions))


def test_intervals_repeated_for_their_hours_are_not_broadcast(spark):
    at = datetime(2024, 1, 1, 5)
    sessions = spark.createDataFrame([("s", "p", datetime(2024, 1, 1), datetime(2024, 1, 1, 23))], "session_id string, player_id string, s timestamp_ntz, e timestamp_ntz")
    events = spark.createDataFrame([("e", "p", at)], "event_id string, player_id string, at timestamp_ntz")
    pairs = interval_join(sessions, events, "player_id", "s", "e", "at")
    joins = [line for line in _plan(pairs).splitlines() if "Join" in line and "_point_bucket" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
    assert [r["session_id"] for r in pairs.collect()] == ["s"]


def test_parents_of_checked_rows_are_not_broadcast(spark):
    child, parent = (spark.createDataFrame([(k,) for k in keys], "k string") for keys in ("aabc", "ab"))
    orphans = orphan_count(child, "k", parent, "k")
    assert "BroadcastHashJoin" not in _plan(orphans)
    assert orphans.first()["_n"] == 1


def test_hours_of_players_are_not_broadcast_to_find_overlapping_pairs(spark, tmp_path):
    times = [("2024-01-01 10:00:00", "2024-01-04 10:30:00"), ("2024-01-02 09:10:00", "2024-01-02 12:00:00"), ("2024-01-01 12:05:00", "2024-01-01 12:06:00"), ("2024-01-04 10:30:00", "2024-01-04 11:00:00")]
    sessions = spark.createDataFrame([(f"s{i}", "p", *bounds) for i, bounds in enumerate(times)], "session_id string, player_id string, s string, e string")
    sessions.write.parquet(f"{tmp_path}/sessions")
    pairs = overlap_pairs(spark.read.parquet(f"{tmp_path}/sessions"), "player_id", "session_id", "s", "e")
    assert "BroadcastHashJoin" not in _plan(pairs)
    assert sorted((r["session_id_1"], r["session_id_2"]) for r in pairs.collect()) == [("s0", "s1"), ("s0", "s2")]


def test_many_changed_keys_are_not_broadcast(spark, tmp_path):
    for n in (10, MOST_KEYS_SENT + 1):
        spark.range(n).selectExpr("CAST(id AS string) AS k").write.parquet(f"{tmp_path}/{n}")
        updates = spark.read.parquet(f"{tmp_path}/{n}")
        rows = spark.range(20).selectExpr("CAST(id AS string) AS k")
        kept = rows.join(changed_keys(updates, ["k"]), "k", "left_anti")
        assert ("BroadcastHashJoin" in _plan(kept)) == (n == 10)
        assert kept.count() == max(0, 20 - n)
