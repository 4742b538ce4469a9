"""Time parsing and calendar arithmetic."""

from datetime import datetime


from playpulse.functions.numeric import guarded_rate, safe_percent
from playpulse.functions.times import minutes_between, parse_timestamp, seconds_between


def test_parse_timestamp_rule(spark):
    cases = {
        "2024-01-24T03:10:30+03:00": datetime(2024, 1, 24, 3, 10, 30),
        "2024-01-01T00:00:18.951Z": datetime(2024, 1, 1, 0, 0, 18, 951000),
        "2024-01-01 10:00:00.123456": datetime(2024, 1, 1, 10, 0, 0, 123456),
        "2024-01-01 10:00:00": datetime(2024, 1, 1, 10, 0, 0),
        "2024-01-01 10:00:00-05:00": datetime(2024, 1, 1, 10, 0, 0),
        "2024-01-01 10:00:00.1234567": None,
        "2024-1-1 10:00:00": None,
        "2024-02-30 10:00:00": None,
        "2024-13-45 25:61:00": None,
        "31/02/2024 10:00": None,
        "not-a-date": None,
        "NaN": None,
        "": None,
        " 2024-01-01 10:00:00": None,
        "2024-01-01 10:00:00\n": None,
        "2024-01-01": None,
        "2024-01-01 24:00:00": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_timestamp("s").alias("t")).collect()}
    assert got == cases


def test_boundaries_crossed(spark):
    rows = [
        ("2024-01-01 23:59:59", "2024-01-02 00:00:01", 1, 2),
        ("2024-01-02 12:00:10", "2024-01-02 12:00:50", 0, 40),
        ("2024-01-01 10:00:59.900000", "2024-01-01 10:01:00.100000", 1, 1),
        ("2024-01-01 10:30:00", "2024-01-01 10:00:00", -30, -1800),
        ("1969-12-31 23:59:30", "1970-01-01 00:00:30", 1, 60),
    ]
    df = spark.createDataFrame(rows, "a string, b string, m long, s long").select(
        parse_timestamp("a").alias("a"), parse_timestamp("b").alias("b"), "m", "s"
    )
    out = df.select(minutes_between("a", "b").alias("gm"), seconds_between("a", "b").alias("gs"), "m", "s").collect()
    assert all(r.gm == r.m and r.gs == r.s for r in out), out


def test_ratios(spark):
    df = spark.createDataFrame([(1, 3), (2, 0), (23, 40), (5, None)], "n long, d long")
    out = df.select(safe_percent("n", "d").alias("p"), guarded_rate("n", "d").alias("r")).collect()
    assert [(r.p, r.r) for r in out] == [(33.33, 0.33), (None, 0.0), (57.5, 0.58), (None, 0.0)]


def test_percentages_round_exact_ties_up(spark):
    from playpulse.functions.numeric import safe_percent

    rows = spark.createDataFrame([(23, 160), (1, 0)], "n long, d long").select(safe_percent("n", "d")).collect()
    assert [r[0] for r in rows] == [14.38, None]
