"""Custom operators against brute-force versions on small made-up rows."""

import json
import random
from collections import Counter
from datetime import datetime, timedelta

from playpulse.functions.payload import _object_keys
from playpulse.operators.intervals import interval_join, merge_intervals, overlap_pairs

BASE = datetime(2024, 1, 1)


def _bound_text(rng: random.Random) -> str:
    """Made-up raw bounds: mostly clean times, some ISO forms and some junk."""
    t = BASE + timedelta(minutes=rng.randrange(0, 60 * 24 * 4), seconds=rng.choice([0, 0, 30, 59]))
    kind = rng.random()
    if kind < 0.70:
        return t.strftime("%Y-%m-%d %H:%M:%S")
    if kind < 0.80:
        return t.strftime("%Y-%m-%dT%H:%M:%S.123Z")
    if kind < 0.85:
        return t.strftime("%Y-%m-%d %H:%M:%S") + ".000000"
    return rng.choice(["not-a-date", "NaN", "31/02/2024 10:00", "2024-13-45 25:61:00", ""])


def test_overlap_pairs_match_all_pairs_comparison(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        start, end = _bound_text(rng), _bound_text(rng)
        if rng.random() < 0.6 and start[:4] == "2024" and end[:4] == "2024":
            start, end = min(start, end), max(start, end)
        rows.append((f"p{rng.randrange(6)}", f"s{rng.randrange(300):03d}", start, end))
    rows += rows[:20]
    rows.append((None, "s999", "2024-01-01 00:00:00", "2024-01-09 00:00:00"))
    df = spark.createDataFrame(rows, "player_id string, session_id string, session_start string, session_end string")
    got = Counter(tuple(r) for r in overlap_pairs(df, "player_id", "session_id", "session_start", "session_end").collect())
    want = Counter()
    for a in rows:
        for b in rows:
            if None in a or None in b:
                continue
            if a[0] == b[0] and a[1] < b[1] and a[2] < b[3] and a[3] > b[2]:
                want[(a[0], a[1], b[1], a[2], a[3], b[2], b[3])] += 1
    assert got == want
    assert sum(want.values()) > 50


def test_merge_intervals_match_sequential_merge(spark):
    rng = random.Random(11)
    rows = []
    for i in range(300):
        start = BASE + timedelta(minutes=rng.randrange(0, 60 * 24 * 3))
        end = start + timedelta(minutes=rng.choice([0, 1, 5, 30, 90, 400]))
        rows.append((f"p{rng.randrange(4)}", f"s{i}", start, end))
    rows += rows[:15]
    rows.append(("p0", "bad", BASE + timedelta(days=1), BASE))
    df = spark.createDataFrame(rows, "player_id string, session_id string, s timestamp_ntz, e timestamp_ntz")
    got = Counter(tuple(r) for r in merge_intervals(df, "player_id", "s", "e", "session_id").drop("span_no", "last_start").collect())
    want = Counter()
    for player in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == player and r[2] <= r[3]), key=lambda r: (r[2], r[3]))
        spans = []
        for r in mine:
            if spans and r[2] <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], r[3])
                spans[-1][2].append(r[1])
            else:
                spans.append([r[2], r[3], [r[1]]])
        for s, e, ids in spans:
            want[(player, s, e, len(ids), len(set(ids)))] += 1
    assert got == want


def test_interval_join_matches_nested_loop(spark):
    rng = random.Random(3)
    intervals, points = [], []
    for i in range(150):
        start = BASE + timedelta(hours=rng.randrange(0, 24 * 5))
        end = start + timedelta(hours=rng.choice([0, 1, 3, 30, 80]))
        if rng.random() < 0.05:
            start, end = end, start
        intervals.append((f"p{rng.randrange(3)}", f"s{i}", start, end))
    for i in range(600):
        at = BASE + timedelta(minutes=rng.randrange(0, 60 * 24 * 7))
        points.append((f"p{rng.randrange(4)}" if rng.random() > 0.02 else None, f"e{i}", at))
    points.append(("p0", "touch", intervals[0][3]))
    intervals.append(("p1", "endless", BASE + timedelta(days=2), datetime(9999, 12, 31)))
    points.append(("p1", "late", BASE + timedelta(days=900)))
    iv = spark.createDataFrame(intervals, "player_id string, session_id string, s timestamp_ntz, e timestamp_ntz")
    pt = spark.createDataFrame(points, "player_id string, event_id string, at timestamp_ntz")
    got = Counter((r.session_id, r.event_id) for r in interval_join(iv, pt, "player_id", "s", "e", "at", "inner").collect())
    want = Counter((a[1], b[1]) for a in intervals for b in points if b[0] is not None and a[0] == b[0] and a[2] <= b[2] <= a[3])
    assert got == want
    left = interval_join(iv, pt, "player_id", "s", "e", "at", "left")
    unmatched = {r.event_id for r in left.where("session_id IS NULL").collect()}
    assert unmatched == {b[1] for b in points if not any(b[0] == a[0] and a[2] <= b[2] <= a[3] for a in intervals)}


def _split_line(text):
    """A character-by-character reading of one landed line: seven fields, or None when malformed."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if text[i] == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(text[i])
                i += 1
            fields.append("".join(buf))
            if i < n and text[i] != ",":
                return None
        else:
            j = text.find(",", i)
            j = n if j < 0 else j
            fields.append(text[i:j] or None)
            i = j
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append(None)
            break
    return fields if len(fields) == 7 else None


def test_strict_json_object_keys():
    # Made-up payload texts, several deliberately broken.
    cases = {
        '{"a":1,"b":{"c":2}}': ["a", "b"],
        ' {"a":1} ': ["a"],
        '{"a":1}x': None,
        '{"a":NaN}': None,
        "{'a':1}": None,
        '{"a":1,}': None,
        '{"a":1,"a":2}': ["a"],
        "[1]": None,
        '{"chap\\u0074erId":1}': ["chapterId"],
        '{"a":{"b":[1,2': None,
        "": None,
        None: None,
    }
    for text, keys in cases.items():
        assert _object_keys(text) == keys, text
    assert json.loads('{"a":1}') == {"a": 1}


def test_session_gap_distribution_matches_sequential_spans(spark, sf001):
    from playpulse import jobs
    from playpulse.plans.diagnostics import GAP_CLASSES, session_gap_distribution

    sessions = jobs.stg_sessions(spark, sf001)
    rows = [r for r in sessions.collect() if r.player_id and r.session_start_at and r.session_end_at and r.session_start_at <= r.session_end_at]
    by_player = {}
    for r in rows:
        by_player.setdefault(r.player_id, []).append((r.session_start_at, r.session_end_at))
    counts, players = Counter(), {}
    for pid, ivs in by_player.items():
        spans = []
        for s, e in sorted(ivs):
            if spans and s <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], e)
            else:
                spans.append([s, e])
        for (_, end), (start, _) in zip(spans, spans[1:]):
            gap = (start - end) // timedelta(seconds=1)
            label = next(name for name, upper in GAP_CLASSES if upper is None or gap < upper)
            counts[label] += 1
            players.setdefault(label, set()).add(pid)
    got = {r.gap_class: (r.gaps, r.players) for r in session_gap_distribution(sessions).collect()}
    assert got == {k: (v, len(players[k])) for k, v in counts.items()}
