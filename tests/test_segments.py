"""Every player stands nearest to the centre of the own segment, with few exceptions."""

import math
from collections import Counter, defaultdict

import pytest
from conftest import data_root

from playpulse import jobs
from playpulse.plans.segments import PLAY_EVENTS, SHARES, player_segments


def _check(rows, segments=5):
    groups = defaultdict(list)
    for r in rows:
        shares = tuple(r[s] for s in SHARES)
        assert math.isclose(sum(shares), 1)
        groups[r.segment].append(shares)
    assert sorted(groups) == list(range(1, segments + 1))
    assert [len(groups[i]) for i in sorted(groups)] == sorted(map(len, groups.values()), reverse=True)
    owners = defaultdict(set)
    centres = {i: [sum(x) / len(g) for x in zip(*g)] for i, g in groups.items()}
    strays = 0
    for i, group in groups.items():
        for shares in group:
            owners[shares].add(i)
            strays += math.dist(shares, centres[i]) - min(math.dist(shares, c) for c in centres.values()) > 1e-6
    assert all(len(o) == 1 for o in owners.values()) and strays <= 0.01 * len(rows)


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_players_are_with_their_like(spark, tables):
    folder = str(data_root() / tables)
    rows = jobs.player_segments(spark, folder).collect()
    _check(rows)
    assert len(rows) == len({r.player_id for r in rows})


def test_few_ways_to_play(spark):
    def fact(players):
        events = [(p, PLAY_EVENTS[i]) for p, kinds in players.items() for i in kinds]
        return spark.createDataFrame([*events, (None, PLAY_EVENTS[0]), ("z", "game_started")], "player_id string, event_name string")

    alike = {"a": [0], "b": [0, 0], "c": [1], "d": [1, 2], "e": [2, 1, 1, 2]}
    rows = player_segments(fact(alike)).collect()
    _check(rows, 3)
    assert Counter(r.segment for r in rows) == {1: 2, 2: 2, 3: 1}
    _check(player_segments(fact({**alike, "f": [3], "g": [4], "h": [5, 5, 5, 4]})).collect())
    assert player_segments(fact({})).count() == 0
