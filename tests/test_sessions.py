"""Sessions and windowed co-occurrence against plain recounts. The views are made up."""

import random
from collections import Counter

import pytest
from reelflow.operators.sessions import last_sessions, session_seeds, windowed_cooccurrence


@pytest.mark.parametrize("window", [0, 7, 10**12])
def test_windowed_weights_equal_all_pairs(spark, window):
    dice = random.Random(3)
    rows = [(dice.choice([1, 1, 1, 2, None]), dice.choice([None, *range(9)]), dice.choice([None, *range(-20, 80)])) for _ in range(500)]
    want = Counter()
    for i, (user, item, at) in enumerate(rows):
        for j, (other, neighbor, then) in enumerate(rows):
            if i != j and user == other and None not in (user, item, at, neighbor, then) and abs(at - then) <= window:
                want[item, neighbor] += 1
    views = spark.createDataFrame(rows, "user_id long, item_id long, timestamp long")
    got = windowed_cooccurrence(views, window, pair_chunk=10)
    assert {(a, b): w for a, b, w in got.collect()} == want


def recounted_seeds(rows, gap):
    seeds = []
    for user in {r[0] for r in rows}:
        session = []
        for row in sorted((r for r in rows if r[0] == user and r[3] is not None), key=lambda r: (r[3], r[1])):
            session = [*session, row] if session and row[3] - session[-1][3] <= gap else [row]
        seeds += [(user, n, *row[1:]) for n, row in enumerate(session, 1)]
    return sorted(seeds, key=str)


VIEWS = "user_id long, row_id long, item_id long, timestamp long"


def session_views(n=300):
    """Every fifth view arrives late, and some join two sessions into one."""
    dice = random.Random(8)
    rows = []
    for i in range(n):
        at = None if i % 23 == 0 else 4 * i - (dice.randint(0, 200) if i % 5 == 0 else 0)
        rows += [(dice.choice([1, 1, 1, 2, 3, 4]), i, None if i % 31 == 0 else i % 7, at)] * (2 if i % 19 == 0 else 1)
    return rows


@pytest.mark.parametrize("gap", [0, 9, 25, 10**9])
def test_last_sessions_equal_a_walk_through_each_history(spark, gap):
    rows = session_views()
    got = session_seeds(last_sessions(spark.createDataFrame(rows, VIEWS), gap))
    assert sorted(map(tuple, got.collect()), key=str) == recounted_seeds(rows, gap)
