"""Sampled negatives against their expected counts. The views are made up."""

import random
from collections import Counter
from math import sqrt

import pytest

from reelflow.operators import negatives, ordering
from reelflow.operators.negatives import with_sampled_negatives

COLUMNS = "pos long, user_id long, item_id long, is_effective int"


def views():
    """User 1 holds a third of all rows, user 2 has seen every video, video 0 is viral."""
    dice = random.Random(9)
    rows = [(1, dice.choice([0, 0, 0, 1, 2, 3, None])) for _ in range(400)]
    rows += [(2, item) for item in range(12)]
    rows += [(dice.randint(3, 20), dice.choice([0, 0, 0, *range(12)])) for _ in range(800)]
    return [(i + 1, user, item, int(dice.random() < 0.5)) for i, (user, item) in enumerate(rows)]


def test_draws_follow_popularity_among_unseen_videos(spark):
    rows, ratio = views(), 5
    train = spark.createDataFrame(rows, COLUMNS)
    got = [tuple(r) for r in with_sampled_negatives(train, ratio).collect()]
    popularity = Counter(item for _, _, item, _ in rows if item is not None)
    seen = {(user, item) for _, user, item, _ in rows}
    positives = Counter((user, item) for _, user, item, y in rows if y and item is not None)
    assert Counter((u, i) for u, i, y in got if y) == positives

    drawn = Counter((u, i) for u, i, y in got if not y)
    assert not drawn.keys() & seen
    of_user = Counter(user for user, _ in positives.elements())
    expected = Counter()
    for user, n in of_user.items():
        left = {i: w for i, w in popularity.items() if (user, i) not in seen}
        assert sum(c for (u, _), c in drawn.items() if u == user) == (ratio * n if left else 0)
        for item, weight in left.items():
            expected[item] += ratio * n * weight / sum(left.values())
    for item in popularity:
        actual = sum(c for (_, i), c in drawn.items() if i == item)
        assert abs(actual - expected[item]) <= 4 * sqrt(expected[item]) + 4
    assert sorted(got) == sorted(tuple(r) for r in with_sampled_negatives(train.repartition(5), ratio).collect())


@pytest.mark.parametrize("rows", [[], [(1, 1, 5, 1)], [(1, 1, None, 1)]])
def test_nothing_to_draw(spark, rows):
    got = with_sampled_negatives(spark.createDataFrame(rows, COLUMNS)).collect()
    assert [tuple(r) for r in got] == [(u, i, 1) for _, u, i, _ in rows if i is not None]


def test_views_are_not_stored_in_a_numbering(spark, monkeypatch):
    stored = {}

    def watched(df, name):
        stored[name] = df.count()
        return df.localCheckpoint()

    monkeypatch.setattr(ordering, "materialize", watched)
    monkeypatch.setattr(negatives, "materialize", watched)
    # one made-up user watches the same two videos over and over, another a third one
    rows = [(i, 1, i % 2, 0) for i in range(500)] + [(500, 2, 7, 1)]
    got = negatives.with_sampled_negatives(spark.createDataFrame(rows, COLUMNS), ratio=3).collect()
    assert len(got) == 4 and {r["item_id"] for r in got if not r["is_effective"]} <= {0, 1}
    assert max(stored.values()) <= 10
