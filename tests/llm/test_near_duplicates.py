import random

import numpy as np
import pyarrow as pa
import pytest

from reelflow.llm import components
from reelflow.llm.components import connected_components
from reelflow.llm.ngram_join import Likeness, _histogram, _may_link, near_duplicate_groups


def edited(words, every):
    return [f"{w}x" if i % every == every - 1 else w for i, w in enumerate(words)]


def brute_force(rows, like):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + like.words]) for k in range(max(1, len(w) - like.words + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= like.percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_groups_of_short_long_and_empty_texts(spark):
    rng = random.Random(5)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "One  TWO"), (6, "two one")]
    for base, length in ((100, 30), (200, 300), (300, 1030), (400, 4100), (500, 20_000)):
        words = [f"w{rng.randrange(10**6)}" for _ in range(length)]
        texts = [words, edited(words, 60), edited(words, 35), edited(words, 12), words[: length * 9 // 10], words[length // 2 :] + ["new"] * length]
        rows += [(base + i, " ".join(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "own", 1) for i, t in rows], "doc_id long, text string, component string, n int")
    got = {r[0]: (r[1], r[2]) for r in near_duplicate_groups(docs).collect()}
    assert got == brute_force(rows, Likeness())


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


@pytest.mark.parametrize("size", [5, 1000, 1100, 5000, 400_000])
def test_histograms_never_rule_out_similar_sets(size):
    rng, like = np.random.default_rng(size), Likeness()
    grams = rng.integers(0, 1 << 63, size * 2, dtype=np.uint64)
    first, similar, other = grams[:size], grams[: -(-size * 4 // 5)], grams[size:]
    one, rest = (pa.array([_histogram(x) for x in sets], pa.binary()) for sets in ([first] * 2, [similar, other]))
    assert _may_link(one, rest, like).tolist() == [True, size > 300_000]


@pytest.mark.parametrize("per_task", [250_000, 7])
def test_components_of_paths_and_stars(spark, monkeypatch, per_task):
    monkeypatch.setattr(components, "LINKS_PER_TASK", per_task)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (205, 203), (203, 204)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {203: 203, 204: 203, 205: 203}
    assert len(got) == len(want) and {r.node: r.component for r in got} == want
