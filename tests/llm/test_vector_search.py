"""Vector searches over small made-up tables, against a comparison of all pairs."""

import numpy as np
import pytest

from reelflow.llm import hard_negatives, pivot_search, vectors

COLUMNS = "vec_id long, embedding array<float>, label int, id string, vector int"


def made_up_rows(n=900, size=12):
    """Clustered vectors with many equal ones, two columns named like internal ones, and unusable rows."""
    dice = np.random.default_rng(4)
    centres = dice.normal(size=(6, size))
    found = []
    for i in range(n):
        kind = int(dice.integers(6))
        x = centres[0] if i % 3 == 0 else np.round(centres[kind] + dice.normal(size=size) * 0.4, 1)
        found.append((i, [float(v) for v in x], kind, "text", 7))
    odd = [None, [], [1.0] * 5, [None] + [1.0] * (size - 1), [float("nan")] + [1.0] * (size - 1), [float("inf")] * size]
    return found + [(n + i, x, 1, None, None) for i, x in enumerate(odd)] + [(None, [1.0] * size, 1, None, None), (n + 9, [0.5] * size, None, None, None)]


def usable(rows, scale, size=12):
    good = [(i, x, label) for i, x, label, *_ in rows if i is not None and x is not None and all(v is not None and np.isfinite(v) for v in x)]
    table = np.array([[np.floor(scale * float(np.float32(v))) for v in x] + [0] * (size - len(x)) for _, x, _ in good])
    return np.array([i for i, *_ in good]), table, [label for *_, label in good]


@pytest.mark.parametrize(("k", "at_once"), [(10, 2048), (2000, 2048), (3, 7)])
def test_top_k_equals_all_pairs(spark, monkeypatch, k, at_once):
    monkeypatch.setattr(pivot_search, "query_blocks", lambda queries: vectors.query_blocks(queries, at_once))
    rows = made_up_rows()
    whole = vectors.whole_numbers(spark.createDataFrame(rows, COLUMNS).repartition(5), "vec_id", "embedding", 1024)
    got = pivot_search.exact_top_k(whole, whole.where("id % 50 = 0"), k)
    ids, table, _ = usable(rows, 1024)
    want = []
    for q in np.flatnonzero(ids % 50 == 0):
        scores = table @ table[q]
        order = [j for j in np.lexsort((ids, -scores)) if j != q][:k]
        want += [(ids[q], rank, ids[j], int(scores[j])) for rank, j in enumerate(order, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


@pytest.mark.parametrize("codewords", [1, 16])
def test_hard_negatives_equal_all_pairs(spark, codewords):
    rows = made_up_rows()
    whole = vectors.whole_numbers(spark.createDataFrame(rows, COLUMNS).repartition(5), "vec_id", "embedding", 256, ["label"])
    got = hard_negatives.mine_hard_negatives(whole, whole.where("id % 50 = 0"), codewords=codewords)
    ids, table, labels = usable(rows, 256)
    known = np.array([x is not None for x in labels])
    ids, table, labels = ids[known], table[known].astype(int), np.array([x for x in labels if x is not None])
    want = []
    for q in np.flatnonzero(ids % 50 == 0):
        scores = table @ table[q]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if j != q and labels[j] == labels[q]][:5]:
            fit = [j for j in order if labels[j] != labels[q] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]][:10]
            want += [(ids[q], ids[p], rank, ids[j], scores[p], scores[j]) for rank, j in enumerate(fit, 1)]
    assert want and sorted(map(tuple, got.collect())) == sorted(want)


def test_tables_without_usable_vectors(spark):
    rows = [(1, None, 1, "x", 1), (2, [None], 1, "x", 1)]
    whole = vectors.whole_numbers(spark.createDataFrame(rows, COLUMNS), "vec_id", "embedding", 256, ["label"])
    assert pivot_search.exact_top_k(whole, whole).count() == 0
    assert hard_negatives.mine_hard_negatives(whole, whole).count() == 0


def test_repeated_ids_count_as_rows_but_ask_once(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [1.0, 0.0], 0), (2, [1.0, 0.0], 0)]
    whole = vectors.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), "vec_id", "embedding", 2)
    got = pivot_search.exact_top_k(whole, whole, 5).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(1, 1, 2, 4), (1, 2, 2, 4), (2, 1, 1, 4), (2, 2, 1, 4)]
