"""Operators on small rows built here, including odd ones, checked against brute force."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from reelflow.operators import ordering, prepare, recall, shared_viewers, split
from reelflow.operators.rankers import CategoryEncoder, RoughRanker
from reelflow.sources import readers

LOG_DDL = (
    "row_id bigint, user_id bigint, item_id bigint, timestamp bigint, playing_time double, "
    "duration_ms double, like int, follow int, forward int"
)
USERS_DDL = (
    "user_id bigint, onehot_feat1 int, onehot_feat2 string, search_active_level int, "
    "reco_active_level int, register_days int, device_tier string"
)
NAN = float("nan")


def test_label_edge_cases(spark):
    rows = [
        (1, 10, 100, 5, 800.0, 1000.0, 0, 0, 0),  # exactly 0.8 completes
        (2, 10, 100, 6, 799.0, 1000.0, 0, 0, 0),  # just below, no flags
        (3, 10, 100, 7, NAN, 1000.0, 0, 0, 1),  # NaN play time, forwarded
        (4, 10, 100, 8, None, 1000.0, 2, None, None),  # like = 2 is not a like
        (5, 10, 100, 9, 5000.0, 1000.0, 0, 0, 0),  # replay beyond the duration
        (6, 10, 100, 10, 100.0, 0.0, 1, 1, 1),  # zero duration drops
        (7, 10, 100, 11, 100.0, -1.0, 1, 1, 1),  # negative duration drops
        (8, 10, 100, 12, 100.0, NAN, 1, 1, 1),  # NaN duration drops
        (9, 10, 100, 13, 100.0, None, 1, 1, 1),  # missing duration drops
        (10, 10, 100, 14, -1.0, 1000.0, 0, 1, 0),  # negative play time, followed
    ]
    log = spark.createDataFrame(rows, LOG_DDL)
    rates = {r["row_id"]: (r["completion_rate"], r["completed"]) for r in prepare.completion_rate(log).collect()}
    assert set(rates) == {1, 2, 3, 4, 5, 10}
    assert rates[1] == (0.8, True)
    assert rates[2][1] is False
    assert rates[3] == (None, False)
    assert rates[4] == (None, False)
    assert rates[5] == (5.0, True)
    assert rates[10] == (-0.001, False)
    labels = {r["row_id"]: r["is_effective"] for r in prepare.effective_view_label(log).collect()}
    assert labels == {1: 1, 2: 0, 3: 1, 4: 0, 5: 1, 10: 1}
    engaged = {r["row_id"]: r["engaged"] for r in prepare.engagement_flag(log).collect()}
    assert engaged[4] is False and engaged[3] is True and len(engaged) == 10


def test_profile_join_multiplies_and_rejects_clashes(spark):
    log = spark.createDataFrame(
        [(1, 10, 100, 5, 900.0, 1000.0, 0, 0, 0), (2, None, 100, 6, 900.0, 1000.0, 0, 0, 0),
         (3, 11, 100, 7, 900.0, 1000.0, 0, 0, 0)],
        LOG_DDL,
    )
    # user 10 is listed twice (a copy that differs), user 11 has no profile
    users = spark.createDataFrame(
        [(10, 1, "c1", 1, 1, 5, "low"), (10, 1, "c1", 1, 2, 9, "low")], USERS_DDL
    )
    prepared = prepare.prepare_interactions(log, users)
    assert sorted(r["row_id"] for r in prepared.collect()) == [1, 1]
    reasons = {r["row_id"]: r["reason"] for r in prepare.quarantine_dropped_views(log, users).collect()}
    assert reasons == {2: "null_user", 3: "unknown_user"}
    with pytest.raises(ValueError, match="register_days"):
        prepare.attach_user_features(log.withColumn("register_days", F.lit(1)), users)


def test_split_cut_uses_double_arithmetic():
    assert split.split_cut(90, 0.3) == 62
    assert split.split_cut(10, 0.2) == 8
    assert split.split_cut(0, 0.2) == 0


def test_number_rows_exact_under_skew(spark):
    rnd = random.Random(7)
    # a third of all rows share one group and many share one order value
    rows = [(i, 1 if i % 3 == 0 else rnd.randint(2, 40), rnd.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, g bigint, v bigint")
    got = ordering.number_rows(df, [F.col("v"), F.col("id")], name="pos", partitions=7).toPandas()
    expected = sorted(rows, key=lambda r: (r[2], r[0]))
    assert dict(zip(got["id"], got["pos"])) == {r[0]: i + 1 for i, r in enumerate(expected)}
    within = ordering.number_rows(df, [F.col("v"), F.col("id")], within=["g"], name="p", partitions=5).toPandas()
    for _, grp in pd.DataFrame(rows, columns=["id", "g", "v"]).groupby("g"):
        order = grp.sort_values(["v", "id"])["id"].tolist()
        mine = within[within["g"] == grp["g"].iloc[0]].set_index("id")["p"]
        assert [mine[i] for i in order] == list(range(1, len(order) + 1))


def test_kth_smallest_and_head(spark):
    ids = random.Random(3).sample(range(10**12), 5000)
    df = spark.createDataFrame([(i,) for i in ids], "row_id bigint")
    ordered = sorted(ids)
    for k in (1, 17, 2500, 4999):
        assert ordering.kth_smallest(df, "row_id", k, fanout=16, exact_band=100) == ordered[k - 1]
    assert ordering.kth_smallest(df, "row_id", 10**6) == ordered[-1]
    head = prepare.head_interactions(df, 300)
    assert sorted(r[0] for r in head.collect()) == ordered[:300]


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y != 1]
    if not pos or not neg:
        return None
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def _brute_graph(histories):
    """Edges and first-seen keys by visiting every ordered pair of positions."""
    weight, first = {}, {}
    for user in sorted(histories):
        items = histories[user]
        for i, a in enumerate(items):
            for j, b in enumerate(items):
                if i == j:
                    continue
                weight[(a, b)] = weight.get((a, b), 0) + 1
                if a != b or j > i:
                    key = (user, j + 1)
                    if (a, b) not in first or key < first[(a, b)]:
                        first[(a, b)] = key
    return weight, first


def test_cooccurrence_with_salting_matches_brute_force(spark):
    rnd = random.Random(5)
    # user 1 is heavy: 300 effective views over 60 videos, so the self-join is salted
    histories = {1: [rnd.randint(0, 59) for _ in range(300)]}
    for u in range(2, 40):
        histories[u] = [rnd.randint(0, 80) for _ in range(rnd.randint(1, 12))]
    rows = [(u, p + 1, item) for u, items in histories.items() for p, item in enumerate(items)]
    positives = spark.createDataFrame(rows, "user_id bigint, pos bigint, item_id bigint")
    edges = recall.item_cooccurrence(positives, pair_chunk=8).persist()
    weight, first = _brute_graph(histories)
    got = {(r["item_id"], r["neighbor_id"]): r["weight"] for r in edges.collect()}
    assert got == weight
    assert all(got[(a, b)] == got[(b, a)] for a, b in got)
    assert sum(got.values()) == sum(len(h) * (len(h) - 1) for h in histories.values())
    neighbors = recall.item_neighbors(edges, size=5).collect()
    expected = {}
    for (a, b), w in weight.items():
        expected.setdefault(a, []).append((-w, first[(a, b)], b))
    for a, cands in expected.items():
        keep = [b for _, _, b in sorted(cands)[:5]]
        mine = [r["neighbor_id"] for r in sorted((r for r in neighbors if r["item_id"] == a), key=lambda r: r["rank"])]
        assert mine == keep, a


def test_pairs_are_added_up_where_they_are_made(spark):
    rows = [(user, pos, pos % 7) for user in range(3) for pos in range(20)]
    positives = spark.createDataFrame(rows, "user_id bigint, pos bigint, item_id bigint")
    neighbors = recall.item_neighbors(recall.item_cooccurrence(positives))
    plan = neighbors._jdf.queryExecution().executedPlan().toString()
    # one stage makes the pairs, adds them up and cuts them to each video's best before it sends any
    stages = plan.split("Exchange")
    assert "WindowGroupLimit" in stages[1] and "MapInArrow" in stages[1]
    assert not any("Generate" in stage for stage in stages[:2])


def test_a_users_list_goes_to_a_part_once(spark):
    rows = [(user, pos, pos) for user in range(30) for pos in range(200)]
    positives = spark.createDataFrame(rows, "user_id bigint, pos bigint, item_id bigint")
    edges = recall.item_cooccurrence(positives)
    seen = Observation()
    parts = recall.default_partitions(positives)
    lists = recall.viewer_lists(recall.user_item_counts(positives), parts, 512).observe(seen, F.sum(F.size("items")).alias("videos"))
    lists.write.format("noop").mode("overwrite").save()
    assert seen.get["videos"] <= 30 * 200 * parts
    assert edges.count() == 200 * 199


def test_pairs_added_up_in_steps(spark, monkeypatch):
    rnd = random.Random(8)
    lists = [[rnd.randint(0, 30) for _ in range(rnd.randint(1, 25))] for _ in range(20)]
    rows = [(user, pos, item) for user, items in enumerate(lists) for pos, item in enumerate(items)]
    positives = spark.createDataFrame(rows, "user_id bigint, pos bigint, item_id bigint")
    batches = recall.viewer_lists(recall.user_item_counts(positives), 1, pair_chunk=4).toArrow().to_batches(max_chunksize=7)

    def found(size):
        return sorted(tuple(r.values()) for b in shared_viewers.edges_of_part(1, size)(iter(batches)) for r in b.to_pylist())

    whole, best = found(None), found(3)
    monkeypatch.setattr(shared_viewers, "PAIRS_AT_ONCE", 10)
    assert found(None) == whole and found(3) == best
    by_video = {}
    for item, _, weight, user, pos in whole:
        by_video.setdefault(item, []).append((-weight, user, pos))
    assert sorted((i, -w, u, p) for i, edges in by_video.items() for w, u, p in sorted(edges)[:3]) == sorted((i, w, u, p) for i, _, w, u, p in best)


def test_csv_reader_binds_by_name(spark, tmp_path):
    path = tmp_path / "log.csv"
    # columns out of declared order, an extra column, and text null tokens
    path.write_text(
        "item_id,user_id,row_id,timestamp,playing_time,duration_ms,like,follow,forward,extra\n"
        "100,10,1,5,NaN,1000,1,0,0,x\n"
        "101,NA,2,6,500,null,0,,0,y\n"
    )
    log = readers.read_interactions(spark, str(path)).orderBy("row_id").collect()
    assert [r["item_id"] for r in log] == [100, 101]
    assert log[0]["playing_time"] is None and log[0]["duration_ms"] == 1000.0
    assert log[1]["user_id"] is None and log[1]["duration_ms"] is None and log[1]["follow"] is None
    assert log[0]["extra"] == "x"
    users = tmp_path / "users.csv"
    users.write_text(
        "user_id,onehot_feat1,onehot_feat2,search_active_level,reco_active_level,register_days,device_tier\n"
        "10,1, c3 ,2,3,4,low\n"
        '11,NA,"",1,1,1,null\n'
        "12,1,,1,1,1,low\n"
    )
    got = readers.read_user_features(spark, str(users)).orderBy("user_id").collect()
    assert got[0]["onehot_feat2"] == " c3 " and got[1]["onehot_feat2"] == ""
    assert got[1]["onehot_feat1"] is None and got[1]["device_tier"] is None
    # an unquoted empty field carries no value; only a quoted one is the empty string
    assert got[2]["onehot_feat2"] is None
    missing = tmp_path / "bad.csv"
    missing.write_text("user_id,onehot_feat1\n1,2\n")
    with pytest.raises(ValueError, match="onehot_feat2"):
        readers.read_user_features(spark, str(missing))


def test_category_codes_follow_code_points(spark):
    values = [(10, "c3"), (2, " c3"), (None, "C3"), (2, ""), (10, None), (3, "é1")]
    train = spark.createDataFrame(values, "onehot_feat1 int, onehot_feat2 string")
    encoder = CategoryEncoder.fit(train)
    vocab = {(r["column"], r["value"]): r["code"] for r in encoder.vocabulary.collect()}
    assert [v for (c, v), _ in sorted(vocab.items(), key=lambda kv: (kv[0][0], kv[1])) if c == "onehot_feat1"] == [
        "10", "2", "3", "nan"
    ]
    feat2 = sorted(v for c, v in vocab if c == "onehot_feat2")
    assert [vocab[("onehot_feat2", v)] for v in feat2] == list(range(len(feat2)))
    assert feat2 == sorted(["c3", " c3", "C3", "", "nan", "é1"])
    unseen = spark.createDataFrame([(99, "zz"), (2, "C3")], "onehot_feat1 int, onehot_feat2 string")
    codes = encoder.codes(unseen).orderBy("onehot_feat1").collect()
    assert (codes[0]["feat1_code"], codes[0]["feat2_code"]) == (1, vocab[("onehot_feat2", "C3")])
    assert (codes[1]["feat1_code"], codes[1]["feat2_code"]) == (0, 0)


def _newton_logistic(x, y, w, iters=100):
    """Minimise sum w * logloss + ||beta||^2 / 2 with an unpenalised intercept."""
    X = np.hstack([np.ones((len(x), 1)), x])
    theta = np.zeros(X.shape[1])
    penalty = np.eye(X.shape[1])
    penalty[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ theta))
        grad = X.T @ (w * (p - y)) + penalty @ theta
        hess = (X * (w * p * (1 - p))[:, None]).T @ X + penalty
        theta -= np.linalg.solve(hess, grad)
    return theta


def test_rough_ranker_reaches_the_optimum(spark):
    rnd = np.random.default_rng(4)
    n = 600
    duration = rnd.uniform(1, 60, n)
    reco = rnd.integers(0, 6, n).astype(float)
    search = rnd.integers(0, 5, n).astype(float)
    logit = -1.0 + 0.04 * duration + 0.3 * reco - 0.2 * search
    y = (rnd.uniform(size=n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [(float(d), int(r), int(s), int(t)) for d, r, s, t in zip(duration, reco, search, y)]
    # a missing level counts as 0
    rows.append((10.0, None, None, 1))
    train = spark.createDataFrame(rows, "duration_ms double, reco_active_level int, search_active_level int, is_effective int")
    fitted = RoughRanker.fit(train)
    x = np.array([[d, r or 0.0, s or 0.0] for d, r, s, _ in rows])
    labels = np.array([t for *_, t in rows], dtype=float)
    n_pos = labels.sum()
    weights = np.where(labels == 1, len(labels) / (2 * n_pos), len(labels) / (2 * (len(labels) - n_pos)))
    theta = _newton_logistic(x, labels, weights)
    got = np.array([v for _, v in fitted.terms()])
    assert np.allclose(got, theta, rtol=1e-4, atol=1e-6)
    with pytest.raises(ValueError):
        RoughRanker.fit(train.withColumn("is_effective", F.lit(0)))


def test_temporal_split_partitions_rows(spark):
    rows = []
    for i in range(90):
        ts = None if i % 17 == 0 else 1000 + (i % 9)  # many equal timestamps, a few missing
        rows.append((i, 10 + i % 4, 100 + i % 7, ts, 900.0, 1000.0, 0, 0, 0))
    log = spark.createDataFrame(rows, LOG_DDL)
    users = spark.createDataFrame([(10 + u, 1, "c1", 1, 1, 1, "low") for u in range(4)], USERS_DDL)
    prepared = prepare.prepare_interactions(log, users)
    result = split.temporal_split(prepared, test_ratio=0.3)
    table = result.table.orderBy("pos").toPandas()
    assert result.cut == 62 and list(table["pos"]) == list(range(1, 91))
    assert (table["split"] == "train").sum() == 62
    keyed = sorted(rows, key=lambda r: (r[3] is None, r[3] or 0, r[0]))
    assert list(table["row_id"]) == [r[0] for r in keyed]
