"""Jobs that need fitted models: consistency between jobs and held-out accuracy."""

from __future__ import annotations

import math
from pathlib import Path

import pytest
from oracle import assert_same_rows, duckdb_result

from data_folders import data_root
from reelflow.operators import rankers
from reelflow.plans import jobs
from reelflow.plans.reference_sql import capped_popularity_eval_sql


@pytest.fixture(scope="module")
def mid_dir() -> str:
    return str(Path(data_root()) / "sf0.01")


def test_capped_evaluation_caps_before_cleaning(spark, small_dir):
    got = jobs.capped_popularity_eval(spark, small_dir, n=1500).toPandas()
    assert got["raw_rows"][0] == 1500
    assert_same_rows(got, duckdb_result(small_dir, capped_popularity_eval_sql(1500)))


def test_experiment_figures_agree_and_trees_beat_popularity(spark, mid_dir):
    contrast = jobs.model_contrast(spark, mid_dir).first()
    base = jobs.popularity_baseline_eval(spark, mid_dir).first()
    fine = jobs.fine_ranker_auc(spark, mid_dir).first()
    summary = jobs.dataset_summary(spark, mid_dir).first()
    assert contrast["base_auc"] == base["auc"]
    assert contrast["adv_auc"] == fine["auc"]
    assert (contrast["total_rows"], contrast["train_rows"], contrast["test_rows"]) == (
        summary["rows"], summary["train_rows"], summary["test_rows"]
    )
    assert math.isclose(contrast["lift_pct"], (fine["auc"] - base["auc"]) / base["auc"] * 100)
    # held out: the trees rank test views better than past popularity does
    assert contrast["improved"] is True and fine["auc"] > base["auc"]
    rough = jobs.rough_ranker_auc(spark, mid_dir).first()
    assert 0.5 < rough["auc"] < 1.0 and rough["rows"] == fine["rows"]


def test_feature_importance_and_cascade_hits(spark, mid_dir):
    shares = {r["feature"]: r["importance"] for r in jobs.ranker_feature_importance(spark, mid_dir).collect()}
    assert set(shares) == {"feat1_code", "feat2_code", "search_active_level", "reco_active_level", "duration_ms"}
    assert math.isclose(sum(shares.values()), 1.0, rel_tol=1e-9) and min(shares.values()) >= 0
    hits = jobs.cascade_hit_rate(spark, mid_dir).first()
    recall_hits = jobs.recall_hit_rate(spark, mid_dir).first()
    assert hits["pairs"] == recall_hits["pairs"] and hits["users"] == recall_hits["users"]
    # the ten cascade picks are drawn from the hundred recall candidates
    assert 0 <= hits["hits"] <= recall_hits["hits"]
    assert math.isclose(hits["hit_rate"], hits["hits"] / hits["pairs"])
    trees = jobs.fine_ranker_fit(spark, mid_dir).collect()
    assert len(trees) == 100 and all(r["depth"] <= 3 for r in trees)


def test_contrast_by_day_matches_rank_sums(spark, mid_dir):
    def day_key(day):
        return "null" if day is None or day != day else str(day)

    got = jobs.model_contrast_by_day(spark, mid_dir).toPandas()
    got["key"] = got["day"].map(day_key)
    got = got.set_index("key")
    by_day = jobs.popularity_auc_by_day(spark, mid_dir).toPandas()
    by_day["key"] = by_day["day"].map(day_key)
    by_day = by_day.set_index("key")
    assert sorted(got.index) == sorted(by_day.index)
    assert (got["rows"] == by_day.loc[got.index, "rows"]).all()
    assert (got["positives"] == by_day.loc[got.index, "positives"]).all()
    same = got["base_auc"].fillna(-1.0) == by_day.loc[got.index, "auc"].fillna(-1.0)
    assert same.all()

    scores = jobs.fine_ranker_score(spark, mid_dir).where("split = 'test'").join(
        jobs.sort_by_time(spark, mid_dir).select("pos", "timestamp"), "pos"
    )
    # the day as a string key, filtered to test rows before pandas sees the ids
    scores = scores.selectExpr(
        "CAST(date_from_unix_date(CAST(floor(timestamp / 86400000) AS INT)) AS STRING) AS key",
        "is_effective",
        "score",
    ).toPandas()
    scores["key"] = scores["key"].map(day_key)
    for key, rows in scores.groupby("key"):
        p = int((rows["is_effective"] == 1).sum())
        n = len(rows) - p
        want = None
        if p and n:
            ranks = rows["score"].rank(method="average")
            want = (ranks[rows["is_effective"] == 1].sum() - p * (p + 1) / 2) / (p * n)
        have = got.loc[key, "adv_auc"]
        if want is None:
            assert have is None or math.isnan(have)
        else:
            assert math.isclose(have, want, rel_tol=1e-9, abs_tol=1e-12), key
    both = got.dropna(subset=["base_auc", "adv_auc"])
    assert ((both["lift_pct"] - (both["adv_auc"] - both["base_auc"]) / both["base_auc"] * 100).abs() < 1e-9).all()
    assert (both["improved"] == (both["adv_auc"] > both["base_auc"])).all()
    assert got["rows"].sum() == jobs.dataset_summary(spark, mid_dir).first()["test_rows"]


def test_rough_scores_follow_from_features_and_coefficients(spark, small_dir):
    terms = {r["term"]: r["coefficient"] for r in jobs.rough_ranker_fit(spark, small_dir).collect()}
    features = jobs.rough_features(spark, small_dir).where("split = 'test'").toPandas().set_index("pos")
    scores = jobs.rough_ranker_score(spark, small_dir).toPandas().set_index("pos")["score"]
    assert len(scores) == len(features) > 0
    for pos, row in features.iterrows():
        z = terms["intercept"] + sum(terms[x] * row[x] for x in ("x_duration", "x_reco", "x_search"))
        assert math.isclose(scores[pos], 1 / (1 + math.exp(-z)), rel_tol=1e-9)


def test_trained_models_match_the_jobs_that_use_them(spark, small_dir):
    figures = {(r[0], r[1]): r[2] for r in jobs.train_all_models(spark, small_dir).collect()}
    assert figures["recall", "neighbor_rows"] == jobs.item_neighbors(spark, small_dir).count()
    assert figures["recall", "pool_items"] == jobs.fallback_pool(spark, small_dir).count()
    assert figures["fine", "trees"] == 100
    for r in jobs.rough_ranker_fit(spark, small_dir).collect():
        assert figures["rough", r["term"]] == r["coefficient"]


def test_training_rows_collapse_to_what_the_trees_can_tell_apart(spark):
    from pyspark.sql import functions as F

    rows = spark.range(5000).select((F.col("id") * 10 + 5).cast("double").alias("x"))
    (values,) = rankers.typical_values(rows, ["x"], 32)
    assert values[:2] == [-1.0, 5.0] and values[-1] == 49995.0 and len(values) <= 32
    near = rankers.nearest_value(rows.withColumn("near", F.col("x")), "near", values).toPandas()
    assert set(near["near"]) <= set(values) and near["near"].nunique() == len(values) - 1
    gaps = [min(abs(x - v) for v in values) for x in near["x"]]
    assert ((near["x"] - near["near"]).abs() == gaps).all()
