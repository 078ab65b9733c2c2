"""Plan checks and laws that hold whatever the data: pushdown, no Python in batch plans,
results independent of partitioning, fitted models blind to test labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelflow.config import Params
from reelflow.operators import popularity, prepare, rankers, split
from reelflow.plans import jobs
from reelflow.plans.experiment import Experiment
from reelflow.sources import readers

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "prepare_interactions",
        "popularity_baseline_eval",
        "item_cooccurrence",
        "recall_retrieve",
        "cascade_recommend",
        "late_view_report",
        "approx_completion_quantiles",
    ],
)
def test_batch_plans_stay_in_the_jvm(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not any(op in plan for op in PYTHON_OPERATORS), plan


PAIRING_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize(
    "name",
    [
        "approx_popularity_auc",
        "popularity_auc_by_day",
        "popularity_recommend",
        "fallback_fill",
        "item_cooccurrence",
        "recall_hit_rate",
        "hit_rate_by_activity",
        "model_contrast_by_day",
    ],
)
def test_batch_plans_join_on_keys(spark, small_dir, name):
    # every join has equality keys: no plan pairs all rows of one side with the other
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not any(op in plan for op in PAIRING_OPERATORS), plan


def test_scans_prune_columns_and_push_filters(spark, small_dir):
    log = readers.read_interactions(spark, readers.table_path(small_dir, "interactions"))
    narrow = log.where(F.col("user_id") == 5).select("row_id", "item_id")
    plan = _plan(narrow)
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,5)]" in plan
    assert "ReadSchema: struct<row_id:bigint,user_id:bigint,item_id:bigint>" in plan


def _split_table(spark, data_dir, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        exp = Experiment(spark, data_dir)
        table = exp.split.table.select("pos", "split", "row_id", "onehot_feat1", "register_days")
        return sorted(tuple(r) for r in table.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_split_survives_repartitioning(spark, small_dir):
    assert _split_table(spark, small_dir, 3) == _split_table(spark, small_dir, 13)


def test_test_labels_change_nothing_fitted(spark, small_dir):
    exp = Experiment(spark, small_dir, Params(gbt_rounds=5))
    table = exp.split.table
    flipped = table.withColumn(
        "is_effective", F.when(F.col("split") == "test", 1 - F.col("is_effective")).otherwise(F.col("is_effective"))
    )
    train, train_flipped = table.where("split = 'train'"), flipped.where("split = 'train'")
    assert rankers.RoughRanker.fit(train).terms() == rankers.RoughRanker.fit(train_flipped).terms()
    counts = sorted(tuple(r) for r in popularity.popularity_counts(train).collect())
    assert counts == sorted(tuple(r) for r in popularity.popularity_counts(train_flipped).collect())
    enc = rankers.CategoryEncoder.fit(train)
    fine = rankers.FineRanker.fit(train, enc, Params(gbt_rounds=5))
    fine_flipped = rankers.FineRanker.fit(train_flipped, enc, Params(gbt_rounds=5))
    test = table.where("split = 'test'")
    a = sorted(tuple(r) for r in fine.score(test).select("pos", "score").collect())
    b = sorted(tuple(r) for r in fine_flipped.score(test).select("pos", "score").collect())
    assert a == b
    scored = fine.score(test).select("onehot_feat1", "onehot_feat2", "search_active_level", "reco_active_level", "duration_ms", "score")
    per_features = scored.groupBy(*scored.columns[:-1]).agg(F.countDistinct("score").alias("n"))
    assert per_features.where("n > 1").count() == 0
    assert scored.where("score < 0 or score > 1 or score is null").count() == 0


def test_split_laws(spark, small_dir):
    exp = Experiment(spark, small_dir)
    result = exp.split
    table = result.table
    assert table.count() == result.rows
    assert table.where("split = 'train'").count() == result.cut == split.split_cut(result.rows, 0.2)
    last_train = table.where("split = 'train'").agg(F.max("pos")).first()[0]
    first_test = table.where("split = 'test'").agg(F.min("pos")).first()[0]
    assert last_train + 1 == first_test
    assert sorted(r[0] for r in table.select("row_id").distinct().collect()) == sorted(
        r[0] for r in prepare.prepare_interactions(exp.log, exp.users).select("row_id").distinct().collect()
    )
