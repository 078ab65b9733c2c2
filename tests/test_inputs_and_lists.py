"""CSV exports, long lists, exact ids in streams, and plans that hold at any size."""

import pandas as pd
import pytest

from reelflow import sources
from reelflow.operators import popularity, rankers
from reelflow.operators.ordering import prefix_before
from reelflow.plans import jobs
from reelflow.plans.experiment import experiment, forget_experiments

BIG = 9_007_199_254_740_993  # a double can't hold it


def test_csv_as_pandas_writes_it(spark, small_dir, tmp_path):
    table = pd.read_parquet(f"{small_dir}/interactions.parquet")
    path = str(tmp_path / "log.csv")
    table.astype({"like": "float64"}).to_csv(path, index=False)
    whole = [c for c in table.columns if c in ("row_id", "like", "follow", "forward")]
    got = sources.read_interactions(spark, path).toPandas().set_index("row_id")
    want = table.set_index("row_id")
    for column in whole[1:]:
        assert got[column].isna().sum() == want[column].isna().sum()
        assert (got[column].dropna().sort_index() == want[column].dropna().sort_index()).all()


def test_csv_numbers_are_exact_and_checked(spark, tmp_path):
    header = "row_id,user_id,item_id,timestamp,playing_time,duration_ms,like,follow,forward\n"
    path = tmp_path / "log.csv"
    path.write_text(header + f"0,{BIG},6504.0,1.7724e12,5.5,1000,1.0,0,\n")
    row = sources.read_interactions(spark, str(path)).first()
    assert (row["user_id"], row["item_id"], row["timestamp"]) == (BIG, 6504, 1_772_400_000_000)
    assert (row["like"], row["follow"], row["forward"]) == (1, 0, None)
    path = tmp_path / "bad.csv"
    path.write_text(header + "0,somebody,1,1,1,1,0,0,0\n")
    with pytest.raises(Exception, match="column user_id"):
        sources.read_interactions(spark, str(path)).collect()


def test_lists_may_be_long(spark):
    counts = spark.range(12_000).selectExpr("id AS item_id", "id AS score")
    users = spark.createDataFrame([(7,)], "user_id bigint")
    got = popularity.popularity_recommend(users, counts, 11_000)
    assert got.count() == 11_000
    assert tuple(got.orderBy("rank").first()) == (7, 1, 11_999, 11_999)
    train = counts.selectExpr("item_id", "1 AS is_effective")
    assert len(popularity.fallback_pool(train, 10_500).ids) == 10_500


def test_running_values_use_as_many_ranges_as_asked(spark):
    rows = spark.range(60_000).selectExpr("id", "id % 1000 AS v")
    got = prefix_before(rows, "id", "v", "max", "seen", buckets=1500)
    assert got.where("id = 1500").first()["seen"] == 999
    assert prefix_before(rows, "id", "v", "sum", "s", buckets=40).where("id = 1001").first()["s"] == 499_500


def test_categories_are_coded_without_shuffling_rows(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        users = spark.read.parquet(f"{small_dir}/user_features.parquet")
        plan = rankers.CategoryEncoder.fit(users).codes(users)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_jobs_write_their_tables(spark, small_dir, tmp_path):
    out = str(tmp_path / "tables")
    rows = jobs.prepare_and_split(spark, small_dir, out).count()
    assert rows == sum(spark.read.parquet(f"{out}/{side}").count() for side in ("train", "test"))
    assert jobs.item_stats(spark, small_dir, out).count() == spark.read.parquet(f"{out}/item_stats").count()


def test_recent_seeds_need_no_item_graph(spark, small_dir):
    forget_experiments()
    assert jobs.recent_seeds(spark, small_dir).agg({"seed_no": "max"}).first()[0] == 5
    assert "recall" not in vars(experiment(spark, small_dir))
