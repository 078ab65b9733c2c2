"""Totals of earlier rows, against SQL that pairs each row with all rows before it. Log rows are made up."""

import pytest
from oracle import assert_same_rows, duckdb_result
from pyspark.sql import functions as F

from reelflow.operators import point_in_time
from reelflow.plans import reference_sql
from reelflow.plans.experiment import experiment


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_item_history(spark, request, folder):
    folder = request.getfixturevalue(folder)
    history = experiment(spark, folder).with_history.select("pos", "pop_count", "eff_rate", "avg_duration")
    assert_same_rows(history.toPandas(), duckdb_result(folder, reference_sql.ITEM_HISTORY))


def test_test_labels_change_no_history(spark, small_dir):
    table = experiment(spark, small_dir).split.table
    turned = table.withColumn("is_effective", F.when(F.col("split") == "test", 1 - F.col("is_effective")).otherwise(F.col("is_effective")))
    columns = ["pos", "pop_count", "eff_rate", "avg_duration"]
    before, after = (point_in_time.item_history(t).select(*columns).toPandas() for t in (table, turned))
    assert_same_rows(after, before)


def test_one_hot_group_is_cut_into_parts(spark):
    rows = [("hot" if i % 3 else f"g{i % 7}", i * 37 % 1000, i) for i in range(1000)] + [(None, 1, 1)]
    table = spark.createDataFrame(rows, "name string, at long, amount long")
    spark.conf.set("spark.reelflow.rowsPerPartition", "40")
    try:
        got = point_in_time.totals_before(table, [F.col("at")], "name", ["amount"]).collect()
    finally:
        spark.conf.unset("spark.reelflow.rowsPerPartition")
    want = [(n, at, x, sum(y for m, t, y in rows if m == n and t < at)) for n, at, x in rows if n]
    assert sorted(map(tuple, got)) == sorted(want)


def test_requests_see_views_up_to_their_moment(spark):
    views = [(1, 5, 10, 1, 1), (1, 6, 20, 2, 1), (1, 6, 20, 3, 0), (1, 5, 30, 4, 1), (1, None, 40, 5, 1), (2, 5, 15, 6, 0)]
    asked = [(100, 1, 9), (101, 1, 20), (102, 1, 30), (103, 2, 99), (104, 3, 5)]
    got = point_in_time.as_of_requests(
        spark.createDataFrame(views, "user_id long, item_id long, timestamp long, pos long, is_effective int"),
        spark.createDataFrame(asked, "request_id long, user_id long, moment long"),
    )
    assert sorted(map(tuple, got.collect())) == [(100, 1, 0, 2), (101, 1, 3, 1), (102, 1, 4, 0), (103, 2, 1, 0), (104, 3, 0, 0)]
