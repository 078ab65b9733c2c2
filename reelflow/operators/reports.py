"""Descriptive reports over the prepared and split tables.

Each report is a grouped aggregation; distinct counts use Spark's two-level distinct
aggregation, so a heavy user or a viral video is reduced on the map side before it
reaches a single reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions import labels
from reelflow.operators.split import TemporalSplit


def utc_day(ts: str = "timestamp") -> F.Column:
    """UTC calendar date of an epoch-millisecond column, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.col(ts) / F.lit(86_400_000)).cast("int"))


def dataset_summary(split: TemporalSplit) -> DataFrame:
    """Prepared rows, positive ratio, and the sizes of both sides of the split."""
    return split.table.agg(F.avg("is_effective").alias("positive_ratio")).select(
        F.lit(split.rows).cast("long").alias("rows"),
        "positive_ratio",
        F.lit(split.cut).cast("long").alias("train_rows"),
        F.lit(split.rows - split.cut).cast("long").alias("test_rows"),
    )


def cold_start_report(split: TemporalSplit, popularity_scored: DataFrame) -> DataFrame:
    """How much of the test side is new to train, and how many test views score 0.

    Three small aggregations whose scalars form the one result row.
    """
    spark = split.table.sparkSession
    train_users = split.train.select("user_id").distinct().withColumn("_seen", F.lit(1))
    train_items = (
        split.train.where(F.col("item_id").isNotNull()).select("item_id").distinct().withColumn("_seen", F.lit(1))
    )
    test_users = split.test.select("user_id").distinct()
    test_items = split.test.where(F.col("item_id").isNotNull()).select("item_id").distinct()
    users = test_users.join(train_users, "user_id", "left").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("_seen").isNull(), 1)).alias("new")
    ).first()
    items = test_items.join(train_items, "item_id", "left").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("_seen").isNull(), 1)).alias("new")
    ).first()
    zero = popularity_scored.agg(F.count(F.when(F.col("score") == 0, 1)).alias("n")).first()
    return spark.createDataFrame(
        [(users["n"], users["new"], items["n"], items["new"], zero["n"])],
        "test_users bigint, new_users bigint, test_items bigint, new_items bigint, zero_score_rows bigint",
    )


def split_boundary_report(split: TemporalSplit) -> DataFrame:
    """The timestamp at the cut and how many rows on each side share it."""
    spark = split.table.sparkSession
    schema = "cut bigint, boundary_ts bigint, train_at_boundary bigint, test_at_boundary bigint"
    at_cut = split.table.where(F.col("pos") == F.lit(split.cut)).select("timestamp").first()
    if at_cut is None:
        return spark.createDataFrame([], schema)
    ts = at_cut["timestamp"]
    same = F.col("timestamp").isNull() if ts is None else (F.col("timestamp") == F.lit(ts))
    counts = split.table.where(same).agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("train"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test"),
    ).first()
    return spark.createDataFrame([(split.cut, ts, counts["train"], counts["test"])], schema)


def label_reason_breakdown(prepared: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Prepared rows per combination of completed, liked, followed and forwarded."""
    return (
        prepared.select(
            labels.completed(threshold).alias("completed"),
            labels.flag_set("like").alias("liked"),
            labels.flag_set("follow").alias("followed"),
            labels.flag_set("forward").alias("forwarded"),
        )
        .groupBy("completed", "liked", "followed", "forwarded")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )


def daily_engagement_summary(prepared: DataFrame) -> DataFrame:
    """Per UTC day: views, effective views, rate, reach in users and videos, mean completion."""
    return (
        prepared.withColumn("day", utc_day())
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.sum("is_effective").cast("long").alias("positives"),
            F.countDistinct("user_id").alias("users"),
            F.countDistinct("item_id").alias("items"),
            F.avg(labels.completion_rate()).alias("avg_completion"),
        )
        .select(
            "day",
            "views",
            "positives",
            (F.col("positives") / F.col("views")).alias("effective_rate"),
            "users",
            "items",
            "avg_completion",
        )
    )


def user_engagement_profile(prepared: DataFrame) -> DataFrame:
    """Per user: views, effective views, rate, distinct videos, time range and watch time."""
    return (
        prepared.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.sum("is_effective").cast("long").alias("positives"),
            F.countDistinct("item_id").alias("distinct_items"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            F.sum("playing_time").alias("watch_ms"),
        )
        .select(
            "user_id",
            "views",
            "positives",
            (F.col("positives") / F.col("views")).alias("effective_rate"),
            "distinct_items",
            "first_ts",
            "last_ts",
            "watch_ms",
        )
    )
