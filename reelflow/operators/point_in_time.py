"""What was known at a moment: totals of earlier rows, seeds as of a request, item history.

Totals are taken along one sorted table whose partitions are cut anywhere, also within one
user or video. Each partition adds up its own rows, and a small table of one row per
partition and group carries what came before, so a user or video with a large share of the
rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.operators.ordering import partitions_for
from reelflow.session import materialize


def totals_before(rows: DataFrame, order: Sequence[Column], within: str, values: Sequence[str]) -> DataFrame:
    """``rows`` with ``before_<value>`` for each value: its sum over the group's earlier rows.

    ``order`` must tell all rows of a ``within`` group apart; nulls form no group.
    """
    keys = [F.col(within), *order]
    placed = rows.where(F.col(within).isNotNull()).repartitionByRange(partitions_for(rows), *keys)
    placed = materialize(placed.withColumn("_part", F.spark_partition_id()), "timeline")
    earlier = Window.unboundedPreceding, -1
    inside = Window.partitionBy("_part", within).orderBy(*order).rowsBetween(*earlier)
    sums = placed.groupBy("_part", within).agg(*[F.sum(v).alias(v) for v in values])
    parts = Window.partitionBy(within).orderBy("_part").rowsBetween(*earlier)
    carried = sums.select("_part", within, *[F.sum(v).over(parts).alias(f"_{v}") for v in values])
    own = placed.select("*", *[F.sum(v).over(inside).alias(f"before_{v}") for v in values])
    zero = F.lit(0)
    total = {f"before_{v}": F.coalesce(f"before_{v}", zero) + F.coalesce(f"_{v}", zero) for v in values}
    return own.join(carried, ["_part", within]).withColumns(total).select(*rows.columns, *total)


def item_history(table: DataFrame) -> DataFrame:
    """Per row of the split table: its video's train views at strictly earlier timestamps.

    Adds ``pop_count`` (views), ``eff_rate`` and ``avg_duration``; a missing timestamp counts
    as latest. Views at the same timestamp are left out, so that no view sees its own label
    or that of its copies. Without earlier views, or without a video, the count is 0 and the
    other two are null.
    """
    train = F.col("split") == "train"
    moments = table.where("item_id is not null").groupBy("item_id", "timestamp").agg(
        F.count_if(train).alias("views"),
        F.coalesce(F.sum(F.when(train, F.col("is_effective"))), F.lit(0)).alias("effective"),
        F.coalesce(F.sum(F.when(train, F.col("duration_ms"))), F.lit(0.0)).alias("duration"),
    )
    totals = totals_before(moments, [F.col("timestamp").asc_nulls_last()], "item_id", ["views", "effective", "duration"])
    views = F.col("before_views")
    known = totals.select(
        F.col("item_id").alias("_item"), F.col("timestamp").alias("_time"), views.cast("long").alias("pop_count"),
        F.when(views > 0, F.col("before_effective") / views).alias("eff_rate"),
        F.when(views > 0, F.col("before_duration") / views).alias("avg_duration"),
    )
    same = (F.col("item_id") == F.col("_item")) & F.col("timestamp").eqNullSafe(F.col("_time"))
    return table.join(known, same, "left").drop("_item", "_time").fillna(0, ["pop_count"])


def as_of_requests(views: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request: ``seen``, the user's views up to its moment, and ``later_items``.

    ``views`` holds user_id, item_id, timestamp (milliseconds), pos and is_effective;
    ``requests`` holds request_id, user_id and ``moment``, the last whole millisecond not
    after the request. ``later_items`` counts the videos that the user watches effectively
    after it. Views and requests of a user are merged into one timeline, so no request is
    paired with the views before it.
    """
    steps = ["user_id", "at", "kind", "id", "seen", "last"]
    seen = views.select("user_id", F.col("timestamp").alias("at"), F.lit(0).alias("kind"), F.col("pos").alias("id"), F.lit(1).alias("seen"), F.lit(0).alias("last"))
    last = last_effective_views(views)
    ends = last.select("user_id", F.col("last_at").alias("at"), F.lit(1).alias("kind"), F.col("item_id").alias("id"), F.lit(0).alias("seen"), F.lit(1).alias("last"))
    asked = requests.select("user_id", F.col("moment").alias("at"), F.lit(2).alias("kind"), F.col("request_id").alias("id"), F.lit(0).alias("seen"), F.lit(0).alias("last"))
    timeline = seen.unionByName(ends).unionByName(asked).select(*steps)
    totals = totals_before(timeline, [F.col(c) for c in ("at", "kind", "id")], "user_id", ["seen", "last"])
    items = last.groupBy("user_id").agg(F.count(F.lit(1)).alias("_items"))
    found = totals.where("kind = 2").join(items, "user_id", "left")
    later = F.coalesce("_items", F.lit(0)) - F.col("before_last")
    return found.select(F.col("id").alias("request_id"), "user_id", F.col("before_seen").alias("seen"), later.alias("later_items"))


def last_effective_views(views: DataFrame) -> DataFrame:
    """Per user and video: ``last_at``, the time of the last effective view."""
    effective = views.where("is_effective = 1 and item_id is not null and timestamp is not null")
    return effective.groupBy("user_id", "item_id").agg(F.max("timestamp").alias("last_at"))
