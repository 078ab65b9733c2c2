"""Views close in time: users' latest sessions, and an item graph of videos watched together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.operators.ordering import number_rows

#: Three hours.
WINDOW_MS = 10_800_000


def last_sessions(views: DataFrame, gap_ms: int = WINDOW_MS) -> DataFrame:
    """The views of each user's last session, in no order.

    A session ends where a user's next view comes more than ``gap_ms`` later. Views without
    user or time are left out; repeated rows stay.

    Two views in one stretch of ``gap_ms`` always share a session, so sessions are found on
    one row per user and stretch, however many views a user has.
    """
    known = views.where("timestamp is not null")
    stretch = F.floor(F.col("timestamp") / F.lit(float(max(gap_ms, 1))))
    spans = known.groupBy("user_id", stretch.alias("stretch")).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    pause = F.col("first") - F.lag("last").over(Window.partitionBy("user_id").orderBy("stretch"))
    opening = spans.withColumn("pause", pause).where(F.col("pause").isNull() | (F.col("pause") > gap_ms))
    starts = opening.groupBy("user_id").agg(F.max("first").alias("session_start"))
    return known.join(starts, "user_id").where("timestamp >= session_start").select(*views.columns)


def session_seeds(session_views: DataFrame) -> DataFrame:
    """Session views with ``seed_no``, which counts each user's views in time order from 1."""
    rows = session_views.select("user_id", "row_id", "item_id", "timestamp")
    numbered = number_rows(rows, [F.col("timestamp").asc(), F.col("row_id").asc()], within=["user_id"], name="seed_no")
    return numbered.select("user_id", F.col("seed_no").cast("int"), "row_id", "item_id", "timestamp")


def windowed_cooccurrence(views: DataFrame, window_ms: int = WINDOW_MS, pair_chunk: int = 512) -> DataFrame:
    """(item_id, neighbor_id, weight): pairs of a user's views at most ``window_ms`` apart.

    ``views`` holds user_id, item_id and timestamp. Every two rows count, whatever lies
    between them; two views of one video count twice for its edge to itself. Rows without
    video or time are left out.

    Time is cut into stretches of one window, so views meet only those of their own and the
    neighbouring stretches, and the work grows with the window instead of whole histories.
    Equal rows are counted beforehand, and a user's busy stretch is dealt to several tasks.
    """
    known = views.where("user_id is not null and item_id is not null and timestamp is not null")
    counted = known.groupBy("user_id", "item_id", F.col("timestamp").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    counted = counted.withColumn("stretch", F.expr(f"floor(at / {max(window_ms, 1)}D)"))
    # views that a stretch meets: its own and those beside it
    near = F.explode(F.sequence(F.col("stretch") - 1, F.col("stretch") + 1))
    met = counted.select("user_id", F.col("item_id").alias("neighbor_id"), F.col("at").alias("then"), F.col("n").alias("m"), near.alias("stretch"))
    sizes = met.groupBy("user_id", "stretch").agg(F.ceil(F.count(F.lit(1)) / F.lit(pair_chunk)).cast("int").alias("slots"))
    left = counted.join(sizes, ["user_id", "stretch"]).withColumn("slot", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)))
    right = met.join(sizes, ["user_id", "stretch"]).withColumn("slot", F.pmod(F.xxhash64("neighbor_id", "then"), F.col("slots")).cast("int"))
    pairs = left.drop("slots").join(right.drop("slots"), ["user_id", "stretch", "slot"]).where(F.abs(F.col("at") - F.col("then")) <= window_ms)
    itself = (F.col("item_id") == F.col("neighbor_id")) & (F.col("at") == F.col("then"))
    weight = F.sum(F.col("n") * F.col("m") - F.when(itself, F.col("n")).otherwise(0))
    return pairs.groupBy("item_id", "neighbor_id").agg(weight.cast("long").alias("weight")).where("weight > 0")
