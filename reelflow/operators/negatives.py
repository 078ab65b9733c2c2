"""Training pairs for the rankers: effective views and videos that the user never saw.

Picking a random train view picks its video with odds in proportion to the video's views.
All train views are therefore thought of as numbered video by video; a draw for a user is a random number
among the views of the videos they have not seen. It becomes a place in the whole numbering
by skipping the user's seen videos before it. So every draw hits an unseen video at once,
and nobody's unseen videos are ever listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.operators.ordering import prefix_before
from reelflow.operators.recall import positive_rows
from reelflow.session import materialize

# places of the numbering that are searched together
BLOCK = 64


def _block(place: Column) -> Column:
    return F.floor(place / F.lit(BLOCK))


def with_sampled_negatives(train: DataFrame, ratio: int = 4, seed: int = 42) -> DataFrame:
    """(user_id, item_id, is_effective): effective views (1), each with ``ratio`` drawn videos (0).

    Draws are independent, with replacement, from the videos without any train view of the
    user, in proportion to the videos' train views. A user who has seen every video gets
    none. Views without a video are left out. The same rows and seed give the same draws.
    """
    positives = positive_rows(train)
    known = train.where("item_id is not null").select("user_id", "item_id")
    videos = prefix_before(known.groupBy("item_id").agg(F.count(F.lit(1)).alias("views")), "item_id", "views", "sum", "before")
    videos = materialize(videos.select("item_id", "views", (F.coalesce("before", F.lit(0)) + 1).alias("first")), "videos")
    total = videos.agg(F.coalesce(F.sum("views"), F.lit(0))).first()[0]
    seen = materialize(known.distinct().join(videos, "item_id"), "seen-videos")
    unseen = seen.groupBy("user_id").agg((F.lit(total) - F.sum("views")).alias("unseen")).where("unseen > 0")

    draw = F.explode(F.array(*[F.lit(i) for i in range(ratio)]).cast("array<int>"))
    draws = positives.join(unseen, "user_id").select("user_id", "pos", "unseen", draw.alias("draw"))
    draws = draws.select("user_id", F.pmod(F.xxhash64(F.lit(seed), "pos", "draw"), "unseen").alias("at"), F.lit(1).alias("drawn"), F.lit(0).cast("long").alias("views"))

    # one row per user and seen video: how many unseen views lie before it
    before = Window.partitionBy("user_id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    skips = seen.withColumn("skipped", F.coalesce(F.sum("views").over(before), F.lit(0)))
    skips = skips.select("user_id", (F.col("first") - 1 - F.col("skipped")).alias("at"), F.lit(0).alias("drawn"), "views")
    # draws tied with each other add nothing, so their order is free
    skipped = prefix_before(skips.unionByName(draws), ["user_id", "at", "drawn"], "views", "sum", "skipped", by=["user_id"]).where("drawn = 1")
    places = skipped.select("user_id", (F.col("at") + F.coalesce("skipped", F.lit(0)) + 1).alias("place"))
    # a place finds its video among the few that share its block of the numbering
    last = F.col("first") + F.col("views") - 1
    blocks = F.explode(F.sequence(_block(F.col("first")), _block(last)))
    holders = videos.select("item_id", "first", last.alias("last"), blocks.alias("block"))
    negatives = places.withColumn("block", _block(F.col("place"))).join(holders, "block").where("place between first and last")
    return positives.select("user_id", "item_id", F.lit(1).alias("is_effective")).unionByName(
        negatives.select("user_id", "item_id", F.lit(0).alias("is_effective"))
    )
