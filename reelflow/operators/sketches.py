"""Approximate per-video summaries with mergeable sketches.

Every sketch here is a partial aggregate: each map task folds its rows into one
small sketch per video and only sketches cross the shuffle, so the viral video
costs one sketch per task rather than its rows.

* Distinct viewers: a theta sketch with 2^12 nominal entries per video.  It stays
  exact while a video has fewer distinct viewers than that, and beyond it the
  relative standard error is about 1.6%.
* Completion quantiles: Spark's ``percentile_approx`` (a Greenwald-Khanna summary)
  at accuracy 10,000, so the rank error is at most n / 10,000 and every returned
  value is one of the video's own rates.
* Heavy videos: effective views per video by partial aggregation, which is already
  as small as any sketch (one counter per video per task) and gives exact counts,
  then the share threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions import labels

THETA_LG_ENTRIES = 12
QUANTILE_ACCURACY = 10_000


def distinct_viewers(prepared: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Per video: exact views and a theta-sketch estimate of distinct viewers."""
    per_item = (
        prepared.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.theta_sketch_agg("user_id", lg_entries).alias("_sketch"),
        )
    )
    return per_item.select(
        "item_id", "views", F.theta_sketch_estimate("_sketch").cast("long").alias("viewers_est")
    )


def completion_quantiles(prepared: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per video: rows with a completion rate, and approximate 50th and 90th percentiles."""
    rated = prepared.where(F.col("item_id").isNotNull()).select(
        "item_id", labels.completion_rate().alias("r")
    ).where(F.col("r").isNotNull())
    per_item = rated.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("r", [0.5, 0.9], accuracy).alias("_q"),
    )
    return per_item.select("item_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def heavy_items(prepared: DataFrame, share: float = 0.005) -> DataFrame:
    """Videos holding more than ``share`` of all effective views, with their counts."""
    positives = prepared.where((F.col("is_effective") == 1) & F.col("item_id").isNotNull())
    counts = positives.groupBy("item_id").agg(F.count(F.lit(1)).alias("est_positives"))
    total = counts.agg(F.coalesce(F.sum("est_positives"), F.lit(0))).first()[0]
    return counts.where(F.col("est_positives") > F.lit(share * total)).select(
        "item_id", F.col("est_positives").cast("long")
    )
