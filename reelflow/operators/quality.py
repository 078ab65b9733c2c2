"""Data-quality checks on the raw inputs.

All checks are single-pass aggregations.  Re-sent copies are found by grouping on
every column except ``row_id`` (Spark groups null with null and NaN with NaN), never
by comparing rows pairwise.  Lateness needs a running maximum in file order, which
:func:`reelflow.operators.ordering.prefix_before` computes bucket by bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.operators.ordering import prefix_before

LOG_VALUE_COLUMNS = [
    "user_id",
    "item_id",
    "timestamp",
    "playing_time",
    "duration_ms",
    "like",
    "follow",
    "forward",
]


def _count(cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")


def validate_interactions(raw_log: DataFrame) -> DataFrame:
    """One row per check with the number of failing rows; NaN must still be NaN here."""
    pt, dur = F.col("playing_time"), F.col("duration_ms")
    flags = [F.col(c) for c in ("like", "follow", "forward")]
    checks = [(f"null_{c}", F.col(c).isNull()) for c in LOG_VALUE_COLUMNS]
    checks += [
        ("nan_playing_time", F.isnan(pt)),
        ("nan_duration_ms", F.isnan(dur)),
        ("nonpositive_duration_ms", dur.isNotNull() & ~F.isnan(dur) & (dur <= 0)),
        ("negative_playing_time", pt.isNotNull() & ~F.isnan(pt) & (pt < 0)),
        (
            "flag_out_of_range",
            (flags[0].isNotNull() & ~flags[0].isin(0, 1))
            | (flags[1].isNotNull() & ~flags[1].isin(0, 1))
            | (flags[2].isNotNull() & ~flags[2].isin(0, 1)),
        ),
    ]
    counts = raw_log.agg(*[_count(cond).alias(name) for name, cond in checks])
    stacked = ", ".join(f"'{name}', `{name}`" for name, _ in checks)
    per_check = counts.selectExpr(f"stack({len(checks)}, {stacked}) AS (check, rows)")
    resent = (
        raw_log.groupBy(*[c for c in raw_log.columns if c != "row_id"])
        .agg(F.count(F.lit(1)).alias("copies"))
        .agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("rows"))
        .select(F.lit("resent_copy").alias("check"), "rows")
    )
    return per_check.select("check", F.col("rows").cast("long")).unionByName(resent)


def duplicate_view_report(raw_log: DataFrame) -> DataFrame:
    """Groups of log rows identical in every column but ``row_id``, with their size."""
    groups = raw_log.groupBy(*[c for c in raw_log.columns if c != "row_id"]).agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("copies")
    )
    return groups.where(F.col("copies") >= 2).select(
        "first_row_id", "copies", "user_id", "item_id", "timestamp"
    )


def late_view_report(log: DataFrame, late_ms: int = 3_600_000) -> DataFrame:
    """Rows whose timestamp trails the largest earlier timestamp (file order) by over ``late_ms``."""
    seen = prefix_before(log.select("row_id", "timestamp"), "row_id", "timestamp", "max", "seen_max")
    lateness = (F.col("seen_max") - F.col("timestamp")).alias("lateness_ms")
    return (
        seen.where(F.col("timestamp").isNotNull() & F.col("seen_max").isNotNull())
        .select("row_id", "timestamp", lateness)
        .where(F.col("lateness_ms") > F.lit(late_ms))
    )


def validate_user_features(users: DataFrame) -> DataFrame:
    """Users listed more than once, with how many distinct profiles their rows hold."""
    distinct_rows = users.groupBy(*users.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_user = distinct_rows.groupBy("user_id").agg(
        F.sum("_copies").cast("long").alias("profile_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_profiles"),
    )
    return per_user.where(F.col("profile_rows") >= 2).select(
        "user_id",
        "profile_rows",
        "distinct_profiles",
        (F.col("distinct_profiles") > 1).alias("conflicting"),
    )
