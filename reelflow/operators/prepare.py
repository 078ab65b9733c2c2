"""Cleaning, labelling and the profile join.

Everything here is a narrow projection or filter except the profile join, which is
an equi-join on ``user_id``: the planner broadcasts the profile table when its
measured size allows and otherwise sort-merges, with adaptive execution splitting a
viewer that holds a large share of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions import labels
from reelflow.operators.ordering import kth_smallest
from reelflow.sources.schemas import INTERACTIONS


def filter_valid_duration(log: DataFrame) -> DataFrame:
    """Views whose video duration is a positive number; null, NaN, zero and negative drop."""
    return log.where(labels.valid_duration())


def completion_rate(log: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per valid view: the unclipped completion rate and whether it reaches ``threshold``."""
    return filter_valid_duration(log).select(
        "row_id",
        labels.completion_rate().alias("completion_rate"),
        labels.completed(threshold).alias("completed"),
    )


def engagement_flag(log: DataFrame) -> DataFrame:
    """Per view, none dropped: whether the viewer liked, followed or forwarded."""
    return log.select("row_id", labels.engaged().alias("engaged"))


def label_views(log: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Valid views with ``is_effective``; NaN play times become null."""
    return (
        filter_valid_duration(log)
        .withColumn("playing_time", F.nanvl(F.col("playing_time"), F.lit(None).cast("double")))
        .withColumn("is_effective", labels.effective_label(threshold))
    )


def effective_view_label(log: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per valid view: 1 when completed or engaged, else 0."""
    return label_views(log, threshold).select("row_id", "is_effective")


def attach_user_features(views: DataFrame, users: DataFrame) -> DataFrame:
    """Inner-join views to every profile row of their viewer.

    Null ids never match, unknown viewers vanish and a viewer listed twice doubles
    their views.  A column name other than ``user_id`` present on both sides is an
    error rather than a silent suffix.
    """
    clash = (set(views.columns) & set(users.columns)) - {"user_id"}
    if clash:
        raise ValueError(f"columns on both sides of the profile join: {', '.join(sorted(clash))}")
    profile = [c for c in users.columns if c != "user_id"]
    joined = views.join(users, "user_id", "inner")
    ordered = [c for c in views.columns] + profile
    return joined.select(*ordered)


def prepare_interactions(log: DataFrame, users: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The prepared table: valid, labelled views with their viewer's profile columns."""
    labelled = label_views(log, threshold)
    prepared = attach_user_features(labelled, users)
    cols = [c for c in prepared.columns if c != "is_effective"] + ["is_effective"]
    return prepared.select(*cols)


def quarantine_dropped_views(log: DataFrame, users: DataFrame) -> DataFrame:
    """Every view preparation drops, with the first reason that applies.

    Reasons, in order: ``bad_duration``, ``null_user``, ``unknown_user``.  The
    unknown-user test is an anti-join against the distinct profile ids.
    """
    bad = log.where(~labels.valid_duration()).select("row_id", F.lit("bad_duration").alias("reason"))
    valid = filter_valid_duration(log).select("row_id", "user_id")
    null_user = valid.where(F.col("user_id").isNull()).select(
        "row_id", F.lit("null_user").alias("reason")
    )
    known = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    unknown = (
        valid.where(F.col("user_id").isNotNull())
        .join(known, "user_id", "left_anti")
        .select("row_id", F.lit("unknown_user").alias("reason"))
    )
    return bad.unionByName(null_user).unionByName(unknown)


def head_interactions(log: DataFrame, n: int = 500_000) -> DataFrame:
    """The ``n`` raw rows with the smallest ``row_id`` (file order), before any cleaning."""
    cutoff = kth_smallest(log, "row_id", n)
    if cutoff is None:
        return log.limit(0)
    return log.where(F.col("row_id") <= F.lit(cutoff))


INTERACTION_COLUMNS = [f.name for f in INTERACTIONS.fields]
