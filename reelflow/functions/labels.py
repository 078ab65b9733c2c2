"""Column expressions for the effective-view label.

All are built-in expressions, so they compile into whole-stage code generation and
never leave the JVM.  Missing inputs count as false, so the label is never null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ENGAGEMENT_FLAGS = ("like", "follow", "forward")


def valid_duration() -> Column:
    """True when ``duration_ms`` is a positive number; null and NaN are not."""
    d = F.col("duration_ms")
    return F.coalesce(d.isNotNull() & ~F.isnan(d) & (d > 0), F.lit(False))


def completion_rate() -> Column:
    """``playing_time / duration_ms``, not clipped; null when either side is missing."""
    played = F.nanvl(F.col("playing_time"), F.lit(None).cast("double"))
    return F.try_divide(played, F.col("duration_ms"))


def completed(threshold: float = 0.8) -> Column:
    """Completion rate at or above ``threshold``; a missing rate is not completed."""
    return F.coalesce(completion_rate() >= F.lit(threshold), F.lit(False))


def flag_set(name: str) -> Column:
    """A flag counts only when it equals exactly 1; null, 0 and 2 do not."""
    return F.coalesce(F.col(name) == F.lit(1), F.lit(False))


def engaged() -> Column:
    """Liked, followed or forwarded during the view."""
    return flag_set("like") | flag_set("follow") | flag_set("forward")


def effective_label(threshold: float = 0.8) -> Column:
    """1 when the view completed or the viewer engaged, else 0; never null."""
    return F.when(completed(threshold) | engaged(), F.lit(1)).otherwise(F.lit(0))
