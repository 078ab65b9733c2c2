"""Small helpers around stored tables that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.session import materialize

#: Most ids that are sent whole to every executor; longer lists are shuffled.
BROADCAST_IDS = 1_000_000

_ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def arrow_rows(spark: SparkSession, n: int) -> Iterator[None]:
    """Hand Python at most ``n`` rows at a time while the block writes its tables."""
    before = spark.conf.get(_ARROW_ROWS)
    spark.conf.set(_ARROW_ROWS, str(n))
    try:
        yield
    finally:
        spark.conf.set(_ARROW_ROWS, before)


def store(df: DataFrame, name: str, rows_at_once: int = 2000) -> DataFrame:
    """``df`` written to the shared folder and read back; Python steps in it get small batches."""
    with arrow_rows(df.sparkSession, rows_at_once):
        return materialize(df, name)


def small_enough(ids: DataFrame) -> DataFrame:
    """``ids`` marked for broadcast if their number is within ``BROADCAST_IDS``, else as they are."""
    return F.broadcast(ids) if ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS else ids


def shuffle_partitions(df: DataFrame) -> int:
    """Partitions for an explicit shuffle: the session's setting, or the input's own if more."""
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), df.rdd.getNumPartitions())
