"""Session helpers: where intermediate tables live, and a session for command-line runs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_RUN_ID = uuid.uuid4().hex[:12]

# streaming state on the executors' local disks, with only changes sent to the checkpoint
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts, from ``spark.checkpoint.dir``.

    Intermediate tables must survive executor loss, so they go to the folder the
    cluster names for checkpoints, never to a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one intermediate table."""
    return f"{shared_root(spark)}/reelflow-{_RUN_ID}/{name}-{uuid.uuid4().hex[:10]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared root and read it back.

    This cuts the lineage: later stages read stored rows, so a lost executor never
    forces a recomputation that could differ (range sampling, file order).
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started inside keep their state on disk, so it may outgrow executor memory.

    Settings the session already has are left alone, and so is the state of a query that
    restarts from its checkpoint.
    """
    unset = [name for name in STATE_ON_DISK if spark.conf.get(name, None) is None]
    for name in unset:
        spark.conf.set(name, STATE_ON_DISK[name])
    try:
        yield
    finally:
        for name in unset:
            spark.conf.unset(name)


def build_session(master: str | None = None, app: str = "reelflow") -> SparkSession:
    """A session with adaptive execution, skew-join splitting and RocksDB streaming state.

    Streaming jobs keep one state row per video, per (user, video) pair or per user;
    RocksDB keeps that state on local disk with changelog checkpoints instead of in
    executor memory.
    """
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    for name, value in STATE_ON_DISK.items():
        builder = builder.config(name, value)
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
