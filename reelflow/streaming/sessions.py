"""Each user's current viewing session, kept up to date as the log streams.

A micro-batch adds its views to the last sessions stored for its users and keeps what is
then the last session. A late view takes its place by timestamp. When it extends a session
back in time, it may join it to an earlier one; only then are the views of earlier batches
read again, for those users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelflow.operators import sessions
from reelflow.session import materialize
from reelflow.streaming.batch_log import BatchLog, LatestTable

VIEW_SCHEMA = "user_id bigint, row_id bigint, item_id bigint, timestamp bigint"
VIEW = ["user_id", "row_id", "item_id", "timestamp"]


class StreamingSessions:
    """Last sessions under ``state_dir``; a pause of more than ``gap_ms`` ends a session."""

    def __init__(self, state_dir: str, gap_ms: int = sessions.WINDOW_MS, snapshot_every: int = 20):
        root = state_dir.rstrip("/")
        self.views = BatchLog(f"{root}/views", VIEW_SCHEMA)
        self.current = LatestTable(f"{root}/sessions", VIEW_SCHEMA, ["user_id"], snapshot_every)
        self.gap_ms = gap_ms

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.views.write(batch, batch_id)
        new = self.views.read_batch(spark, batch_id).select(*VIEW)
        held = self.current.latest(spark).join(new.select("user_id").distinct(), "user_id", "left_semi").select(*VIEW)
        last = materialize(sessions.last_sessions(held.unionByName(new), self.gap_ms), "last-sessions")

        was = held.groupBy("user_id").agg(F.min("timestamp").alias("was"))
        starts = last.groupBy("user_id").agg(F.min("timestamp").alias("start"))
        extended = materialize(was.join(starts, "user_id").where("start < was").select("user_id"), "extended-sessions")
        if not extended.isEmpty():
            earlier = self.views.read(spark, before=batch_id + 1).select(*VIEW).join(extended, "user_id", "left_semi")
            last = last.join(extended, "user_id", "left_anti").unionByName(sessions.last_sessions(earlier, self.gap_ms))
        self.current.write(last.select(*VIEW), batch_id)

    def start(self, prepared: DataFrame, checkpoint_dir: str) -> StreamingQuery:
        """Process the prepared views that have arrived; views without a time are left out."""
        return (
            prepared.where("timestamp is not null").select(*VIEW)
            .writeStream.foreachBatch(self._process)
            .option("checkpointLocation", checkpoint_dir)
            .queryName("session_seeds")
            .trigger(availableNow=True)
            .start()
        )

    def seeds(self, spark: SparkSession) -> DataFrame:
        """All views of each user's last session; ``seed_no`` counts them in time order."""
        return sessions.session_seeds(self.current.latest(spark))
