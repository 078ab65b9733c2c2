"""One experiment over one data folder: inputs, the prepared and split table, fitted models.

Each piece is built on first use and kept for the rest of the session, so jobs that
share the split or a fitted ranker do not redo that work.  The split table is backed
by stored files (see :func:`reelflow.operators.ordering.number_rows`).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.config import Params
from reelflow.operators import point_in_time, popularity, prepare, split
from reelflow.session import materialize
from reelflow.sources import readers

_REGISTRY: dict[tuple, "Experiment"] = {}


class Experiment:
    def __init__(self, spark: SparkSession, data_dir: str, params: Params = Params()):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.params = params

    # inputs -------------------------------------------------------------------------
    @cached_property
    def log(self) -> DataFrame:
        return readers.read_interactions(self.spark, readers.table_path(self.data_dir, "interactions"))

    @cached_property
    def raw_log(self) -> DataFrame:
        """The log with NaN kept as NaN, for data-quality counts."""
        return readers.read_interactions(
            self.spark, readers.table_path(self.data_dir, "interactions"), keep_nan=True
        )

    @cached_property
    def users(self) -> DataFrame:
        return readers.read_user_features(self.spark, readers.table_path(self.data_dir, "user_features"))

    @cached_property
    def requests(self) -> DataFrame:
        return readers.read_rec_requests(self.spark, readers.table_path(self.data_dir, "rec_requests"))

    @cached_property
    def request_users(self) -> DataFrame:
        """Distinct non-null users asking for recommendations."""
        return self.requests.where(F.col("user_id").isNotNull()).select("user_id").distinct()

    # preparation ----------------------------------------------------------------------
    @cached_property
    def prepared(self) -> DataFrame:
        return prepare.prepare_interactions(self.log, self.users, self.params.completion_threshold)

    @cached_property
    def split(self) -> split.TemporalSplit:
        return split.temporal_split(self.prepared, self.params.test_ratio)

    @property
    def train(self) -> DataFrame:
        return self.split.train

    @property
    def test(self) -> DataFrame:
        return self.split.test

    # baseline ------------------------------------------------------------------------
    @cached_property
    def popularity_counts(self) -> DataFrame:
        return popularity.popularity_counts(self.train)

    @cached_property
    def item_stats(self) -> DataFrame:
        return popularity.item_stats(self.train)

    @cached_property
    def pool(self) -> popularity.FallbackPool:
        return popularity.fallback_pool(self.train, self.params.pool_size)

    @cached_property
    def popularity_scored(self) -> DataFrame:
        return popularity.popularity_score(self.test, self.popularity_counts)

    # models ----------------------------------------------------------------------------
    @cached_property
    def recall(self):
        from reelflow.operators.recall import RecallModel

        return RecallModel.fit(self.train, self.pool, self.params)

    @cached_property
    def rough(self):
        from reelflow.operators.rankers import RoughRanker

        return RoughRanker.fit(self.train)

    @cached_property
    def encoder(self):
        from reelflow.operators.rankers import CategoryEncoder

        return CategoryEncoder.fit(self.train)

    @cached_property
    def fine(self):
        from reelflow.operators.rankers import FineRanker

        return FineRanker.fit(self.train, self.encoder, self.params)

    @cached_property
    def with_history(self) -> DataFrame:
        """The split table with each video's earlier train views, effective rate and duration."""
        return materialize(point_in_time.item_history(self.split.table), "item-history")

    @cached_property
    def fine_with_history(self):
        from reelflow.operators.rankers import FineRanker

        train = self.with_history.where("split = 'train'")
        return FineRanker.fit(train, self.encoder, self.params, ("pop_count", "eff_rate", "avg_duration"))


def experiment(spark: SparkSession, data_dir: str, params: Params = Params()) -> Experiment:
    """The session's experiment for ``data_dir``, built once and then reused."""
    key = (id(spark), data_dir.rstrip("/"), params)
    stamp = _input_stamp(spark, data_dir)
    known, found = _REGISTRY.get(key, (None, None))
    if found is None or found.spark is not spark or known != stamp:
        found = Experiment(spark, data_dir, params)
        _REGISTRY[key] = stamp, found
    return found


def _input_stamp(spark: SparkSession, data_dir: str) -> tuple:
    """Number, size and time of the input files; it changes when tables do."""
    stamp = []
    for name in ("interactions", "user_features", "rec_requests"):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(readers.table_path(data_dir, name))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            summary = fs.getContentSummary(path)
            stamp.append((name, summary.getFileCount(), summary.getLength(), fs.getFileStatus(path).getModificationTime()))
    return tuple(stamp)


def forget_experiments() -> None:
    """Drop every cached experiment, so the next job builds its inputs and models afresh."""
    _REGISTRY.clear()
