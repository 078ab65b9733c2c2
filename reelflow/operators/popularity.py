"""Item statistics, the popularity baseline and the fallback pool.

Three kinds of popularity, all fitted on train rows only:

* ``item_stats`` counts views of either label per video;
* the popularity baseline counts effective views and omits videos with none;
* the fallback pool sums the label, so videos without positives can still fill it.

Counting is a partial-then-final hash aggregation, so the viral video that holds a
tenth of all views is reduced on the map side before any shuffle.  Global top-k
lists use Spark's bounded take-ordered plan; the full ranking uses exact numbering.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.operators.ordering import number_rows


def positive_interactions(split_table: DataFrame) -> DataFrame:
    """Effective train views, identified by their position."""
    return split_table.where((F.col("split") == "train") & (F.col("is_effective") == 1)).select(
        "pos", "row_id", "user_id", "item_id", "timestamp"
    )


def item_stats(train: DataFrame) -> DataFrame:
    """Per video: train views of either label, effective rate and mean duration."""
    return (
        train.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("pop_count"),
            F.avg("is_effective").alias("eff_rate"),
            F.avg("duration_ms").alias("avg_duration"),
        )
    )


def popularity_counts(train: DataFrame) -> DataFrame:
    """Effective train views per video (repeats count); videos without any are absent."""
    return (
        train.where((F.col("is_effective") == 1) & F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("score"))
    )


def popularity_rank(counts: DataFrame) -> DataFrame:
    """The baseline ranked by score descending, ties by video id; rank 1 is the top video."""
    ranked = number_rows(counts, [F.col("score").desc(), F.col("item_id").asc()], name="rank")
    return ranked.select("item_id", "score", F.col("rank").cast("int").alias("rank"))


def popularity_top(counts: DataFrame, k: int) -> list[tuple[int, int]]:
    """The ``k`` most popular videos as ``(item_id, score)``, best first (bounded by ``k``)."""
    rows = counts.orderBy(F.col("score").desc(), F.col("item_id").asc()).limit(k).collect()
    return [(r["item_id"], r["score"]) for r in rows]


def popularity_score(test: DataFrame, counts: DataFrame) -> DataFrame:
    """Each test view scored by its video's train popularity; cold videos score 0."""
    scored = test.join(counts.withColumnRenamed("score", "_pop"), "item_id", "left")
    return scored.withColumn("score", F.coalesce(F.col("_pop").cast("double"), F.lit(0.0))).drop(
        "_pop"
    )


def ranked_list_column(entries: list[tuple], fields: list[tuple[str, T.DataType]]) -> Column:
    """A constant array of structs holding a ranked list, such as a top-k list or the pool.

    The list is one text constant that Spark parses once while planning, so the plan
    stays small however long a list the caller asks for.
    """
    schema = T.ArrayType(T.StructType([T.StructField(n, t) for n, t in fields]))
    if not entries:
        return F.lit(None).cast(schema)
    names = [name for name, _ in fields]
    return F.from_json(F.lit(json.dumps([dict(zip(names, entry)) for entry in entries])), schema)


def popularity_recommend(users: DataFrame, counts: DataFrame, k: int = 10) -> DataFrame:
    """The same top-``k`` list for every distinct non-null user.

    The list is at most ``k`` rows, so it travels inside the plan as a literal and
    each user row expands it locally; no join is needed.
    """
    top = popularity_top(counts, k)
    entries = [(i + 1, item, score) for i, (item, score) in enumerate(top)]
    lst = ranked_list_column(
        entries, [("rank", T.IntegerType()), ("item_id", T.LongType()), ("score", T.LongType())]
    )
    distinct_users = users.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return distinct_users.select("user_id", F.explode(lst).alias("e")).select(
        "user_id", "e.rank", "e.item_id", "e.score"
    )


@dataclass
class FallbackPool:
    """Videos that fill recall lists, best first, as ``(item_id, positives)``."""

    items: list[tuple[int, int]]

    def frame(self, spark: SparkSession) -> DataFrame:
        rows = [(item, pos, rank + 1) for rank, (item, pos) in enumerate(self.items)]
        return spark.createDataFrame(rows, "item_id bigint, positives bigint, pool_rank int")

    @property
    def ids(self) -> list[int]:
        return [item for item, _ in self.items]


def fallback_pool(train: DataFrame, size: int = 100) -> FallbackPool:
    """The ``size`` videos with most effective train views (sum of the label), ties by id."""
    sums = (
        train.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.sum("is_effective").cast("long").alias("positives"))
    )
    rows = sums.orderBy(F.col("positives").desc(), F.col("item_id").asc()).limit(size).collect()
    return FallbackPool([(r["item_id"], r["positives"]) for r in rows])
