"""Item-to-item recall: positive histories, co-occurrence graph, seeds and candidates.

Scale notes.

* Histories are numbered with :func:`number_rows` per user, so a user holding a third
  of the log is spread over many tasks.
* Co-occurrence first reduces positives to one row per (user, video) with the count
  and the first two positions.  Pairs grow with the square of a user's distinct videos,
  so no pair is sent between tasks: videos are dealt to a few parts, and each part gets
  the list of every user who watched one of its videos once, in chunks of at most
  ``pair_chunk``. Pairs are made and added up there, a bounded number at a time.
* Top-k cuts (20 neighbours, 5 seeds, 100 candidates) are ranking windows with a
  ``row_number`` bound, which Spark applies per map task before the shuffle, so a
  hot key sends at most k rows per task.
* The fallback pool is at most ``pool_size`` videos; it travels inside the plan as
  a literal array and fills each user's list locally, without a join.

Ties follow the order in which the candidates were first met: neighbours by the
smallest (user id, position of the neighbour's first occurrence; second occurrence
for a video paired with itself), candidates by the oldest seed and then neighbour
rank.  Positions within one history follow the global time position, so the global
position serves as the within-history position for ordering.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.config import Params
from reelflow.operators.ordering import default_partitions, number_rows
from reelflow.operators.popularity import FallbackPool, ranked_list_column
from reelflow.operators.shared_viewers import EDGES, edges_of_part, part_of
from reelflow.session import materialize

# videos in the users' lists that one task of the item graph holds: about 300 MB
VIDEOS_PER_PART = 12_000_000
FEWEST_PARTS = 24


def user_history(train: DataFrame, users: DataFrame) -> DataFrame:
    """Each listed user's train views in time order, both labels and repeats kept."""
    rows = train.join(users.select("user_id").distinct(), "user_id", "left_semi").select(
        "user_id", "pos", "item_id", "is_effective"
    )
    numbered = number_rows(rows, [F.col("pos").asc()], within=["user_id"], name="hpos")
    return numbered.select("user_id", F.col("hpos").cast("int"), "item_id", "is_effective")


def positive_rows(train: DataFrame) -> DataFrame:
    """Effective train views with a video: the input of the item graph."""
    return train.where((F.col("is_effective") == 1) & F.col("item_id").isNotNull()).select(
        "user_id", "pos", "item_id"
    )


def positive_histories(train: DataFrame) -> DataFrame:
    """Each user's effective views in time order with ``ppos``, repeats kept."""
    numbered = number_rows(positive_rows(train), [F.col("pos").asc()], within=["user_id"], name="ppos")
    return numbered.select("user_id", F.col("ppos").cast("int"), "item_id")


def user_item_counts(positives: DataFrame) -> DataFrame:
    """Per (user, video): views ``c``, first position ``p1`` and second position ``p2``.

    The second position comes from a ``row_number <= 2`` window, bounded per map task,
    so a video rewatched a million times by one user stays cheap.
    """
    counts = positives.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("c"), F.min("pos").alias("p1")
    )
    first_two = Window.partitionBy("user_id", "item_id").orderBy("pos")
    second = (
        positives.withColumn("_rn", F.row_number().over(first_two))
        .where(F.col("_rn") <= 2)
        .where(F.col("_rn") == 2)
        .select("user_id", "item_id", F.col("pos").alias("p2"))
    )
    return counts.join(second, ["user_id", "item_id"], "left")


def item_cooccurrence(positives: DataFrame, pair_chunk: int = 512, heaviest: int | None = None) -> DataFrame:
    """Directed co-occurrence edges with ``weight`` and the tie key ``(first_user, first_pos)``.

    ``weight(a, b) = sum_u c(u,a) * c(u,b)`` for ``a != b`` and ``c(u,a) * (c(u,a) - 1)``
    for ``a == b``; only positive weights are edges. ``first_pos`` orders the videos of one
    user by when they were met. ``heaviest`` keeps only each video's best edges, as many as
    given, which is all that :func:`item_neighbors` of that size needs.
    """
    user_videos = materialize(user_item_counts(positives.where("user_id is not null")), "user-videos")
    parts = _graph_parts(user_videos)
    lists = viewer_lists(user_videos, parts, pair_chunk)
    return lists.repartitionById(parts, "part").mapInArrow(edges_of_part(parts, heaviest), EDGES)


def viewer_lists(user_videos: DataFrame, parts: int, pair_chunk: int) -> DataFrame:
    """For each part of the item graph, the whole list of every user who watched one of its videos.

    Lists are in the order met and come in chunks; ``again`` is the number of videos met up
    to a video's second view, or 0.
    """
    # first and second views in time order; ``met`` counts the videos met so far
    views = user_videos.select("user_id", "item_id", "c", F.posexplode(F.array("p1", "p2")).alias("again", "at")).where("at is not null")
    so_far = Window.partitionBy("user_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    views = views.withColumn("met", F.count_if(F.col("again") == 0).over(so_far))
    videos = views.groupBy("user_id", "item_id").agg(
        F.min("met").alias("met"), F.max("c").cast("int").alias("c"),
        F.coalesce(F.max(F.when(F.col("again") == 1, F.col("met"))), F.lit(0)).cast("int").alias("again"),
    )
    chunk = F.floor((F.col("met") - 1) / F.lit(pair_chunk)).alias("chunk")
    chunks = videos.groupBy("user_id", chunk).agg(F.sort_array(F.collect_list(F.struct("met", "item_id", "c", "again"))).alias("videos"))
    wanted = videos.groupBy("user_id").agg(F.collect_set(part_of(F.col("item_id"), parts)).alias("parts"))
    return chunks.join(wanted, "user_id").select(
        F.explode("parts").alias("part"), "user_id", "chunk",
        F.col("videos.item_id").alias("items"), F.col("videos.c").alias("counts"), F.col("videos.again").alias("again"),
    )


def _graph_parts(user_videos: DataFrame) -> int:
    """Parts of the item graph: few, as users' lists go to each, but none with too many videos in its lists."""
    d = F.col("d")
    fewest = min(default_partitions(user_videos), FEWEST_PARTS)
    choices = [fewest << doubled for doubled in range(14)]
    sizes = user_videos.groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("d"))
    listed = sizes.agg(*[F.coalesce(F.sum(d * F.least(d, F.lit(float(n)))), F.lit(0.0)) for n in choices]).first()
    return next((n for n, videos in zip(choices, listed) if videos <= n * VIDEOS_PER_PART), choices[-1])


def item_neighbors(edges: DataFrame, size: int = 20) -> DataFrame:
    """Each video's ``size`` heaviest edges, ties to the neighbour met first; rank 1..size."""
    best = Window.partitionBy("item_id").orderBy(
        F.col("weight").desc(), F.col("first_user").asc(), F.col("first_pos").asc()
    )
    return (
        edges.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= size)
        .select("item_id", F.col("rank").cast("int"), "neighbor_id", "weight")
    )


def recent_seeds(train: DataFrame, seeds: int = 5) -> DataFrame:
    """Each train user's last ``seeds`` views of either label; seed 1 is the oldest kept."""
    hist = train.select("user_id", "pos", "item_id")
    lengths = hist.groupBy("user_id").agg(F.count(F.lit(1)).alias("_h"))
    newest = Window.partitionBy("user_id").orderBy(F.col("pos").desc())
    last = hist.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= seeds)
    return last.join(lengths, "user_id").select(
        "user_id",
        (F.least(F.col("_h"), F.lit(seeds)) - F.col("_rn") + 1).cast("int").alias("seed_no"),
        (F.col("_h") - F.col("_rn") + 1).cast("int").alias("hpos"),
        "item_id",
    )


def candidate_scores(seeds: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Summed neighbour weights over each user's seeds, with the first (seed, rank) met."""
    contrib = seeds.where(F.col("item_id").isNotNull()).join(
        neighbors.select("item_id", F.col("rank").alias("n_rank"), "neighbor_id", "weight"), "item_id"
    )
    scored = contrib.groupBy("user_id", F.col("neighbor_id").alias("item_id")).agg(
        F.sum("weight").cast("long").alias("score"),
        F.min(F.struct(F.col("seed_no").alias("s"), F.col("n_rank").alias("r"))).alias("_first"),
    )
    return scored.select(
        "user_id",
        "item_id",
        "score",
        F.col("_first.s").cast("int").alias("first_seed"),
        F.col("_first.r").cast("int").alias("first_rank"),
    )


def _pool_column(pool: FallbackPool):
    entries = [(item, rank + 1) for rank, item in enumerate(pool.ids)]
    return ranked_list_column(entries, [("item_id", T.LongType()), ("pool_rank", T.IntegerType())])


def filled_candidates(
    users: DataFrame, graph: DataFrame, pool: FallbackPool, pool_score: float, n: int | None
) -> DataFrame:
    """Graph candidates ranked, then pool videos not among them, for every listed user.

    Graph rows rank by score descending, then first seed, then first neighbour rank;
    pool rows follow in pool order with ``pool_score``.  ``n`` cuts each list (None
    keeps every row).  Columns: user_id, rank, item_id, score, source.
    """
    order = Window.partitionBy("user_id").orderBy(
        F.col("score").desc(), F.col("first_seed").asc(), F.col("first_rank").asc()
    )
    ranked = graph.withColumn("rank", F.row_number().over(order))
    if n is not None:
        ranked = ranked.where(F.col("rank") <= n)
    graph_rows = ranked.select(
        "user_id",
        F.col("rank").cast("int"),
        "item_id",
        F.col("score").cast("double").alias("score"),
        F.lit("graph").alias("source"),
    )
    seen = graph.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_g"), F.collect_list("item_id").alias("_items")
    )
    listed = users.select("user_id").distinct().join(seen, "user_id", "left").select(
        "user_id",
        F.coalesce(F.col("_g"), F.lit(0)).alias("_g"),
        F.coalesce(F.col("_items"), F.array().cast("array<bigint>")).alias("_items"),
    )
    rest = F.filter(_pool_column(pool), lambda e: ~F.array_contains(F.col("_items"), e["item_id"]))
    pool_rows = listed.select("user_id", "_g", F.posexplode(rest).alias("_i", "_e")).select(
        "user_id",
        (F.col("_g") + F.col("_i") + 1).cast("int").alias("rank"),
        F.col("_e.item_id").alias("item_id"),
        F.lit(pool_score).cast("double").alias("score"),
        F.lit("pool").alias("source"),
    )
    if n is not None:
        pool_rows = pool_rows.where(F.col("rank") <= n)
    return graph_rows.unionByName(pool_rows)


@dataclass
class RecallModel:
    """The neighbour graph and the fallback pool, both fitted on train only.

    Only the neighbour table (at most ``neighbors`` rows per video) is stored when
    fitting; the full edge table, which grows with the square of history lengths, is
    computed and stored only when a job asks for it.
    """

    neighbors: DataFrame
    pool: FallbackPool
    train: DataFrame
    params: Params
    _edges: DataFrame | None = None

    @classmethod
    def fit(cls, train: DataFrame, pool: FallbackPool, params: Params = Params()) -> "RecallModel":
        edges = item_cooccurrence(positive_rows(train), params.pair_chunk, params.neighbors)
        neighbors = materialize(item_neighbors(edges, params.neighbors), "neighbors")
        return cls(neighbors=neighbors, pool=pool, train=train, params=params)

    @property
    def edges(self) -> DataFrame:
        """Every edge with its weight and tie key, stored on first use."""
        if self._edges is None:
            self._edges = materialize(item_cooccurrence(positive_rows(self.train), self.params.pair_chunk), "edges")
        return self._edges

    def model_table(self) -> DataFrame:
        """Neighbour rows and pool rows in one table, tagged by ``kind``."""
        spark = self.neighbors.sparkSession
        pool = self.pool.frame(spark).select(
            F.lit("pool").alias("kind"),
            "item_id",
            F.col("pool_rank").alias("rank"),
            F.lit(None).cast("long").alias("neighbor_id"),
            F.col("positives").alias("weight"),
        )
        graph = self.neighbors.select(F.lit("neighbor").alias("kind"), "item_id", "rank", "neighbor_id", "weight")
        return graph.unionByName(pool)

    def seeds(self, users: DataFrame | None = None) -> DataFrame:
        train = self.train
        if users is not None:
            train = train.join(users.select("user_id").distinct(), "user_id", "left_semi")
        return recent_seeds(train, self.params.seeds)

    def graph_candidates(self, users: DataFrame | None = None) -> DataFrame:
        return candidate_scores(self.seeds(users), self.neighbors)

    def train_users(self) -> DataFrame:
        return self.train.select("user_id").distinct()

    def retrieve(self, users: DataFrame, n: int | None = None) -> DataFrame:
        """Up to ``n`` candidates per listed user: graph first, then the pool."""
        n = self.params.candidates if n is None else n
        filled = filled_candidates(
            users, self.graph_candidates(users), self.pool, self.params.pool_score, n
        )
        return filled.select("user_id", "rank", "item_id", "score")
