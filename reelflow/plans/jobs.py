"""The library's jobs: each takes a session and a data folder and returns a DataFrame.

A data folder holds one Parquet file per table (``interactions``, ``user_features``,
``rec_requests``).  Jobs that share work (the split table, fitted models) reuse it
through :func:`reelflow.plans.experiment.experiment`; everything is fitted on the
train side of the time split only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators import (
    cascade,
    evaluation,
    negatives,
    point_in_time,
    popularity,
    prepare,
    quality,
    rankers,
    recall,
    reports,
    resampling,
    sessions,
    sketches,
)
from reelflow.operators import split as splitting
from reelflow.operators.ordering import number_rows
from reelflow.plans.experiment import experiment
from reelflow.session import materialize
from reelflow.sources import readers

LOG_COLUMNS = [
    "row_id",
    "user_id",
    "item_id",
    "timestamp",
    "playing_time",
    "duration_ms",
    "like",
    "follow",
    "forward",
]


def _written(df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """``df`` as a stored table: ``out_dir``/``name``, or in the session's shared folder."""
    if out_dir is None:
        return materialize(df, name)
    path = f"{out_dir.rstrip('/')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# ------------------------------------------------------------------ reading and cleaning


def read_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The viewing log with its declared schema, bound by name; NaN becomes null."""
    return experiment(spark, data_dir).log


def read_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile export with its declared schema; duplicates kept."""
    return experiment(spark, data_dir).users


def filter_valid_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views with a positive video duration."""
    return prepare.filter_valid_duration(experiment(spark, data_dir).raw_log).select(*LOG_COLUMNS)


def completion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid view: completion rate and whether it reaches the threshold."""
    exp = experiment(spark, data_dir)
    return prepare.completion_rate(exp.log, exp.params.completion_threshold)


def engagement_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per view: liked, followed or forwarded."""
    return prepare.engagement_flag(experiment(spark, data_dir).log)


def effective_view_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid view: the effective label."""
    exp = experiment(spark, data_dir)
    return prepare.effective_view_label(exp.log, exp.params.completion_threshold)


def attach_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw view joined to its viewer's profile rows, values unchanged."""
    exp = experiment(spark, data_dir)
    return prepare.attach_user_features(exp.raw_log, exp.users)


def prepare_interactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The prepared table: valid, labelled views with profile columns."""
    return _written(experiment(spark, data_dir).prepared, "prepared", out_dir)


def prepare_exports(spark: SparkSession, log_path: str, users_path: str, out_dir: str | None = None) -> DataFrame:
    """The prepared table from CSV exports of the log and the profiles.

    ``row_id`` is each view's position in the log's files, from 1, counted before any row
    is dropped. Text that is no number in a number's column stops the job.
    """
    log = readers.read_interactions(spark, log_path, "csv").withColumn("row_id", F.col("row_id") + 1)
    users = readers.read_user_features(spark, users_path, "csv")
    return _written(prepare.prepare_interactions(log, users), "prepared", out_dir)


def quarantine_dropped_views(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Views preparation drops, with the reason."""
    exp = experiment(spark, data_dir)
    _written(exp.prepared, "prepared", out_dir)
    return _written(prepare.quarantine_dropped_views(exp.log, exp.users), "quarantine", out_dir)


def head_interactions(spark: SparkSession, data_dir: str, n: int = 500_000) -> DataFrame:
    """The first ``n`` raw rows in file order, values unchanged."""
    return prepare.head_interactions(experiment(spark, data_dir).raw_log, n).select(*LOG_COLUMNS)


# ------------------------------------------------------------------------ time split


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows numbered in total time order."""
    return experiment(spark, data_dir).split.table.select(
        "pos", "row_id", "user_id", "item_id", "timestamp", "is_effective"
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows with position and side of the 80/20 time cut."""
    return experiment(spark, data_dir).split.table.select(
        "pos", "split", "row_id", "user_id", "item_id", "timestamp", "is_effective"
    )


def prepare_and_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every prepared column with position and side of the time cut, train and test stored apart."""
    table = experiment(spark, data_dir).split.table
    sides = [_written(table.where(F.col("split") == side), side, out_dir) for side in ("train", "test")]
    return sides[0].unionByName(sides[1])


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows, positive ratio, train and test sizes."""
    return reports.dataset_summary(experiment(spark, data_dir).split)


def split_boundary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the position cut splits the boundary timestamp."""
    return reports.split_boundary_report(experiment(spark, data_dir).split)


# -------------------------------------------------------------------- popularity


def positive_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective train views."""
    return popularity.positive_interactions(experiment(spark, data_dir).split.table)


def item_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per video on train: views, effective rate, mean duration."""
    return _written(experiment(spark, data_dir).item_stats, "item_stats", out_dir)


def popularity_fit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Effective train views per video, ranked."""
    ranked = popularity.popularity_rank(experiment(spark, data_dir).popularity_counts)
    return _written(ranked, "popularity", out_dir)


def popularity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test views scored by train popularity."""
    return experiment(spark, data_dir).popularity_scored.select(
        "pos", "row_id", "item_id", "is_effective", "score"
    )


def popularity_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same top ten popular videos for every requesting user."""
    exp = experiment(spark, data_dir)
    return popularity.popularity_recommend(exp.requests, exp.popularity_counts, exp.params.popular_k)


def fallback_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 videos with most effective train views."""
    exp = experiment(spark, data_dir)
    return exp.pool.frame(spark)


def popularity_baseline_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well past popularity predicts future effective views.

    Prepare and split the log, count effective train views per video, score every
    test view by its video's count (0 when cold) and report the exact ROC AUC.
    """
    exp = experiment(spark, data_dir)
    auc = evaluation.exact_auc(exp.popularity_scored)
    return auc.select(
        F.lit(exp.split.cut).cast("long").alias("train_rows"),
        F.lit(exp.split.rows - exp.split.cut).cast("long").alias("test_rows"),
        "auc",
    )


def _eff_rate_scored(exp) -> DataFrame:
    rates = exp.item_stats.select("item_id", F.col("eff_rate").alias("_rate"))
    return exp.test.join(rates, "item_id", "left").withColumn(
        "score", F.coalesce(F.col("_rate"), F.lit(0.0))
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the train effective rate as a test score."""
    exp = experiment(spark, data_dir)
    return evaluation.exact_auc(_eff_rate_scored(exp))


def auc_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift of the effective-rate AUC over the popularity AUC."""
    exp = experiment(spark, data_dir)
    base = evaluation.exact_auc(exp.popularity_scored).first()["auc"]
    adv = evaluation.exact_auc(_eff_rate_scored(exp)).first()["auc"]
    return evaluation.auc_lift(spark, base, adv)


def popularity_auc_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity AUC per UTC day of the test period."""
    exp = experiment(spark, data_dir)
    scored = exp.popularity_scored.withColumn("day", reports.utc_day())
    per_day = evaluation.exact_auc(scored, by=["day"])
    return per_day.select(
        "day",
        (F.col("positives") + F.col("negatives")).cast("long").alias("rows"),
        "positives",
        "auc",
    )


def capped_popularity_eval(spark: SparkSession, data_dir: str, n: int = 500_000) -> DataFrame:
    """Popularity AUC when the raw log is first capped at its first ``n`` rows."""
    exp = experiment(spark, data_dir)
    capped = prepare.head_interactions(exp.log, n)
    raw_rows = capped.count()
    prepared = prepare.prepare_interactions(capped, exp.users, exp.params.completion_threshold)
    split = splitting.temporal_split(prepared, exp.params.test_ratio)
    counts = popularity.popularity_counts(split.train)
    auc = evaluation.exact_auc(popularity.popularity_score(split.test, counts))
    return auc.select(
        F.lit(raw_rows).cast("long").alias("raw_rows"),
        F.lit(split.cut).cast("long").alias("train_rows"),
        F.lit(split.rows - split.cut).cast("long").alias("test_rows"),
        "auc",
    )


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and videos new in test, and test views scored 0."""
    exp = experiment(spark, data_dir)
    return reports.cold_start_report(exp.split, exp.popularity_scored)


def popularity_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test (user, video) effective pairs whose video is in the top ten."""
    exp = experiment(spark, data_dir)
    top = [item for item, _ in popularity.popularity_top(exp.popularity_counts, exp.params.popular_k)]
    pairs = _test_pairs(exp)
    hit = F.col("item_id").isin(top) if top else F.lit(False)
    return pairs.agg(
        F.count(F.lit(1)).alias("pairs"), F.count(F.when(hit, 1)).alias("hits")
    ).select(
        F.col("pairs").cast("long"),
        F.col("hits").cast("long"),
        F.when(F.col("pairs") > 0, F.col("hits") / F.col("pairs")).alias("hit_rate"),
    )


def _test_pairs(exp) -> DataFrame:
    return (
        exp.test.where((F.col("is_effective") == 1) & F.col("item_id").isNotNull())
        .select("user_id", "item_id")
        .distinct()
    )


# ----------------------------------------------------------------------- data quality


def validate_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts for the raw log."""
    return quality.validate_interactions(experiment(spark, data_dir).raw_log)


def validate_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users listed more than once, and whether their copies disagree."""
    return quality.validate_user_features(experiment(spark, data_dir).users)


def duplicate_view_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-sent log rows grouped by every column but row_id."""
    return quality.duplicate_view_report(experiment(spark, data_dir).raw_log)


def late_view_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views that arrived over an hour behind the log's running maximum time."""
    return quality.late_view_report(experiment(spark, data_dir).log)


# ------------------------------------------------------------------------- engagement


def label_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows per combination of completion and engagement flags."""
    exp = experiment(spark, data_dir)
    return reports.label_reason_breakdown(exp.prepared, exp.params.completion_threshold)


def daily_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily views, effective views and reach."""
    return reports.daily_engagement_summary(experiment(spark, data_dir).prepared)


def user_engagement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user activity over the prepared log."""
    return reports.user_engagement_profile(experiment(spark, data_dir).prepared)


# ------------------------------------------------------------------------------ recall


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requesting user's train views in time order."""
    exp = experiment(spark, data_dir)
    return recall.user_history(exp.train, exp.request_users)


def positive_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each train user's effective views in time order."""
    return recall.positive_histories(experiment(spark, data_dir).train)


def item_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed co-occurrence weights between videos."""
    exp = experiment(spark, data_dir)
    edges = recall.item_cooccurrence(recall.positive_rows(exp.train), exp.params.pair_chunk)
    return edges.select("item_id", "neighbor_id", "weight")


def session_cooccurrence(
    spark: SparkSession, data_dir: str, window_ms: int = sessions.WINDOW_MS, out_dir: str | None = None
) -> DataFrame:
    """Co-occurrence weights of videos that one user watched effectively within ``window_ms``."""
    exp = experiment(spark, data_dir)
    edges = sessions.windowed_cooccurrence(exp.train.where("is_effective = 1"), window_ms, exp.params.pair_chunk)
    return _written(edges, "session_edges", out_dir)


def item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each video's 20 heaviest neighbours."""
    return experiment(spark, data_dir).recall.neighbors


def recent_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each train user's last five views."""
    exp = experiment(spark, data_dir)
    return recall.recent_seeds(exp.train, exp.params.seeds)


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph scores of candidate videos per train user."""
    return experiment(spark, data_dir).recall.graph_candidates()


def fallback_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph candidates plus pool videos not among them, per train user."""
    exp = experiment(spark, data_dir)
    model = exp.recall
    filled = recall.filled_candidates(
        model.train_users(), model.graph_candidates(), model.pool, exp.params.pool_score, None
    )
    return filled.select("user_id", "item_id", "score", "source")


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each train user's 100 best candidates in a fixed order."""
    model = experiment(spark, data_dir).recall
    return model.retrieve(model.train_users())


def recall_fit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The recall model: neighbour rows and pool rows."""
    exp = experiment(spark, data_dir)
    _written(exp.pool.frame(spark), "fallback_pool", out_dir)
    return _written(exp.recall.model_table(), "recall_model", out_dir)


def recall_retrieve(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Up to 100 candidates for every requesting user."""
    exp = experiment(spark, data_dir)
    return _written(exp.recall.retrieve(exp.request_users), "candidates", out_dir)


def request_candidate_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first k recall candidates for each request."""
    exp = experiment(spark, data_dir)
    lists = exp.recall.retrieve(exp.request_users, exp.params.candidates)
    requests = exp.requests.where(F.col("user_id").isNotNull()).select(
        "request_id", "user_id", F.coalesce(F.col("k"), F.lit(exp.params.candidates)).alias("_k")
    )
    return (
        requests.join(lists, "user_id")
        .where(F.col("rank") <= F.col("_k"))
        .select("request_id", "rank", "item_id", "score")
    )


def request_replay(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer the test period's requests from the views up to their moment, and count the hits.

    Replayed are requests made after every train view. A request's seeds are its user's last
    views at that moment, train or test; graph and pool come from train only. Per request:
    seeds used, videos listed, videos watched effectively later, and how many of these were
    listed. The lists are written as ``replayed_lists`` (request_id, rank, item_id, score).
    """
    exp = experiment(spark, data_dir)
    last = exp.train.agg(F.max("timestamp")).first()[0]
    micros = F.unix_micros("requested_at")
    requests = exp.requests.where(F.col("user_id").isNotNull() & (F.lit(last is None) | (micros > F.lit((last or 0) * 1000))))
    requests = requests.select("request_id", "user_id", F.floor(micros / F.lit(1000)).cast("long").alias("moment"), "k")
    columns = ["user_id", "item_id", "timestamp", "pos", "is_effective"]
    views = exp.split.table.where("timestamp is not null").select(*columns).join(requests.select("user_id").distinct(), "user_id", "left_semi")
    views = materialize(views, "replay-views")
    known = materialize(point_in_time.as_of_requests(views, requests), "replay-moments")
    numbered = number_rows(views, [F.col("pos")], within=["user_id"], name="number")

    # requests of one user with no view between them get the same list, which is made once
    states = known.select(F.struct("user_id", "seen").alias("state")).distinct()
    taken = states.select("state", F.col("state.user_id").alias("user_id"), F.explode(F.sequence(F.lit(1), F.lit(exp.params.seeds))).alias("seed_no"))
    number = F.greatest(F.col("state.seen") - exp.params.seeds, F.lit(0)) + F.col("seed_no")
    taken = taken.withColumn("number", number).where("number <= state.seen")
    seeds = taken.join(numbered.select("user_id", "number", "item_id"), ["user_id", "number"]).select(F.col("state").alias("user_id"), "seed_no", "item_id")
    graph = recall.candidate_scores(seeds, exp.recall.neighbors)
    lists = recall.filled_candidates(states.withColumnRenamed("state", "user_id"), graph, exp.pool, exp.params.pool_score, exp.params.candidates)
    lists = materialize(lists.select(F.col("user_id").alias("state"), "rank", "item_id", "score"), "replay-lists")

    wanted = F.least(F.coalesce("k", F.lit(exp.params.candidates)), F.lit(exp.params.candidates))
    asked = known.join(requests.select("request_id", "moment", wanted.alias("k")), "request_id").withColumn("state", F.struct("user_id", "seen"))
    replayed = asked.join(lists, "state").where("rank <= k")
    written = _written(replayed.select("request_id", "rank", "item_id", "score"), "replayed_lists", out_dir)
    later = written.join(asked.select("request_id", "user_id", "moment"), "request_id")
    later = later.join(point_in_time.last_effective_views(views), ["user_id", "item_id"], "left")
    counts = later.groupBy("request_id").agg(F.count(F.lit(1)).alias("listed"), F.count_if(F.col("last_at") > F.col("moment")).alias("hits"))
    return known.join(counts, "request_id", "left").select(
        "request_id",
        F.least("seen", F.lit(exp.params.seeds)).cast("int").alias("seeds"),
        F.coalesce("listed", F.lit(0)).cast("int").alias("listed"),
        F.col("later_items").cast("long"),
        F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
    )


def retrieval_report(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Per requesting user with train history: history rows and candidates at n = 50."""
    exp = experiment(spark, data_dir)
    history = (
        exp.train.join(exp.request_users, "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("history_rows"))
    )
    counts = (
        exp.recall.retrieve(history.select("user_id"), n)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).cast("int").alias("candidates"))
    )
    return history.join(counts, "user_id", "left").select(
        "user_id",
        "history_rows",
        F.coalesce(F.col("candidates"), F.lit(0)).cast("int").alias("candidates"),
    )


def cooccurrence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the item graph and the longest positive history."""
    exp = experiment(spark, data_dir)
    model = exp.recall
    graph = recall.item_cooccurrence(recall.positive_rows(exp.train), exp.params.pair_chunk)
    edges = graph.agg(
        F.count(F.lit(1)).alias("edges"),
        F.count(F.when(F.col("item_id") == F.col("neighbor_id"), 1)).alias("self_edges"),
        F.coalesce(F.sum("weight"), F.lit(0)).alias("weight_sum"),
    ).first()
    kept = model.neighbors.count()
    lengths = (
        recall.positive_rows(exp.train)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("h"))
        .agg(F.count(F.lit(1)).alias("users"), F.max("h").alias("longest"))
        .first()
    )
    return spark.createDataFrame(
        [(edges["edges"], edges["self_edges"], edges["weight_sum"], kept, lengths["users"], lengths["longest"])],
        "edges bigint, self_edges bigint, weight_sum bigint, kept_edges bigint, users bigint, longest_history bigint",
    )


def positive_history_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per positive history length, with the pair count that drives graph cost."""
    exp = experiment(spark, data_dir)
    per_item = recall.positive_rows(exp.train).groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("c"))
    per_user = per_item.groupBy("user_id").agg(
        F.sum("c").cast("long").alias("h"), F.count(F.lit(1)).cast("long").alias("d")
    )
    return per_user.groupBy("h").agg(
        F.count(F.lit(1)).cast("long").alias("users"), F.sum(F.col("d") * F.col("d")).cast("long").alias("pairs")
    )


def candidate_source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of recall comes from the graph and how much from the pool."""
    model = experiment(spark, data_dir).recall
    lists = model.retrieve(model.train_users())
    return lists.agg(
        F.countDistinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("candidates"),
        F.count(F.when(F.col("score") >= 1, 1)).alias("graph_candidates"),
        F.count(F.when(F.col("score") < 1, 1)).alias("pool_candidates"),
    ).select(*[F.col(c).cast("long") for c in ("users", "candidates", "graph_candidates", "pool_candidates")])


def recall_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test effective (user, video) pairs found in the user's 100 candidates."""
    exp = experiment(spark, data_dir)
    pairs = _test_pairs(exp)
    lists = exp.recall.retrieve(pairs.select("user_id").distinct(), exp.params.candidates)
    hits = pairs.join(lists.select("user_id", "item_id").withColumn("_hit", F.lit(1)), ["user_id", "item_id"], "left")
    return hits.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.countDistinct("user_id").alias("users"),
        F.count(F.col("_hit")).alias("hits"),
    ).select(
        F.col("pairs").cast("long"),
        F.col("users").cast("long"),
        F.col("hits").cast("long"),
        F.when(F.col("pairs") > 0, F.col("hits") / F.col("pairs")).alias("hit_rate"),
    )


def recall_hit_rate_at_k(spark: SparkSession, data_dir: str, lengths: tuple[int, ...] = (10, 20, 50, 100)) -> DataFrame:
    """Recall hit rate of test effective (user, video) pairs at several list lengths.

    One row per length, also without pairs: a pair is a hit if its video is among the user's
    first ``k`` candidates.
    """
    exp = experiment(spark, data_dir)
    pairs = _test_pairs(exp)
    lists = exp.recall.retrieve(pairs.select("user_id").distinct(), max(lengths)).select("user_id", "item_id", "rank")
    found = pairs.join(lists, ["user_id", "item_id"], "left").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("user_id").alias("users"),
        F.array(*[F.struct(F.lit(k).alias("k"), F.count_if(F.col("rank") <= k).alias("hits")) for k in lengths]).alias("cuts"),
    )
    rate = F.when(F.col("pairs") > 0, F.col("hits") / F.col("pairs")).alias("hit_rate")
    return found.select("pairs", "users", F.inline("cuts")).select("k", "pairs", "users", "hits", rate)


# ----------------------------------------------------------------------------- rankers


def rough_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rough ranker's three features per split row."""
    return rankers.rough_features(experiment(spark, data_dir).split.table)


def rough_ranker_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted intercept and coefficients of the rough ranker."""
    return spark.createDataFrame(experiment(spark, data_dir).rough.terms(), "term string, coefficient double")


def _rough_scored(exp) -> DataFrame:
    return exp.test.select("pos", "row_id", "is_effective", exp.rough.score().alias("score"))


def rough_ranker_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rough ranker probability per test row."""
    return _rough_scored(experiment(spark, data_dir))


def rough_ranker_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the rough ranker on test rows."""
    auc = evaluation.exact_auc(_rough_scored(experiment(spark, data_dir)))
    return auc.select((F.col("positives") + F.col("negatives")).cast("long").alias("rows"), "auc")


def category_encoder_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train vocabularies of the two category columns."""
    return experiment(spark, data_dir).encoder.vocabulary


def category_encoder_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes per split row."""
    exp = experiment(spark, data_dir)
    return exp.encoder.codes(exp.split.table).select("pos", "split", "feat1_code", "feat2_code")


def fine_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fine ranker's five features per split row."""
    exp = experiment(spark, data_dir)
    return rankers.fine_features(exp.split.table, exp.encoder)


def fine_ranker_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the fitted boosted trees."""
    model = experiment(spark, data_dir).fine.model
    rows = [(i + 1, float(w), int(t.depth), int(t.numNodes)) for i, (w, t) in enumerate(zip(model.treeWeights, model.trees))]
    return spark.createDataFrame(rows, "tree int, weight double, depth int, nodes int")


def _fine_scored(exp, rows: DataFrame) -> DataFrame:
    return exp.fine.score(rows)


def fine_ranker_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine ranker probability per split row."""
    exp = experiment(spark, data_dir)
    return _fine_scored(exp, exp.split.table).select("pos", "split", "is_effective", "score")


def score_test_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine ranker probability per test row, as the experiment scores them."""
    exp = experiment(spark, data_dir)
    return _fine_scored(exp, exp.test).select("pos", "row_id", "is_effective", "score")


def fine_ranker_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the fine ranker on test rows."""
    exp = experiment(spark, data_dir)
    auc = evaluation.exact_auc(_fine_scored(exp, exp.test))
    return auc.select(
        (F.col("positives") + F.col("negatives")).cast("long").alias("rows"), "positives", "auc"
    )


def fine_ranker_with_item_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every split row with its video's history and its score by trees that know this history.

    The table is written as ``history_scores``.
    """
    exp = experiment(spark, data_dir)
    scored = exp.fine_with_history.score(exp.with_history)
    columns = ["pos", "split", "is_effective", "pop_count", "eff_rate", "avg_duration", "score"]
    return _written(scored.select(*columns), "history_scores", out_dir)


def item_history_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the videos' history help: exact test AUC of the fine ranker without and with it."""
    exp = experiment(spark, data_dir)
    without = evaluation.exact_auc(_fine_scored(exp, exp.test)).first()["auc"]
    with_it = evaluation.exact_auc(exp.fine_with_history.score(exp.with_history.where("split = 'test'"))).first()["auc"]
    row = spark.createDataFrame([(without, with_it)], "base_auc double, adv_auc double")
    return row.select("*", *evaluation.lift_columns())


def learning_curve(spark: SparkSession, data_dir: str, shares: tuple[float, ...] = (0.125, 0.25, 0.5, 1.0)) -> DataFrame:
    """Would a longer log help: test AUC of popularity and of the trees, learnt from the latest train rows.

    One row per share of the train rows. The trees' AUC is null where those rows or the test
    rows hold one class only.
    """
    exp, found = experiment(spark, data_dir), []
    for share in shares:
        size = int(exp.split.cut * share)
        latest = exp.train.where(F.col("pos") > exp.split.cut - size)
        base = evaluation.exact_auc(popularity.popularity_score(exp.test, popularity.popularity_counts(latest))).first()["auc"]
        adv = None
        if base is not None and latest.select("is_effective").distinct().count() == 2:
            trees = rankers.FineRanker.fit(latest, rankers.CategoryEncoder.fit(latest), exp.params)
            adv = evaluation.exact_auc(trees.score(exp.test)).first()["auc"]
        found.append((float(share), size, base, adv))
    curve = spark.createDataFrame(found, "share double, train_rows bigint, base_auc double, adv_auc double")
    return curve.select("*", evaluation.lift_columns()[0])


def auc_lift_interval(spark: SparkSession, data_dir: str, redraws: int = 500, seed: int = 42) -> DataFrame:
    """Is a model's lead over popularity more than luck of which users the test period holds?

    AUC lift over popularity with a 95% interval, for the videos' effective rate
    (``eff_rate``), the rough ranker (``rough``) and the fine ranker (``fine``).
    """
    exp = experiment(spark, data_dir)
    scored = _fine_scored(exp, exp.test.withColumn("rough", exp.rough.score())).withColumnRenamed("score", "fine")
    scored = popularity.popularity_score(scored, exp.popularity_counts).withColumnRenamed("score", "popularity")
    rates = exp.item_stats.select("item_id", "eff_rate")
    scored = scored.join(rates, "item_id", "left").withColumn("eff_rate", F.coalesce("eff_rate", F.lit(0.0)))
    models = ["eff_rate", "rough", "fine"]
    scored = materialize(scored.select("user_id", "is_effective", "popularity", *models), "all-scores")
    return resampling.auc_lift_intervals(scored, "popularity", models, redraws=redraws, seed=seed)


def sampled_negatives(spark: SparkSession, data_dir: str, ratio: int = 4, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Effective train views, each with ``ratio`` videos its user never saw, drawn by popularity.

    The table is written as ``training_pairs``.
    """
    pairs = negatives.with_sampled_negatives(experiment(spark, data_dir).train, ratio, seed)
    return _written(pairs, "training_pairs", out_dir)


def train_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit recall, rough and fine rankers on the same train rows; one row per model."""
    exp = experiment(spark, data_dir)
    model = exp.recall
    neighbor_rows = model.neighbors.count()
    rough = exp.rough
    fine = exp.fine
    rows = [
        ("recall", "neighbor_rows", float(neighbor_rows)),
        ("recall", "pool_items", float(len(model.pool.items))),
        *[("rough", term, value) for term, value in rough.terms()],
        ("fine", "trees", float(len(fine.model.trees))),
        ("fine", "nodes", float(sum(t.numNodes for t in fine.model.trees))),
    ]
    return spark.createDataFrame(rows, "model string, quantity string, value double")


def model_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole experiment: summary, both AUCs, lift and whether the trees beat popularity."""
    exp = experiment(spark, data_dir)
    summary = reports.dataset_summary(exp.split).first()
    base = evaluation.exact_auc(exp.popularity_scored).first()["auc"]
    _ = exp.recall, exp.rough
    adv = evaluation.exact_auc(_fine_scored(exp, exp.test)).first()["auc"]
    row = spark.createDataFrame(
        [(summary["rows"], summary["positive_ratio"], summary["train_rows"], summary["test_rows"], base, adv)],
        "total_rows bigint, positive_ratio double, train_rows bigint, test_rows bigint, base_auc double, adv_auc double",
    )
    return row.select("*", *evaluation.lift_columns())


def model_contrast_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The experiment's comparison per UTC day of the test period.

    For each test day: rows, positives, the popularity AUC, the boosted-tree AUC, the
    lift in percent and whether the trees win, all with the models fitted on train.
    A lead that shrinks over the later days shows the models ageing.  Rows without a
    timestamp form one group with a null day.  Each side is one row per day, so the
    two are joined after aggregation.
    """
    exp = experiment(spark, data_dir)
    day = reports.utc_day()
    base = evaluation.exact_auc(exp.popularity_scored.withColumn("day", day), by=["day"])
    adv = evaluation.exact_auc(_fine_scored(exp, exp.test).withColumn("day", day), by=["day"])
    joined = base.alias("b").join(adv.alias("a"), F.col("b.day").eqNullSafe(F.col("a.day")), "full_outer")
    return joined.select(
        F.coalesce(F.col("b.day"), F.col("a.day")).alias("day"),
        (F.coalesce(F.col("b.positives"), F.col("a.positives")) + F.coalesce(F.col("b.negatives"), F.col("a.negatives")))
        .cast("long")
        .alias("rows"),
        F.coalesce(F.col("b.positives"), F.col("a.positives")).cast("long").alias("positives"),
        F.col("b.auc").alias("base_auc"),
        F.col("a.auc").alias("adv_auc"),
    ).select("*", *evaluation.lift_columns()).orderBy(F.col("day").asc_nulls_first())


def cascade_recommend(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten videos per requesting user with a profile: recall 100, rough 50, fine 10."""
    exp = experiment(spark, data_dir)
    picks = cascade.cascade_recommend(
        exp.request_users, exp.users, exp.recall, exp.rough, exp.fine, exp.item_stats, exp.params
    )
    return _written(picks, "recommendations", out_dir)


def cascade_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test effective (user, video) pairs among the user's ten cascade picks.

    The cascade runs, with everything fitted on train, for every user holding such a
    pair; it checks offline what the whole recall, rough and fine chain delivers.
    """
    exp = experiment(spark, data_dir)
    pairs = _test_pairs(exp)
    picks = cascade.cascade_recommend(
        pairs.select("user_id").distinct(), exp.users, exp.recall, exp.rough, exp.fine, exp.item_stats, exp.params
    )
    hits = pairs.join(
        picks.select("user_id", "item_id").withColumn("_hit", F.lit(1)), ["user_id", "item_id"], "left"
    )
    return hits.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.countDistinct("user_id").alias("users"),
        F.count(F.col("_hit")).alias("hits"),
    ).select(
        F.col("pairs").cast("long"),
        F.col("users").cast("long"),
        F.col("hits").cast("long"),
        F.when(F.col("pairs") > 0, F.col("hits") / F.col("pairs")).alias("hit_rate"),
    )


def hit_rate_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall, cascade and popularity hit rates per feed activity level of the viewer.

    Test effective (user, video) pairs are grouped by the ``reco_active_level`` their
    views carry after the profile join, so a user whose profile copies disagree counts
    under each of their levels, and a missing level forms its own group.  Every user
    holding such a pair gets 100 recall candidates and ten cascade picks, all fitted
    on train; the popularity baseline offers everyone the same top ten.  The figures
    show which users the item graph and the rankers serve, and which live on the
    fallback of popular videos.
    """
    exp = experiment(spark, data_dir)
    pairs = (
        exp.test.where((F.col("is_effective") == 1) & F.col("item_id").isNotNull())
        .select("user_id", "item_id", "reco_active_level")
        .distinct()
    )
    users = pairs.select("user_id").distinct()
    lists = exp.recall.retrieve(users, exp.params.candidates)
    recalled = lists.select("user_id", "item_id", F.lit(1).alias("_recall"))
    picked = cascade.rank_candidates(lists, exp.users, exp.rough, exp.fine, exp.item_stats, exp.params).select(
        "user_id", "item_id", F.lit(1).alias("_cascade")
    )
    top = [item for item, _ in popularity.popularity_top(exp.popularity_counts, exp.params.popular_k)]
    popular = F.col("item_id").isin(top) if top else F.lit(False)
    flagged = pairs.join(recalled, ["user_id", "item_id"], "left").join(picked, ["user_id", "item_id"], "left")
    counts = flagged.groupBy("reco_active_level").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.countDistinct("user_id").alias("users"),
        F.count("_recall").alias("recall_hits"),
        F.count("_cascade").alias("cascade_hits"),
        F.count(F.when(popular, 1)).alias("popularity_hits"),
    )

    def rate(hits: str) -> Column:
        return (F.col(hits) / F.col("pairs")).alias(hits.replace("_hits", "_hit_rate"))

    return counts.select(
        F.col("reco_active_level").cast("int"),
        *[F.col(c).cast("long") for c in ("pairs", "users", "recall_hits", "cascade_hits", "popularity_hits")],
        rate("recall_hits"),
        rate("cascade_hits"),
        rate("popularity_hits"),
    ).orderBy(F.col("reco_active_level").asc_nulls_first())


def ranker_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fine-ranker feature's share of the boosted trees' total split gain."""
    model = experiment(spark, data_dir).fine.model
    shares = model.featureImportances.toArray().tolist()
    return spark.createDataFrame(
        [(name, float(share)) for name, share in zip(rankers.FINE_FEATURES, shares)],
        "feature string, importance double",
    )


# --------------------------------------------------------------------- approximations


def approx_distinct_viewers_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and estimated distinct viewers per video."""
    return sketches.distinct_viewers(experiment(spark, data_dir).prepared)


def approx_completion_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of completion per video."""
    return sketches.completion_quantiles(experiment(spark, data_dir).prepared)


def approx_heavy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos holding over half a percent of all effective views."""
    return sketches.heavy_items(experiment(spark, data_dir).prepared)


def approx_popularity_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned popularity AUC on test views."""
    exp = experiment(spark, data_dir)
    auc = evaluation.approx_auc(exp.popularity_scored)
    return auc.select((F.col("positives") + F.col("negatives")).cast("long").alias("rows"), F.col("auc").alias("auc_est"))
