"""Reference SQL for the jobs, in a portable dialect DuckDB runs over the same tables.

Each constant states in plain SQL what one job returns, over views named
``interactions``, ``user_features`` and ``rec_requests``.  The test suite runs these
in DuckDB and compares them with the Spark jobs.  They are specifications, written
for clarity rather than scale: global windows, position-by-position self-joins and
full sorts that the Spark jobs deliberately avoid.

The building blocks are common table expressions chained by :func:`_query`.
"""

from __future__ import annotations

# the log as read: NaN in the two floating columns becomes null
_LOG = """
log AS (
  SELECT row_id, user_id, item_id, "timestamp",
         CASE WHEN isnan(playing_time) THEN NULL ELSE playing_time END AS playing_time,
         CASE WHEN isnan(duration_ms) THEN NULL ELSE duration_ms END AS duration_ms,
         "like", follow, forward
  FROM interactions
)"""

# valid durations and the effective label
_LABELLED = """
labelled AS (
  SELECT *,
         coalesce(playing_time / duration_ms >= CAST(0.8 AS DOUBLE), false) AS completed,
         coalesce("like" = 1, false) OR coalesce(follow = 1, false) OR coalesce(forward = 1, false)
           AS engaged
  FROM log
  WHERE duration_ms > 0
)"""

# the prepared table: labelled views with every profile row of their viewer
_PREPARED = """
prepared AS (
  SELECT l.row_id, l.user_id, l.item_id, l."timestamp", l.playing_time, l.duration_ms,
         l."like", l.follow, l.forward,
         u.onehot_feat1, u.onehot_feat2, u.search_active_level, u.reco_active_level,
         u.register_days, u.device_tier,
         CASE WHEN l.completed OR l.engaged THEN 1 ELSE 0 END AS is_effective,
         l.completed
  FROM labelled l JOIN user_features u ON l.user_id = u.user_id
)"""

# total time order, the position cut in double arithmetic, and both sides
_SPLIT = """
positioned AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp" ASC NULLS LAST, row_id ASC,
      onehot_feat1 ASC NULLS FIRST, onehot_feat2 ASC NULLS FIRST,
      search_active_level ASC NULLS FIRST, reco_active_level ASC NULLS FIRST,
      register_days ASC NULLS FIRST, device_tier ASC NULLS FIRST) AS pos
  FROM prepared
),
cut AS (
  SELECT CAST(floor(CAST(count(*) AS DOUBLE) * (CAST(1.0 AS DOUBLE) - CAST(0.2 AS DOUBLE))) AS BIGINT)
           AS cut,
         count(*) AS n
  FROM prepared
),
split AS (
  SELECT p.*, CASE WHEN p.pos <= c.cut THEN 'train' ELSE 'test' END AS split
  FROM positioned p CROSS JOIN cut c
),
train AS (SELECT * FROM split WHERE split = 'train'),
test AS (SELECT * FROM split WHERE split = 'test')"""

# popularity: effective train views per video, and test rows scored by it
_POPULARITY = """
pop AS (
  SELECT item_id, count(*) AS score FROM train
  WHERE is_effective = 1 AND item_id IS NOT NULL GROUP BY item_id
),
pop_ranked AS (
  SELECT item_id, score, CAST(row_number() OVER (ORDER BY score DESC, item_id ASC) AS INTEGER) AS rank
  FROM pop
),
pop_scored AS (
  SELECT t.*, coalesce(CAST(p.score AS DOUBLE), 0.0) AS score
  FROM test t LEFT JOIN pop p ON t.item_id = p.item_id
),
item_stats AS (
  SELECT item_id, count(*) AS pop_count, avg(is_effective) AS eff_rate, avg(duration_ms) AS avg_duration
  FROM train WHERE item_id IS NOT NULL GROUP BY item_id
),
rate_scored AS (
  SELECT t.*, coalesce(s.eff_rate, 0.0) AS score
  FROM test t LEFT JOIN item_stats s ON t.item_id = s.item_id
),
pool AS (
  SELECT item_id, positives, CAST(row_number() OVER (ORDER BY positives DESC, item_id ASC) AS INTEGER)
           AS pool_rank
  FROM (SELECT item_id, CAST(sum(is_effective) AS BIGINT) AS positives FROM train
        WHERE item_id IS NOT NULL GROUP BY item_id)
  QUALIFY pool_rank <= 100
)"""

# the item graph by brute force: every ordered pair of positions in a positive history
_GRAPH = """
ph AS (
  SELECT user_id, item_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY pos) AS INTEGER) AS ppos
  FROM train WHERE is_effective = 1 AND item_id IS NOT NULL
),
position_pairs AS (
  SELECT a.user_id, a.item_id AS item_id, b.item_id AS neighbor_id, a.ppos AS pa, b.ppos AS pb
  FROM ph a JOIN ph b ON a.user_id = b.user_id AND a.ppos <> b.ppos
),
edges AS (
  SELECT item_id, neighbor_id, count(*) AS weight FROM position_pairs GROUP BY item_id, neighbor_id
),
first_seen AS (
  SELECT item_id, neighbor_id, user_id AS fs_user, pb AS fs_p
  FROM position_pairs
  WHERE item_id <> neighbor_id OR pb > pa
  QUALIFY row_number() OVER (PARTITION BY item_id, neighbor_id ORDER BY user_id, pb) = 1
),
neighbors AS (
  SELECT e.item_id, e.neighbor_id, e.weight,
         CAST(row_number() OVER (PARTITION BY e.item_id ORDER BY e.weight DESC, f.fs_user, f.fs_p)
              AS INTEGER) AS rank
  FROM edges e JOIN first_seen f ON e.item_id = f.item_id AND e.neighbor_id = f.neighbor_id
  QUALIFY rank <= 20
)"""

# seeds, graph candidates and filled, ranked candidate lists for every train user
_RECALL = """
hist AS (
  SELECT user_id, item_id, is_effective, pos,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY pos) AS INTEGER) AS hpos,
         count(*) OVER (PARTITION BY user_id) AS h
  FROM train
),
seeds AS (
  SELECT user_id, CAST(hpos - greatest(h - 5, 0) AS INTEGER) AS seed_no, hpos, item_id
  FROM hist WHERE hpos > h - 5
),
graph_cands AS (
  SELECT s.user_id, n.neighbor_id AS item_id, CAST(sum(n.weight) AS BIGINT) AS score,
         min(s.seed_no * 1000 + n.rank) AS first_key
  FROM seeds s JOIN neighbors n ON s.item_id = n.item_id
  GROUP BY s.user_id, n.neighbor_id
),
cand_users AS (SELECT DISTINCT user_id FROM train),
filled AS (
  SELECT user_id, item_id, CAST(score AS DOUBLE) AS score, 'graph' AS source,
         0 AS grp, -score AS k1, first_key AS k2
  FROM graph_cands
  UNION ALL
  SELECT u.user_id, p.item_id, 0.001 AS score, 'pool' AS source, 1 AS grp, 0 AS k1, p.pool_rank AS k2
  FROM cand_users u CROSS JOIN pool p
  WHERE NOT EXISTS (SELECT 1 FROM graph_cands g WHERE g.user_id = u.user_id AND g.item_id = p.item_id)
),
top_cands AS (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY grp, k1, k2) AS INTEGER) AS rank,
         item_id, score
  FROM filled
  QUALIFY rank <= 100
),
req_users AS (SELECT DISTINCT user_id FROM rec_requests WHERE user_id IS NOT NULL),
retrieved AS (
  SELECT t.user_id, t.rank, t.item_id, t.score FROM top_cands t JOIN req_users r ON t.user_id = r.user_id
  UNION ALL
  SELECT r.user_id, p.pool_rank AS rank, p.item_id, 0.001 AS score
  FROM req_users r CROSS JOIN pool p
  WHERE r.user_id NOT IN (SELECT user_id FROM cand_users)
)"""


def _auc(scored: str, by: str = "", name: str = "auc") -> str:
    """CTE ``name``: exact AUC over distinct scores of the CTE ``scored`` (score, is_effective)."""
    part = f"PARTITION BY {by} " if by else ""
    group = f"GROUP BY {by}" if by else ""
    sel = f"{by}, " if by else ""
    return f"""
{name}_per AS (
  SELECT {sel}score, sum(CASE WHEN is_effective = 1 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN is_effective = 1 THEN 0 ELSE 1 END) AS neg
  FROM {scored} GROUP BY {sel}score
),
{name}_cum AS (
  SELECT *, coalesce(sum(neg) OVER ({part}ORDER BY score
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM {name}_per
),
{name} AS (
  SELECT {sel}CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives,
         CAST(coalesce(sum(neg), 0) AS BIGINT) AS negatives,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN sum(pos * (neg_below + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
  FROM {name}_cum {group}
)"""


def _query(ctes: list[str], select: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + select.strip() + "\n"


_BASE = [_LOG, _LABELLED, _PREPARED]
_SPLIT_BASE = [*_BASE, _SPLIT]
_POP_BASE = [*_SPLIT_BASE, _POPULARITY]
_RECALL_BASE = [*_POP_BASE, _GRAPH, _RECALL]

_LOG_COLUMNS = 'row_id, user_id, item_id, "timestamp", playing_time, duration_ms, "like", follow, forward'

READ_INTERACTIONS = _query([_LOG], f"SELECT {_LOG_COLUMNS} FROM log")

READ_USER_FEATURES = """
SELECT user_id, onehot_feat1, onehot_feat2, search_active_level, reco_active_level, register_days,
       device_tier
FROM user_features
"""

FILTER_VALID_DURATION = f"""
SELECT {_LOG_COLUMNS} FROM interactions WHERE duration_ms > 0 AND NOT isnan(duration_ms)
"""

COMPLETION_RATE = _query(
    [_LOG, _LABELLED], "SELECT row_id, playing_time / duration_ms AS completion_rate, completed FROM labelled"
)

ENGAGEMENT_FLAG = """
SELECT row_id, coalesce("like" = 1, false) OR coalesce(follow = 1, false) OR coalesce(forward = 1, false)
         AS engaged
FROM interactions
"""

EFFECTIVE_VIEW_LABEL = _query(
    [_LOG, _LABELLED],
    "SELECT row_id, CASE WHEN completed OR engaged THEN 1 ELSE 0 END AS is_effective FROM labelled",
)

ATTACH_USER_FEATURES = """
SELECT i.row_id, i.user_id, i.item_id, i."timestamp", i.playing_time, i.duration_ms, i."like", i.follow,
       i.forward, u.onehot_feat1, u.onehot_feat2, u.search_active_level, u.reco_active_level,
       u.register_days, u.device_tier
FROM interactions i JOIN user_features u ON i.user_id = u.user_id
"""

_PREPARED_COLUMNS = (
    'row_id, user_id, item_id, "timestamp", playing_time, duration_ms, "like", follow, forward, '
    "onehot_feat1, onehot_feat2, search_active_level, reco_active_level, register_days, device_tier, "
    "is_effective"
)

PREPARE_INTERACTIONS = _query(_BASE, f"SELECT {_PREPARED_COLUMNS} FROM prepared")

QUARANTINE_DROPPED_VIEWS = _query(
    [_LOG],
    """
SELECT row_id,
       CASE WHEN duration_ms IS NULL OR duration_ms <= 0 THEN 'bad_duration'
            WHEN user_id IS NULL THEN 'null_user'
            ELSE 'unknown_user' END AS reason
FROM log
WHERE duration_ms IS NULL OR duration_ms <= 0 OR user_id IS NULL
   OR user_id NOT IN (SELECT user_id FROM user_features)
""",
)

HEAD_INTERACTIONS = f"""
SELECT {_LOG_COLUMNS} FROM interactions ORDER BY row_id LIMIT 500000
"""

SORT_BY_TIME = _query(
    _SPLIT_BASE, 'SELECT pos, row_id, user_id, item_id, "timestamp", is_effective FROM positioned'
)

TEMPORAL_SPLIT = _query(
    _SPLIT_BASE, 'SELECT pos, split, row_id, user_id, item_id, "timestamp", is_effective FROM split'
)

PREPARE_AND_SPLIT = _query(_SPLIT_BASE, f"SELECT pos, split, {_PREPARED_COLUMNS} FROM split")

DATASET_SUMMARY = _query(
    _SPLIT_BASE,
    """
SELECT c.n AS rows, (SELECT avg(is_effective) FROM prepared) AS positive_ratio,
       c.cut AS train_rows, c.n - c.cut AS test_rows
FROM cut c
""",
)

SPLIT_BOUNDARY_REPORT = _query(
    _SPLIT_BASE,
    """
SELECT c.cut, b."timestamp" AS boundary_ts,
       (SELECT count(*) FROM train t WHERE t."timestamp" IS NOT DISTINCT FROM b."timestamp")
         AS train_at_boundary,
       (SELECT count(*) FROM test t WHERE t."timestamp" IS NOT DISTINCT FROM b."timestamp")
         AS test_at_boundary
FROM cut c JOIN split b ON b.pos = c.cut
""",
)

POSITIVE_INTERACTIONS = _query(
    _SPLIT_BASE, 'SELECT pos, row_id, user_id, item_id, "timestamp" FROM train WHERE is_effective = 1'
)

ITEM_STATS = _query(_POP_BASE, "SELECT item_id, pop_count, eff_rate, avg_duration FROM item_stats")

POPULARITY_FIT = _query(_POP_BASE, "SELECT item_id, score, rank FROM pop_ranked")

POPULARITY_SCORE = _query(_POP_BASE, "SELECT pos, row_id, item_id, is_effective, score FROM pop_scored")

POPULARITY_RECOMMEND = _query(
    _POP_BASE,
    """
SELECT u.user_id, p.rank, p.item_id, p.score
FROM (SELECT DISTINCT user_id FROM rec_requests WHERE user_id IS NOT NULL) u
CROSS JOIN pop_ranked p WHERE p.rank <= 10
""",
)

FALLBACK_POOL = _query(_POP_BASE, "SELECT item_id, positives, pool_rank FROM pool")

POPULARITY_BASELINE_EVAL = _query(
    [*_POP_BASE, _auc("pop_scored")],
    "SELECT (SELECT cut FROM cut) AS train_rows, (SELECT n - cut FROM cut) AS test_rows, auc FROM auc",
)

def capped_popularity_eval_sql(n: int = 500_000) -> str:
    """The baseline evaluation over only the ``n`` log rows with the smallest row_id."""
    capped_log = _LOG.replace(
        "FROM interactions", f"FROM (SELECT * FROM interactions ORDER BY row_id LIMIT {int(n)})"
    )
    return _query(
        [capped_log, _LABELLED, _PREPARED, _SPLIT, _POPULARITY, _auc("pop_scored")],
        f"""
SELECT (SELECT least(count(*), {int(n)}) FROM interactions) AS raw_rows,
       (SELECT cut FROM cut) AS train_rows, (SELECT n - cut FROM cut) AS test_rows, auc FROM auc
""",
    )


CAPPED_POPULARITY_EVAL = capped_popularity_eval_sql()

ROC_AUC = _query([*_POP_BASE, _auc("rate_scored")], "SELECT positives, negatives, auc FROM auc")

AUC_LIFT = _query(
    [*_POP_BASE, _auc("pop_scored"), _auc("rate_scored", name="auc2")],
    """
SELECT b.auc AS base_auc, a.auc AS adv_auc,
       CASE WHEN b.auc IS NOT NULL AND b.auc <> 0 AND a.auc IS NOT NULL
            THEN (a.auc - b.auc) / b.auc * 100.0 END AS lift_pct,
       CASE WHEN a.auc IS NOT NULL AND b.auc IS NOT NULL THEN a.auc > b.auc END AS improved
FROM auc b CROSS JOIN auc2 a
""",
)

POPULARITY_AUC_BY_DAY = _query(
    [
        *_POP_BASE,
        """
day_scored AS (SELECT CAST(epoch_ms("timestamp") AS DATE) AS day, score, is_effective FROM pop_scored)""",
        _auc("day_scored", "day"),
    ],
    "SELECT day, positives + negatives AS rows, positives, auc FROM auc",
)

COLD_START_REPORT = _query(
    _POP_BASE,
    """
SELECT (SELECT count(DISTINCT user_id) FROM test) AS test_users,
       (SELECT count(DISTINCT user_id) FROM test WHERE user_id NOT IN (SELECT user_id FROM train))
         AS new_users,
       (SELECT count(DISTINCT item_id) FROM test) AS test_items,
       (SELECT count(DISTINCT item_id) FROM test
         WHERE item_id IS NOT NULL
           AND item_id NOT IN (SELECT item_id FROM train WHERE item_id IS NOT NULL)) AS new_items,
       (SELECT count(*) FROM pop_scored WHERE score = 0) AS zero_score_rows
""",
)

POPULARITY_HIT_RATE = _query(
    [
        *_POP_BASE,
        """
pairs AS (SELECT DISTINCT user_id, item_id FROM test WHERE is_effective = 1 AND item_id IS NOT NULL)""",
    ],
    """
SELECT count(*) AS pairs,
       count(*) FILTER (WHERE item_id IN (SELECT item_id FROM pop_ranked WHERE rank <= 10)) AS hits,
       CASE WHEN count(*) > 0
            THEN count(*) FILTER (WHERE item_id IN (SELECT item_id FROM pop_ranked WHERE rank <= 10))
                 / CAST(count(*) AS DOUBLE) END AS hit_rate
FROM pairs
""",
)

_RAW_VALUE_COLUMNS = 'user_id, item_id, "timestamp", playing_time, duration_ms, "like", follow, forward'

VALIDATE_INTERACTIONS = f"""
SELECT 'null_user_id' AS "check", count(*) FILTER (WHERE user_id IS NULL) AS rows FROM interactions
UNION ALL SELECT 'null_item_id', count(*) FILTER (WHERE item_id IS NULL) FROM interactions
UNION ALL SELECT 'null_timestamp', count(*) FILTER (WHERE "timestamp" IS NULL) FROM interactions
UNION ALL SELECT 'null_playing_time', count(*) FILTER (WHERE playing_time IS NULL) FROM interactions
UNION ALL SELECT 'null_duration_ms', count(*) FILTER (WHERE duration_ms IS NULL) FROM interactions
UNION ALL SELECT 'null_like', count(*) FILTER (WHERE "like" IS NULL) FROM interactions
UNION ALL SELECT 'null_follow', count(*) FILTER (WHERE follow IS NULL) FROM interactions
UNION ALL SELECT 'null_forward', count(*) FILTER (WHERE forward IS NULL) FROM interactions
UNION ALL SELECT 'nan_playing_time', count(*) FILTER (WHERE isnan(playing_time)) FROM interactions
UNION ALL SELECT 'nan_duration_ms', count(*) FILTER (WHERE isnan(duration_ms)) FROM interactions
UNION ALL SELECT 'nonpositive_duration_ms',
          count(*) FILTER (WHERE NOT isnan(duration_ms) AND duration_ms <= 0) FROM interactions
UNION ALL SELECT 'negative_playing_time',
          count(*) FILTER (WHERE NOT isnan(playing_time) AND playing_time < 0) FROM interactions
UNION ALL SELECT 'flag_out_of_range',
          count(*) FILTER (WHERE "like" NOT IN (0, 1) OR follow NOT IN (0, 1) OR forward NOT IN (0, 1))
          FROM interactions
UNION ALL SELECT 'resent_copy', coalesce(sum(copies - 1), 0)
          FROM (SELECT count(*) AS copies FROM interactions GROUP BY {_RAW_VALUE_COLUMNS})
"""

VALIDATE_USER_FEATURES = """
SELECT user_id, count(*) AS profile_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM user_features v WHERE v.user_id = u.user_id))
         AS distinct_profiles,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM user_features v WHERE v.user_id = u.user_id)) > 1
         AS conflicting
FROM user_features u GROUP BY user_id HAVING count(*) >= 2
"""

DUPLICATE_VIEW_REPORT = f"""
SELECT min(row_id) AS first_row_id, count(*) AS copies, user_id, item_id, "timestamp"
FROM interactions GROUP BY {_RAW_VALUE_COLUMNS} HAVING count(*) >= 2
"""

LATE_VIEW_REPORT = """
SELECT row_id, "timestamp", seen_max - "timestamp" AS lateness_ms
FROM (
  SELECT row_id, "timestamp",
         max("timestamp") OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
  FROM interactions
)
WHERE "timestamp" IS NOT NULL AND seen_max - "timestamp" > 3600000
"""

LABEL_REASON_BREAKDOWN = _query(
    _BASE,
    """
SELECT completed, coalesce("like" = 1, false) AS liked, coalesce(follow = 1, false) AS followed,
       coalesce(forward = 1, false) AS forwarded, count(*) AS rows
FROM prepared GROUP BY ALL
""",
)

DAILY_ENGAGEMENT_SUMMARY = _query(
    _BASE,
    """
SELECT CAST(epoch_ms("timestamp") AS DATE) AS day, count(*) AS views,
       CAST(sum(is_effective) AS BIGINT) AS positives,
       sum(is_effective) / CAST(count(*) AS DOUBLE) AS effective_rate,
       count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items,
       avg(playing_time / duration_ms) AS avg_completion
FROM prepared GROUP BY 1
""",
)

USER_ENGAGEMENT_PROFILE = _query(
    _BASE,
    """
SELECT user_id, count(*) AS views, CAST(sum(is_effective) AS BIGINT) AS positives,
       sum(is_effective) / CAST(count(*) AS DOUBLE) AS effective_rate,
       count(DISTINCT item_id) AS distinct_items, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       sum(playing_time) AS watch_ms
FROM prepared GROUP BY user_id
""",
)

USER_HISTORY = _query(
    _RECALL_BASE,
    """
SELECT h.user_id, h.hpos, h.item_id, h.is_effective
FROM hist h WHERE h.user_id IN (SELECT user_id FROM req_users)
""",
)

POSITIVE_HISTORIES = _query([*_SPLIT_BASE, _GRAPH], "SELECT user_id, ppos, item_id FROM ph")

ITEM_COOCCURRENCE = _query([*_SPLIT_BASE, _GRAPH], "SELECT item_id, neighbor_id, weight FROM edges")

ITEM_NEIGHBORS = _query([*_SPLIT_BASE, _GRAPH], "SELECT item_id, rank, neighbor_id, weight FROM neighbors")

RECENT_SEEDS = _query(_RECALL_BASE, "SELECT user_id, seed_no, hpos, item_id FROM seeds")

CANDIDATE_SCORES = _query(
    _RECALL_BASE,
    """
SELECT user_id, item_id, score, CAST(first_key // 1000 AS INTEGER) AS first_seed,
       CAST(first_key % 1000 AS INTEGER) AS first_rank
FROM graph_cands
""",
)

FALLBACK_FILL = _query(_RECALL_BASE, "SELECT user_id, item_id, score, source FROM filled")

TOP_CANDIDATES = _query(_RECALL_BASE, "SELECT user_id, rank, item_id, score FROM top_cands")

RECALL_FIT = _query(
    [*_POP_BASE, _GRAPH],
    """
SELECT 'neighbor' AS kind, item_id, rank, neighbor_id, weight FROM neighbors
UNION ALL
SELECT 'pool' AS kind, item_id, pool_rank AS rank, CAST(NULL AS BIGINT) AS neighbor_id, positives AS weight
FROM pool
""",
)

RECALL_RETRIEVE = _query(_RECALL_BASE, "SELECT user_id, rank, item_id, score FROM retrieved")

REQUEST_CANDIDATE_LISTS = _query(
    _RECALL_BASE,
    """
SELECT q.request_id, r.rank, r.item_id, r.score
FROM rec_requests q JOIN retrieved r ON q.user_id = r.user_id
WHERE r.rank <= coalesce(q.k, 100)
""",
)

RETRIEVAL_REPORT = _query(
    _RECALL_BASE,
    """
SELECT h.user_id, h.history_rows, CAST(count(r.item_id) FILTER (WHERE r.rank <= 50) AS INTEGER) AS candidates
FROM (SELECT user_id, count(*) AS history_rows FROM train
      WHERE user_id IN (SELECT user_id FROM req_users) GROUP BY user_id) h
LEFT JOIN retrieved r ON h.user_id = r.user_id
GROUP BY h.user_id, h.history_rows
""",
)

COOCCURRENCE_SUMMARY = _query(
    [*_SPLIT_BASE, _GRAPH],
    """
SELECT (SELECT count(*) FROM edges) AS edges,
       (SELECT count(*) FROM edges WHERE item_id = neighbor_id) AS self_edges,
       (SELECT CAST(coalesce(sum(weight), 0) AS BIGINT) FROM edges) AS weight_sum,
       (SELECT count(*) FROM neighbors) AS kept_edges,
       (SELECT count(DISTINCT user_id) FROM ph) AS users,
       (SELECT max(ppos) FROM ph) AS longest_history
""",
)

POSITIVE_HISTORY_LENGTHS = _query(
    [*_SPLIT_BASE, _GRAPH],
    """
SELECT h, count(*) AS users, CAST(sum(d * d) AS BIGINT) AS pairs
FROM (SELECT user_id, count(*) AS h, count(DISTINCT item_id) AS d FROM ph GROUP BY user_id)
GROUP BY h
""",
)

CANDIDATE_SOURCE_REPORT = _query(
    _RECALL_BASE,
    """
SELECT count(DISTINCT user_id) AS users, count(*) AS candidates,
       count(*) FILTER (WHERE score >= 1) AS graph_candidates,
       count(*) FILTER (WHERE score = 0.001) AS pool_candidates
FROM top_cands
""",
)

RECALL_HIT_RATE = _query(
    [
        *_RECALL_BASE,
        """
pairs AS (SELECT DISTINCT user_id, item_id FROM test WHERE is_effective = 1 AND item_id IS NOT NULL),
lists AS (
  SELECT user_id, item_id FROM top_cands
  UNION ALL
  SELECT q.user_id, p.item_id FROM (SELECT DISTINCT user_id FROM pairs) q CROSS JOIN pool p
  WHERE q.user_id NOT IN (SELECT user_id FROM cand_users)
),
hits AS (
  SELECT p.user_id, p.item_id,
         EXISTS (SELECT 1 FROM lists l WHERE l.user_id = p.user_id AND l.item_id = p.item_id) AS hit
  FROM pairs p
)""",
    ],
    """
SELECT count(*) AS pairs, count(DISTINCT user_id) AS users, count(*) FILTER (WHERE hit) AS hits,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE hit) / CAST(count(*) AS DOUBLE) END AS hit_rate
FROM hits
""",
)

ROUGH_FEATURES = _query(
    _SPLIT_BASE,
    """
SELECT pos, split, coalesce(CAST(duration_ms AS DOUBLE), 0.0) AS x_duration,
       coalesce(CAST(reco_active_level AS DOUBLE), 0.0) AS x_reco,
       coalesce(CAST(search_active_level AS DOUBLE), 0.0) AS x_search
FROM split
""",
)

# category vocabularies on train: text forms, 'nan' for null, code-point order from 0
_VOCAB = """
vocab AS (
  SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS code
  FROM (
    SELECT DISTINCT 'onehot_feat1' AS "column", coalesce(CAST(onehot_feat1 AS VARCHAR), 'nan') AS value
    FROM train
    UNION
    SELECT DISTINCT 'onehot_feat2', coalesce(onehot_feat2, 'nan') FROM train
  )
),
coded AS (
  SELECT s.*, coalesce(v1.code, 0) AS feat1_code, coalesce(v2.code, 0) AS feat2_code
  FROM split s
  LEFT JOIN vocab v1 ON v1."column" = 'onehot_feat1'
        AND v1.value = coalesce(CAST(s.onehot_feat1 AS VARCHAR), 'nan')
  LEFT JOIN vocab v2 ON v2."column" = 'onehot_feat2' AND v2.value = coalesce(s.onehot_feat2, 'nan')
)"""

CATEGORY_ENCODER_FIT = _query([*_SPLIT_BASE, _VOCAB], 'SELECT "column", value, code FROM vocab')

CATEGORY_ENCODER_APPLY = _query(
    [*_SPLIT_BASE, _VOCAB], "SELECT pos, split, feat1_code, feat2_code FROM coded"
)

FINE_FEATURES = _query(
    [*_SPLIT_BASE, _VOCAB],
    """
SELECT pos, split, feat1_code, feat2_code, CAST(search_active_level AS DOUBLE) AS search_active_level,
       CAST(reco_active_level AS DOUBLE) AS reco_active_level, CAST(duration_ms AS DOUBLE) AS duration_ms
FROM coded
""",
)

SESSION_COOCCURRENCE = _query(
    [
        *_SPLIT_BASE,
        """
rows AS (
  SELECT pos, user_id, item_id, "timestamp" AS t FROM train
  WHERE is_effective = 1 AND item_id IS NOT NULL AND "timestamp" IS NOT NULL
)""",
    ],
    """
SELECT a.item_id, b.item_id AS neighbor_id, count(*) AS weight
FROM rows a JOIN rows b ON a.user_id = b.user_id AND a.pos <> b.pos AND abs(a.t - b.t) <= 10800000
GROUP BY 1, 2
""",
)

# each request is paired with all views of its user before it
REQUEST_REPLAY = _query(
    [
        *_POP_BASE,
        _GRAPH,
        """
replayed AS (
  SELECT request_id, user_id, least(coalesce(k, 100), 100) AS k, epoch_us(requested_at) AS us
  FROM rec_requests WHERE user_id IS NOT NULL AND epoch_us(requested_at) > (SELECT max("timestamp") * 1000 FROM train)
),
last_views AS (
  SELECT r.request_id, s.item_id, row_number() OVER (PARTITION BY r.request_id ORDER BY s.pos DESC) AS back
  FROM replayed r JOIN split s ON r.user_id = s.user_id AND s."timestamp" * 1000 <= r.us
  QUALIFY back <= 5
),
graph_scores AS (
  SELECT v.request_id, n.neighbor_id AS item_id, sum(n.weight) AS score, min((5 - v.back) * 1000 + n.rank) AS first_key
  FROM last_views v JOIN neighbors n ON v.item_id = n.item_id GROUP BY 1, 2
),
all_candidates AS (
  SELECT request_id, item_id, 0 AS grp, -score AS k1, first_key AS k2 FROM graph_scores
  UNION ALL
  SELECT r.request_id, p.item_id, 1, 0, p.pool_rank FROM replayed r CROSS JOIN pool p
  WHERE NOT EXISTS (SELECT 1 FROM graph_scores g WHERE g.request_id = r.request_id AND g.item_id = p.item_id)
),
listed_items AS (
  SELECT r.request_id, c.item_id, row_number() OVER (PARTITION BY r.request_id ORDER BY grp, k1, k2) AS rank
  FROM replayed r JOIN all_candidates c ON r.request_id = c.request_id QUALIFY rank <= any_value(r.k) OVER (PARTITION BY r.request_id)
),
later AS (
  SELECT DISTINCT r.request_id, s.item_id FROM replayed r JOIN split s ON r.user_id = s.user_id
  WHERE s.is_effective = 1 AND s.item_id IS NOT NULL AND s."timestamp" * 1000 > r.us
)""",
    ],
    """
SELECT r.request_id,
       CAST((SELECT count(*) FROM last_views v WHERE v.request_id = r.request_id) AS INTEGER) AS seeds,
       CAST((SELECT count(*) FROM listed_items l WHERE l.request_id = r.request_id) AS INTEGER) AS listed,
       (SELECT count(*) FROM later l WHERE l.request_id = r.request_id) AS later_items,
       (SELECT count(*) FROM later l JOIN listed_items i ON l.request_id = i.request_id AND l.item_id = i.item_id
        WHERE l.request_id = r.request_id) AS hits
FROM replayed r
""",
)

RECALL_HIT_RATE_AT_K = _query(
    [
        *_RECALL_BASE,
        """
pairs AS (SELECT DISTINCT user_id, item_id FROM test WHERE is_effective = 1 AND item_id IS NOT NULL),
ranked AS (
  SELECT p.user_id, p.item_id, CASE WHEN c.user_id IS NULL THEN o.pool_rank ELSE t.rank END AS rank
  FROM pairs p LEFT JOIN cand_users c ON p.user_id = c.user_id
  LEFT JOIN top_cands t ON p.user_id = t.user_id AND p.item_id = t.item_id
  LEFT JOIN pool o ON p.item_id = o.item_id
)""",
    ],
    """
SELECT CAST(k AS INTEGER) AS k, (SELECT count(*) FROM pairs) AS pairs, (SELECT count(DISTINCT user_id) FROM pairs) AS users,
       (SELECT count(*) FROM ranked WHERE rank <= k) AS hits,
       (SELECT count(*) FILTER (WHERE rank <= k) / nullif(count(*), 0) FROM ranked) AS hit_rate
FROM (VALUES (10), (20), (50), (100)) lengths(k)
""",
)

# each view is paired with all earlier train views of its video
ITEM_HISTORY = _query(
    _SPLIT_BASE,
    """
SELECT s.pos, count(t.pos) AS pop_count, avg(t.is_effective) AS eff_rate, avg(t.duration_ms) AS avg_duration
FROM split s LEFT JOIN train t ON s.item_id = t.item_id
 AND (t."timestamp" < s."timestamp" OR (s."timestamp" IS NULL AND t."timestamp" IS NOT NULL))
GROUP BY s.pos
""",
)

# every job whose result SQL can state exactly, by job name
BY_JOB = {
    "read_interactions": READ_INTERACTIONS,
    "read_user_features": READ_USER_FEATURES,
    "filter_valid_duration": FILTER_VALID_DURATION,
    "completion_rate": COMPLETION_RATE,
    "engagement_flag": ENGAGEMENT_FLAG,
    "effective_view_label": EFFECTIVE_VIEW_LABEL,
    "attach_user_features": ATTACH_USER_FEATURES,
    "prepare_interactions": PREPARE_INTERACTIONS,
    "quarantine_dropped_views": QUARANTINE_DROPPED_VIEWS,
    "head_interactions": HEAD_INTERACTIONS,
    "sort_by_time": SORT_BY_TIME,
    "temporal_split": TEMPORAL_SPLIT,
    "prepare_and_split": PREPARE_AND_SPLIT,
    "dataset_summary": DATASET_SUMMARY,
    "split_boundary_report": SPLIT_BOUNDARY_REPORT,
    "positive_interactions": POSITIVE_INTERACTIONS,
    "item_stats": ITEM_STATS,
    "popularity_fit": POPULARITY_FIT,
    "popularity_score": POPULARITY_SCORE,
    "popularity_recommend": POPULARITY_RECOMMEND,
    "fallback_pool": FALLBACK_POOL,
    "popularity_baseline_eval": POPULARITY_BASELINE_EVAL,
    "capped_popularity_eval": CAPPED_POPULARITY_EVAL,
    "roc_auc": ROC_AUC,
    "auc_lift": AUC_LIFT,
    "popularity_auc_by_day": POPULARITY_AUC_BY_DAY,
    "cold_start_report": COLD_START_REPORT,
    "popularity_hit_rate": POPULARITY_HIT_RATE,
    "validate_interactions": VALIDATE_INTERACTIONS,
    "validate_user_features": VALIDATE_USER_FEATURES,
    "duplicate_view_report": DUPLICATE_VIEW_REPORT,
    "late_view_report": LATE_VIEW_REPORT,
    "label_reason_breakdown": LABEL_REASON_BREAKDOWN,
    "daily_engagement_summary": DAILY_ENGAGEMENT_SUMMARY,
    "user_engagement_profile": USER_ENGAGEMENT_PROFILE,
    "user_history": USER_HISTORY,
    "positive_histories": POSITIVE_HISTORIES,
    "item_cooccurrence": ITEM_COOCCURRENCE,
    "item_neighbors": ITEM_NEIGHBORS,
    "recent_seeds": RECENT_SEEDS,
    "candidate_scores": CANDIDATE_SCORES,
    "fallback_fill": FALLBACK_FILL,
    "top_candidates": TOP_CANDIDATES,
    "recall_fit": RECALL_FIT,
    "recall_retrieve": RECALL_RETRIEVE,
    "request_candidate_lists": REQUEST_CANDIDATE_LISTS,
    "retrieval_report": RETRIEVAL_REPORT,
    "cooccurrence_summary": COOCCURRENCE_SUMMARY,
    "positive_history_lengths": POSITIVE_HISTORY_LENGTHS,
    "candidate_source_report": CANDIDATE_SOURCE_REPORT,
    "recall_hit_rate": RECALL_HIT_RATE,
    "rough_features": ROUGH_FEATURES,
    "category_encoder_fit": CATEGORY_ENCODER_FIT,
    "category_encoder_apply": CATEGORY_ENCODER_APPLY,
    "fine_features": FINE_FEATURES,
    "request_replay": REQUEST_REPLAY,
    "session_cooccurrence": SESSION_COOCCURRENCE,
    "recall_hit_rate_at_k": RECALL_HIT_RATE_AT_K,
}

# building blocks for reference SQL of jobs defined elsewhere
PREPARED_CTES = tuple(_BASE)
# the item graph of all prepared views, train and test
WHOLE_GRAPH_CTES = (*_SPLIT_BASE, _GRAPH.replace("FROM train", "FROM split"))


def compose(ctes, select: str) -> str:
    """A query: ``WITH`` the given common table expressions, then ``select``."""
    return _query(list(ctes), select)
