"""Exact search for the vectors of highest inner product, by elimination with pivots.

Some vectors of the table serve as pivots, and every row's distances to them are computed
once and stored. By the triangle inequality, a query and a row lie at least as far apart as
their distances to any one pivot differ; the largest of these differences bounds the row's
inner product from above. Rows are compared with a query in the order of this bound until no
row left can enter the query's list, so the result is exact whatever the pivots are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.llm.tables import store
from reelflow.llm.vectors import Best, matrix, query_blocks, sample_vectors

#: Pivots are chosen among so many rows.
SAMPLE_ROWS = 4096
#: Rows that a task compares with all queries at a time, and queries whose bounds it holds at once.
ROWS_AT_ONCE, BOUNDS_AT_ONCE = 8192, 256

FOUND = "query_id long, id long, score long"


def distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row to every pivot."""
    squares = (rows**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def far_apart(vectors: np.ndarray, n: int) -> np.ndarray:
    """Numbers of at most ``n`` different vectors, each the farthest from those before it."""
    chosen, gap = [], np.full(len(vectors), np.inf)
    while len(chosen) < n and len(vectors) and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, distances(vectors, vectors[chosen[-1:]])[:, 0])
    return np.array(chosen, int)


def highest_scores(queries: np.ndarray, to_pivots: np.ndarray, rows: np.ndarray, ids: np.ndarray, known: np.ndarray, query_ids: np.ndarray, best: list[Best]) -> int:
    """Compare queries with rows, the most promising rows first; returns the comparisons made.

    ``to_pivots`` and ``known`` are the distances of queries and rows to the pivots.
    """
    made, squares = 0, (rows**2).sum(1)
    for start in range(0, len(queries), BOUNDS_AT_ONCE):
        part = slice(start, start + BOUNDS_AT_ONCE)
        apart = np.zeros((len(queries[part]), len(rows)))
        for p in range(known.shape[1]):
            np.maximum(apart, np.abs(to_pivots[part, p, None] - known[:, p]), out=apart)
        own = (queries[part] ** 2).sum(1)
        # a little is added because distances are rounded
        bounds = (own[:, None] + squares - apart**2) / 2 + 1e-9 * (own[:, None] + squares) + 1e-6
        for i, bound in enumerate(bounds, start):
            open_rows = np.flatnonzero(bound >= best[i].least)
            open_rows = open_rows[np.argsort(-bound[open_rows], kind="stable")]
            at, step = 0, 64
            while at < len(open_rows) and bound[open_rows[at]] >= best[i].least:
                chosen = open_rows[at : at + step]
                others = chosen[ids[chosen] != query_ids[i]]
                best[i].add(ids[others], rows[others] @ queries[i])
                made, at, step = made + len(chosen), at + step, step * 4
    return made


def exact_top_k(rows: DataFrame, queries: DataFrame, k: int = 10, pivots: int = 32) -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` rows of highest inner product.

    ``rows`` and ``queries`` hold (id, vector) as :func:`reelflow.llm.vectors.whole_numbers`
    gives them. A query is compared with all rows of other ids; with fewer than ``k`` of
    these, all are returned. Equal scores go to the smaller id. Rows that repeat an id count
    each; a repeated query counts once. Empty tables give an empty result.
    """
    sample = sample_vectors(rows, SAMPLE_ROWS)
    pivot_ids, pivot_rows = sample["id"].to_numpy(), np.empty((0, 0))
    if len(sample):
        pivot_rows = matrix(sample["vector"].combine_chunks())
        chosen = far_apart(pivot_rows, pivots)
        pivot_ids, pivot_rows = pivot_ids[chosen], pivot_rows[chosen]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = distances(matrix(batch["vector"]), pivot_rows).astype(np.float64)
            ends = np.arange(0, known.size + 1, len(pivot_rows), dtype=np.int32)
            known = pa.ListArray.from_arrays(pa.array(ends), pa.array(known.ravel()))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], known], ["id", "vector", "to_pivots"])

    found = []
    if len(sample):
        table = rows.select("id", "vector").mapInArrow(measure, "id long, vector array<double>, to_pivots array<double>")
        table = store(table, "pivot-table", ROWS_AT_ONCE)
        found = [
            store(_search(table, block, k, pivot_ids, pivot_rows), "highest-scores", ROWS_AT_ONCE)
            for block in query_blocks(queries.select("id", "vector"))
        ]
    if not found:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(first))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _search(table: DataFrame, block: pa.Table, k: int, pivot_ids: np.ndarray, pivot_rows: np.ndarray) -> DataFrame:
    """The best ``k`` rows of every partition for each query of ``block``, as far as they can count."""
    query_ids, queries = block["id"].to_numpy(), matrix(block["vector"].combine_chunks())
    to_pivots = distances(queries, pivot_rows)
    # pivots are rows themselves: no row below a query's k-th best pivot can be among its k best
    scores = np.where(pivot_ids == query_ids[:, None], -np.inf, queries @ pivot_rows.T)
    least = np.sort(scores, 1)[:, -k] if scores.shape[1] >= k else np.full(len(queries), -np.inf)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k, x) for x in least]
        for batch in batches:
            highest_scores(queries, to_pivots, matrix(batch["vector"]), batch["id"].to_numpy(), matrix(batch["to_pivots"]), query_ids, best)
        owners = np.repeat(query_ids, [len(x.ids) for x in best])
        ids, scores = (np.concatenate([getattr(x, part) for x in best]) for part in ("ids", "scores"))
        yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(ids), pa.array(scores.astype(np.int64))], ["query_id", "id", "score"])

    return table.mapInArrow(compare, FOUND)
