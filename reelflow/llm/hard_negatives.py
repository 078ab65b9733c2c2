"""Hard negatives for contrastive training, found exactly with an inverted multi-index.

Two codebooks, one for each half of a vector, cut the table into cells: a row belongs to the
nearest codeword of either half. A search visits cells in the order of the most that any of
their rows can score, which is the sum of two half-scores: the query's product with the
codeword plus its length times the radius, the largest distance of a row from the codeword.
It ends as soon as every window of scores asked for is certified: its list is full and no
cell left can improve it, or all cells left lie below the window. Results are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.llm.tables import shuffle_partitions, store
from reelflow.llm.vectors import Best, matrix, query_blocks, sample_vectors

#: Codewords are learnt from so many rows.
SAMPLE_ROWS = 8192
#: Rows whose cells a task visits together, and rows gathered from cells for one comparison.
ROWS_AT_ONCE, COMPARED_AT_ONCE = 16384, 512


class Range(NamedTuple):
    """The best rows whose score lies between two bounds, both included; ``key`` tells ranges apart."""

    key: int
    low: float
    high: float
    best: Best

    def certified(self, most: float) -> bool:
        """Whether rows scoring at most ``most`` cannot change the list."""
        return most < self.low or most < self.best.least


def codebook(half: np.ndarray, size: int, turns: int = 8) -> np.ndarray:
    """At most ``size`` means of groups of near rows."""
    distinct = np.unique(half, axis=0)
    words = distinct[np.random.default_rng(3).permutation(len(distinct))[:size]]
    for _ in range(turns):
        code = nearest(half, words)
        filled = np.unique(code)
        words[filled] = np.stack([half[code == i].mean(0) for i in filled])
    return words


def nearest(half: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Number of the codeword nearest to each row."""
    return ((words**2).sum(1) - 2 * half @ words.T).argmin(1)


class Cells:
    """Some rows of the index, laid out cell by cell, with the radii of their codewords."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, codes: np.ndarray, books: tuple[np.ndarray, np.ndarray]):
        order = np.lexsort((codes[:, 1], codes[:, 0]))
        self.ids, self.labels, self.rows, codes = ids[order], labels[order], rows[order], codes[order]
        self.words, self.radii, places = [], [], []
        for half, part, book in zip((0, 1), halves(self.rows), books):
            used, place = np.unique(codes[:, half], return_inverse=True)
            radius = np.zeros(len(used))
            np.maximum.at(radius, place, np.sqrt(((part - book[codes[:, half]]) ** 2).sum(1)))
            self.words.append(book[used])
            self.radii.append(radius)
            places.append(place)
        cell = places[0] * len(self.words[1]) + places[1]
        filled, first = np.unique(cell, return_index=True)
        self.spans = dict(zip(filled.tolist(), zip(first.tolist(), np.append(first[1:], len(cell)).tolist())))

    def half_scores(self, queries: np.ndarray) -> list[np.ndarray]:
        """For each half, the most that a row of each codeword can add to each query's score."""
        parts = zip(halves(queries), self.words, self.radii)
        return [q @ words.T + np.sqrt((q**2).sum(1))[:, None] * radii for q, words, radii in parts]

    def by_bound(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """(bound, start, end) of every filled cell, highest bounds first, given one query's half-scores."""
        a, b = np.argsort(-first), np.argsort(-second)
        first, second, width = first[a].tolist(), second[b].tolist(), len(b)
        a, b = a.tolist(), b.tolist()
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < width:
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            if span := self.spans.get(a[i] * width + b[j]):
                yield -bound, *span

    def search(self, query: np.ndarray, own_id: int, label: int, same: bool, windows: list[Range], first: np.ndarray, second: np.ndarray) -> None:
        """Fill a query's windows with rows of its own label, or of other labels."""
        slack = 1e-6 + 1e-9 * float(query @ query)  # bounds are rounded
        waiting, size = [], 0
        for bound, start, end in self.by_bound(first, second):
            if all(w.certified(bound + slack) for w in windows):
                break
            waiting.append(np.arange(start, end))
            size += end - start
            if size >= COMPARED_AT_ONCE:
                self._compare(np.concatenate(waiting), query, own_id, label, same, windows)
                waiting, size = [], 0
                # only here, since rows that wait may still belong to any window
                windows = [w for w in windows if not w.certified(bound + slack)]
        if waiting:
            self._compare(np.concatenate(waiting), query, own_id, label, same, windows)

    def _compare(self, rows: np.ndarray, query: np.ndarray, own_id: int, label: int, same: bool, windows: list[Range]) -> None:
        fit = rows[((self.labels[rows] == label) == same) & (self.ids[rows] != own_id)]
        ids, scores = self.ids[fit], self.rows[fit] @ query
        for w in windows:
            inside = (scores >= max(w.low, w.best.least)) & (scores <= w.high)
            w.best.add(ids[inside], scores[inside])


def halves(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the second half of all components."""
    return rows[:, : rows.shape[1] // 2], rows[:, rows.shape[1] // 2 :]


def index_rows(rows: DataFrame, codewords: int) -> tuple[DataFrame, tuple[np.ndarray, np.ndarray]]:
    """``rows`` stored by cell, with the two codebooks; large cells are spread over partitions."""
    sample = sample_vectors(rows, SAMPLE_ROWS)
    vectors = matrix(sample["vector"].combine_chunks())
    books = tuple(codebook(part, codewords) for part in halves(vectors))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [pa.array(nearest(part, book).astype(np.int32)) for part, book in zip(halves(matrix(batch["vector"])), books)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *codes], ["id", "vector", "label", "first", "second"])

    table = rows.select("id", "vector", F.col("label").cast("long")).mapInArrow(encode, "id long, vector array<double>, label long, first int, second int")
    table = table.repartitionByRange(shuffle_partitions(rows), "first", "second", "id")
    return store(table, "multi-index", ROWS_AT_ONCE), books


def _visit(index: DataFrame, books: tuple[np.ndarray, np.ndarray], block: pa.Table, ranges: list[list[tuple[int, float, float]]], k: int, same: bool) -> DataFrame:
    """(anchor_id, key, rank, id, score): the best rows in each of the ranges (key, low, high) of each anchor."""
    anchors, queries, labels = block["id"].to_numpy(), matrix(block["vector"].combine_chunks()), block["label"].to_numpy()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = [[Range(*x, Best(k)) for x in own] for own in ranges]
        for batch in filter(len, batches):
            codes = np.stack([batch["first"].to_numpy(), batch["second"].to_numpy()], 1)
            cells = Cells(batch["id"].to_numpy(), batch["label"].to_numpy(), matrix(batch["vector"]), codes, books)
            first, second = cells.half_scores(queries)
            for i, own in enumerate(windows):
                cells.search(queries[i], anchors[i], labels[i], same, own, first[i], second[i])
        found = [(anchor, w) for anchor, own in zip(anchors, windows) for w in own if len(w.best.ids)]
        sizes = [len(w.best.ids) for _, w in found]
        columns = [
            np.repeat(np.array([anchor for anchor, _ in found], np.int64), sizes),
            np.repeat(np.array([w.key for _, w in found], np.int64), sizes),
            np.concatenate([w.best.ids for _, w in found] or [np.empty(0, np.int64)]),
            np.concatenate([w.best.scores for _, w in found] or [np.empty(0)]).astype(np.int64),
        ]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["anchor_id", "key", "id", "score"])

    found = store(index.mapInArrow(search, "anchor_id long, key long, id long, score long"), "range-rows", ROWS_AT_ONCE)
    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, codewords: int = 16
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` and ``anchors`` hold (id, vector, label), vectors as
    :func:`reelflow.llm.vectors.whole_numbers` gives them. An anchor's positives are the
    ``positives`` rows of its label with the highest inner product. For each of them, its
    negatives are the ``negatives`` best rows of other labels that score from ``least`` to
    ``most`` percent of the positive's score. Equal scores go to the smaller id. With fewer
    rows, all are taken; an anchor without positives or negatives has no rows. Rows without
    label take no part, rows that repeat an id count each, a repeated anchor counts once.
    """
    rows, anchors = (x.select("id", "vector", "label").where("label is not null") for x in (rows, anchors))
    index, books = (None, None) if rows.isEmpty() else index_rows(rows, codewords)
    found = []
    for block in query_blocks(anchors) if index else ():
        near = _visit(index, books, block, [[(0, -np.inf, np.inf)]] * len(block), positives, same=True)
        near = store(near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("key")), "positives")
        # at most ``positives`` ranges for each anchor of the block
        ranges = {anchor: [] for anchor in block["id"].to_pylist()}
        for anchor, score in near.select("anchor_id", "key").distinct().collect():
            low, high = -(-score * least // 100), score * most // 100
            if low <= high:
                ranges[anchor].append((score, low, high))
        found.append(near.join(_visit(index, books, block, list(ranges.values()), negatives, same=False), ["anchor_id", "key"]))
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not found:
        return rows.sparkSession.createDataFrame([], columns)
    return reduce(DataFrame.unionByName, found).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), F.col("key").alias("positive_score"), F.col("score").alias("negative_score")
    )
