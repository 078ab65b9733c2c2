"""Vectors of whole numbers, in tables and as numpy matrices, and running lists of best rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.tables import store

#: Queries that one pass over the searched rows answers; so many are held by every task.
QUERIES_AT_ONCE = 2048


def whole_numbers(rows: DataFrame, id_column: str, vector: str, scale: int, extra: Sequence[Column] = ()) -> DataFrame:
    """(id, vector, and ``extra`` columns), each component ``x`` as ``floor(scale * x)``.

    Rows without an id or vector, or with a null, NaN or infinite component, are left out.
    Shorter vectors are filled up with zeros, to two components at least. Products of vectors are exact below 2**53.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = rows.where(F.col(id_column).isNotNull() & finite)
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    good = good.select(F.col(id_column).cast("long").alias("id"), scaled.alias("vector"), *extra)
    least, most = good.agg(F.min(F.size("vector")), F.greatest(F.lit(2), F.max(F.size("vector")))).first()
    if least is None or least == most:
        return good
    return good.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), most - F.size("vector"))))


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of an Arrow column of lists of equal length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1 if len(column) else 0)


def sample_vectors(rows: DataFrame, size: int) -> pa.Table:
    """Id and vector of at most ``size`` rows, chosen by the hash of their ids."""
    return rows.select("id", "vector").orderBy(F.xxhash64("id"), "id", "vector").limit(size).toArrow()


def query_blocks(queries: DataFrame, at_once: int = QUERIES_AT_ONCE) -> Iterator[pa.Table]:
    """The queries, one row per id, in blocks of about ``at_once`` rows.

    Of rows that repeat an id, the one with the smallest columns counts.
    """
    others = [c for c in queries.columns if c != "id"]
    one = queries.groupBy("id").agg(F.min(F.struct(*others)).alias("row")).select("id", "row.*")
    one = store(one, "queries")
    blocks = -(-one.count() // at_once)
    for i in range(blocks):
        yield one.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i).orderBy("id").toArrow()


class Best:
    """The ``k`` rows of highest score met so far; of equal scores, the smaller ids."""

    def __init__(self, k: int, least: float = -np.inf):
        self.k, self.least = k, least
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take rows in; once ``k`` are known, ``least`` is the lowest score that can still enter."""
        keep = scores >= self.least
        if not keep.any():
            return
        ids, scores = np.concatenate([self.ids, ids[keep]]), np.concatenate([self.scores, scores[keep]])
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.k:
            self.least = max(self.least, self.scores[-1])
