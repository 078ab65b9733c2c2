"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.tables import store

#: Links that one task contracts.
LINKS_PER_TASK = 250_000


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from every node of a partition to the smallest node it is connected with there."""
    up = {}

    def root(x: int) -> int:
        while (y := up.setdefault(x, x)) != x:
            up[x] = x = up[y]
        return x

    for batch in batches:
        for u, v in zip(batch["u"].to_pylist(), batch["v"].to_pylist()):
            u, v = root(u), root(v)
            up[max(u, v)] = min(u, v)
    pairs = [(x, root(x)) for x in up]
    pairs = [(u, v) for u, v in pairs if u != v]
    yield pa.RecordBatch.from_pydict({"u": pa.array([u for u, _ in pairs], pa.int64()), "v": pa.array([v for _, v in pairs], pa.int64())})


def _all_stars(edges: DataFrame) -> bool:
    """Whether every larger end ``u`` has one link, and none is the smaller end of another."""
    up = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    down = edges.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    nodes = up.unionByName(down).groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up + down > 1 and up > 0").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is its smallest node.

    Each task first contracts its share of the links to stars, which are merged in turns.
    Each turn hangs the larger neighbours of every node onto its smallest one, then the
    smaller ones likewise, until every link leads straight to its component. The number of
    turns grows with the logarithm of the longest path. Links of a node to itself or with a
    null are ignored.
    """
    edges = store(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")), "links")
    tasks = -(-edges.count() // LINKS_PER_TASK) or 1
    dealt = edges.coalesce(1) if tasks == 1 else edges.repartition(tasks)
    edges = store(dealt.mapInArrow(_contracted, "u long, v long"), "links")
    while tasks > 1 and not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        hung = small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = store(hung.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
