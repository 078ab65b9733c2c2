"""Exact positions and running aggregates without funnelling rows into one task.

Three tools:

* :func:`number_rows` gives every row its exact 1-based position in a total order,
  optionally restarting per group.  Rows are range-partitioned on the order (the
  sampler splits even one heavy key across partitions), sorted inside each partition
  and stored once; a table with one row per (partition, group) run then yields each
  run's offset.  No window ever spans a whole group.
* :func:`prefix_before` computes, per row, an aggregate (sum or max) over all rows
  strictly before it in one numeric order.  Quantile bounds split the order into
  balanced buckets; a window runs inside each bucket and a small per-bucket table
  supplies what came before the bucket.
* :func:`kth_smallest` finds the k-th smallest value of a unique integer column by
  narrowing histograms, so a row cap never sorts the whole input.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.session import materialize
from reelflow.sources.schemas import PROFILE_COLUMNS


# rows per range partition or bucket: about 300 MB of prepared rows in memory
ROWS_PER_PARTITION = 2_000_000
ROWS_PER_PARTITION_CONF = "spark.reelflow.rowsPerPartition"


def default_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(df: DataFrame, rows: int | None = None) -> int:
    """Range partitions for ``df``: enough that each holds a bounded number of rows.

    Never fewer than ``spark.sql.shuffle.partitions``; the row target can be set with
    ``spark.reelflow.rowsPerPartition``.  ``rows`` saves a count when it is known.
    """
    per_part = int(df.sparkSession.conf.get(ROWS_PER_PARTITION_CONF, str(ROWS_PER_PARTITION)))
    if rows is None:
        rows = df.count()
    return max(default_partitions(df), -(-rows // max(per_part, 1)))


def temporal_order() -> list[Column]:
    """Total time order of prepared rows.

    Timestamp ascending with missing times last, then the log position, then the
    profile columns (nulls first) so that rows doubled by repeated profiles are ordered
    too; rows still tied are identical in every column.
    """
    return [
        F.col("timestamp").asc_nulls_last(),
        F.col("row_id").asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in PROFILE_COLUMNS],
    ]


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    within: Sequence[str] = (),
    name: str = "pos",
    partitions: int | None = None,
    rows: int | None = None,
    range_keys: int | None = None,
) -> DataFrame:
    """Add ``name``: the row's 1-based position in ``order``, restarting per ``within`` group.

    The result is backed by a stored table, so positions are fixed once computed and
    survive executor loss.  Without ``partitions`` the range partitions are sized by
    :func:`partitions_for` (``rows`` saves its count when known).  ``range_keys``
    limits range partitioning to the first keys of ``order`` when they already spread
    rows evenly; rows tied on them share a partition and the full order sorts them.
    """
    n_parts = partitions or partitions_for(df, rows)
    keys = [F.col(c).asc_nulls_first() for c in within] + list(order)
    spread = keys if range_keys is None else keys[: len(within) + range_keys]
    ranged = (
        df.repartitionByRange(n_parts, *spread)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    stored = materialize(ranged, "numbered")

    group = ["_part", *within]
    runs = stored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_seq").alias("_first")
    )
    earlier = Window.partitionBy(*within) if within else Window.partitionBy()
    earlier = earlier.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        *[F.col(c).alias(f"_r_{c}") for c in group],
        "_first",
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_before"),
    )
    # stored once, so later readers of the numbered table never re-aggregate it
    runs = materialize(runs, "offsets")
    if not within:
        # one row per partition: a size bounded by the partition count
        runs = F.broadcast(runs)
    cond = [stored["_part"] == runs["_r__part"]] + [
        stored[c].eqNullSafe(runs[f"_r_{c}"]) for c in within
    ]
    joined = stored.join(runs, cond, "inner")
    position = (F.col("_before") + F.col("_seq") - F.col("_first") + F.lit(1)).cast("long")
    return joined.select(*[stored[c] for c in df.columns], position.alias(name))


def quantile_splits(df: DataFrame, column: str, buckets: int, rel_err: float = 0.001) -> list[float]:
    """Strictly increasing bucket splits from approximate quantiles, open at both ends."""
    if buckets <= 1:
        return [-math.inf, math.inf]
    probes = [i / buckets for i in range(1, buckets)]
    bounds = [b for b in df.approxQuantile(column, probes, rel_err) if b is not None]
    inner = sorted({float(b) for b in bounds if math.isfinite(b)})
    return [-math.inf, *inner, math.inf]


def bucketize(df: DataFrame, column: str, splits: list[float], out: str = "_bucket") -> DataFrame:
    """Monotone bucket index of a non-null numeric column (binary search, JVM side)."""
    if len(splits) < 3:
        return df.withColumn(out, F.lit(0.0))
    return Bucketizer(splits=splits, inputCol=column, outputCol=out, handleInvalid="keep").transform(
        df
    )


def prefix_before(
    df: DataFrame,
    order_col: str | Sequence[str],
    value_col: str,
    how: str,
    out: str,
    by: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out``: ``how`` (``"sum"`` or ``"max"``) of ``value_col`` over rows strictly
    before each row in ``order_col`` order, within ``by`` groups.

    ``order_col`` is one column or several, without nulls.  Rows tied on it count as
    following each other in any order.  Rows before the first get null.
    """
    order = [order_col] if isinstance(order_col, str) else list(order_col)
    agg = {"sum": F.sum, "max": F.max}[how]
    n_buckets = buckets or partitions_for(df)
    if n_buckets > 1:
        ranged = df.repartitionByRange(n_buckets, *order).withColumn("_bucket", F.spark_partition_id())
        keyed = materialize(ranged, "ranges")
    else:
        keyed = df.withColumn("_bucket", F.lit(0))
    local_w = (
        Window.partitionBy(*by, "_bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = keyed.withColumn("_local", agg(value_col).over(local_w))
    if n_buckets <= 1:
        # one bucket: nothing lies before it, so the window alone is the answer
        return local.withColumn(out, F.col("_local")).drop("_bucket", "_local")

    totals = keyed.groupBy(*by, "_bucket").agg(agg(value_col).alias("_bucket_total"))
    prior_w = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy("_bucket")
    prior_w = prior_w.rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*by, "_bucket", agg("_bucket_total").over(prior_w).alias("_prior"))
    if not by:
        totals = F.broadcast(totals)

    # group keys may be null (a null day is a group of its own), so match them null-safely
    totals = totals.select(*[F.col(c).alias(f"_t_{c}") for c in by], F.col("_bucket").alias("_t_bucket"), "_prior")
    cond = [local["_bucket"] == totals["_t_bucket"]] + [local[c].eqNullSafe(totals[f"_t_{c}"]) for c in by]
    joined = local.join(totals, cond, "left").drop(*[f"_t_{c}" for c in by], "_t_bucket")
    if how == "sum":
        combined = F.when(
            F.col("_prior").isNull() & F.col("_local").isNull(), F.lit(None)
        ).otherwise(F.coalesce(F.col("_prior"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0)))
    else:
        combined = F.greatest(F.col("_prior"), F.col("_local"))
    return joined.withColumn(out, combined).drop("_bucket", "_prior", "_local")


def kth_smallest(df: DataFrame, column: str, k: int, fanout: int = 1024, exact_band: int = 200_000):
    """The k-th smallest value of a unique, non-null integer column (None if empty).

    Each pass counts rows in ``fanout`` equal-width slices of the current band and keeps
    the slice holding the k-th value; once a band holds at most ``exact_band`` rows it
    is ordered directly.  Every pass is an aggregation with at most ``fanout`` groups.
    """
    col = F.col(column)
    stats = df.agg(F.count(col).alias("n"), F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    if n == 0 or k <= 0:
        return None
    if k >= n:
        return hi
    base, band_rows = 0, n
    while True:
        band = df.where((col >= F.lit(lo)) & (col <= F.lit(hi)))
        if band_rows <= exact_band or hi - lo + 1 <= fanout:
            need = k - base
            top = band.select(col.alias("v")).orderBy("v").limit(need)
            return top.agg(F.max("v")).first()[0]
        width = -(-(hi - lo + 1) // fanout)
        slot = F.floor(
            (col.cast("decimal(21,0)") - F.lit(lo).cast("decimal(21,0)")) / F.lit(width)
        ).cast("long")
        hist = sorted(
            (r["b"], r["c"]) for r in band.groupBy(slot.alias("b")).agg(F.count(F.lit(1)).alias("c")).collect()
        )
        for b, c in hist:
            if base + c >= k:
                lo, hi, band_rows = lo + b * width, min(hi, lo + b * width + width - 1), c
                break
            base += c
