"""Mix sources to target weights by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.llm.tables import store

#: What separates words when a document's size is counted.
SPACES = r"[\x20\x09-\x0D]+"
#: Rows of one source that share one slice of the random ranking, on average.
ROWS_PER_SLICE = 50_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_copies: float) -> DataFrame:
    """Target size of each source: its weight's part of ``share`` of all words.

    ``sizes`` has one row per source (source, source_size; more columns are kept). Sources take the weights in
    code-point order, null last, over and over. A target stops at ``max_copies`` times
    its source; the excess goes to the others by weight until none is above. Sorted by
    size per weight, the capped sources are a prefix of the table, so running sums find
    them in one pass.
    """
    nth = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary")))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (nth - 1) % len(weights) + 1)
    cap = F.col("source_size") * float(max_copies)
    table = sizes.withColumn("weight", weight).withColumn("cap", cap)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * float(share)
    left = budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.greatest(left, F.lit(0.0)) / weights_left
    table = table.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= F.col("cap"))
    shared = F.min(F.when(~F.col("full"), F.struct(F.col("cap") / F.col("weight"), F.col("level")))).over(everything)
    target = F.when(F.col("full"), F.col("cap")).otherwise(F.least("cap", shared["level"] * F.col("weight")))
    return table.withColumn("target", target).drop("weight", "cap", "level", "full")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_copies: float = 2.0,
    inclusion_odds: Column | None = None,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies, taken.

    A source whose target is r times its size gives every document floor(r) certain
    copies. The rest of the target is a Pareto order sample: each document draws a
    uniform number u and ranks by its random odds u / (1 - u) divided by its inclusion
    odds; the sample is the front of that ranking, cut where it reaches the wanted number
    of words. Only the ratio of inclusion odds within a source matters, since the cut
    fixes the sample's size. By default they grow with the square root of a document's
    words, which keeps long contexts in sources that are thinned out.

    The ranking of a source is never gathered: it is cut into slices of the rank, word
    counts of the slices find the one in which the target falls, and only that slice is
    ordered row by row.

    Draws depend on id and text alone, so reruns agree. Rows that repeat both share one
    draw and are taken or left together. Null or empty texts have size 0 and are never
    taken; null sources form one source. An empty table gives an empty result. Other
    columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    odds = F.sqrt("size") if inclusion_odds is None else F.greatest(inclusion_odds.cast("double"), F.lit(0.0))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text), 11) + 0.5) / float(1 << 53)
    ranked = docs.withColumns({"size": word_count(text), "draw": draw})
    ranked = ranked.select("doc_id", "source", "size", (F.col("draw") / (1 - F.col("draw")) / (odds + 1e-9)).alias("rank"))
    ranked = store(ranked, "mix-ranked")

    totals = ranked.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_rows"), F.exp(F.avg(F.log("rank"))).alias("centre")
    )
    targets = source_targets(totals, weights, share, max_copies)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    wanted = F.col("target") - F.col("whole") * F.col("source_size")
    plan = store(targets.withColumn("whole", whole).withColumn("wanted", wanted), "mix-plan")

    # slices hold equal stretches of rank / (rank + centre), which runs from 0 to 1
    n_slices = F.greatest(F.lit(16.0), F.col("n_rows") / ROWS_PER_SLICE)
    rows = _per_source(ranked, plan).withColumn("slice", F.floor(F.col("rank") / (F.col("rank") + F.col("centre")) * n_slices))
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    edges = slices.where((F.col("before") < F.col("wanted")) & (F.col("before") + F.col("words") >= F.col("wanted")))
    edges = store(edges.select("source", F.col("slice").alias("edge"), "before"), "mix-edges")

    # a document belongs to the sample if the cut falls behind its middle
    along = Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = _per_source(rows, edges).where(F.col("slice") == F.col("edge"))
    inside = inside.withColumn("middle", F.col("before") + F.sum("size").over(along) - F.col("size") / 2)
    cuts = inside.groupBy("source").agg(F.max(F.when(F.col("middle") <= F.col("wanted"), F.col("rank"))).alias("cut"))
    cuts = store(_per_source(edges, cuts), "mix-cuts")

    rows = _per_source(rows, cuts, "left")
    front = (F.col("slice") < F.col("edge")) | (F.col("slice") == F.col("edge")) & (F.col("rank") <= F.col("cut"))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce(front, F.lit(False)).cast("long")).otherwise(0)
    rows = rows.withColumn("copies", copies.cast("long")).withColumn("taken", F.col("copies") * F.col("size"))
    return rows.select("doc_id", "source", "size", "source_size", "target", "copies", "taken")


def word_count(text: Column) -> Column:
    """Number of words in a text without nulls."""
    inner = F.btrim(text, F.lit(" \t\n\v\f\r"))
    return F.when(inner == "", 0).otherwise(F.size(F.split(inner, SPACES))).cast("long")


def _per_source(rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of ``table``, which has at most one row per source."""
    table = table.withColumnRenamed("source", "_of")
    return rows.join(table, rows["source"].eqNullSafe(table["_of"]), how).drop("_of")
