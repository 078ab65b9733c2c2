"""Time order and the global train/test cut.

The cut is by position in the total time order, not by a timestamp percentile, so
one timestamp can fall on both sides.  Positions come from :func:`number_rows`, which
never routes all rows through a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.operators.ordering import number_rows, temporal_order


def split_cut(rows: int, test_ratio: float = 0.2) -> int:
    """Rows on the train side: ``floor(rows * (1 - test_ratio))`` in double arithmetic."""
    return int(float(rows) * (1.0 - float(test_ratio)))


def sort_by_time(prepared: DataFrame, rows: int | None = None) -> DataFrame:
    """Prepared rows with ``pos``, their 1-based position in the total time order."""
    # (timestamp, row_id) spreads rows evenly; only profile-doubled copies tie on it
    return number_rows(prepared, temporal_order(), name="pos", rows=rows, range_keys=2)


@dataclass
class TemporalSplit:
    """Prepared rows with ``pos`` and ``split``; ``rows`` and ``cut`` are driver scalars."""

    table: DataFrame
    rows: int
    cut: int

    @property
    def train(self) -> DataFrame:
        return self.table.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.table.where(F.col("split") == "test")


def temporal_split(prepared: DataFrame, test_ratio: float = 0.2) -> TemporalSplit:
    """Number prepared rows in time order; the first ``cut`` positions are train."""
    rows = prepared.count()
    positioned = sort_by_time(prepared, rows)
    cut = split_cut(rows, test_ratio)
    split = F.when(F.col("pos") <= F.lit(cut), F.lit("train")).otherwise(F.lit("test"))
    table = positioned.select("pos", split.alias("split"), *prepared.columns)
    return TemporalSplit(table=table, rows=rows, cut=cut)
