"""How far a model's lead depends on which users were tested: intervals by redrawing users.

A redraw gives every user a random number of copies (Poisson with mean 1, the limit of
drawing users with replacement), and all rows of a user count that often. The copies follow
from the seed and the user's id alone, so each task counts its rows for all redraws in one
pass, wherever a user's rows lie. Scores are counted in quantile bins; the small error of
the bins is taken out again by centring the interval on the exact lift.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.operators.evaluation import exact_auc
from reelflow.operators.ordering import bucketize, quantile_splits

INTERVAL = "model string, users bigint, base_auc double, adv_auc double, lift_pct double, low_pct double, high_pct double, better boolean"


def _copies(users: np.ndarray, redraws: int, seed: int) -> np.ndarray:
    """Copies per user and redraw; the first column is the undisturbed 1."""
    out = np.ones((len(users), redraws + 1), np.uint8)
    for row, user in zip(out, users.astype(np.int64).view(np.uint64)):
        key = np.array([seed, user], np.uint64)
        row[1:] = np.random.Generator(np.random.Philox(key=key)).poisson(1.0, redraws)
    return out


def _binned_auc(counts: np.ndarray) -> float | None:
    """AUC from negatives and positives in turn, bin by bin in order of the score."""
    negative, positive = counts[0::2].astype(float), counts[1::2].astype(float)
    pairs = negative.sum() * positive.sum()
    below = np.cumsum(negative) - negative / 2
    return float((positive * below).sum() / pairs) if pairs else None


def redrawn_aucs(scored: DataFrame, scores: Sequence[str], label: str, redraws: int, bins: int, seed: int) -> DataFrame:
    """(model, redraw, auc) for each score column; redraw 0 is the data as they are."""
    rows = scored.where("user_id is not null")
    for i, score in enumerate(scores):
        rows = bucketize(rows, score, quantile_splits(rows, score, bins), f"_bin{i}")
    rows = rows.select("user_id", (F.col(label) == 1).cast("int").alias("_y"), *[F.col(f"_bin{i}").cast("int") for i in range(len(scores))])
    cells = 2 * (bins + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(scores), cells, redraws + 1), np.int64)
        for batch in batches:
            user, positive, *found = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            users, who = np.unique(user, return_inverse=True)
            copies = _copies(users, redraws, seed)
            for table, bin_ in zip(counts, found):
                cell = 2 * bin_ + positive
                order = np.argsort(cell)
                starts = np.flatnonzero(np.diff(cell[order], prepend=-1))
                if len(starts):
                    table[cell[order][starts]] += np.add.reduceat(copies[who[order]], starts, axis=0, dtype=np.int64)
        for model, table in zip(scores, counts):
            columns = [pa.array([model] * (redraws + 1)), pa.array(range(redraws + 1), pa.int32()), pa.array(list(table.T), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["model", "redraw", "counts"])

    def total(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"model": [key[0]], "redraw": [key[1]], "auc": [_binned_auc(np.sum(parts["counts"].to_list(), axis=0))]})

    counted = rows.mapInArrow(count, "model string, redraw int, counts array<bigint>")
    return counted.groupBy("model", "redraw").applyInPandas(total, "model string, redraw int, auc double")


def _lift(base: float | None, adv: float | None) -> float | None:
    return (adv - base) / base * 100 if base and adv is not None else None


def auc_lift_intervals(
    scored: DataFrame, base: str, challengers: Sequence[str], label: str = "is_effective", redraws: int = 500, bins: int = 500, seed: int = 42
) -> DataFrame:
    """One row per challenger: its AUC lift over ``base`` in percent, with a 95% interval.

    ``scored`` holds user_id, the label and one column per score, none of them null. Redraws
    without a defined lift don't count; the interval is null where the lift is. ``better``
    tells whether the whole interval lies above 0.
    """
    models = [base, *challengers]
    exact = {m: exact_auc(scored, m, label).first()["auc"] for m in models}
    users = scored.select(F.count_distinct("user_id")).first()[0]
    # one figure per model and redraw, whatever the size of the input
    found = {(m, i): auc for m, i, auc in redrawn_aucs(scored, models, label, redraws, bins, seed).toLocalIterator()}
    rows = []
    for model in challengers:
        lift, low, high = _lift(exact[base], exact[model]), None, None
        binned, *redrawn = [_lift(found.get((base, i)), found.get((model, i))) for i in range(redraws + 1)]
        redrawn = [x for x in redrawn if x is not None]
        if lift is not None and redrawn:
            low, high = (float(x) for x in np.quantile(redrawn, [0.025, 0.975]) + (lift - binned))
        rows.append((model, users, exact[base], exact[model], lift, low, high, None if low is None else low > 0))
    return scored.sparkSession.createDataFrame(rows, INTERVAL)
