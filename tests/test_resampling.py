"""The interval of the AUC lift against redrawing users one by one. The scores are made up."""

import numpy as np
import pandas as pd
import pytest

from reelflow.operators.resampling import auc_lift_intervals


def auc(score, y, weight):
    """Weighted ROC AUC over all distinct scores; ties count one half."""
    _, place = np.unique(score, return_inverse=True)
    positive, negative = (np.bincount(place, weight * (y == k)) for k in (1, 0))
    return (positive * (np.cumsum(negative) - negative / 2)).sum() / (positive.sum() * negative.sum())


def scored_views(users=150):
    """Users differ in activity and in how well the scores suit them."""
    dice = np.random.default_rng(5)
    user = np.repeat(np.arange(users) - 3, dice.integers(1, 60, users))
    taste = dice.normal(0, 1, users)[user + 3]
    y = (dice.normal(0, 1, len(user)) + taste > 0).astype(int)
    base = np.round(y * 0.4 + dice.normal(0, 1, len(user)), 1)
    return pd.DataFrame({"user_id": user, "is_effective": y, "base": base, "good": y + dice.normal(0, 1, len(user)), "same": base})


def test_interval_equals_redrawn_users(spark):
    data = scored_views()
    got = {r["model"]: r for r in auc_lift_intervals(spark.createDataFrame(data), "base", ["good", "same"]).collect()}
    users, who = np.unique(data["user_id"], return_inverse=True)
    dice, lifts = np.random.default_rng(1), []
    for _ in range(2000):
        weight = np.bincount(dice.integers(0, len(users), len(users)), minlength=len(users))[who]
        base, good = (auc(data[m], data["is_effective"], weight) for m in ("base", "good"))
        lifts.append((good - base) / base * 100)
    low, high = np.quantile(lifts, [0.025, 0.975])
    row = got["good"]
    assert row["users"] == len(users) and row["better"] is True
    assert abs(row["low_pct"] - low) <= 0.15 * (high - low) and abs(row["high_pct"] - high) <= 0.15 * (high - low)
    assert (got["same"]["low_pct"], got["same"]["high_pct"], got["same"]["better"]) == (0.0, 0.0, False)


@pytest.mark.parametrize("rows", [[], [(1, 1, 0.5, 0.7), (2, 1, 0.1, 0.2)]])
def test_no_interval_without_two_classes(spark, rows):
    scored = spark.createDataFrame(rows, "user_id long, is_effective int, base double, adv double")
    row = auc_lift_intervals(scored, "base", ["adv"], redraws=20).first()
    assert tuple(row) == ("adv", len(rows), None, None, None, None, None, None)
