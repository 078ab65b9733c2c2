"""The learning curve's ends: all train rows give the experiment's own figures, none give chance."""

from dataclasses import replace

import pytest

from reelflow.plans import jobs
from reelflow.plans.experiment import experiment


def test_all_rows_and_none(spark, small_dir, monkeypatch):
    exp = experiment(spark, small_dir)
    quick = replace(exp.params, gbt_rounds=3)
    monkeypatch.setattr(exp, "params", quick)
    none, half, whole = jobs.learning_curve(spark, small_dir, (0.0, 0.5, 1.0)).collect()
    own = jobs.popularity_baseline_eval(spark, small_dir).first()
    assert (whole["train_rows"], whole["base_auc"]) == (own["train_rows"], pytest.approx(own["auc"]))
    assert half["train_rows"] == own["train_rows"] // 2 and 0.5 < half["adv_auc"] < 1
    assert tuple(none) == (0.0, 0, 0.5, None, None)
