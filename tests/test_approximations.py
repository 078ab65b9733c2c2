"""Approximate per-video summaries stay within their stated error of the exact figures."""

from __future__ import annotations

import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from data_folders import data_root
from reelflow.functions import labels
from reelflow.plans import jobs
from reelflow.plans.experiment import experiment


@pytest.fixture(scope="module")
def mid_dir() -> str:
    return str(Path(data_root()) / "sf0.01")


def test_distinct_viewers_within_bounds(spark, mid_dir):
    prepared = experiment(spark, mid_dir).prepared.where(F.col("item_id").isNotNull())
    exact = prepared.groupBy("item_id").agg(F.count(F.lit(1)).alias("v"), F.countDistinct("user_id").alias("d"))
    got = jobs.approx_distinct_viewers_per_item(spark, mid_dir).join(exact, "item_id").collect()
    assert len(got) == exact.count()
    errors = [abs(r["viewers_est"] - r["d"]) / r["d"] for r in got]
    assert all(r["views"] == r["v"] for r in got)
    assert all(r["viewers_est"] == r["d"] for r in got if r["d"] <= 100)
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_completion_quantiles_within_rank_error(spark, mid_dir):
    prepared = experiment(spark, mid_dir).prepared.where(F.col("item_id").isNotNull())
    rates = prepared.select("item_id", labels.completion_rate().alias("r")).where(F.col("r").isNotNull())
    per_item = {}
    for row in rates.collect():
        per_item.setdefault(row["item_id"], []).append(row["r"])
    got = jobs.approx_completion_quantiles(spark, mid_dir).collect()
    assert len(got) == len(per_item)
    for row in got:
        values = sorted(per_item[row["item_id"]])
        n = len(values)
        assert row["n"] == n
        slack = max(1.0, 0.01 * n)
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(rk - q * n) for rk in ranks) <= slack + 1


def test_heavy_items_and_approximate_auc(spark, mid_dir):
    prepared = experiment(spark, mid_dir).prepared
    positives = prepared.where((F.col("is_effective") == 1) & F.col("item_id").isNotNull())
    total = positives.count()
    counts = {r["item_id"]: r["c"] for r in positives.groupBy("item_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["item_id"]: r["est_positives"] for r in jobs.approx_heavy_items(spark, mid_dir).collect()}
    assert {i for i, c in counts.items() if c > 0.005 * total} <= set(got)
    assert all(counts[i] >= 0.004 * total and abs(got[i] - counts[i]) <= 0.001 * total for i in got)
    exact = jobs.popularity_baseline_eval(spark, mid_dir).first()
    approx = jobs.approx_popularity_auc(spark, mid_dir).first()
    assert approx["rows"] == exact["test_rows"]
    assert math.isclose(approx["auc_est"], exact["auc"], abs_tol=0.005)
