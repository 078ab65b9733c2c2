"""Default parameters of the experiment, each overridable per call."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Params:
    """Knobs of preparation, splitting, recall and ranking.

    The defaults are the experiment's settings: a view is effective at 80% completion,
    the last 20% of views in time order are held out, recall keeps 20 neighbours per
    video, seeds from the last 5 views and returns 100 candidates, the cascade keeps
    50 after the rough ranker and 10 after the fine ranker.
    """

    completion_threshold: float = 0.8
    test_ratio: float = 0.2
    popular_k: int = 10
    pool_size: int = 100
    pool_score: float = 0.001
    neighbors: int = 20
    seeds: int = 5
    candidates: int = 100
    rough_keep: int = 50
    fine_keep: int = 10
    seed: int = 42
    gbt_rounds: int = 100
    gbt_step: float = 0.1
    gbt_depth: int = 3
    gbt_bins: int = 32
    # rows per side of one salted co-occurrence join group; bounds the pairs per task
    pair_chunk: int = 512
