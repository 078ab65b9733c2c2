"""Every job with an exact SQL statement of its result matches DuckDB on the same tables."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows, duckdb_result

from reelflow.plans import jobs
from reelflow.plans.reference_sql import BY_JOB


@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_small_tables(spark, small_dir, name):
    got = getattr(jobs, name)(spark, small_dir).toPandas()
    assert_same_rows(got, duckdb_result(small_dir, BY_JOB[name]))


@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_odd_tables(spark, odd_dir, name):
    """Nulls, NaN, repeated rows and repeated profile keys."""
    got = getattr(jobs, name)(spark, odd_dir).toPandas()
    assert_same_rows(got, duckdb_result(odd_dir, BY_JOB[name]))
