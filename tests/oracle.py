"""Comparison of a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ("interactions", "user_features", "rec_requests")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        col = df[c]
        if str(col.dtype).startswith("datetime64") or (
            col.dtype == object and col.map(lambda v: hasattr(v, "isoformat")).any()
        ):
            df[c] = pd.to_datetime(col).dt.strftime("%Y-%m-%d %H:%M:%S").fillna("None")
        elif col.dtype == object:
            df[c] = col.astype(str)
    return df.sort_values(list(df.columns), na_position="first").reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> None:
    """Equal as multisets of rows; floating columns within ``rtol``; NaN and null equal."""
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    g, e = _normalise(got), _normalise(expected)
    for c in g.columns:
        a, b = g[c], e[c]
        if a.dtype.kind == "f" or b.dtype.kind == "f":
            a = pd.to_numeric(a, errors="coerce").astype(float).to_numpy()
            b = pd.to_numeric(b, errors="coerce").astype(float).to_numpy()
            ok = np.isclose(a, b, rtol=rtol, atol=1e-12, equal_nan=True)
        else:
            ok = a.astype(str).to_numpy() == b.astype(str).to_numpy()
        assert ok.all(), f"column {c}: {int((~ok).sum())} rows differ"
