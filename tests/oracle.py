"""Compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import os

import duckdb
import pandas as pd

TABLES = ("corpus_lines", "edge_lines", "link_lines", "set_lines", "documents", "lineitem", "orders")


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _hashable(v):
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(_hashable(x) for x in v.values())
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_hashable(x) for x in v)
    return v


def _normalise(df: pd.DataFrame, cols: list[str]) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in cols:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            s = pd.to_datetime(s, utc=True).astype("datetime64[us, UTC]").astype("int64")
        elif s.dtype == object and len(s) and hasattr(s.iloc[0], "year") and not isinstance(s.iloc[0], str):
            s = pd.to_datetime(s).astype("datetime64[us]").astype("int64")
        elif s.dtype == object and len(s) and (isinstance(s.iloc[0], (list, tuple))
                                                or hasattr(s.iloc[0], "tolist")):
            s = s.map(_hashable)
        elif pd.api.types.is_float_dtype(s):
            s = s.round(9)
        out[c] = s
    return out.sort_values(cols).reset_index(drop=True)


def assert_same(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    cols = list(got.columns)
    assert cols == list(expected.columns), (cols, list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = _normalise(got, cols), _normalise(expected, cols)
    diff = pd.concat([g, e]).drop_duplicates(keep=False)
    assert diff.empty, diff.head(10).to_string()
