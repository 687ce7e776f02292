"""Comparison of a Spark job's result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["team_game_log", "player_season_basic", "player_season_advanced", "award_winners",
          "roster_feed", "fetched_pages", "page_store"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _plain(v):
    if isinstance(v, (list, np.ndarray)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, datetime.datetime):
        return pd.Timestamp(v).tz_localize(None).isoformat() if v.tzinfo is None else \
            pd.Timestamp(v).tz_convert("UTC").tz_localize(None).isoformat()
    if isinstance(v, datetime.date):
        return pd.Timestamp(v).isoformat()
    return v


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = pd.to_datetime(s, utc=True).dt.tz_localize(None).map(
                lambda v: None if pd.isna(v) else v.isoformat())
        elif s.dtype == object:
            s = s.map(_plain)
        elif pd.api.types.is_float_dtype(s):
            s = s.round(6)
        out[c] = s
    return out


def assert_same(spark_df: pd.DataFrame, expected: pd.DataFrame, name: str = "") -> None:
    """Same columns in the same order, same row multiset (floats to 6 places)."""
    assert list(spark_df.columns) == list(expected.columns), (name, list(spark_df.columns),
                                                             list(expected.columns))
    assert len(spark_df) == len(expected), (name, len(spark_df), len(expected))
    a, b = _normalise(spark_df), _normalise(expected)
    key = list(a.columns)
    a = a.astype(object).where(a.notna(), None)
    b = b.astype(object).where(b.notna(), None)
    sa = sorted(map(tuple, a[key].itertuples(index=False)), key=repr)
    sb = sorted(map(tuple, b[key].itertuples(index=False)), key=repr)
    for ra, rb in zip(sa, sb):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= 1e-6 * max(1.0, abs(y)), (name, ra, rb)
            else:
                assert x == y or (x is None and y is None), (name, ra, rb)
