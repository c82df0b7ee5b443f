"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["link_lines", "poll_responses", "reading_messages", "traffic_data",
          "cctv_streams", "camera_offers"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    """numpy and pandas scalars and arrays as plain Python values."""
    if isinstance(v, np.ndarray):
        return [_plain(x) for x in v.tolist()]
    if isinstance(v, np.generic):
        return v.item()
    if v is pd.NaT or v is pd.NA:
        return None
    return v


def _norm(v):
    v = _plain(v)
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (6, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x) for x in v))
    if isinstance(v, (bytes, bytearray)):
        return (4, bytes(v).hex())
    if isinstance(v, pd.Timestamp):
        return (5, (v.tz_convert(None) if v.tzinfo else v).isoformat())
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        return (5, (ts.tz_convert(None) if ts.tzinfo else ts).isoformat())
    return (7, str(v))


def rows_of(records) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in rec) for rec in records)


def assert_same(spark_df, con, sql: str, columns=None):
    got_cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = res.fetchall()
    if columns is not None:
        assert list(got_cols) == list(columns), (got_cols, columns)
    assert list(got_cols) == list(want_cols), (got_cols, want_cols)
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), f"rows: spark {len(g)} vs sql {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"first difference: spark {a} vs sql {b}"
