"""Comparing a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["water_companies", "grid_tiles", "flow_grid", "edm_status", "edm_alerts", "geo_docs", "refresh_runs", "feed_polls"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits):
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, columns, digits=6):
    pdf = df.select(*columns).toPandas()
    return sorted(
        (tuple(_norm(_py(x), digits) for x in r) for r in pdf.itertuples(index=False, name=None)),
        key=repr,
    )


def _py(x):
    if hasattr(x, "tolist"):
        return x.tolist()
    if hasattr(x, "to_pydatetime"):
        return x.to_pydatetime()
    try:
        import pandas as pd

        if x is pd.NaT:
            return None
        if not isinstance(x, (list, tuple, str)) and pd.isna(x):
            return None
    except (TypeError, ValueError):
        pass
    return x


def rows_of_duck(con, sql, columns, digits=6):
    pdf = con.execute(f"SELECT {', '.join(_q(c) for c in columns)} FROM ({sql})").df()
    for c in pdf.columns:
        if str(pdf[c].dtype).startswith("datetime64"):
            pdf[c] = pdf[c].dt.tz_localize(None) if getattr(pdf[c].dt, "tz", None) is not None else pdf[c]
    return sorted(
        (tuple(_norm(_py(x), digits) for x in r) for r in pdf.itertuples(index=False, name=None)),
        key=repr,
    )


def _q(c):
    return f'"{c}"'


def assert_same(df, con, sql, digits=6):
    cols = df.columns
    a = rows_of_spark(df, cols, digits)
    b = rows_of_duck(con, sql, cols, digits)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = sorted(sa - sb, key=repr)[:5]
        only_b = sorted(sb - sa, key=repr)[:5]
        raise AssertionError(
            f"{len(a)} spark rows vs {len(b)} reference rows; spark only {only_a}; reference only {only_b}"
        )
