"""Helpers to compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["games", "player_lines", "standings", "teams", "boxscore_feed", "web_pages"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is None and v.time() == dt.time(0):
        v = v.date()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_values(a, b, tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return abs(fa - fb) <= tol * max(1.0, abs(fa), abs(fb))
    if hasattr(a, "date") and not hasattr(b, "date"):
        return False
    return a == b or str(a) == str(b)


def compare(spark_df, con, sql: str, tol: float = 1e-9, max_report: int = 5) -> list[str]:
    """Differences between a Spark frame and the SQL result (as a multiset)."""
    left = spark_df.toPandas()
    right = con.execute(sql).df()
    problems = []
    if sorted(left.columns) != sorted(right.columns):
        return [f"columns differ: spark={list(left.columns)} sql={list(right.columns)}"]
    cols = list(left.columns)
    if len(left) != len(right):
        problems.append(f"row counts differ: spark={len(left)} sql={len(right)}")
    lr = sorted(_rows(left, cols), key=_key)
    rr = sorted(_rows(right, cols), key=_key)
    for i, (x, y) in enumerate(zip(lr, rr)):
        if not all(same_values(a, b, tol) for a, b in zip(x, y)):
            problems.append(f"row {i}: spark={x} sql={y}")
            if len(problems) >= max_report:
                break
    return problems
