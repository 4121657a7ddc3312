"""Comparing a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["symbols", "bar_feed", "ohlcv_daily", "kline_responses", "tick_messages", "news_messages", "feed_entries",
          "api_articles", "sentiment_scores", "portfolios", "positions"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple, dict)) or hasattr(v, "__len__") and not isinstance(v, str):
        return str(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    if hasattr(v, "year") and not isinstance(v, str):
        return pd.Timestamp(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple(str(x) for x in _key(r)))


def same(a, b, rel=1e-7, abs_=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def diff(spark_df, sql: str, data_dir: str, limit: int = 5, abs_tol: float = 1e-7) -> list[str]:
    """Differences between a Spark DataFrame and the DuckDB result of ``sql``."""
    left = spark_df.toPandas()
    right = duck(data_dir).execute(sql).df()
    problems = []
    if list(left.columns) != list(right.columns):
        problems.append(f"columns {list(left.columns)} != {list(right.columns)}")
        return problems
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    a, b = rows(left), rows(right)
    for ra, rb in zip(a, b):
        if not all(same(x, y, abs_=abs_tol) for x, y in zip(ra, rb)):
            problems.append(f"spark {ra}\n      duckdb {rb}")
            if len(problems) >= limit:
                break
    return problems
