"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["feed_actions", "chat_messages", "app_users", "exp_assignments", "app_events",
          "app_sessions", "purchases", "ad_costs", "game_titles", "call_centres", "phone_calls",
          "experiment_plans", "incidents"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)


def _norm_value(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (pd.Timestamp,)):
        return v.isoformat(sep=" ")
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm_value(v.item(), digits)
    return v


def normalise(df: pd.DataFrame, digits: int = 6) -> list[tuple]:
    rows = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(None if (not isinstance(v, (list, tuple)) and pd.isna(v)) else v, digits)
                          for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, sql: str, data_dir: str, digits: int = 6, rel: float = 1e-6) -> None:
    """Assert equal columns and rows (order-free, floats to a relative tolerance)."""
    ref = duckdb_frame(sql, data_dir)
    got = spark_df.toPandas()
    assert list(got.columns) == list(ref.columns), (list(got.columns), list(ref.columns))
    a, b = normalise(got, digits), normalise(ref, digits)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=10 ** -digits), (ra, rb)
            elif isinstance(x, int) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=10 ** -digits), (ra, rb)
            else:
                assert x == y, (ra, rb)
