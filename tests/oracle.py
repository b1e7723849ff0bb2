"""Compare a Spark result with a reference SQL text run by DuckDB."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["attack_events", "attack_feed", "grid_lines", "letter_lines", "text_lines",
          "count_updates"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def normalize(df: pd.DataFrame) -> list[tuple]:
    cols = sorted(df.columns)
    rows = []
    for rec in df[cols].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(pd.Timestamp(v) if hasattr(v, "year") and
                                      not isinstance(v, pd.Timestamp) else v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                            for x in r))


def assert_same(spark_df, data_dir: str, sql: str, rel: float = 1e-6) -> int:
    got = spark_df.toPandas()
    want = duck(data_dir, sql)
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    g, w = normalize(got), normalize(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        if a != b:
            for x, y in zip(a, b):
                if isinstance(x, float) and isinstance(y, float):
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (a, b)
                else:
                    assert x == y, (a, b)
    return len(g)
