"""Comparison of query results with reference SQL run on DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

FEEDS = ("sensor_readings", "reading_lines", "order_lines", "order_feed", "text_lines", "sensor_target")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_folder(name: str) -> str:
    return os.path.join(data_dir(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalise(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(pd.Timestamp(v) if hasattr(v, "year") and not isinstance(v, str) else v)
                          for v in rec))
    # Numbers with rounding errors come last in the order.
    return sorted(rows, key=lambda r: (tuple((x is None, str(type(x)), x if x is not None else 0)
                                             for x in r if not isinstance(x, float)),
                                       tuple(x for x in r if isinstance(x, float))))


def _same(x: tuple, y: tuple) -> bool:
    return all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if isinstance(a, float) and isinstance(b, float) else a == b
               for a, b in zip(x, y))


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def compare(spark_df, duck_df: pd.DataFrame) -> tuple[bool, str]:
    s = spark_rows(spark_df)
    if list(s.columns) != list(duck_df.columns):
        return False, f"columns differ: {list(s.columns)} vs {list(duck_df.columns)}"
    a, b = normalise(s), normalise(duck_df)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if not _same(x, y):
            return False, f"first difference: {x} vs {y}"
    return True, f"{len(a)} rows equal"
