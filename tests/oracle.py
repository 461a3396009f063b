"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat()
    if hasattr(value, "isoformat"):
        if getattr(value, "tzinfo", None) is not None:
            value = value.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(value).isoformat()
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "__float__") and not isinstance(value, (int, bool)):
        return round(float(value), 6)
    return value


def rows(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(spark_df, base: str, sql: str) -> int:
    """Equal as multisets of rows, column order as in the Spark result."""
    cols = spark_df.columns
    got = rows(tuple(r[c] for c in cols) for r in spark_df.collect())
    expected_df = duck(base, sql)
    assert list(expected_df.columns) == cols, (list(expected_df.columns), cols)
    expected = rows(expected_df.astype(object).where(expected_df.notna(), None).itertuples(index=False, name=None))
    if got != expected:
        missing = [r for r in expected if r not in got][:5]
        extra = [r for r in got if r not in expected][:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")
    return len(got)
