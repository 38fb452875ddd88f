"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ["score_log", "image_manifest", "id_images", "image_archives", "id_labels",
          "model_registry", "model_tensors", "embeddings"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df, columns):
    return [tuple(_row[c] for c in columns) for _row in df.collect()]


def _close(a, b, tol) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= tol
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, con, sql, places=9):
    """Same columns in order, and the same multiset of rows, floats within 10**-places."""
    rel = con.sql(sql)
    cols = list(df.columns)
    assert [c.lower() for c in cols] == [c.lower() for c in rel.columns], (cols, rel.columns)
    coarse = max(places - 2, 1)
    got = sorted((tuple(_norm(v, 12) for v in r) for r in rows_of_spark(df, cols)),
                 key=lambda r: _key(tuple(_norm(v, coarse) for v in r)))
    want = sorted((tuple(_norm(v, 12) for v in r) for r in rel.fetchall()),
                  key=lambda r: _key(tuple(_norm(v, coarse) for v in r)))
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w, 10.0 ** -places), (g, w)
