"""Comparison of a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("bag_files", "bag_infos", "messages", "example_records")


class Result:
    """Rows as dictionaries with column names, from either engine."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def duck(root: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Result(cols, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return repr(tuple(round(x, 4) if isinstance(x, float) else x for x in row))


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def _close(u, v, rel):
    if isinstance(u, float) and isinstance(v, (float, int)) and not isinstance(v, bool):
        return math.isclose(u, float(v), rel_tol=rel, abs_tol=1e-9)
    if isinstance(v, float) and isinstance(u, int) and not isinstance(u, bool):
        return math.isclose(float(u), v, rel_tol=rel, abs_tol=1e-9)
    if isinstance(u, tuple) and isinstance(v, tuple):
        return len(u) == len(v) and all(_close(a, b, rel) for a, b in zip(u, v))
    return u == v


def assert_same(spark_df, expected: Result, columns: list[str] | None = None, rel: float = 1e-6) -> None:
    columns = columns or expected.columns
    idx = [expected.columns.index(c) for c in columns]
    a = sorted(spark_rows(spark_df, columns), key=_key)
    b = sorted((tuple(_norm(r[i]) for i in idx) for r in expected.rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        for c, u, v in zip(columns, x, y):
            assert _close(u, v, rel), (c, x, y)
