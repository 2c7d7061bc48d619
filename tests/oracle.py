"""Run plain-SQL statements on DuckDB over the input tables and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["geos_grid", "flux_grid", "world_cities", "point_responses", "zone_points", "probe_points"]


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(base_dir, t)}.parquet'")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v + 1e-9, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v) + 1e-9, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(df, base_dir: str, sql: str) -> None:
    """The frame and the SQL give the same columns and the same rows (averages to 6 decimals)."""
    cols, expected = duck_rows(base_dir, sql)
    assert list(df.columns) == cols
    got = normalized(df.collect())
    want = normalized(expected)
    assert len(got) == len(want)
    assert got == want
