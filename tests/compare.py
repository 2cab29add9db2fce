"""Helpers to compare Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ("snow_stations", "snow_readings", "station_reports", "flow_readings", "flow_backfill",
              "gauge_documents", "oni_seasons", "pdo_wide")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return ("n", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if a and a[0] == "n" and len(a) == 2 and b[0] == "n":
            x, y = a[1], b[1]
            return x == y or abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
        return all(_close(p, q) for p, q in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def same_rows(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    """Multiset comparison with a relative tolerance on numbers."""
    a = sorted((tuple(norm_value(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(norm_value(v) for v in r) for r in right), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return False, f"first difference at sorted row {i}: {x} vs {y}"
    return True, ""
