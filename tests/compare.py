"""Multiset comparison of a Spark result with a DuckDB result, doubles within a tolerance."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("listings", "rent_units", "code_map", "businesses", "brands", "contacts")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, bytearray):
        return bytes(v)
    if hasattr(v, "__int__") and not isinstance(v, (bool, str)):
        try:
            return int(v)
        except (TypeError, ValueError):
            return v
    return v


def _key(row, digits):
    return tuple(_norm(v, digits) for v in row)


def close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    return _norm(a, 12) == _norm(b, 12)


def diff_multisets(left: list[tuple], right: list[tuple]) -> str | None:
    """None when equal as multisets (doubles compared with a tolerance), else a short report."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    # pair rows after sorting on a rounded key; then check tolerance pairwise
    lk = sorted(left, key=lambda r: repr(_key(r, 4)))
    rk = sorted(right, key=lambda r: repr(_key(r, 4)))
    for a, b in zip(lk, rk):
        if len(a) != len(b) or not all(close(x, y) for x, y in zip(a, b)):
            ca, cb = Counter(map(lambda r: repr(_key(r, 4)), left)), Counter(map(lambda r: repr(_key(r, 4)), right))
            only_l = list((ca - cb).elements())[:3]
            only_r = list((cb - ca).elements())[:3]
            return f"rows differ; only spark: {only_l}; only duckdb: {only_r}"
    return None
