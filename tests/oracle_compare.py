"""Compare a Spark query with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ["readings", "stations", "corrections", "element_codes", "run_objects", "events"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over the tables in ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def _rows(records: list[dict], columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def compare(spark_df, expected: tuple[list[str], list[tuple]], key: list[str] | None) -> list[str]:
    """Differences between a Spark result and the reference rows (empty when equal)."""
    columns, expected_rows = expected
    problems = []
    if spark_df.columns != columns:
        problems.append(f"columns {spark_df.columns} != {columns}")
        return problems
    got = _rows([r.asDict() for r in spark_df.collect()], columns)
    want = [tuple(_norm(v) for v in r) for r in expected_rows]
    if len(got) != len(want):
        problems.append(f"{len(got)} rows, expected {len(want)}")
    if key:
        idx = [columns.index(k) for k in key]
        got_map = {tuple(r[i] for i in idx): r for r in got}
        want_map = {tuple(r[i] for i in idx): r for r in want}
        missing = set(want_map) - set(got_map)
        extra = set(got_map) - set(want_map)
        if missing:
            problems.append(f"missing keys {sorted(missing, key=_sort_key)[:3]}")
        if extra:
            problems.append(f"extra keys {sorted(extra, key=_sort_key)[:3]}")
        for k in set(want_map) & set(got_map):
            if not _close(got_map[k], want_map[k]):
                problems.append(f"{k}: got {got_map[k]} expected {want_map[k]}")
                if len(problems) > 5:
                    break
    else:
        g = sorted(got, key=_sort_key)
        w = sorted(want, key=_sort_key)
        for a, b in zip(g, w):
            if not _close(a, b):
                problems.append(f"got {a} expected {b}")
                if len(problems) > 5:
                    break
    return problems
