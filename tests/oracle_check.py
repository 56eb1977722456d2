"""Run a DuckDB SQL statement over a table folder and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["account_history", "revenue_postings", "revenue_goals", "dim_product", "dim_bu", "dim_region",
          "dim_bu_region"]


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str)):
        return v.item()
    return v


def _key_part(v):
    if v is None:
        return "\x00null"
    v = _norm(v)
    if isinstance(v, float) and math.isnan(v):
        return "\x00nan"
    return v


def _key(row, keys):
    return tuple(_key_part(row[k]) for k in keys)


def _same(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_rows, sql_rows, columns, keys, rel=1e-7, abs_=1e-6):
    """Return a list of differences (empty when the results agree)."""
    left = {}
    for r in spark_rows:
        left.setdefault(_key(r, keys), []).append(r)
    right = {}
    for r in sql_rows:
        right.setdefault(_key(r, keys), []).append(r)
    problems = []
    if set(left) != set(right):
        only_l = list(set(left) - set(right))[:3]
        only_r = list(set(right) - set(left))[:3]
        problems.append(f"keys differ: spark-only {len(set(left) - set(right))} {only_l}, "
                        f"sql-only {len(set(right) - set(left))} {only_r}")
    for k in set(left) & set(right):
        ls, rs = left[k], right[k]
        if len(ls) != len(rs):
            problems.append(f"{k}: {len(ls)} vs {len(rs)} rows")
            continue
        for a, b in zip(ls, rs):
            for c in columns:
                if not _same(_norm(a[c]), _norm(b[c]), rel, abs_):
                    problems.append(f"{k} {c}: spark {a[c]!r} sql {b[c]!r}")
        if len(problems) > 20:
            break
    return problems
