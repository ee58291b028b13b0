"""Row-multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("activity", "calling_codes", "name_pool", "documents")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        return ("n", f)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", str(v))


def _sort_key(row):
    out = []
    for v in row:
        if v[0] == "n":
            f = v[1]
            out.append(("n", float(f"{f:.6g}") if math.isfinite(f) else f))
        else:
            out.append(v)
    return tuple(repr(x) for x in out)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if a[0] == "i" and b[0] == "n" or a[0] == "n" and b[0] == "i":
        return float(a[1]) == float(b[1])
    if a[0] == "n" and b[0] == "n":
        x, y = a[1], b[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-9) -> int:
    """Assert the Spark DataFrame and the SQL give the same rows (as a
    multiset, columns by position, names equal). Returns the row count."""
    cols, expected = duck_rows(data_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got.sort(key=_sort_key)
    exp.sort(key=_sort_key)
    for g, e in zip(got, exp):
        assert len(g) == len(e)
        assert all(_close(a, b, rel) for a, b in zip(g, e)), f"{g} != {e}"
    return len(got)
