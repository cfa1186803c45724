"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables.

Rows are compared as bags.  Exact fields must match exactly; floating-point
fields must agree to within 1e-9 (relative or absolute), since two engines may
sum in different orders.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter, defaultdict

import duckdb

TOLERANCE = 1e-9


def duck_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _split(row):
    exact, floats = [], []
    for v in row:
        if isinstance(v, float):
            exact.append("<float>")
            floats.append(v)
        else:
            exact.append(v)
    return tuple(exact), floats


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def _close(a: list[float], b: list[float]) -> bool:
    return all(math.isclose(x, y, rel_tol=TOLERANCE, abs_tol=TOLERANCE) for x, y in zip(a, b))


def same_bags(got_rows, want_rows) -> tuple[bool, list, list]:
    got, want = defaultdict(list), defaultdict(list)
    for r in got_rows:
        k, f = _split(tuple(_norm(x) for x in r))
        got[k].append(f)
    for r in want_rows:
        k, f = _split(tuple(_norm(x) for x in r))
        want[k].append(f)
    missing, extra = [], []
    for k in set(got) | set(want):
        a, b = sorted(got.get(k, [])), sorted(want.get(k, []))
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            missing.append((k, b[:2]))
            extra.append((k, a[:2]))
    return not missing, missing[:5], extra[:5]


def assert_same(spark_df, sql: str, base_dir: str) -> int:
    cols, expected = duck_rows(sql, base_dir)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    ok, missing, extra = same_bags(spark_df.collect(), expected)
    if not ok:
        raise AssertionError(f"missing {missing}\nextra {extra}")
    return len(expected)
