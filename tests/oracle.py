"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import glob
import os
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "returnflow")


def read_sql(relative: str) -> str:
    with open(os.path.join(SQL_DIR, relative), encoding="utf-8") as fh:
        return fh.read()


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01")) if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(df, folder: str, sql: str, ignore: tuple[str, ...] = ()) -> int:
    """Assert the Spark DataFrame and the SQL give the same multiset of rows.

    Columns in ``ignore`` (clock times) are left out of the comparison.
    Returns the number of rows compared.
    """
    cols, rows = duck(folder, sql)
    keep = [c for c in df.columns if c not in ignore]
    assert [c for c in cols if c not in ignore] == keep, (cols, keep)
    idx = [cols.index(c) for c in keep]
    expected = sorted((tuple(_norm(r[i]) for i in idx) for r in rows), key=_sort_key)
    actual = sorted((tuple(_norm(x) for x in r) for r in df.select(*keep).collect()),
                    key=_sort_key)
    if expected != actual:
        exp_set, act_set = set(expected), set(actual)
        missing = [r for r in expected if r not in act_set][:5]
        extra = [r for r in actual if r not in exp_set][:5]
        raise AssertionError(
            f"{len(actual)} rows vs {len(expected)} expected\nmissing: {missing}\nextra: {extra}")
    return len(actual)
