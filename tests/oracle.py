"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

STORE = (
    "store_users",
    "store_products",
    "store_orders",
    "store_order_items",
    "store_events",
    "store_exposures",
    "store_visit_steps",
)


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in STORE:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def _row_close(r1, r2) -> bool:
    return len(r1) == len(r2) and all(_close(x, y) for x, y in zip(r1, r2))


def _key(row):
    return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else x) for x in row)


def assert_same(df, root: str, sql: str, ordered: bool = False, order_cols: int | None = None):
    """Rows of ``df`` equal the SQL result as a multiset (or in order), doubles within 1e-9."""
    cols, expected = duck_rows(root, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), (len(got), len(expected))
    if ordered:
        if order_cols is not None:
            got_k = [r[:order_cols] for r in got]
            exp_k = [r[:order_cols] for r in expected]
            for a, b in zip(got_k, exp_k):
                assert _row_close(a, b), (a, b)
            got, expected = sorted(got, key=_key), sorted(expected, key=_key)
        for a, b in zip(got, expected):
            assert _row_close(a, b), (a, b)
        return
    got_s = sorted(got, key=_key)
    exp_s = sorted(expected, key=_key)
    for a, b in zip(got_s, exp_s):
        assert _row_close(a, b), (a, b)
