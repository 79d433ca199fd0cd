"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("bill_lines", "bills", "menu_items", "menu_pages", "page_types", "rev_centers",
          "pay_methods", "group_lookup", "center_lookup", "branch_roster")


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.sql(sql)
    return res.columns, res.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def as_multiset(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same(spark_df, root: str, sql: str, columns=None):
    cols, drows = duck_rows(root, sql)
    if columns is not None:
        assert list(cols) == list(columns)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    srows = [tuple(r) for r in spark_df.collect()]
    a, b = as_multiset(srows), as_multiset(drows)
    if a != b:
        only_s = list((a - b).items())[:5]
        only_d = list((b - a).items())[:5]
        raise AssertionError(f"{len(srows)} spark rows vs {len(drows)} sql rows; "
                             f"only in spark: {only_s}; only in sql: {only_d}")
    return len(srows)
