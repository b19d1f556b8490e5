"""Comparison of Spark results with expected-result SQL run by DuckDB, and small-table builders."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

STORED_TABLES = ("raw_facts", "concept_tags", "fact_docs", "ticker_map", "company_list", "watchlist")


def canon(v):
    """A comparable form of one value: numbers by value, dates as text, floats to 9 digits."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return f"{v:.9g}"
    if isinstance(v, Decimal):
        n = v.normalize()
        return str(int(n)) if n == n.to_integral_value() else format(n, "f")
    if isinstance(v, int):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def canon_rows(rows):
    return Counter(tuple(canon(v) for v in r) for r in rows)


def duck_rows(base_dir: str, sql: str, tables=STORED_TABLES):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(df, base_dir: str, sql: str):
    """The Spark DataFrame equals the SQL result as a bag of rows, with the same column names."""
    cols, expected = duck_rows(base_dir, sql)
    assert df.columns == list(cols), (df.columns, cols)
    got = canon_rows(df.collect())
    exp = canon_rows(expected)
    missing = exp - got
    extra = got - exp
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
