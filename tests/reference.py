"""Run reference SQL on DuckDB over the raw Parquet tables and compare bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = ("rating_lines", "title_lines", "reviews", "event_log")


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_matches(df, sql: str, data_dir: str) -> None:
    cols, want = duck_rows(sql, data_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = bag(tuple(r) for r in df.collect())
    expected = bag(want)
    assert got == expected, (
        f"extra {list((got - expected).items())[:5]} missing {list((expected - got).items())[:5]}"
    )
