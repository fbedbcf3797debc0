"""Row-multiset comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("sessions", "hits", "new_sessions", "new_hits")


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(r) for r in res.fetchall()]


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), digits)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(spark_df, folder: str, sql: str, digits: int = 9, ordered: int = 0):
    """The Spark result and the DuckDB statement return the same rows.

    Rows compare as multisets, doubles rounded to ``digits`` places; column
    names must agree. With ``ordered=n`` the first ``n`` columns (the sort
    keys) must also come in the same sequence; rows tied on them may differ
    in order.
    """
    cols, expected = duck_rows(folder, sql)
    got_cols = spark_df.columns
    assert list(got_cols) == list(cols), f"columns differ: {got_cols} vs {cols}"
    got = [tuple(_norm(v, digits) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v, digits) for v in r) for r in expected]
    if ordered:
        assert [r[:ordered] for r in got] == [r[:ordered] for r in exp], "sort keys out of order"
    got = sorted(got, key=_key)
    exp = sorted(exp, key=_key)
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    diffs = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
