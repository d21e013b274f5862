"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from civitas.tables import PROJECT_TABLES


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()]


def _key(r):
    return tuple((x is None, repr(x)) for x in r)


def assert_same_rows(spark_df, con, sql, ordered=False):
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs oracle {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
