"""Runs equivalent SQL in DuckDB over the same Parquet tables and compares results."""

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["title_lines", "lookup_responses", "game_list", "info_payloads", "history_payloads",
          "price_history", "plan_requests"]


def duck_rows(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(spark_df, root, sql):
    cols, want = duck_rows(root, sql)
    got = spark_df.collect()
    names = spark_df.columns
    assert sorted(names) == sorted(cols), (names, cols)
    got_n = sorted((tuple(_norm(r[c]) for c in cols) for r in got), key=_key)
    want_n = sorted((tuple(_norm(v) for v in row) for row in want), key=_key)
    assert len(got_n) == len(want_n), (len(got_n), len(want_n))
    bad = [(g, w) for g, w in zip(got_n, want_n) if g != w]
    assert not bad, bad[:5]
