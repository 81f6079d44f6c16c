"""Comparison of Spark results with DuckDB statements of the expected results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "fixture_snapshots",
    "feed_responses",
    "registry_players",
    "player_dim",
    "tournament_dim",
    "match_dim",
)


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_result, duck_result, keyed_floats: bool = True):
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    assert s_cols == d_cols, (s_cols, d_cols)
    s = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=repr)
    d = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=repr)
    assert len(s) == len(d), (len(s), len(d))
    if s != d:
        ds = set(d)
        only_spark = [r for r in s if r not in ds][:3]
        ss = set(s)
        only_duck = [r for r in d if r not in ss][:3]
        raise AssertionError(f"rows differ; only in Spark: {only_spark}; only in DuckDB: {only_duck}")
