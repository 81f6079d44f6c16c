"""Connected components against a union-find over the same edges."""

from __future__ import annotations

import os

import duckdb

from courtline import jobs
from courtline.operators.graph import connected_components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        label = min(members)
        for m in members:
            out[m] = (label, len(members))
    return out


def test_small_graph(spark):
    # A chain, a triangle, a self loop and a lone pair, made up for the test.
    edges = [("d", "c"), ("c", "b"), ("b", "a"), ("x", "y"), ("y", "z"), ("z", "x"), ("s", "s"), ("p", "q")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: (r["component"], r["size"]) for r in connected_components(df).collect()}
    assert got == union_find(edges)


def test_player_components_on_sample(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    path = os.path.join(folder, "fixture_snapshots.parquet")
    rows = duckdb.sql(f"SELECT first_player_key, second_player_key FROM read_parquet('{path}')").fetchall()
    edges = [(a, b) for a, b in rows if a is not None and b is not None]
    edges += [(p, p) for a, b in rows for p in (a, b) if p is not None]
    expected = union_find(edges)
    got = {r["player_id"]: (r["component"], r["size"]) for r in jobs.player_components(spark, folder).collect()}
    assert got == expected
