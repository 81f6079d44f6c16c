"""Loads and cross-table reports on the sample tables, against plain-Python versions."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest
from compare import duck

from courtline import jobs
from courtline.plans import model
from courtline.sources import tables

SAMPLES = ["odd", "sf0.01"]


def keys(folder, sql):
    return {r[0] for r in duck(folder, sql)[1]}


@pytest.mark.parametrize("sample", SAMPLES)
def test_orphan_references(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    built = {k: {tuple(r) for r in v.collect()} for k, v in model.normalise_fixtures(tables.fixture_snapshots(spark, folder)).items()}
    dim_players = keys(folder, "SELECT CAST(player_id AS VARCHAR) FROM player_dim")
    dim_tournaments = keys(folder, "SELECT CAST(tournament_id AS VARCHAR) FROM tournament_dim")
    dim_matches = keys(folder, "SELECT CAST(match_id AS VARCHAR) FROM match_dim")
    built_players = {r[0] for r in built["players"]}
    fact_players = {r[1] for r in built["match_players"]} | {r[1] for r in built["match_player_stats"]}
    expected = {("player", p) for p in fact_players - built_players - dim_players}
    built_tournaments = {r[0] for r in built["tournaments"]}
    expected |= {("tournament", t) for t in {r[1] for r in built["matches"]} if t is not None and t not in built_tournaments | dim_tournaments}
    built_matches = {r[0] for r in built["matches"]}
    expected |= {("match", m) for m in {r[0] for r in built["match_player_stats"]} - built_matches - dim_matches}
    got = Counter(tuple(r) for r in jobs.orphan_references(spark, folder).collect())
    assert got == Counter(expected)


@pytest.mark.parametrize("sample", SAMPLES)
def test_normalise_fixtures_counts(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    got = {r["table_name"]: r["rows"] for r in jobs.normalise_fixtures(spark, folder).collect()}
    for name, fn in (
        ("players", jobs.build_players),
        ("tournaments", jobs.build_tournaments),
        ("matches", jobs.build_matches),
        ("match_players", jobs.build_match_players),
        ("match_player_stats", jobs.build_match_player_stats),
    ):
        assert got[name] == fn(spark, folder).count(), name
